"""A versioned table store on plain Parquet.

Parquet folders cannot be updated in place, so each write of a table goes to a new
``v=<n>`` folder and becomes visible only when a commit marker is written after
all its parts succeeded.  Readers open the newest committed version; a failed or
interrupted write leaves an uncommitted folder that readers skip, and the
previous version stays readable.  A version may hold several parts (for example
the dimension rows and the per-key applied orders) committed together.

A bucketed table rewrites only what a commit touches: its keyed rows lie in hash buckets,
and the marker names for each bucket the version that holds it.  Rows that never change
again are kept beside them and only added to.

The store assumes one writer per table.  Folders are never deleted by the store.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKER = "_COMMITTED"
_PREFIX = "v="


class Store:
    """Filesystem helpers over Hadoop's FileSystem, so any URL scheme works."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def qualified(self, path: str) -> str:
        """The path with its scheme, as a task without Hadoop's settings needs it."""
        p, fs = self._path(path)
        return str(fs.makeQualified(p).toString())

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def children(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def write_text(self, path: str, text: str) -> None:
        p, fs = self._path(path)
        out = fs.create(p, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        p, fs = self._path(path)
        stream = fs.open(p)
        buf = self._jvm.java.io.ByteArrayOutputStream()
        self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, 65536, True)
        return str(buf.toString("UTF-8"))


class VersionedTable:
    """One logical table stored as committed ``v=<n>`` folders under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fs = Store(spark)

    def _versions(self) -> list[int]:
        out = []
        for name in self.fs.children(self.path):
            if name.startswith(_PREFIX) and name[len(_PREFIX) :].isdigit():
                out.append(int(name[len(_PREFIX) :]))
        return sorted(out)

    def latest(self) -> int | None:
        """The newest committed version, or None when there is none."""
        for v in reversed(self._versions()):
            if self.fs.exists(f"{self._folder(v)}/{_MARKER}"):
                return v
        return None

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_PREFIX}{version:08d}"

    def exists(self) -> bool:
        return self.fs.exists(self.path)

    def read(self, part: str = "rows") -> DataFrame | None:
        """The part of the newest committed version; None when there is none."""
        v = self.committed()
        return None if v is None else self.spark.read.parquet(f"{self._folder(v)}/{part}")

    def committed(self) -> int | None:
        """The newest committed version; None if the table is absent or its first write never ended.

        A location that holds something else than versions is an error, not an empty table.
        """
        v = self.latest()
        if v is None and self.exists() and not self._versions():
            raise FileNotFoundError(f"{self.path} exists but holds no table version")
        return v

    def meta(self) -> dict:
        v = self.latest()
        if v is None:
            return {}
        return json.loads(self.fs.read_text(f"{self._folder(v)}/{_MARKER}"))

    def next_version(self) -> int:
        """The number of the next version, above every folder that exists, committed or not."""
        return max(self._versions(), default=0) + 1

    def write(self, parts: dict[str, DataFrame], meta: dict | None = None) -> int:
        """Write all parts to a new version folder, then commit it with a marker."""
        v = self.next_version()
        folder = self._folder(v)
        for name, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        self.fs.write_text(f"{folder}/{_MARKER}", json.dumps(meta or {}, sort_keys=True))
        return v


class BucketedTable(VersionedTable):
    """Keyed rows in ``buckets`` hash buckets, and final rows that are only added to.

    Every few commits the newest parts of final rows are merged into one: two parts that
    took equally many commits become one, so a row is written again once for each doubling.
    """

    def __init__(self, spark: SparkSession, path: str, key: Iterable[str] = ("id",), buckets: int = 16):
        super().__init__(spark, path)
        self.key = list(key)
        self.buckets = int(self.meta().get("n_buckets", buckets))

    def bucket(self) -> Column:
        """The bucket of a row, from its key columns."""
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list:
        """The buckets in which the keys of ``rows`` lie."""
        return [r.bucket for r in rows.select(self.bucket().alias("bucket")).distinct().collect()]

    def keyed(self, only: Iterable | None = None) -> DataFrame | None:
        """The keyed rows of all buckets, or of some; None when the table does not exist."""
        if self.committed() is None:
            return None
        meta = self.meta()
        chosen = None if only is None else {str(b) for b in only}
        places = [(b, v) for b, v in meta["buckets"].items() if chosen is None or b in chosen]
        schema = T.StructType.fromJson(meta["schema"])
        if not places:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self._folder(v)}/keyed/bucket={b}" for b, v in places])

    def final(self) -> DataFrame | None:
        """The rows that no later commit changes; None when the table does not exist."""
        if self.committed() is None:
            return None
        return self.spark.read.parquet(*[f"{self._folder(v)}/final" for v, _ in self.meta()["final"]])

    def commit(
        self, keyed: DataFrame, touched: Iterable, final: DataFrame | None = None, meta: dict | None = None, arranged: bool = False
    ) -> int:
        """Replace the ``touched`` buckets by ``keyed`` (all their rows) and add ``final`` rows, at once.

        Every bucket becomes one file, or several if it is large; rows already ``arranged``
        keep their partitions.
        """
        old = self.meta()
        v = self.next_version()
        folder = self._folder(v)
        bucketed = keyed.withColumn("bucket", self.bucket())
        (bucketed if arranged else bucketed.hint("rebalance", "bucket")).write.partitionBy("bucket").parquet(f"{folder}/keyed")
        gone = {str(b) for b in touched}
        places = {b: at for b, at in old.get("buckets", {}).items() if b not in gone}
        places |= {name.removeprefix("bucket="): v for name in self.fs.children(f"{folder}/keyed") if name.startswith("bucket=")}
        parts, doubled = list(old.get("final", [])), 0
        if final is not None:
            while parts and parts[-1][1] == doubled:
                final = final.unionByName(self.spark.read.parquet(f"{self._folder(parts.pop()[0])}/final"))
                doubled += 1
            final.write.parquet(f"{folder}/final")
            parts.append([v, doubled])
        record = {"n_buckets": self.buckets, "buckets": places, "final": parts, "schema": keyed.schema.jsonValue()}
        self.fs.write_text(f"{folder}/{_MARKER}", json.dumps({**(meta or {}), **record}, sort_keys=True))
        return v


class DayTable(BucketedTable):
    """A table of which each commit replaces whole days (column ``dt``)."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ("dt",))

    def bucket(self) -> Column:
        return F.date_format("dt", "yyyy-MM-dd")
