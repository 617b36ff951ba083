"""Readers and writers at the edges: landed files, raw bronze objects and silver partitions."""

from __future__ import annotations

import datetime as _dt

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_MODES = ("append", "overwrite", "ignore", "errorifexists")

# Column types of a landed-message table.
MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def file_system(url: str) -> tuple[fs.FileSystem, str]:
    """The file system of a qualified path and the path within it, for use inside tasks."""
    if url.startswith("file:"):
        return fs.LocalFileSystem(), "/" + url.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(url.replace("s3a://", "s3://", 1))


def read_files(
    spark: SparkSession, path: str, fmt: str, schema: T.StructType | str | None = None, **options
) -> DataFrame:
    """Read a path or glob in any Spark format with a declared schema and pass-through options."""
    reader = spark.read.format(fmt).options(**{k: str(v) for k, v in options.items()})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_files(df: DataFrame, path: str, fmt: str, mode: str = "append", **options) -> None:
    """Write a frame in any Spark format with mode append (default), overwrite, ignore or errorifexists."""
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    df.write.format(fmt).mode(mode).options(**{k: str(v) for k, v in options.items()}).save(path)


def bronze_objects(
    messages: DataFrame, entity: str, first_day: _dt.date | str | None = None, last_day: _dt.date | str | None = None
) -> DataFrame:
    """Raw landed objects of one entity whose key day lies in an inclusive range.

    Object keys read ``<entity>/<yyyy-MM-dd>/<uuid>.json``, so a range of days is a range
    of keys.  It is pushed to the Parquet scan, which skips everything outside it.
    """
    key = F.col("object_key")
    rows = messages.where(key.startswith(f"{entity}/"))
    if first_day is not None:
        rows = rows.where(key >= f"{entity}/{first_day}/")
    if last_day is not None:
        rows = rows.where(key < f"{entity}/{_dt.date.fromisoformat(str(last_day)) + _dt.timedelta(days=1)}/")
    day = F.to_date(F.split(key, "/").getItem(1), "yyyy-MM-dd")
    return rows.select("object_key", day.alias("dt"), "value")


def write_day_partitions(df: DataFrame, path: str, partition: str = "dt") -> None:
    """Write rows partitioned by ``partition``, replacing only the partitions present in ``df``.

    The rebalance hint lets adaptive execution gather each partition value into
    few tasks and split a large one into advisory-size pieces, so a day is written
    as a few files of reasonable size instead of one small file per task.
    """
    (
        df.hint("rebalance", partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def append_merging_schema(df: DataFrame, path: str, partition: str | None = None) -> None:
    """Append rows that may carry new columns; read the folder back with ``mergeSchema``."""
    writer = df.write.mode("append")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder whose files differ in columns as the union of their schemas.

    A column stored with two conflicting types fails the read.
    """
    return spark.read.option("mergeSchema", "true").parquet(path)
