"""Surrogate keys: dense, consecutive numbers in a fixed order, at any scale.

A global ``row_number()`` over an unpartitioned window runs in one task.  Instead
the input is computed once (persisted, since range partitioning first samples it),
range-partitioned and sorted on the (unique) order columns and
pinned with a reliable checkpoint, so every partition holds a fixed, ordered
slice.  Each row's number is the count of rows in earlier partitions plus its
position inside its own partition.  Only one count per partition meets in a
single place, and that table is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changehouse.session import shared_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_keys(df: DataFrame, order: Sequence[str], name: str, start: int = 0) -> DataFrame:
    """Add ``name`` = ``start`` + 1, 2, ... in the order of the unique columns ``order``.

    The numbering does not depend on input order or partitioning.
    """
    return counted_dense_keys(df, order, name, start)[0]


def counted_dense_keys(df: DataFrame, order: Sequence[str], name: str, start: int = 0) -> tuple[DataFrame, int]:
    """``dense_keys`` plus the number of rows keyed, so the next start is known without a scan."""
    spark = df.sparkSession
    shared_dir(spark)
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = source.repartitionByRange(*order).sortWithinPartitions(*order)
    pinned = ranged.checkpoint(eager=True)
    source.unpersist()
    tagged = pinned.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _POSITION_BITS)).alias(
            "_pos"
        ),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    keyed = tagged.join(F.broadcast(offsets), "_part")
    out = keyed.select(
        *[c for c in df.columns],
        (F.lit(start).cast("bigint") + F.col("_offset") + F.col("_pos") + 1).alias(name),
    )
    return out, pinned.count()


def max_key(dimension: DataFrame | None, key: str) -> int:
    """The highest surrogate key over all versions; 0 for an absent or empty table."""
    if dimension is None:
        return 0
    row = dimension.agg(F.coalesce(F.max(key), F.lit(0)).alias("m")).first()
    return int(row["m"])
