"""Change capture from table reads: snapshot events and the net change between two reads.

A read of an operational table becomes snapshot events (``op='r'``) in the capture
envelope format.  Two reads of the same table give the net create, update and
delete events between them, with both images; applying them to the old read
yields the new one.  Neither sees intermediate states: that needs a binlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changehouse.functions.decimals import encode_decimal
from changehouse.specs import DATABASE, Entity


def snapshot_events(rows: DataFrame, entity: Entity, pos: int, ts_ms: int) -> DataFrame:
    """Snapshot events for the rows of one read; ``pos`` orders them after earlier captures."""
    image = []
    for f in entity.row_type().fields:
        attr = None if f.name == entity.key_wire else entity.attr(f.name)
        col = F.col(f.name)
        if attr is not None and attr.encoding == "decimal":
            col = encode_decimal(col, entity.scale)
        image.append(col.alias(f.name))
    envelope = F.struct(
        F.lit(None).cast(entity.row_type()).alias("before"),
        F.struct(*image).alias("after"),
        F.struct(
            F.lit(DATABASE).alias("db"),
            F.lit(entity.table).alias("table"),
            F.lit(pos).cast("bigint").alias("pos"),
        ).alias("source"),
        F.lit("r").alias("op"),
        F.lit(ts_ms).cast("bigint").alias("ts_ms"),
    )
    return rows.select("*", F.to_json(envelope).alias("value"))


def diff_reads(old: DataFrame, new: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """Net change per key between two reads: ``c``, ``u`` or ``d`` with both images (struct columns)."""
    o = old.select(F.col(key).alias("_k"), F.struct(*compare).alias("before"))
    n = new.select(F.col(key).alias("_k"), F.struct(*compare).alias("after"))
    j = o.join(n, "_k", "full_outer")
    op = (
        F.when(F.col("before").isNull(), F.lit("c"))
        .when(F.col("after").isNull(), F.lit("d"))
        .when(~F.col("before").eqNullSafe(F.col("after")), F.lit("u"))
    )
    out = j.withColumn("op", op).where(F.col("op").isNotNull())
    return out.select(F.col("_k").alias("id"), "op", "before", "after")
