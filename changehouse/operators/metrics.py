"""Feed reports: volumes, landing lag, hot keys, stock movement, redelivery and gaps.

All are grouped aggregations with map-side partial aggregation; the only windows
run over already-aggregated rows (one per key and table, or per offset range).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changehouse.operators.envelope import MESSAGE_KEY

LATE_AFTER_MS = 3_600_000


def change_volume(changes: DataFrame) -> DataFrame:
    """Changes and distinct keys per landing day, table and operation."""
    return changes.groupBy("dt", "table", "op").agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("id").alias("keys")
    )


def lag_ms(changes: DataFrame) -> DataFrame:
    """Milliseconds between commit (``source_ts_ms``) and the earliest landing."""
    return changes.withColumn("lag_ms", F.unix_millis("landed_at") - F.col("source_ts_ms"))


def landing_lag(changes: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Per table and landing day: changes, worst lag, late changes and changes committed on another day."""
    lagged = lag_ms(changes)
    commit_day = F.to_date(F.timestamp_millis("source_ts_ms"))
    return lagged.groupBy("table", "dt").agg(
        F.count(F.lit(1)).alias("changes"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count(F.when(F.col("lag_ms") > late_after_ms, 1)).alias("late_changes"),
        F.count(F.when(commit_day != F.col("dt"), 1)).alias("cross_day"),
    )


def lag_quantiles(changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile lag per table (Greenwald-Khanna sketch).

    ``accuracy`` 10,000 bounds the rank error at 1/10,000 of the table's changes.
    """
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    out = lag_ms(changes).groupBy("table").agg(q.alias("q"))
    return out.select(
        "table",
        F.col("q")[0].alias("p50_ms"),
        F.col("q")[1].alias("p95_ms"),
        F.col("q")[2].alias("p99_ms"),
    )


def approx_keys(changes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys per table and landing day (HyperLogLog++, relative error ``rsd``)."""
    return changes.groupBy("table", "dt").agg(F.approx_count_distinct("id", rsd).alias("approx_keys"))


def top_keys(changes: DataFrame, k: int = 10, buckets: int = 256) -> DataFrame:
    """The ``k`` keys with most changes per table (ties: smaller key) and their share.

    Ranking runs in two stages so no task holds all keys of a table: first the
    top ``k`` inside each hash bucket of keys, then the top ``k`` of those
    candidates (at most ``k * buckets`` rows per table).
    """
    per_key = changes.groupBy("table", "id").agg(F.count(F.lit(1)).alias("changes"))
    order = [F.desc("changes"), F.asc("id")]
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets))
    local = per_key.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("table", "_b").orderBy(*order))
    )
    candidates = local.where(F.col("_r") <= k).drop("_b", "_r")
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("table").orderBy(*order)))
    totals = changes.groupBy("table").agg(F.count(F.lit(1)).alias("_total"))
    top = ranked.where(F.col("rank") <= k).join(F.broadcast(totals), "table")
    return top.select(
        "table",
        F.col("rank").cast("int"),
        "id",
        "changes",
        (F.col("changes") / F.col("_total")).alias("share"),
    )


def stock_movement(product_changes: DataFrame) -> DataFrame:
    """Net stock movement per product and commit day from update before/after images."""
    before = F.col("before")["QuantityInStock"]
    after = F.col("after")["QuantityInStock"]
    ups = product_changes.where((F.col("op") == "u") & before.isNotNull() & after.isNotNull())
    ups = ups.select(
        "id", F.to_date(F.timestamp_millis("source_ts_ms")).alias("day"), (after - before).alias("delta")
    )
    return ups.groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("updates"),
        F.coalesce(F.sum(F.when(F.col("delta") > 0, F.col("delta"))), F.lit(0)).cast("bigint").alias("units_in"),
        F.coalesce(-F.sum(F.when(F.col("delta") < 0, F.col("delta"))), F.lit(0)).cast("bigint").alias("units_out"),
        F.sum("delta").cast("bigint").alias("net"),
    )


def redelivery(messages: DataFrame) -> DataFrame:
    """Per topic and first-landing day: messages, redelivered ones, extra objects and repeated rows."""
    per_message = messages.groupBy(*MESSAGE_KEY).agg(
        F.min("landed_at").alias("first_landed_at"),
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct("object_key").alias("_objects"),
    )
    return per_message.groupBy("topic", F.to_date("first_landed_at").alias("dt")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_objects") > 1, 1)).alias("redelivered"),
        (F.sum("_objects") - F.count(F.lit(1))).alias("extra_objects"),
        (F.sum("_rows") - F.sum("_objects")).alias("repeated_rows"),
    )


def offset_gaps(messages: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Maximal runs of offsets that never landed, per topic partition.

    Offsets are de-duplicated and cut into buckets of ``bucket_size`` offsets.
    Gaps inside a bucket come from comparing each offset with the next one in its
    bucket; gaps between buckets come from comparing each bucket's last offset
    with the next non-empty bucket's first.  No task sees more than one bucket of
    offsets or the (small) list of bucket bounds of one partition.
    """
    part = ["topic", "kafka_partition"]
    offsets = messages.select(*part, "kafka_offset").distinct()
    offsets = offsets.withColumn("_b", F.floor(F.col("kafka_offset") / F.lit(bucket_size)))
    w = Window.partitionBy(*part, "_b").orderBy("kafka_offset")
    inner = offsets.withColumn("_next", F.lead("kafka_offset").over(w)).select(*part, "kafka_offset", "_next")
    bounds = offsets.groupBy(*part, "_b").agg(F.min("kafka_offset").alias("_lo"), F.max("kafka_offset").alias("_hi"))
    wb = Window.partitionBy(*part).orderBy("_b")
    across = bounds.select(*part, F.col("_hi").alias("kafka_offset"), F.lead("_lo").over(wb).alias("_next"))
    pairs = inner.unionByName(across)
    gaps = pairs.where(F.col("_next") > F.col("kafka_offset") + 1)
    return gaps.select(
        *part,
        (F.col("kafka_offset") + 1).alias("first_missing"),
        (F.col("_next") - 1).alias("last_missing"),
        (F.col("_next") - F.col("kafka_offset") - 1).alias("missing"),
    )


def status_transitions(order_changes: DataFrame) -> DataFrame:
    """Status pairs of order line updates, null kept as its own value."""
    ups = order_changes.where(F.col("op") == "u").select(
        "id",
        F.col("before")["Status"].alias("from_status"),
        F.col("after")["Status"].alias("to_status"),
    )
    return ups.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("id").alias("lines")
    )


def changed_fields(customer_changes: DataFrame, fields: list[str]) -> DataFrame:
    """How many updates change each field, and how many change nothing."""
    ups = customer_changes.where(
        (F.col("op") == "u") & F.col("before").isNotNull() & F.col("after").isNotNull()
    )
    diffs = [(~F.col("before")[f].eqNullSafe(F.col("after")[f])).cast("int") for f in fields]
    flags = ups.select(*[d.alias(f) for d, f in zip(diffs, fields)])
    none = F.greatest(*[F.col(f) for f in fields]) == 0
    totals = flags.agg(
        *[F.sum(f).alias(f) for f in fields], F.count(F.when(none, 1)).alias("none")
    )
    names = [*fields, "none"]
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stacked}) as (field, updates)").select(
        "field", F.coalesce(F.col("updates"), F.lit(0)).cast("bigint").alias("updates")
    )
