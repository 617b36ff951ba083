"""Bronze to silver, landed-file reads and writes, and bronze compaction."""

from __future__ import annotations

import datetime as _dt
import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changehouse.operators import envelope as E
from changehouse.operators.silver import silver_products, silver_rows
from changehouse.plans.dimensions import as_date, messages
from changehouse.plans.warehouse import Warehouse
from changehouse.session import pin
from changehouse.sources import files as io
from changehouse.sources.store import DayTable
from changehouse.sources.tables import LOYALTY_LEVELS, read_table
from changehouse.specs import CUSTOMERS, ORDER_ITEMS, PRODUCTS, Entity

SILVER_INPUT = ["id", "op", "db", "table", "ts_ms", "seq", "seq_row", "before", "after"]
# Landed timestamps keep microseconds; JSON text must carry all six digits.
MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _day_bounds(day: _dt.date):
    start = F.lit(_dt.datetime.combine(day, _dt.time(0), tzinfo=_dt.timezone.utc))
    end = F.lit(_dt.datetime.combine(day + _dt.timedelta(days=1), _dt.time(0), tzinfo=_dt.timezone.utc))
    return start, end


def latest_landing_day(msgs: DataFrame, entity: Entity) -> _dt.date:
    row = msgs.where(F.col("topic") == entity.topic).agg(F.max(F.to_date("landed_at")).alias("d")).first()
    return row["d"]


def first_landed_on(msgs: DataFrame, entities: tuple[Entity, ...], day: _dt.date) -> DataFrame:
    """Messages of some tables whose earliest landing falls on ``day``.

    Reads the day's rows, then drops messages that already landed on an earlier
    day.  Copies share ``kafka_ts`` and land after it, so only earlier rows with
    ``kafka_ts`` at or after the day's smallest one can be such copies; that bound
    reaches the Parquet scan as a pushed filter.
    """
    start, end = _day_bounds(day)
    topic = F.col("topic").isin(*[e.topic for e in entities])
    todays = msgs.where(topic & (F.col("landed_at") >= start) & (F.col("landed_at") < end))
    bound = todays.agg(F.min("kafka_ts").alias("b")).first()["b"]
    if bound is None:
        return todays
    earlier = msgs.where(topic & (F.col("landed_at") < start) & (F.col("kafka_ts") >= F.lit(bound)))
    return todays.join(earlier.select(*E.MESSAGE_KEY).distinct(), list(E.MESSAGE_KEY), "left_anti")


def silver_day(spark: SparkSession, base_dir: str, entity: Entity, day, warehouse: Warehouse) -> DataFrame:
    """Flatten one landing day of ``entity`` into its silver partition, quarantining rejects."""
    msgs = messages(spark, base_dir)
    day = as_date(day) if day is not None else latest_landing_day(msgs, entity)
    decoded = decode_once(first_landed_on(msgs, (entity,), day), (entity,))
    rows = silver_from_decoded(decoded, entity)
    io.write_day_partitions(rows, warehouse.silver_path(entity))
    write_rejects(decoded, warehouse)
    decoded.unpersist()
    return warehouse.read_silver(entity, rows.schema).where(F.col("dt") == F.lit(day))


def decode_once(msgs: DataFrame, entities: tuple[Entity, ...]) -> DataFrame:
    """Parse the messages of some tables once for both silver and quarantine.

    The frame keeps the parsed change columns and, for rejected messages only, the
    raw text, so persisting it costs about what the parsed columns cost.
    """
    decoded = E.decode_messages(msgs, entities)
    keep_raw = F.col("reason").isNotNull() & (F.col("reason") != E.TOMBSTONE)
    return decoded.select(
        *E.MESSAGE_KEY,
        *SILVER_INPUT,
        "kafka_ts",
        "landed_at",
        "reason",
        F.when(keep_raw, F.col("value")).alias("value"),
    ).persist(StorageLevel.MEMORY_AND_DISK)


def silver_from_decoded(decoded: DataFrame, entity: Entity) -> DataFrame:
    valid = decoded.where((F.col("topic") == entity.topic) & F.col("reason").isNull())
    return silver_rows(E.first_landing(valid.select(*E.MESSAGE_KEY, *SILVER_INPUT, "landed_at"), SILVER_INPUT), entity)


def write_rejects(decoded: DataFrame, warehouse: Warehouse, days=None) -> None:
    """Store the unusable messages of a decoded batch under their table and first-landing day.

    Each day is replaced whole.  ``days``, a condition on ``dt``, keeps a batch that holds
    only part of some days from replacing them.
    """
    bad = decoded.where(F.col("reason").isNotNull() & (F.col("reason") != E.TOMBSTONE))
    out = bad.groupBy(*E.MESSAGE_KEY, F.col("value").alias("raw"), "reason").agg(F.min("landed_at").alias("landed_at"))
    out = out.withColumn("entity", F.element_at(F.split("topic", r"\."), -1)).withColumn("dt", F.to_date("landed_at"))
    (
        (out if days is None else out.where(days)).hint("rebalance", "dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("entity", "dt")
        .parquet(warehouse.quarantine_path())
    )


def bronze_to_silver_products(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """One landing day of product changes as typed before/after rows in that day's silver partition."""
    return silver_day(spark, base_dir, PRODUCTS, day, Warehouse.fresh(spark, "silver_products"))


def bronze_to_silver_customers(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """One landing day of customer changes as typed before/after rows in that day's silver partition."""
    return silver_day(spark, base_dir, CUSTOMERS, day, Warehouse.fresh(spark, "silver_customers"))


def bronze_to_silver_order_items(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """One landing day of order line changes with decoded prices and UTC order times."""
    return silver_day(spark, base_dir, ORDER_ITEMS, day, Warehouse.fresh(spark, "silver_order_items"))


def all_silver(spark: SparkSession, base_dir: str, entity: Entity, with_sku: bool = False) -> DataFrame:
    """Silver rows of every landing day at once."""
    ch = E.entity_changes(messages(spark, base_dir), entity, SILVER_INPUT)
    return silver_products(ch, with_sku) if with_sku else silver_rows(ch, entity)


def silver_day_sink(spark: SparkSession, base_dir: str, rewrite_day=None) -> DataFrame:
    """Store product silver by landing day, then rewrite one day; other days keep their rows."""
    wh = Warehouse.fresh(spark, "silver_day_sink")
    rows = all_silver(spark, base_dir, PRODUCTS)
    path = wh.silver_path(PRODUCTS)
    io.write_day_partitions(rows, path)
    stored = spark.read.parquet(path)
    day = as_date(rewrite_day) if rewrite_day is not None else stored.agg(F.min("dt").alias("d")).first()["d"]
    if day is not None:
        io.write_day_partitions(rows.where(F.col("dt") == F.lit(day)), path)
    out = spark.read.parquet(path)
    return out.select("id", "op", "seq", "seq_row", "after_price", "dt")


def schema_merge_append(spark: SparkSession, base_dir: str, added_on=None) -> DataFrame:
    """Append product silver day batches where later batches carry a new column; read the widened table.

    Batches landed before ``added_on`` (default: the first day whose images carry
    ``SKUCode``) are stored in the old layout without ``after_sku_code``.
    """
    wh = Warehouse.fresh(spark, "schema_merge_append")
    rows = all_silver(spark, base_dir, PRODUCTS, with_sku=True)
    if added_on is None:
        added_on = rows.where(F.col("after_sku_code").isNotNull()).agg(F.min("dt").alias("d")).first()["d"]
    path = wh.silver_path(PRODUCTS)
    if added_on is None:
        io.append_merging_schema(rows.drop("after_sku_code"), path, "dt")
    else:
        cut = F.lit(as_date(added_on))
        io.append_merging_schema(rows.where(F.col("dt") < cut).drop("after_sku_code"), path, "dt")
        io.append_merging_schema(rows.where(F.col("dt") >= cut), path, "dt")
    out = io.read_merged(spark, path)
    return out.select("id", "seq", "seq_row", "dt", "after_sku_code")


def bronze_day_scan(
    spark: SparkSession, base_dir: str, entity: str = PRODUCTS.table, first_day=None, last_day=None
) -> DataFrame:
    """Raw landed objects of one entity for an inclusive range of landing days (default: all days)."""
    return io.bronze_objects(messages(spark, base_dir), entity, first_day, last_day)


def file_scan(spark: SparkSession, base_dir: str, fmt: str = "json") -> DataFrame:
    """Read landed files with a declared schema and options; rows come back unchanged.

    The landed-message table is first written in ``fmt`` to a fresh folder, then
    read back with the declared schema and no inference pass.
    """
    folder = Warehouse.fresh(spark, "file_scan").root + "/landed"
    options = {"timestampFormat": MICROS_FORMAT} if fmt in ("json", "csv") else {}
    io.write_files(messages(spark, base_dir), folder, fmt, "errorifexists", **options)
    return io.read_files(spark, folder, fmt, io.MESSAGES_SCHEMA, **options)


def file_sink(spark: SparkSession, base_dir: str, fmt: str = "parquet", mode: str = "append") -> DataFrame:
    """Write the loyalty assignments to a folder in ``fmt`` and ``mode``, then read the folder back."""
    folder = Warehouse.fresh(spark, "file_sink").root + "/out"
    levels = read_table(spark, base_dir, LOYALTY_LEVELS)
    io.write_files(levels, folder, fmt, mode)
    return io.read_files(spark, folder, fmt, levels.schema)


def compact_bronze(
    msgs: DataFrame, entity: str, path: str, day=None, target_bytes: int = 128 << 20
) -> DataFrame:
    """Rewrite landed objects of one entity (one day, or every day) as few files, each object once.

    Rows repeated whole collapse to one; redeliveries under other object keys stay.
    Objects are dealt out by ranges of ``(dt, object_key)`` so that a file holds about
    ``target_bytes``.  All days are replaced by one commit: readers see the old objects or
    the new ones, and a rerun gives the same store.
    """
    objects = msgs.where(F.col("object_key").startswith(f"{entity}/"))
    day_col = F.to_date(F.split(F.col("object_key"), "/").getItem(1), "yyyy-MM-dd")
    objects = objects.withColumn("dt", day_col)
    if day is not None:
        objects = objects.where(F.col("dt") == F.lit(as_date(day)))
    distinct = pin(objects.dropDuplicates(["object_key"]))
    size = distinct.agg(F.sum(F.length("value") + F.length("object_key") + 64).alias("b")).first()["b"] or 0
    files = max(1, math.ceil(size / target_bytes))
    packed = distinct.repartitionByRange(files, "dt", "object_key").sortWithinPartitions("dt", "object_key")
    store = DayTable(msgs.sparkSession, path)
    store.commit(packed, store.touched(distinct), arranged=True)
    return store.keyed()


def bronze_compaction(spark: SparkSession, base_dir: str, entity: str = PRODUCTS.table, day=None) -> DataFrame:
    """Compact the landed objects of an entity into few files holding each object once."""
    path = Warehouse.fresh(spark, "bronze_compaction").root + f"/bronze/{entity}"
    out = compact_bronze(messages(spark, base_dir), entity, path, day)
    return out.select("object_key", "topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value", "landed_at")
