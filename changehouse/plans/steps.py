"""The steps a dimension run is made of, each runnable on its own.

Initial load, expiring changed keys, merging upserts, soft deletes, surrogate
numbering, the largest key, opening a stored table, replacing it atomically,
and the insert-only calendar and code dimensions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changehouse.functions.identifiers import random_uuid
from changehouse.operators import codes as C
from changehouse.operators import history as H
from changehouse.operators.envelope import UPSERT_OPS, entity_changes
from changehouse.operators.keys import dense_keys, max_key
from changehouse.operators.silver import decoded
from changehouse.plans.dimensions import apply_stored, as_date, latest_day, messages, store_history
from changehouse.plans.warehouse import DimensionTable, Warehouse
from changehouse.session import pin
from changehouse.sources.store import VersionedTable
from changehouse.sources.tables import LOYALTY_LEVELS, read_table
from changehouse.specs import CUSTOMERS, ORDER_ITEMS, PRODUCTS, Entity


def _changes(spark: SparkSession, base_dir: str, entity: Entity) -> DataFrame:
    return pin(H.dimension_changes(messages(spark, base_dir), entity, distinct=False))


def _before(spark, base_dir, entity, day):
    """The stored one-pass history of the days before ``day`` and the changes of ``day``."""
    changes = _changes(spark, base_dir, entity)
    day = as_date(day) if day is not None else latest_day(changes)
    wh = Warehouse.fresh(spark, f"{entity.dimension}_steps")
    target = store_history(wh, changes.where(F.col("dt") < F.lit(day)), entity)
    applied = wh.dimension(entity).read("applied")
    return wh, target, applied, changes.where(F.col("dt") == F.lit(day)), day


def scd2_initial_load(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """With no product dimension yet, load one day's net upserts (default the first day) with keys from 1.

    A message counts on the day it first landed; later copies do not.
    """
    changes = pin(H.dimension_changes(messages(spark, base_dir), PRODUCTS))
    if day is None:
        day = changes.agg(F.min("dt").alias("d")).first()["d"]
    wh = Warehouse.fresh(spark, "scd2_initial_load")
    return store_history(wh, changes.where(F.col("dt") == F.lit(day).cast("date")), PRODUCTS).select(*H.dimension_columns(PRODUCTS))


def scd2_expire(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """Close the current versions of products with a counted change on ``day``; nothing else moves."""
    _, target, applied, todays, _ = _before(spark, base_dir, PRODUCTS, day)
    spans = H.counted_spans(todays, applied)
    out = H.close_current(target, H.first_close(spans), PRODUCTS)
    return out.select("product_key", "product_alternate_key", "price", "effective_date", "expiration_date", "is_current")


def scd2_apply(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """Merge a day's counted product upserts: expire matched current versions, append new ones, one write."""
    wh, _, _, todays, _ = _before(spark, base_dir, PRODUCTS, day)
    out = apply_stored(wh, todays, PRODUCTS, UPSERT_OPS)
    return out.select(
        "product_key", "product_alternate_key", "price", "quantity_in_stock", "effective_date", "expiration_date", "is_current"
    )


def scd2_soft_delete(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """Close the current customer version of each key whose counted change on ``day`` is a delete."""
    _, target, applied, todays, _ = _before(spark, base_dir, CUSTOMERS, day)
    spans = H.counted_spans(todays, applied).where(F.col("op") == "d")
    out = H.close_current(target, H.first_close(spans), CUSTOMERS)
    return out.select("customer_key", "customer_alternate_key", "effective_date", "expiration_date", "is_current")


def surrogate_keys(spark: SparkSession, base_dir: str, start: int = 0) -> DataFrame:
    """Number each day's net customer upserts after ``start`` in (day, key) order."""
    changes = H.dimension_changes(messages(spark, base_dir), CUSTOMERS)
    ups = changes.where(F.col("op").isin(*UPSERT_OPS)).select("id", "dt", "seq", "seq_row")
    net = H.last_change(ups, ("id", "dt")).select(F.col("id").alias("customer_alternate_key"), "dt")
    return dense_keys(net, ["dt", "customer_alternate_key"], "customer_key", start)


def max_surrogate_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The largest surrogate key of each stored dimension; 0 when the table is absent or empty."""
    wh = Warehouse.fresh(spark, "max_surrogate_key")
    msgs = messages(spark, base_dir)
    rows = []
    for entity in (CUSTOMERS, PRODUCTS):
        store_history(wh, H.dimension_changes(msgs, entity, distinct=False), entity)
        rows.append((entity.dimension, max_key(wh.dimension(entity).read("rows"), entity.surrogate_key)))
    return spark.createDataFrame(rows, "dimension string, max_key bigint")


def open_or_empty(spark: SparkSession, path: str, entity: Entity, like: DataFrame) -> DataFrame:
    """All rows of the stored dimension at ``path``; no rows with its schema when nothing is there.

    A path that exists but holds no committed table raises instead of looking empty.
    """
    rows = DimensionTable(spark, path, entity).read()
    if rows is None:
        return spark.createDataFrame([], like.schema)
    return rows.select(*like.columns)


def dim_open_or_empty(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Open a stored product dimension by path (default: one written from the feed), or an empty one."""
    like = H.build_history(H.dimension_changes(messages(spark, base_dir), PRODUCTS).limit(0), PRODUCTS)
    if path is None:
        wh = Warehouse.fresh(spark, "dim_open_or_empty")
        store_history(wh, H.dimension_changes(messages(spark, base_dir), PRODUCTS, distinct=False), PRODUCTS)
        path = wh.dimension(PRODUCTS).path
    return open_or_empty(spark, path, PRODUCTS, like)


def dim_table_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the product dimension to a table location twice; the read-back equals one write."""
    wh = Warehouse.fresh(spark, "dim_table_sink")
    dim = pin(H.build_history(H.dimension_changes(messages(spark, base_dir), PRODUCTS, distinct=False), PRODUCTS))
    table = wh.table(PRODUCTS.dimension)
    table.write({"rows": dim})
    table.write({"rows": dim})
    out = table.read("rows")
    return out.select("product_key", "product_alternate_key", "price", "effective_date", "expiration_date", "is_current")


def append_new_codes(table: VersionedTable, candidates: DataFrame, key: str) -> DataFrame:
    """Add candidate rows whose key is new to an insert-only table; existing rows never change."""
    stored = table.read("rows")
    fresh = C.new_rows(candidates, stored, key)
    combined = fresh if stored is None else stored.unionByName(fresh)
    table.write({"rows": combined})
    return table.read("rows")


def dim_level_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert-only code dimension of the distinct loyalty levels with md5-derived ids."""
    wh = Warehouse.fresh(spark, "dim_level")
    levels = read_table(spark, base_dir, LOYALTY_LEVELS)
    return append_new_codes(wh.table("dim_level"), C.level_codes(levels), "level")


def uuid_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every loyalty assignment row, repeats included, with its own random identifier."""
    levels = read_table(spark, base_dir, LOYALTY_LEVELS)
    return levels.withColumn("row_id", random_uuid())


def order_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTC order dates of every order line change with an after-image."""
    ch = entity_changes(messages(spark, base_dir), ORDER_ITEMS, ["after"])
    ordered = decoded(F.col("after"), ORDER_ITEMS.attr("OrderedAt"), ORDER_ITEMS)
    return ch.where(F.col("after").isNotNull()).select(F.to_date(ordered).alias("d"))


def calendar_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar row of every distinct UTC order date."""
    return C.calendar_rows(order_dates(spark, base_dir))


def dim_date_rows(spark: SparkSession, first: _dt.date, last: _dt.date) -> DataFrame:
    return C.calendar_rows(C.date_span(spark, first, last))


def dim_date_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar dimension for every day from the first to the last landing day, stored insert-only."""
    msgs = messages(spark, base_dir)
    bounds = msgs.agg(F.min(F.to_date("landed_at")).alias("lo"), F.max(F.to_date("landed_at")).alias("hi")).first()
    wh = Warehouse.fresh(spark, "dim_date")
    if bounds["lo"] is None:
        return spark.createDataFrame([], C.calendar_rows(C.date_span(spark, _dt.date(2000, 1, 1), _dt.date(2000, 1, 1))).schema)
    return append_new_codes(wh.table("dim_date"), dim_date_rows(spark, bounds["lo"], bounds["hi"]), "date_key")
