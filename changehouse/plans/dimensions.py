"""Dimension jobs: one-pass history, day-by-day apply, and the steps they are made of."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changehouse.operators import history as H
from changehouse.operators.envelope import KNOWN_OPS
from changehouse.plans.warehouse import DimensionTable, Warehouse
from changehouse.session import pin, prepare
from changehouse.sources.tables import MESSAGES, PRODUCT_SNAPSHOTS, read_table
from changehouse.specs import CUSTOMERS, ORDER_ITEMS, PRODUCTS, Entity


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed-message table."""
    return read_table(prepare(spark), base_dir, MESSAGES)


def history(spark: SparkSession, base_dir: str, entity: Entity) -> DataFrame:
    """The full type-2 dimension of ``entity`` over every landed change."""
    return H.build_history(H.dimension_changes(messages(spark, base_dir), entity, distinct=False), entity)


def store_history(warehouse: Warehouse, changes: DataFrame, entity: Entity) -> DataFrame:
    """Store the history of ``changes`` as a new dimension."""
    if warehouse.dimension(entity).latest():
        raise ValueError(f"{entity.dimension} already exists")
    return apply_stored(warehouse, changes, entity)


def dim_product_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product dimension with full history, built in one pass and stored as ``dim_product``."""
    wh = Warehouse.fresh(spark, "dim_product_history")
    return store_history(wh, H.dimension_changes(messages(spark, base_dir), PRODUCTS, distinct=False), PRODUCTS)


def dim_customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer dimension with full history, built in one pass and stored as ``dim_customer``."""
    wh = Warehouse.fresh(spark, "dim_customer_history")
    return store_history(wh, H.dimension_changes(messages(spark, base_dir), CUSTOMERS, distinct=False), CUSTOMERS)


def order_line_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every order line, under the rules of the dimensions."""
    wh = Warehouse.fresh(spark, "order_line_history")
    changes = H.dimension_changes(messages(spark, base_dir), ORDER_ITEMS, distinct=False)
    return store_history(wh, changes, ORDER_ITEMS).select(*H.dimension_columns(ORDER_ITEMS))


def landing_days(changes: DataFrame) -> list[_dt.date]:
    """The distinct landing days of a change frame, in order (one row per calendar day)."""
    return [r["dt"] for r in changes.select("dt").distinct().orderBy("dt").collect()]


def latest_day(changes: DataFrame) -> _dt.date:
    return changes.agg(F.max("dt").alias("d")).first()["d"]


def as_date(day) -> _dt.date:
    return day if isinstance(day, _dt.date) else _dt.date.fromisoformat(str(day))


def apply_stored(warehouse: Warehouse, changes: DataFrame, entity: Entity, ops=KNOWN_OPS) -> DataFrame:
    """Apply changes of one or more landing days to the stored dimension; return all its versions.

    Only the buckets of changed keys are read in full and written again; versions that are
    closed already stay where they are.  Changes that were applied before change nothing.
    A key's last change of a day counts only if it is one of ``ops``.
    """
    table = warehouse.dimension(entity)
    applied = table.read("applied")
    spans = pin(H.counted_spans(changes, applied).where(F.col("op").isin(*ops)))
    touched = table.touched(spans)
    if touched or applied is None:
        state, closed, last_key = H.apply_spans(table.keyed(touched), spans, entity, table.meta().get("max_key", 0))
        table.commit(state, touched, closed, {"max_key": last_key})
    return table.read("rows")


def incremental(spark: SparkSession, base_dir: str, entity: Entity, day=None) -> DataFrame:
    """Apply landing day ``day`` (default the latest) to the history of all earlier days."""
    changes = pin(H.dimension_changes(messages(spark, base_dir), entity, distinct=False))
    day = as_date(day) if day is not None else latest_day(changes)
    wh = Warehouse.fresh(spark, f"{entity.dimension}_incremental")
    store_history(wh, changes.where(F.col("dt") < F.lit(day)), entity)
    out = apply_stored(wh, changes.where(F.col("dt") == F.lit(day)), entity)
    return out.select(*H.dimension_columns(entity))


def dim_product_incremental(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """Apply one landing day of product changes to the stored product dimension."""
    return incremental(spark, base_dir, PRODUCTS, day)


def dim_customer_incremental(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """Apply one landing day of customer changes to the stored customer dimension."""
    return incremental(spark, base_dir, CUSTOMERS, day)


def _bucket_digests(table: DimensionTable, rows: DataFrame) -> DataFrame:
    """Per bucket how many rows it has and a digest of their keys and attributes, in any order."""
    content = F.xxhash64("id", *[F.struct(F.col(c).isNull(), c) for c in H.attr_names(table.entity)])
    return rows.groupBy(table.bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("n"), F.bit_xor(content).alias("digest"))


def resync(warehouse: Warehouse, entity: Entity, source: DataFrame, day) -> list[int]:
    """Make the current versions of a stored dimension agree with a read of its source table.

    ``source`` holds one row per key: ``id`` and the dimension's attributes.  Digests of each
    bucket are compared first, and only buckets that differ are read in full and written, in
    one commit.  A key that only the source has gains a version, one that the source lacks is
    closed, and one that differs gets both, all effective the day after ``day``.  Returns the
    buckets that were repaired.
    """
    table = warehouse.dimension(entity)
    attrs = H.attr_names(entity)
    current = table.keyed().where(F.col(entity.surrogate_key).isNotNull())
    one, other = (_bucket_digests(table, rows) for rows in (source, current))
    agree = one.join(other, ["bucket", "n", "digest"]).select("bucket")
    differ = sorted(r.bucket for r in one.union(other).select("bucket").distinct().join(agree, "bucket", "left_anti").collect())
    if not differ:
        return []
    state = table.keyed(differ)
    held = state.select("id", *H.ORDER, F.col(entity.surrogate_key).isNotNull().alias("live"), F.struct(*attrs).alias("held"))
    read = source.where(table.bucket().isin(differ)).select("id", F.struct(*attrs).alias("read"))
    both = held.join(read, "id", "full_outer").withColumn("live", F.coalesce("live", F.lit(False)))
    wrong = both.where((F.col("live") != F.col("read").isNotNull()) | (F.col("live") & ~F.col("held").eqNullSafe(F.col("read"))))
    effective = F.date_add(F.lit(as_date(day)), 1)
    spans = pin(
        wrong.select(
            "id",
            F.when(F.col("read").isNull(), "d").otherwise("u").alias("op"),
            *[F.coalesce(c, F.lit(0)).cast(state.schema[c].dataType).alias(c) for c in H.ORDER],
            *[F.col("read")[a].alias(a) for a in attrs],
            effective.alias("effective_date"),
            F.lit(None).cast("date").alias("expiration_date"),
        )
    )
    repaired, closed, last_key = H.apply_spans(state, spans, entity, table.meta()["max_key"])
    table.commit(repaired, differ, closed, {"max_key": last_key})
    return differ


def dim_product_resync(spark: SparkSession, base_dir: str, snapshot_id: int = 3) -> DataFrame:
    """Repair a product dimension that missed the initial snapshot, from a later read of the table.

    The dimension to repair is built from the changes that landed before the read's day,
    without the rows of the initial snapshot.
    """
    read = read_table(spark, base_dir, PRODUCT_SNAPSHOTS).where(F.col("snapshot_id") == snapshot_id)
    warehouse = Warehouse.fresh(spark, "dim_product_resync")
    changes = H.dimension_changes(messages(spark, base_dir), PRODUCTS, distinct=False).where("op != 'r'")
    day = read.agg(F.min(F.to_date("snapshot_at")).alias("d")).first()["d"]
    if day is None:
        raise ValueError(f"there is no read {snapshot_id}")
    store_history(warehouse, changes.where(F.col("dt") < F.lit(day)), PRODUCTS)
    values = {"id": "ID", "product_name": "ProductName", "description": "Description", "price": "Price", "quantity_in_stock": "QuantityInStock"}
    source = read.select(*[F.col(wire).alias(name) for name, wire in values.items()]).dropDuplicates(["id"])
    resync(warehouse, PRODUCTS, source, day)
    return warehouse.dimension(PRODUCTS).read().select(*H.dimension_columns(PRODUCTS))
