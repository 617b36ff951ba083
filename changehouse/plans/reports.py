"""Reports over the dimensions, gold aggregates, enrichment and capture-based checks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changehouse.functions.decimals import decode_decimal
from changehouse.operators import capture as CAP
from changehouse.operators import codes as C
from changehouse.operators import envelope as E
from changehouse.operators import gold as G
from changehouse.operators import history as H
from changehouse.operators import quality as Q
from changehouse.operators.identity import identity_clusters
from changehouse.plans.dimensions import as_date, messages, store_history
from changehouse.plans.steps import append_new_codes
from changehouse.plans.warehouse import Warehouse
from changehouse.session import pin
from changehouse.sources.tables import (
    CUSTOMER_SNAPSHOTS,
    LOOKUP_REPLIES,
    LOYALTY_LEVELS,
    PRODUCT_SNAPSHOTS,
    read_table,
)
from changehouse.specs import CUSTOMERS, ORDER_ITEMS, PRODUCTS


def _dim(spark: SparkSession, base_dir: str, entity) -> DataFrame:
    return pin(H.build_history(H.dimension_changes(messages(spark, base_dir), entity, distinct=False), entity))


def current_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every live customer with current attributes and a trimmed, lower-cased email."""
    return Q.customers_with_email(_dim(spark, base_dir, CUSTOMERS))


def customer_as_of(spark: SparkSession, base_dir: str, as_of="2024-01-16") -> DataFrame:
    """The customer table as the warehouse knew it on ``as_of``."""
    rows = Q.as_of(_dim(spark, base_dir, CUSTOMERS), as_date(as_of))
    return rows.select("customer_alternate_key", "customer_key", "email", "address_line_1", "phone_number", "effective_date")


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's price versions in order, with the change from the previous version."""
    rows = Q.version_numbers(_dim(spark, base_dir, PRODUCTS), "product_alternate_key")
    return rows.select(
        "product_alternate_key", "version_no", "price", "previous_price", "price_change", "effective_date", "expiration_date"
    )


def dimension_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: product versions opened and closed, keys soft-deleted, versions current after the day."""
    return Q.change_feed(_dim(spark, base_dir, PRODUCTS), "product_alternate_key")


def dimension_integrity_check(spark: SparkSession, base_dir: str, dimension: DataFrame | None = None) -> DataFrame:
    """Every customer key of a stored dimension (default: the one built from the feed) that breaks a type-2 law."""
    dim = dimension if dimension is not None else _dim(spark, base_dir, CUSTOMERS)
    return Q.integrity_violations(dim, "customer_alternate_key", "customer_key")


def invalid_attribute_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current product and customer versions whose values break basic domain rules."""
    return Q.invalid_products(_dim(spark, base_dir, PRODUCTS)).unionByName(
        Q.invalid_customers(_dim(spark, base_dir, CUSTOMERS))
    )


def snapshot_reconcile(spark: SparkSession, base_dir: str, snapshot_id: int = 3) -> DataFrame:
    """Disagreements between the current product dimension and a read of the operational table."""
    source = read_table(spark, base_dir, PRODUCT_SNAPSHOTS).where(F.col("snapshot_id") == snapshot_id)
    return Q.reconcile(Q.current(_dim(spark, base_dir, PRODUCTS)), source)


def shared_contact_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised emails shared by two or more live customers."""
    return Q.shared_emails(current_customers(spark, base_dir))


def customer_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live customers grouped into identities linked by shared email or phone digits."""
    return identity_clusters(Q.current(_dim(spark, base_dir, CUSTOMERS)))


def order_items_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest state of every order line that still exists."""
    ch = E.landed_changes(messages(spark, base_dir), (ORDER_ITEMS,), ["id", "op", "seq", "seq_row", "after"])
    return G.current_order_lines(ch)


def _lines(spark, base_dir) -> DataFrame:
    return pin(order_items_current(spark, base_dir))


def scd2_point_in_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current order line with the product version valid on its order date."""
    joined = G.lines_at_product_version(_lines(spark, base_dir), _dim(spark, base_dir, PRODUCTS))
    return joined.select(
        "order_item_id", "product_id", "order_date", "product_key", "price"
    )


def gold_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines by calendar year, month and product with the version valid at order time; stored as gold."""
    lines = _lines(spark, base_dir)
    wh = Warehouse.fresh(spark, "gold")
    dim_date = append_new_codes(wh.table("dim_date"), G.order_dates_calendar(lines), "date_key")
    summary = G.sales_summary(lines, _dim(spark, base_dir, PRODUCTS), dim_date)
    table = wh.table("gold_sales_summary")
    table.write({"rows": summary})
    return table.read("rows")


def order_lines_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each live order line with current product and customer attributes and its calendar key."""
    lines = _lines(spark, base_dir)
    return G.enriched_lines(
        lines, _dim(spark, base_dir, PRODUCTS), _dim(spark, base_dir, CUSTOMERS), G.order_dates_calendar(lines)
    )


def customer_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order totals per customer id of the live order lines, with current attributes when known."""
    return G.customer_totals(_lines(spark, base_dir), _dim(spark, base_dir, CUSTOMERS))


def lookup_enrich(spark: SparkSession, base_dir: str, field: str = "segment") -> DataFrame:
    """One field of the lookup reply of each current customer, null on a miss."""
    replies = read_table(spark, base_dir, LOOKUP_REPLIES)
    return G.lookup_field(_dim(spark, base_dir, CUSTOMERS), replies, field)


def customer_segment_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of live, non-cancelled order lines per lookup segment."""
    return G.segment_revenue(_lines(spark, base_dir), lookup_enrich(spark, base_dir, "segment"))


def current_customer_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each live customer's latest loyalty level and its code dimension id."""
    levels = read_table(spark, base_dir, LOYALTY_LEVELS).select("customer_id", "level", "assigned_at").distinct()
    latest = levels.groupBy("customer_id").agg(F.max(F.struct("assigned_at", "level")).alias("_l"))
    latest = latest.select(F.col("customer_id").alias("customer_alternate_key"), F.col("_l")["level"].alias("level"))
    wh = Warehouse.fresh(spark, "current_customer_levels")
    codes = append_new_codes(wh.table("dim_level"), C.level_codes(read_table(spark, base_dir, LOYALTY_LEVELS)), "level")
    cur = Q.current(_dim(spark, base_dir, CUSTOMERS)).select("customer_alternate_key")
    out = cur.join(latest, "customer_alternate_key", "left").join(
        codes.select("level", F.col("id").alias("level_id")), "level", "left"
    )
    return out.select("customer_alternate_key", "level", "level_id")


def snapshot_diff_changes(spark: SparkSession, base_dir: str, old_id: int = 1, new_id: int = 2) -> DataFrame:
    """Create, update and delete events between two reads of the operational customer table."""
    snaps = read_table(spark, base_dir, CUSTOMER_SNAPSHOTS)
    compare = [c for c in snaps.columns if c not in ("ID", "snapshot_id", "snapshot_at")]
    diff = CAP.diff_reads(
        snaps.where(F.col("snapshot_id") == old_id), snaps.where(F.col("snapshot_id") == new_id), "ID", compare
    )
    return diff.select(
        "id",
        "op",
        F.col("before")["Email"].alias("before_email"),
        F.col("after")["Email"].alias("after_email"),
        F.col("before")["LastName"].alias("before_last_name"),
        F.col("after")["LastName"].alias("after_last_name"),
        F.col("before")["PhoneNumber"].alias("before_phone_number"),
        F.col("after")["PhoneNumber"].alias("after_phone_number"),
        F.lit(new_id).cast("bigint").alias("seq"),
    )


def feed_completeness_check(spark: SparkSession, base_dir: str, old_id: int = 1, new_id: int = 2) -> DataFrame:
    """Customers whose state changed between two reads with no captured change in between."""
    snaps = read_table(spark, base_dir, CUSTOMER_SNAPSHOTS)
    bounds = snaps.agg(
        F.unix_millis(F.max(F.when(F.col("snapshot_id") == old_id, F.col("snapshot_at")))).alias("start"),
        F.unix_millis(F.min(F.when(F.col("snapshot_id") == new_id, F.col("snapshot_at")))).alias("end"),
    ).first()
    diff = snapshot_diff_changes(spark, base_dir, old_id, new_id).select("id", "op")
    ch = E.landed_changes(messages(spark, base_dir), (CUSTOMERS,), ["id", "source_ts_ms"])
    seen = ch.where(F.col("source_ts_ms").between(bounds["start"], bounds["end"])).select("id").distinct()
    return diff.join(seen, "id", "left_anti")


def db_snapshot_changes(spark: SparkSession, base_dir: str, snapshot_id: int = 1) -> DataFrame:
    """A read of the operational product table as snapshot change events in the envelope format."""
    snaps = read_table(spark, base_dir, PRODUCT_SNAPSHOTS).where(F.col("snapshot_id") == snapshot_id)
    first = snaps.agg(F.min(F.unix_millis("snapshot_at")).alias("t")).first()["t"]
    events = CAP.snapshot_events(snaps, PRODUCTS, snapshot_id, first or 0)
    return events.select(
        F.col("ID").alias("id"),
        F.lit("r").alias("op"),
        F.col("ProductName").alias("after_product_name"),
        F.col("Description").alias("after_description"),
        F.col("Price").alias("after_price"),
        F.col("QuantityInStock").alias("after_quantity_in_stock"),
        F.lit(snapshot_id).cast("bigint").alias("seq"),
        F.lit(first).cast("bigint").alias("ts_ms"),
        "value",
    )


def _epoch_ms(instant) -> int:
    """Epoch milliseconds of a UTC instant given as a datetime, a date or ISO text."""
    if isinstance(instant, str):
        instant = _dt.datetime.fromisoformat(instant)
    if not isinstance(instant, _dt.datetime):
        instant = _dt.datetime.combine(instant, _dt.time(0))
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=_dt.timezone.utc)
    return int(instant.timestamp() * 1000)


def net_changes_between(spark: SparkSession, base_dir: str, start="2024-01-10", end="2024-01-20") -> DataFrame:
    """The product feed between two commit instants collapsed to one net change per key."""
    ch = E.landed_changes(messages(spark, base_dir), (PRODUCTS,), ["id", "op", "seq", "seq_row", "source_ts_ms", "after"])
    ch = pin(ch.select("id", "op", "seq", "seq_row", "source_ts_ms", "after"))

    def state(instant) -> DataFrame:
        ms = _epoch_ms(instant)
        last = H.last_change(ch.where(F.col("source_ts_ms") <= ms).drop("source_ts_ms"), ("id",))
        return last.where(F.col("op") != "d").select("id", "after")

    old = state(start).withColumnRenamed("after", "before")
    new = state(end)
    j = old.join(new, "id", "full_outer")
    op = (
        F.when(F.col("before").isNull(), F.lit("c"))
        .when(F.col("after").isNull(), F.lit("d"))
        .when(~F.col("before").eqNullSafe(F.col("after")), F.lit("u"))
    )
    out = j.withColumn("op", op).where(F.col("op").isNotNull())
    return out.select(
        "id",
        "op",
        decode_decimal(F.col("after")["Price"], PRODUCTS.scale).alias("after_price"),
        F.col("after")["QuantityInStock"].alias("after_quantity_in_stock"),
    )


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products in the same orders, with how much more often than chance; stored as gold."""
    table = Warehouse.fresh(spark, "products_bought_together").table("products_bought_together")
    table.write({"rows": G.bought_together(pin(G.baskets(order_items_current(spark, base_dir))))})
    return table.read()


def order_price_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price charged on each order line beside the list price in force at that moment."""
    sent = E.landed_changes(messages(spark, base_dir), (PRODUCTS,), ["id", "op", "seq", "seq_row", "source_ts_ms", "after"])
    changes = sent.select("id", "op", "seq", "seq_row", "source_ts_ms", decode_decimal(F.col("after")["Price"]).alias("price"))
    return G.price_audit(_lines(spark, base_dir), changes)


def customer_value_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How recently, how often and for how much every customer ordered, scored by fifths; stored as gold."""
    table = Warehouse.fresh(spark, "customer_value_scores").table("customer_value_scores")
    table.write({"rows": G.customer_scores(order_items_current(spark, base_dir))})
    return table.read()


def sales_star_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the sales facts with keys into the customer, product and calendar dimensions.

    Customers and products that no version exists of get a placeholder row, so every key of
    a fact is found in its dimension.
    """
    wh = Warehouse.fresh(spark, "sales_star")
    lines = _lines(spark, base_dir)
    facts = lines.withColumn("order_date", F.to_date("ordered_at_utc"))
    for entity, column in ((CUSTOMERS, "customer_id"), (PRODUCTS, "product_id")):
        table = wh.table(f"star_{entity.dimension}")
        table.write({"rows": G.with_placeholders(_dim(spark, base_dir, entity), lines.select(F.col(column).alias("id")), entity)})
        facts = G.fact_keys(facts, column, table.read(), entity)
    append_new_codes(wh.table("dim_date"), G.order_dates_calendar(lines), "date_key")
    dated = facts.withColumn("date_key", F.date_format("order_date", "yyyyMMdd"))
    sales = wh.table("fact_sales")
    sales.write({"rows": dated.select("order_item_id", "order_id", "customer_key", "product_key", "date_key", "quantity", "unit_price")})
    return sales.read()
