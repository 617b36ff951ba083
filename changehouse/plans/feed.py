"""Jobs over the landed change feed: parsing, projections and feed reports.

Every job reads the landed-message table under ``base_dir`` and counts each
message once (see ``changehouse.operators.envelope``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changehouse.functions.decimals import decode_decimal
from changehouse.functions.names import snake_case_column
from changehouse.functions.times import (
    epoch_days_to_date,
    epoch_millis_to_timestamp,
    load_date,
    local_millis_to_ntz,
    wall_time_to_utc,
)
from changehouse.operators import envelope as E
from changehouse.operators import history as H
from changehouse.operators import metrics as M
from changehouse.operators.drift import image_fields
from changehouse.operators.silver import silver_customers, silver_products, source_value
from changehouse.plans.dimensions import messages
from changehouse.plans.warehouse import Warehouse
from changehouse.specs import CUSTOMERS, ENTITIES, ORDER_ITEMS, PRODUCTS


def cdc_unwrap(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed envelope row per distinct valid change of every topic, images as JSON text."""
    decoded = E.decode_messages(messages(spark, base_dir), ENTITIES)
    before_json, after_json = E.image_json(F.col("value"))
    valid = decoded.where(F.col("reason").isNull()).select(
        *E.MESSAGE_KEY,
        "table",
        "id",
        "op",
        "seq",
        "seq_row",
        "ts_ms",
        before_json.alias("before_json"),
        after_json.alias("after_json"),
        "landed_at",
    )
    out = E.first_landing(valid, ["table", "id", "op", "seq", "seq_row", "ts_ms", "before_json", "after_json"])
    return out.select("topic", "table", "id", "op", "seq", "seq_row", "ts_ms", "dt", "before_json", "after_json")


def cdc_align_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product changes with both images of one declared struct type, whatever a day holds."""
    ch = E.entity_changes(messages(spark, base_dir), PRODUCTS, ["id", "op", "seq", "seq_row", "before", "after"])
    return ch.select("id", "op", "seq", "seq_row", "before", "after")


def cdc_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key, operation, source database and table, commit times and order of every valid change."""
    ch = E.valid_changes(
        messages(spark, base_dir),
        ENTITIES,
        ["id", "op", "db", "table", "ts_ms", "source_ts_ms", "seq", "seq_row", "is_snapshot"],
    )
    return ch.select(
        "id",
        "op",
        F.col("db").alias("database"),
        "table",
        F.col("ts_ms").alias("timestamp"),
        "source_ts_ms",
        "seq",
        "seq_row",
        "is_snapshot",
    )


def product_silver_all_days(spark: SparkSession, base_dir: str, with_sku: bool = False) -> DataFrame:
    ch = E.entity_changes(messages(spark, base_dir), PRODUCTS, ["id", "op", "db", "table", "ts_ms", "seq", "seq_row", "before", "after"])
    return silver_products(ch, with_sku)


def customer_silver_all_days(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = E.entity_changes(messages(spark, base_dir), CUSTOMERS, ["id", "op", "db", "table", "ts_ms", "seq", "seq_row", "before", "after"])
    return silver_customers(ch)


def cdc_upserts(spark: SparkSession, base_dir: str, ops: tuple[str, ...] = E.UPSERT_OPS) -> DataFrame:
    """Product silver rows whose operation is an upsert (snapshot, create, update by default)."""
    rows = product_silver_all_days(spark, base_dir)
    return rows.where(F.col("op").isin(*ops)).select(
        "id", "op", "seq", "seq_row", "after_price", "after_quantity_in_stock", "dt"
    )


def cdc_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deleted customer keys per landing day with the expiration date they imply."""
    ch = E.entity_changes(messages(spark, base_dir), CUSTOMERS, ["op", "seq", "seq_row", "before"])
    return ch.where(F.col("op") == "d").select(
        F.col("before")["ID"].alias("id"), "seq", "seq_row", "dt", F.date_add("dt", 1).alias("expiration_date")
    )


def product_net_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = E.entity_changes(messages(spark, base_dir), PRODUCTS, ["id", "op", "seq", "seq_row", "after"])
    ch = ch.select(
        "id",
        "dt",
        "op",
        "seq",
        "seq_row",
        decode_decimal(F.col("after")["Price"]).alias("after_price"),
        F.col("after")["QuantityInStock"].alias("after_quantity_in_stock"),
    )
    return H.last_change(ch, ("id", "dt"), count_as="n_changes")


def cdc_latest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's last change per landing day, by commit order, with its change count."""
    net = product_net_per_day(spark, base_dir)
    return net.select("id", "dt", "op", "seq", "seq_row", "after_price", "after_quantity_in_stock", "n_changes")


def dedupe_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per message over every landed copy, with its earliest landing and copy count."""
    return E.redeliveries(messages(spark, base_dir))


def customer_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The after-image of customer upserts under dimension column names."""
    rows = customer_silver_all_days(spark, base_dir).where(F.col("op").isin(*E.UPSERT_OPS))
    names = [a.name for a in CUSTOMERS.attrs if a.name != "dob"]
    return rows.select(
        F.col("id").alias("customer_alternate_key"),
        *[F.col(f"{n}_after").alias(n) for n in names],
        F.col("date_of_birth").alias("dob"),
        "seq",
        "seq_row",
        "dt",
    )


def product_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The after-image of product upserts under dimension column names."""
    rows = product_silver_all_days(spark, base_dir).where(F.col("op").isin(*E.UPSERT_OPS))
    return rows.select(
        F.col("id").alias("product_alternate_key"),
        F.col("after_product_name").alias("product_name"),
        F.col("after_description").alias("description"),
        F.col("after_price").alias("price"),
        F.col("after_quantity_in_stock").alias("quantity_in_stock"),
        "seq",
        "seq_row",
        "dt",
    )


def scd_stamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's net product upserts stamped as new current versions."""
    net = product_net_per_day(spark, base_dir).select(
        "id", "dt", "op", F.col("after_price").alias("price"), F.col("after_quantity_in_stock").alias("quantity_in_stock")
    )
    return H.stamp_versions(net, PRODUCTS, ["price", "quantity_in_stock"])


def decode_decimal_columns(spark: SparkSession, base_dir: str, scale: int = 2) -> DataFrame:
    """Every sent product price decoded exactly; undecodable text gives null."""
    ch = E.entity_changes(messages(spark, base_dir), PRODUCTS, ["id", "seq", "seq_row", "after"])
    text = F.col("after")["Price"]
    return ch.where(text.isNotNull()).select(
        "id", "seq", "seq_row", text.alias("price_text"), decode_decimal(text, scale).alias("price")
    )


def epoch_to_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelope and commit epoch milliseconds of every valid change as UTC instants."""
    ch = E.valid_changes(messages(spark, base_dir), ENTITIES, ["table", "seq", "seq_row", "ts_ms", "source_ts_ms"])
    return ch.select(
        "table",
        "seq",
        "seq_row",
        "ts_ms",
        epoch_millis_to_timestamp(F.col("ts_ms")).alias("ts_utc"),
        epoch_millis_to_timestamp(F.col("source_ts_ms")).alias("source_ts_utc"),
    )


def timezone_normalize(spark: SparkSession, base_dir: str, source_tz: str = ORDER_ITEMS.source_tz) -> DataFrame:
    """Order times sent as source wall clock, as local time and as UTC instants."""
    ch = E.entity_changes(messages(spark, base_dir), ORDER_ITEMS, ["id", "seq", "seq_row", "after"])
    millis = F.col("after")["OrderedAt"]
    return ch.where(millis.isNotNull()).select(
        "id",
        "seq",
        "seq_row",
        local_millis_to_ntz(millis).alias("local_time"),
        wall_time_to_utc(millis, source_tz).alias("ordered_at_utc"),
    )


def parse_date_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer birth dates from epoch days, flagged plausible between 1900 and the landing day."""
    ch = E.entity_changes(messages(spark, base_dir), CUSTOMERS, ["id", "seq", "seq_row", "after"])
    days = F.col("after")["DateOfBirth"]
    dob = epoch_days_to_date(days)
    plausible = F.when(
        dob.isNotNull(), (dob >= F.lit("1900-01-01").cast("date")) & (dob <= F.col("dt"))
    )
    return ch.where(F.col("after").isNotNull()).select(
        "id", "seq", "seq_row", days.alias("dob_days"), dob.alias("dob"), plausible.alias("dob_plausible")
    )


def snake_case_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snake-case names of every field name seen in after-images, per table."""
    decoded = E.decode_messages(messages(spark, base_dir), ENTITIES)
    fields = F.from_json("value", "after map<string,string>, payload struct<after: map<string,string>>")
    sent = F.map_keys(F.coalesce(fields["payload"]["after"], fields["after"]))
    valid = decoded.where(F.col("reason").isNull() & F.col("after").isNotNull())
    names = valid.select("table", F.explode(sent).alias("source_name")).distinct()
    named = names.groupBy("table", snake_case_column(F.col("source_name")).alias("snake_name")).agg(F.collect_list("source_name").alias("sources"))
    clash = F.raise_error(F.concat(F.lit("several fields become "), "snake_name")).cast("string")
    return named.select("table", F.when(F.size("sources") > 1, clash).otherwise(F.col("sources")[0]).alias("source_name"), "snake_name")


def load_date_stamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer changes stamped with the load date derived from their landing day."""
    ch = E.entity_changes(messages(spark, base_dir), CUSTOMERS, ["id", "seq", "seq_row"])
    return ch.select("id", "seq", "seq_row", "dt", load_date(F.col("dt")).alias("update_date"))


def stale_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes history ignores because a later change of the key was applied on an earlier day."""
    msgs = messages(spark, base_dir)
    parts = []
    for entity in (PRODUCTS, CUSTOMERS):
        ch = E.entity_changes(msgs, entity, ["table", "id", "op", "seq", "seq_row"])
        parts.append(H.stale_changes(ch.select("id", "dt", "op", "seq", "seq_row", "table")))
    out = parts[0].unionByName(parts[1])
    return out.select("table", "id", "dt", "seq", "seq_row", "op", "applied_seq")


def _all_changes(spark, base_dir, cols):
    return E.valid_changes(messages(spark, base_dir), ENTITIES, cols)


def change_volume_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid changes and distinct keys per landing day, table and operation."""
    return M.change_volume(_all_changes(spark, base_dir, ["table", "op", "id"]))


def landing_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late changes land after their commit, per table and landing day."""
    return M.landing_lag(_all_changes(spark, base_dir, ["table", "source_ts_ms"]))


def approx_landing_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile landing lag per table."""
    return M.lag_quantiles(_all_changes(spark, base_dir, ["table", "source_ts_ms"]))


def approx_distinct_changed_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct changed keys per table and landing day."""
    return M.approx_keys(_all_changes(spark, base_dir, ["table", "id"]))


def top_changed_keys(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The keys with most changes per table, exposing hot keys."""
    return M.top_keys(_all_changes(spark, base_dir, ["table", "id"]), k)


def stock_movement_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net stock movement per product and commit day from update images."""
    ch = E.entity_changes(messages(spark, base_dir), PRODUCTS, ["id", "op", "source_ts_ms", "before", "after"])
    return M.stock_movement(ch)


def quarantine_reasons_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable messages per first-landing day, topic and reason."""
    bad = E.rejects(messages(spark, base_dir), ENTITIES)
    return bad.groupBy("dt", "topic", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often messages landed more than once, per topic and first-landing day."""
    return M.redelivery(messages(spark, base_dir))


def offset_gap_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset ranges that never landed, per topic partition."""
    return M.offset_gaps(messages(spark, base_dir))


def order_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status transitions seen in order line updates."""
    ch = E.entity_changes(messages(spark, base_dir), ORDER_ITEMS, ["id", "op", "before", "after"])
    return M.status_transitions(ch)


def changed_fields_per_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which customer attributes change in updates, and how many updates change nothing."""
    ch = E.entity_changes(messages(spark, base_dir), CUSTOMERS, ["op", "before", "after"])
    fields = [a.wire for a in CUSTOMERS.attrs]
    return M.changed_fields(ch, fields)


def schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which fields and value types the change images of each table have carried, and since when."""
    return image_fields(messages(spark, base_dir))


def silver_customer_history(spark: SparkSession, base_dir: str, customer_id: int | None = None) -> DataFrame:
    """Every customer message with its silver row, or with its text and the reason it was refused."""
    decoded = E.decode_messages(messages(spark, base_dir), (CUSTOMERS,))
    refused = F.col("reason").isNotNull()
    kept = decoded.where(~refused | (F.col("reason") != E.TOMBSTONE)).withColumns(
        {
            "outcome": F.coalesce("reason", F.lit("silver")),
            "raw": F.when(refused, F.col("value")),
            "id": F.when(refused, F.from_json("msg_key", "ID bigint")["ID"]).otherwise(F.col("id")),
        }
    )
    # What could be read of a refused message is not shown.
    shown = [F.when(~refused, F.col(c)).alias(c) for c in ("op", "db", "table", "ts_ms", "seq", "seq_row", "before", "after")]
    kept = kept.select(*E.MESSAGE_KEY, "outcome", "raw", "id", *shown, "landed_at")
    once = E.first_landing(kept, kept.columns)
    rows = silver_customers(once, keep=("kafka_partition", "kafka_offset", "outcome", "raw"))
    rows = rows.withColumn("update_date", F.when(F.col("outcome") == "silver", F.col("update_date")))
    front = ["kafka_partition", "kafka_offset", "outcome", "raw"]
    rows = rows.select(*front, *[c for c in rows.columns if c not in front])
    return rows if customer_id is None else rows.where(F.col("id") == customer_id)


def source_restore(spark: SparkSession, base_dir: str, instant: str = "2024-01-16 00:00:00") -> DataFrame:
    """Rebuild the source tables as they stood at a commit instant (UTC); list the restored rows.

    A change counts by its commit time, however late it landed.  Each table is stored with
    the field names and types of the source.
    """
    restored = Warehouse.fresh(spark, "source_restore")
    until = F.unix_millis(F.lit(instant).cast("timestamp"))
    listed = []
    for entity in ENTITIES:
        changes = E.landed_changes(messages(spark, base_dir), (entity,), ["id", "op", "seq", "seq_row", "source_ts_ms", "after"])
        last = H.last_change(changes.where(F.col("source_ts_ms") <= until).select("id", "op", "seq", "seq_row", "after"), ("id",))
        fields = [source_value(F.col("after"), a, entity).alias(a.wire) for a in entity.attrs]
        rows = last.where("op != 'd'").select(F.col("id").alias("ID"), *fields, F.struct("seq", "seq_row").alias("last_change"))
        table = restored.table(entity.table)
        table.write({"rows": rows.drop("last_change"), "orders": rows.select(F.lit(entity.table).alias("table"), F.col("ID").alias("id"), "last_change.*")})
        listed.append(table.read("orders"))
    return listed[0].union(listed[1]).union(listed[2])
