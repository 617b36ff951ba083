"""Silver: one flat, typed row per change with before and after images side by side.

Products name image columns with a prefix (``before_price``), customers with a
suffix (``first_name_before``); order lines keep the after-image plus the
before-values that matter for status and quantity changes.  Prices are decoded
exactly, birth dates come from epoch days, and order times sent as source wall
clock are converted to UTC instants.  Text is kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changehouse.functions.decimals import decode_decimal
from changehouse.functions.times import epoch_days_to_date, epoch_millis_to_timestamp, load_date, local_millis_to_ntz, wall_time_to_utc
from changehouse.specs import CUSTOMERS, DECIMAL, EPOCH_DAYS, LOCAL_MILLIS, ORDER_ITEMS, PRODUCTS, Attr, Entity

SILVER_INPUT = ("id", "op", "db", "table", "ts_ms", "seq", "seq_row", "before", "after")


def decoded(image: Column, attr: Attr, entity: Entity) -> Column:
    """One image field converted from its wire encoding."""
    value = image[attr.wire]
    if attr.encoding == DECIMAL:
        return decode_decimal(value, entity.scale)
    if attr.encoding == EPOCH_DAYS:
        return epoch_days_to_date(value)
    if attr.encoding == LOCAL_MILLIS:
        return wall_time_to_utc(value, entity.source_tz)
    return value


def source_value(image: Column, attr: Attr, entity: Entity) -> Column:
    """One image field as the source table holds it: order times stay on the source's wall clock."""
    if attr.encoding == LOCAL_MILLIS:
        return local_millis_to_ntz(image[attr.wire])
    return decoded(image, attr, entity)


def dimension_values(image: Column, entity: Entity) -> list[Column]:
    """The dimension attributes of an image, named as in the dimension."""
    return [decoded(image, a, entity).alias(a.name) for a in entity.dimension_attrs]


def silver_products(changes: DataFrame, with_sku: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten product changes; ``with_sku`` adds ``after_sku_code``, ``keep`` passes columns through."""
    e = PRODUCTS
    attrs = e.dimension_attrs
    cols = [F.col("id")]
    cols += [decoded(F.col("before"), a, e).alias(f"before_{a.name}") for a in attrs]
    cols += [decoded(F.col("after"), a, e).alias(f"after_{a.name}") for a in attrs]
    if with_sku:
        cols.append(F.col("after")["SKUCode"].alias("after_sku_code"))
    cols += [
        F.col("op"),
        F.col("db").alias("database"),
        F.col("table"),
        F.col("ts_ms").alias("timestamp"),
        epoch_millis_to_timestamp(F.col("ts_ms")).alias("ts_utc"),
        F.col("seq"),
        F.col("seq_row"),
        F.col("dt"),
    ]
    return changes.select(*cols, *keep)


def silver_customers(changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten customer changes into 26 columns with suffix naming."""
    e = CUSTOMERS
    text = [a for a in e.attrs if a.encoding != EPOCH_DAYS]
    cols = [F.col("id")]
    cols += [F.col("before")[a.wire].alias(f"{a.name}_before") for a in text]
    cols += [F.col("after")[a.wire].alias(f"{a.name}_after") for a in text]
    cols += [
        epoch_days_to_date(F.col("after")["DateOfBirth"]).alias("date_of_birth"),
        F.col("op"),
        F.col("db").alias("database"),
        F.col("table"),
        F.col("ts_ms").alias("timestamp"),
        load_date(F.col("dt")).alias("update_date"),
        F.col("seq"),
        F.col("seq_row"),
        F.col("dt"),
    ]
    return changes.select(*cols, *keep)


def silver_order_items(changes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten order line changes: after-image, before status and quantity, UTC order time."""
    e = ORDER_ITEMS
    after = F.col("after")
    before = F.col("before")
    return changes.select(
        F.col("id"),
        after["OrderID"].alias("order_id"),
        after["CustomerID"].alias("customer_id"),
        after["ProductID"].alias("product_id"),
        after["Quantity"].alias("quantity"),
        decoded(after, e.attr("UnitPrice"), e).alias("unit_price"),
        after["Status"].alias("status"),
        before["Status"].alias("before_status"),
        before["Quantity"].alias("before_quantity"),
        decoded(after, e.attr("OrderedAt"), e).alias("ordered_at_utc"),
        F.col("op"),
        F.col("seq"),
        F.col("seq_row"),
        F.col("dt"),
        *keep,
    )


def silver_rows(changes: DataFrame, entity: Entity, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows of any entity; columns named in ``keep`` are carried along."""
    if entity is PRODUCTS:
        return silver_products(changes, keep=keep)
    if entity is CUSTOMERS:
        return silver_customers(changes, keep)
    if entity is ORDER_ITEMS:
        return silver_order_items(changes, keep)
    raise ValueError(entity.table)


def silver_dimension_changes(silver: DataFrame, entity: Entity) -> DataFrame:
    """Stored silver rows back to the change form the dimensions consume."""
    if entity is PRODUCTS:
        attrs = [F.col(f"after_{a.name}").alias(a.name) for a in entity.dimension_attrs]
    elif entity is CUSTOMERS:
        attrs = [
            F.col(f"{a.name}_after").alias(a.name) if a.encoding != EPOCH_DAYS else F.col("date_of_birth").alias(a.name)
            for a in entity.dimension_attrs
        ]
    else:
        raise ValueError(entity.table)
    return silver.select("id", "dt", "op", "seq", "seq_row", *attrs)
