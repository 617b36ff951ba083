"""Checks and reports over stored type-2 dimensions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changehouse.functions.text import normalize_email

# Upper bound used by the birth-date plausibility rule: the end of the captured period.
DOB_LIMIT = _dt.date(2024, 2, 1)


def current(dimension: DataFrame) -> DataFrame:
    return dimension.where(F.col("is_current"))


def as_of(dimension: DataFrame, day) -> DataFrame:
    """Versions valid on ``day``: effective on or before it and not yet expired."""
    d = F.lit(day).cast("date")
    return dimension.where(
        (F.col("effective_date") <= d) & (F.col("expiration_date").isNull() | (d < F.col("expiration_date")))
    )


def version_numbers(dimension: DataFrame, key: str) -> DataFrame:
    """Number each key's versions 1, 2, ... by effective date, with the previous version's price."""
    w = Window.partitionBy(key).orderBy("effective_date", "expiration_date")
    out = dimension.withColumn("version_no", F.row_number().over(w).cast("int"))
    out = out.withColumn("previous_price", F.lag("price").over(w))
    return out.withColumn("price_change", (F.col("price") - F.col("previous_price")).cast("decimal(19,2)"))


def change_feed(dimension: DataFrame, key: str) -> DataFrame:
    """Per day: versions opened, closed, keys soft-deleted, and versions current after the day.

    ``current_after`` is a running sum over one row per day (opened minus closed so
    far); the day table is bounded by the calendar, not by the data.
    """
    opens = dimension.select(key, F.col("effective_date").alias("day"))
    closes = dimension.where(F.col("expiration_date").isNotNull()).select(key, F.col("expiration_date").alias("day"))
    opened = opens.groupBy("day").agg(F.count(F.lit(1)).alias("opened"))
    closed = closes.groupBy("day").agg(F.count(F.lit(1)).alias("closed"))
    deleted = (
        closes.distinct()
        .join(opens.distinct(), [key, "day"], "left_anti")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("deleted_keys"))
    )
    days = opened.join(closed, "day", "full_outer").join(deleted, "day", "left")
    days = days.select(
        "day",
        F.coalesce("opened", F.lit(0)).alias("opened"),
        F.coalesce("closed", F.lit(0)).alias("closed"),
        F.coalesce("deleted_keys", F.lit(0)).alias("deleted_keys"),
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("current_after", (F.sum("opened").over(running) - F.sum("closed").over(running)).cast("bigint"))


def integrity_violations(dimension: DataFrame, natural_key: str, surrogate_key: str) -> DataFrame:
    """Every (natural key, rule) a type-2 dimension breaks, with the number of rows involved.

    Rules: ``many_current``, ``overlap`` (non-empty validity intervals that
    intersect, a null expiration being open), ``flag_mismatch``, ``bad_interval``
    and ``duplicate_key``.  Windows are per natural key, whose versions are few.
    """
    k = natural_key
    far = F.lit("9999-12-31").cast("date")
    end = F.coalesce(F.col("expiration_date"), far)
    rows = dimension.select(k, surrogate_key, "effective_date", "expiration_date", "is_current", end.alias("_end"))
    many = (
        rows.where(F.col("is_current"))
        .groupBy(k)
        .agg(F.count(F.lit(1)).alias("violations"))
        .where(F.col("violations") > 1)
        .withColumn("rule", F.lit("many_current"))
    )
    nonempty = rows.where(F.col("_end") > F.col("effective_date"))
    w = Window.partitionBy(k).orderBy("effective_date", "_end")
    prev_end = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.min("effective_date").over(w.rowsBetween(1, Window.unboundedFollowing))
    flagged = nonempty.select(
        k, ((prev_end > F.col("effective_date")) | (next_start < F.col("_end"))).alias("_hit")
    )
    overlap = (
        flagged.where(F.col("_hit"))
        .groupBy(k)
        .agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("rule", F.lit("overlap"))
    )
    mismatch = (
        rows.where(~F.col("is_current").eqNullSafe(F.col("expiration_date").isNull()))
        .groupBy(k)
        .agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("rule", F.lit("flag_mismatch"))
    )
    bad = (
        rows.where(F.col("expiration_date") < F.col("effective_date"))
        .groupBy(k)
        .agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("rule", F.lit("bad_interval"))
    )
    dup_keys = rows.groupBy(surrogate_key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    dup = (
        rows.join(dup_keys.select(surrogate_key), surrogate_key)
        .groupBy(k)
        .agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("rule", F.lit("duplicate_key"))
    )
    out = many.unionByName(overlap).unionByName(mismatch).unionByName(bad).unionByName(dup)
    return out.select(k, "rule", F.col("violations").cast("bigint"))


def invalid_products(dimension: DataFrame) -> DataFrame:
    cur = current(dimension)
    rules = [
        ("negative_price", F.col("price") < 0),
        ("null_price", F.col("price").isNull()),
        ("negative_stock", F.col("quantity_in_stock") < 0),
    ]
    return _flag(cur, "product", "product_alternate_key", rules)


def invalid_customers(dimension: DataFrame, dob_limit: _dt.date = DOB_LIMIT) -> DataFrame:
    cur = current(dimension)
    rules = [
        ("dob_before_1900", F.col("dob") < F.lit("1900-01-01").cast("date")),
        ("dob_in_future", F.col("dob") > F.lit(dob_limit)),
        ("email_untrimmed", F.col("email") != F.trim(F.col("email"))),
        ("no_email", F.col("email").isNull() | (F.col("email") == "")),
    ]
    return _flag(cur, "customer", "customer_alternate_key", rules)


def _flag(rows: DataFrame, entity: str, key: str, rules) -> DataFrame:
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    out = rows.select(F.col(key).alias("alternate_key"), F.explode(flags).alias("rule"))
    return out.where(F.col("rule").isNotNull()).select(F.lit(entity).alias("entity"), "alternate_key", "rule").distinct()


def customers_with_email(dimension: DataFrame) -> DataFrame:
    """Current customers with the normalised email (trimmed, lower-cased)."""
    return current(dimension).select(
        "customer_key",
        "customer_alternate_key",
        "first_name",
        "last_name",
        normalize_email(F.col("email")).alias("email_normalized"),
        "phone_number",
        "gender",
        "dob",
    )


def shared_emails(customers: DataFrame) -> DataFrame:
    """Normalised emails held by two or more customers."""
    valid = customers.where(F.col("email_normalized").isNotNull() & (F.col("email_normalized") != ""))
    out = valid.groupBy("email_normalized").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("customer_alternate_key").alias("min_id"),
        F.max("customer_alternate_key").alias("max_id"),
    )
    return out.where(F.col("customers") >= 2)


def reconcile(dim_current: DataFrame, source: DataFrame) -> DataFrame:
    """Compare current dimension rows with an operational read; one row per disagreeing key."""
    d = dim_current.select(
        F.col("product_alternate_key").alias("product_id"),
        F.col("product_name").alias("d_name"),
        F.col("description").alias("d_desc"),
        F.col("price").alias("dim_price"),
        F.col("quantity_in_stock").alias("dim_quantity"),
        F.lit(True).alias("_in_dim"),
    )
    s = source.select(
        F.col("ID").alias("product_id"),
        F.col("ProductName").alias("s_name"),
        F.col("Description").alias("s_desc"),
        F.col("Price").alias("source_price"),
        F.col("QuantityInStock").alias("source_quantity"),
        F.lit(True).alias("_in_source"),
    )
    j = d.join(s, "product_id", "full_outer")
    same = (
        F.col("d_name").eqNullSafe(F.col("s_name"))
        & F.col("d_desc").eqNullSafe(F.col("s_desc"))
        & F.col("dim_price").eqNullSafe(F.col("source_price"))
        & F.col("dim_quantity").eqNullSafe(F.col("source_quantity"))
    )
    status = (
        F.when(F.col("_in_dim").isNull(), F.lit("missing_in_dim"))
        .when(F.col("_in_source").isNull(), F.lit("missing_in_source"))
        .when(~same, F.lit("mismatch"))
    )
    out = j.withColumn("status", status).where(F.col("status").isNotNull())
    return out.select("product_id", "status", "dim_price", "source_price", "dim_quantity", "source_quantity")
