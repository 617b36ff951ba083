"""Facts and enrichment: current order lines joined to dimensions, lookups and the calendar.

Joins keep every fact row (left joins on unique dimension keys).  Dimension
sides are not broadcast by hand, because they grow with the data; adaptive
execution broadcasts them when their measured size is small and splits skewed
partitions of hot keys (one product can carry a large share of order lines).
Aggregations run before joins wherever the result allows, so the join sees one
row per key instead of one per fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changehouse.functions.calendar import calendar_columns
from changehouse.operators.history import last_change, point_in_time
from changehouse.operators.keys import counted_dense_keys, dense_keys, max_key
from changehouse.operators.silver import decoded
from changehouse.session import pin
from changehouse.specs import ORDER_ITEMS, PRODUCTS, Entity

CANCELLED = "cancelled"
GROUP = ["calendar_year", "month_number", "product_id"]
FIGURES = ["lines", "units", "revenue"]
# Products of one order that are paired in one place; larger baskets are cut into blocks.
BASKET_BLOCK = 500


def current_order_lines(order_changes: DataFrame) -> DataFrame:
    """The latest state of every order line whose last change (by commit order) is not a delete."""
    e = ORDER_ITEMS
    after = F.col("after")
    rows = order_changes.select(
        "id",
        "seq",
        "seq_row",
        "op",
        after["OrderID"].alias("order_id"),
        after["CustomerID"].alias("customer_id"),
        after["ProductID"].alias("product_id"),
        after["Quantity"].alias("quantity"),
        decoded(after, e.attr("UnitPrice"), e).alias("unit_price"),
        after["Status"].alias("status"),
        decoded(after, e.attr("OrderedAt"), e).alias("ordered_at_utc"),
    )
    latest = last_change(rows, ("id",))
    return latest.where(F.col("op") != "d").select(
        F.col("id").alias("order_item_id"),
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "status",
        "ordered_at_utc",
    )


def not_cancelled(lines: DataFrame) -> DataFrame:
    return lines.where(~F.col("status").eqNullSafe(F.lit(CANCELLED)))


def line_amount(precision: int = 29) -> F.Column:
    return (F.col("quantity") * F.col("unit_price")).cast(f"decimal({precision},2)")


def lines_at_product_version(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each order line with the product version valid on its UTC order date (or nulls)."""
    facts = lines.withColumn("order_date", F.to_date("ordered_at_utc"))
    dim = dim_product.select("product_key", "product_alternate_key", "product_name", "price", "effective_date", "expiration_date")
    return point_in_time(facts, "product_id", "order_date", dim, PRODUCTS)


def sales_summary(lines: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Order lines by calendar year, month and product, with the version name valid at order time.

    Lines are summed per product and day before they meet the versions, so a product that
    most lines name costs no more than its days.
    """
    daily = not_cancelled(lines).groupBy("product_id", F.to_date("ordered_at_utc").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"), F.sum(line_amount(38)).alias("revenue")
    )
    versions = dim_product.select("product_key", "product_alternate_key", "product_name", "effective_date", "expiration_date")
    matched = point_in_time(daily, "product_id", "order_date", versions, PRODUCTS)
    named = F.max(F.when(F.col("product_key").isNotNull(), F.struct("order_date", "product_name")))
    month = [F.year("order_date").alias("calendar_year"), F.month("order_date").alias("month_number")]
    agg = matched.groupBy(*month, "product_id").agg(
        named["product_name"].alias("product_name"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("product_key").isNull(), F.col("lines"))), F.lit(0)).alias("unmatched_lines"),
    )
    months = dim_date.select(
        F.col("calendar_year"), F.col("month_number"), F.col("month_name")
    ).distinct()
    out = agg.join(F.broadcast(months), ["calendar_year", "month_number"], "left")
    return out.select(
        F.col("calendar_year").cast("int"),
        F.col("month_number").cast("int"),
        "month_name",
        "product_id",
        "product_name",
        "lines",
        "units",
        "revenue",
        "unmatched_lines",
    )


def order_dates_calendar(lines: DataFrame) -> DataFrame:
    """Calendar rows of the distinct UTC order dates of ``lines``."""
    days = lines.select(F.to_date("ordered_at_utc").alias("d")).where(F.col("d").isNotNull()).distinct()
    return days.select(*calendar_columns(F.col("d")))


def enriched_lines(lines: DataFrame, products: DataFrame, customers: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each order line with current product and customer attributes and its calendar key."""
    p = products.where(F.col("is_current")).select(
        F.col("product_alternate_key").alias("product_id"), "product_key", "product_name"
    )
    c = customers.where(F.col("is_current")).select(
        F.col("customer_alternate_key").alias("customer_id"), "customer_key", "gender"
    )
    d = dim_date.select(F.col("full_date_alternate_key").alias("_d"), "date_key")
    out = lines.join(p, "product_id", "left").join(c, "customer_id", "left")
    out = out.join(F.broadcast(d), F.to_date(out["ordered_at_utc"]) == d["_d"], "left")
    return out.select(
        "order_item_id", "product_key", "product_name", "customer_key", "gender", "date_key",
        line_amount(29).alias("amount"),
    )


def customer_totals(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer id of the order lines: totals, and the current customer's gender when known."""
    per = lines.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_amount(38)).cast("decimal(38,2)").alias("revenue"),
        F.count(F.when(F.col("status") == CANCELLED, 1)).alias("cancelled_lines"),
    )
    c = customers.where(F.col("is_current")).select(
        F.col("customer_alternate_key").alias("customer_id"), "gender", F.lit(True).alias("_known")
    )
    out = per.join(c, "customer_id", "left")
    return out.select(
        "customer_id",
        F.coalesce("_known", F.lit(False)).alias("known"),
        "gender",
        "orders",
        "lines",
        "revenue",
        "cancelled_lines",
    )


def lookup_field(customers: DataFrame, replies: DataFrame, field: str, prefix: str = "customer:") -> DataFrame:
    """One field of each current customer's lookup reply as sent; null on a miss or bad reply."""
    reply = F.from_json(F.col("reply"), "map<string,string>")
    r = replies.select(F.col("lookup_key"), reply[field].alias("value"))
    cur = customers.where(F.col("is_current")).select(
        "customer_key",
        "customer_alternate_key",
        F.concat(F.lit(prefix), F.col("customer_alternate_key").cast("string")).alias("lookup_key"),
    )
    out = cur.join(r, "lookup_key", "left")
    return out.select("customer_key", "customer_alternate_key", "value")


def segment_revenue(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Revenue of non-cancelled lines per segment; unknown, non-current or unsegmented customers under null."""
    per = not_cancelled(lines).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(line_amount(38)).alias("_rev")
    )
    seg = segments.select(F.col("customer_alternate_key").alias("customer_id"), F.col("value").alias("segment"))
    joined = per.join(seg, "customer_id", "left")
    out = joined.groupBy("segment").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("_rev").cast("decimal(38,2)").alias("revenue"),
    )
    return out


def line_figures(silver: DataFrame) -> DataFrame:
    """Order line changes with their gold group and what the line then adds to it.

    A deleted or cancelled line adds nothing, and a missing quantity or price counts as zero.
    """
    counts = (F.col("op") != "d") & ~F.col("status").eqNullSafe(F.lit(CANCELLED))
    ordered = F.to_date("ordered_at_utc")
    return silver.select(
        "id",
        "dt",
        "op",
        "seq",
        "seq_row",
        F.year(ordered).alias("calendar_year"),
        F.month(ordered).alias("month_number"),
        "product_id",
        counts.cast("bigint").alias("lines"),
        F.when(counts, F.coalesce("quantity", F.lit(0))).otherwise(0).cast("bigint").alias("units"),
        F.when(counts, F.coalesce(line_amount(38), F.lit(0))).otherwise(0).cast("decimal(38,2)").alias("revenue"),
    )


def add_up(figures: DataFrame, keys: list[str]) -> DataFrame:
    """The figures summed per ``keys``."""
    sums = {"lines": "bigint", "units": "bigint", "revenue": "decimal(38,2)"}
    return figures.groupBy(*keys).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in sums.items()])


def figure_changes(spans: DataFrame, state: DataFrame | None) -> DataFrame:
    """Signed changes per day and group: new figures of changed lines less their old ones.

    ``spans`` holds the counted changes of lines (see ``history.counted_spans``), ``state``
    the figures each line had before them.
    """
    held = F.struct(*GROUP, *FIGURES)
    old = F.lag(held).over(Window.partitionBy("id").orderBy("dt"))
    moved = spans.select("id", "dt", held.alias("new"), old.alias("old"))
    if state is not None:
        moved = moved.join(state.select("id", held.alias("stored")), "id", "left").withColumn("old", F.coalesce("old", "stored"))
    added = moved.select("dt", "new.*")
    taken = moved.where("old is not null").select("dt", *[F.col(f"old.{c}") for c in GROUP], *[(-F.col(f"old.{c}")).alias(c) for c in FIGURES])
    return add_up(added.union(taken), ["dt", *GROUP]).where("lines != 0 or units != 0 or revenue != 0")


def baskets(lines: DataFrame) -> DataFrame:
    """The distinct products of each order, without cancelled lines."""
    return not_cancelled(lines).where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()


def bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products that share an order: ``orders`` of both and of each, and ``lift``.

    A basket too large for one place is dealt to blocks of products, and every two blocks
    meet once, so no product is left out and no task holds a whole large basket.
    """
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / BASKET_BLOCK).alias("blocks")).where("blocks > 1")
    dealt = baskets.join(sizes, "order_id", "left").withColumn("block", F.coalesce(F.pmod(F.xxhash64("product_id"), "blocks"), F.lit(0)))
    blocks = dealt.groupBy("order_id", "blocks", "block").agg(F.sort_array(F.collect_list("product_id")).alias("products"))
    ahead = F.transform("products", lambda x, i: F.transform(F.slice("products", i + 2, F.size("products")), lambda y: F.struct(x.alias("a"), y.alias("b"))))
    pairs = blocks.where(F.size("products") > 1).select(F.inline(F.flatten(ahead)))
    large = blocks.where("blocks > 1")
    first = large.select("order_id", "block", F.col("products").alias("one"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("other"))
    second = large.select("order_id", F.col("block").alias("other"), F.col("products").alias("two"), F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("block"))
    met = first.where("block != other").join(second, ["order_id", "block", "other"])
    across = F.transform("one", lambda x: F.transform("two", lambda y: F.struct(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))))
    counted = pairs.union(met.select(F.inline(F.flatten(across)))).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))
    each = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.select("order_id").distinct().count()
    out = counted.join(each.toDF("a", "orders_a"), "a").join(each.toDF("b", "orders_b"), "b")
    return out.select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        "orders",
        "orders_a",
        "orders_b",
        (F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def listings(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """The product change in force when each line was ordered: ``listing``, null if there is none.

    In force is the highest-ordered change among those committed at or before the order.
    Lines and changes of a product are put in one sequence and the highest change so far is
    carried along.  Sequences are cut at midnight and each starts with the highest change of
    the days before, so a busy product is shared out over its days.
    """
    day_ms = 24 * 60 * 60 * 1000
    order = F.struct("seq", "seq_row", "op", "price")
    sent = changes.select(F.col("id").alias("product_id"), F.col("source_ts_ms").alias("at"), order.alias("listing"))
    asked = lines.where("product_id is not null and ordered_at_utc is not null")
    asked = asked.select("product_id", F.unix_millis("ordered_at_utc").alias("at"), "order_item_id")
    both = sent.unionByName(asked, allowMissingColumns=True).withColumn("day", F.floor(F.col("at") / day_ms))
    days = both.groupBy("product_id", "day").agg(F.max("listing").alias("highest"))
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("product_id", "day", F.max("highest").over(earlier).alias("before"))
    so_far = F.max("listing").over(Window.partitionBy("product_id", "day").orderBy("at"))
    found = both.withColumn("so_far", so_far).where("order_item_id is not null").join(days, ["product_id", "day"])
    found = found.select("order_item_id", F.greatest("so_far", "before").alias("listing"))
    return lines.join(found, "order_item_id", "left")


def price_audit(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Each line's price beside the list price in force when it was ordered."""
    listed = F.col("listing").isNotNull() & (F.col("listing.op") != "d")
    priced = listings(lines, changes).withColumn("listed", F.coalesce(listed, F.lit(False)))
    priced = priced.withColumn("list_price", F.when(F.col("listed"), F.col("listing.price")))
    difference = (F.col("quantity") * (F.col("unit_price") - F.col("list_price"))).cast("decimal(30,2)")
    return priced.select("order_item_id", "product_id", "ordered_at_utc", "unit_price", "listed", "list_price", difference.alias("difference"))


def fifths(rows: DataFrame, key: str, value: str, score: str) -> DataFrame:
    """Rate ``value`` from 1 (lowest fifth of all rows) to 5; equal values get equal scores.

    Rows are numbered in order of the value, so a value's first number tells how many are lower.
    """
    numbered, total = counted_dense_keys(rows.select(value, key), [value, key], "place")
    lower = numbered.groupBy(value).agg((F.min("place") - 1).alias("lower"))
    scored = lower.select(F.col(value).alias("_value"), (F.floor(F.col("lower") * 5 / max(total, 1)) + 1).cast("int").alias(score))
    return rows.join(scored, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")


def customer_scores(lines: DataFrame) -> DataFrame:
    """Recency, frequency and revenue of every customer, each with a score from 1 to 5."""
    scores = not_cancelled(lines).where("customer_id is not null").groupBy("customer_id").agg(
        F.max(F.to_date("ordered_at_utc")).alias("last_order"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum(line_amount(38)), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
    scores = pin(scores)
    for value, score in (("last_order", "recency_score"), ("orders", "frequency_score"), ("revenue", "monetary_score")):
        scores = fifths(scores, "customer_id", value, score)
    return scores


def with_placeholders(dimension: DataFrame, ids: DataFrame, entity: Entity) -> DataFrame:
    """A dimension with one more row for each of ``ids`` (column ``id``) that it lacks, keyed in id order."""
    known = dimension.select(F.col(entity.alternate_key).alias("id"))
    unknown = ids.where("id is not null").distinct().join(known, "id", "left_anti")
    keyed = dense_keys(unknown, ["id"], entity.surrogate_key, max_key(dimension, entity.surrogate_key))
    return dimension.unionByName(keyed.withColumnRenamed("id", entity.alternate_key), allowMissingColumns=True)


def fact_keys(facts: DataFrame, fact_key: str, dimension: DataFrame, entity: Entity) -> DataFrame:
    """Facts with the key of the version that began last before their ``order_date``, else the earliest one."""
    began = F.coalesce("effective_date", F.lit("0001-01-01").cast("date"))
    starts = dimension.select(entity.alternate_key, F.lit(1).alias("version"), began.alias("effective_date"), F.lit(None).cast("date").alias("expiration_date"), F.col(entity.surrogate_key).alias("found"))
    dated = point_in_time(facts, fact_key, "order_date", starts, entity).drop("version", "effective_date", "expiration_date")
    first = starts.groupBy(F.col(entity.alternate_key).alias(fact_key)).agg(F.min_by("found", "effective_date").alias("first"))
    return dated.join(first, fact_key, "left").withColumn(entity.surrogate_key, F.coalesce("found", "first")).drop("found", "first")
