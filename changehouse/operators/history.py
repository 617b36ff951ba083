"""Type-2 history: dimensions that keep every version of every key.

Rules shared by the one-pass build and the day-by-day apply:

1. Changes of a key are ordered by ``(seq, seq_row)`` (binlog position and row).
2. Within one landing day only a key's last change counts; it is ignored when it
   is not above the last order already applied to that key (deletes included).
3. A counted ``r``/``c``/``u`` closes the key's current version and opens a new one
   effective the day after landing; a counted ``d`` closes it and opens nothing.
4. Validity is ``[effective_date, expiration_date)``; a null expiration means current.
5. New versions are numbered densely after the largest existing surrogate key, in
   ``(effective_date, alternate key)`` order.

The input of every function here is a change frame with ``id``, ``dt``, ``op``,
``seq``, ``seq_row`` and the dimension attributes, decoded and named as in the
dimension.  Reductions to the last change per key are aggregations, so a hot key
is combined map-side before any shuffle; the per-key windows then see at most
one row per key and landing day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changehouse.operators.envelope import UPSERT_OPS, entity_changes, landed_changes
from changehouse.operators.keys import counted_dense_keys
from changehouse.operators.silver import dimension_values
from changehouse.session import pin
from changehouse.specs import Entity

ORDER = ("seq", "seq_row")
VALIDITY = ("effective_date", "expiration_date", "is_current")


def attr_names(entity: Entity) -> list[str]:
    return [a.name for a in entity.dimension_attrs]


def dimension_columns(entity: Entity) -> list[str]:
    return [entity.surrogate_key, entity.alternate_key, *attr_names(entity), *VALIDITY]


def dimension_changes(messages: DataFrame, entity: Entity, distinct: bool = True) -> DataFrame:
    """Valid changes of an entity with decoded dimension attributes.

    With ``distinct`` each message counts once, on the day of its earliest landing.
    Without it every landed copy is kept on its own landing day, which saves the
    shuffle of all changes that de-duplication costs.  History built from either
    is the same: a copy landing on a later day carries the order of a change
    already counted, so it is never above the applied order and is dropped as
    stale, and copies on the same day are identical.
    """
    cols = ["id", "op", "seq", "seq_row", "after"]
    if distinct:
        ch = entity_changes(messages, entity, cols)
    else:
        ch = landed_changes(messages, (entity,), cols)
    return ch.select("id", "dt", "op", "seq", "seq_row", *dimension_values(F.col("after"), entity))


def _payload(changes: DataFrame, keys: Sequence[str]) -> list[str]:
    return [c for c in changes.columns if c not in keys and c not in ORDER]


def last_change(changes: DataFrame, keys: Sequence[str], count_as: str | None = None) -> DataFrame:
    """The change with the highest ``(seq, seq_row)`` per ``keys``.

    ``max`` of a struct led by the order columns keeps the whole winning row; the
    aggregation combines partial results map-side, so a hot key never gathers
    all its changes in one task.
    """
    rest = _payload(changes, keys)
    aggs = [F.max(F.struct(*ORDER, *rest)).alias("_last")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = changes.groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_as else []
    return out.select(*keys, *[F.col("_last")[c].alias(c) for c in (*ORDER, *rest)], *extra)


def _order() -> Column:
    return F.struct(F.col("seq"), F.col("seq_row"))


def stale_changes(changes: DataFrame) -> DataFrame:
    """Per key and landing day the last change that history ignores, with the order it lost to."""
    net = last_change(changes, ("id", "dt"))
    earlier = Window.partitionBy("id").orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    net = net.withColumn("_applied", F.max(_order()).over(earlier))
    stale = net.where(F.col("_applied").isNotNull() & (_order() <= F.col("_applied")))
    return stale.withColumn("applied_seq", F.col("_applied")["seq"]).drop("_applied")


def build_history(changes: DataFrame, entity: Entity, start_key: int = 0) -> DataFrame:
    """The whole type-2 dimension in one pass over a change frame."""
    return counted_history(changes, entity, start_key)[0]


def counted_history(changes: DataFrame, entity: Entity, start_key: int = 0) -> tuple[DataFrame, int]:
    """``build_history`` plus its largest surrogate key."""
    spans = pin(counted_spans(changes, None).where(F.col("op").isin(*UPSERT_OPS)))
    return _keyed_versions(spans, entity, start_key)


def _keyed_versions(spans: DataFrame, entity: Entity, start_key: int) -> tuple[DataFrame, int]:
    """New versions numbered after ``start_key``, and the largest key afterwards.

    Only the columns that fix the order are sorted; the numbers then join the versions.
    """
    versions = spans.select(
        F.col("id").alias(entity.alternate_key),
        *attr_names(entity),
        "effective_date",
        "expiration_date",
        F.col("expiration_date").isNull().alias("is_current"),
    )
    order = ["effective_date", entity.alternate_key]
    numbers, n = counted_dense_keys(versions.select(*order), order, entity.surrogate_key, start_key)
    return versions.join(numbers, order).select(*dimension_columns(entity)), start_key + n


def applied_orders(changes: DataFrame) -> DataFrame:
    """The last order applied to each key: the state that makes re-applying a day a no-op."""
    out = changes.groupBy("id").agg(F.max(_order()).alias("_o"))
    return out.select("id", F.col("_o")["seq"].alias("seq"), F.col("_o")["seq_row"].alias("seq_row"))


def counted_spans(changes: DataFrame, applied: DataFrame | None) -> DataFrame:
    """Counted changes of any span of landing days on top of stored applied orders.

    Per key and day the last change counts unless it is not above both the key's
    stored order and every earlier day's in the span.  Each counted change gets
    ``effective_date`` (day after landing) and ``expiration_date`` (the next
    counted change's effective date in the span, else null).
    """
    net = last_change(changes, ("id", "dt"))
    earlier = Window.partitionBy("id").orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    net = net.withColumn("_prior", F.max(_order()).over(earlier))
    if applied is not None:
        # The applied orders hold every key ever seen; narrowing them to this span's
        # keys with a semi join (small build side) avoids shuffling the whole table.
        touched = applied.join(net.select("id").distinct(), "id", "left_semi")
        stored = touched.select("id", F.struct("seq", "seq_row").alias("_stored"))
        net = net.join(stored, "id", "left").withColumn("_prior", F.greatest("_prior", "_stored")).drop("_stored")
    kept = net.where(F.col("_prior").isNull() | (_order() > F.col("_prior"))).drop("_prior")
    by_key = Window.partitionBy("id").orderBy("dt")
    return kept.withColumn("effective_date", F.date_add("dt", 1)).withColumn(
        "expiration_date", F.lead("effective_date").over(by_key)
    )


def close_current(dimension: DataFrame, closes: DataFrame, entity: Entity) -> DataFrame:
    """Close current versions: ``closes`` has ``id`` and ``close_on``, one row per key.

    Only current rows take part in the join; closed history passes through untouched.
    """
    current = dimension.where(F.col("is_current"))
    history = dimension.where(~F.col("is_current") | F.col("is_current").isNull())
    hits = closes.select(F.col("id").alias(entity.alternate_key), F.col("close_on").alias("_close"))
    marked = current.join(hits, entity.alternate_key, "left")
    matched = F.col("_close").isNotNull()
    cols = []
    for c in dimension.columns:
        if c == "expiration_date":
            cols.append(F.when(matched, F.col("_close")).otherwise(F.col(c)).alias(c))
        elif c == "is_current":
            cols.append(F.when(matched, F.lit(False)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return history.unionByName(marked.select(*cols))


def first_close(spans: DataFrame) -> DataFrame:
    """Per key the effective date of its first counted change: when its current version closes."""
    return spans.groupBy("id").agg(F.min("effective_date").alias("close_on"))


def state_columns(entity: Entity) -> list[str]:
    """A dimension's state per key: the last applied order, and the current version if there is one."""
    return ["id", *ORDER, entity.surrogate_key, *attr_names(entity), "effective_date"]


def current_versions(state: DataFrame, entity: Entity) -> DataFrame:
    """The current versions that a dimension's state holds."""
    return state.where(F.col(entity.surrogate_key).isNotNull()).select(
        entity.surrogate_key,
        F.col("id").alias(entity.alternate_key),
        *attr_names(entity),
        "effective_date",
        F.lit(None).cast("date").alias("expiration_date"),
        F.lit(True).alias("is_current"),
    )


def apply_spans(state: DataFrame | None, spans: DataFrame, entity: Entity, start_key: int) -> tuple[DataFrame, DataFrame, int]:
    """Apply counted changes (see ``counted_spans``) to the state of the keys they may touch.

    Returns the new state, the versions that are closed for good and the largest surrogate
    key afterwards.  Applying a range of days at once equals applying its days in order:
    new versions are keyed after ``start_key`` in ``(effective_date, alternate key)`` order
    either way.
    """
    opened, last_key = _keyed_versions(spans.where(F.col("op").isin(*UPSERT_OPS)), entity, start_key)
    current = opened.where("is_current").withColumnRenamed(entity.alternate_key, "id").drop("expiration_date", "is_current")
    fresh = applied_orders(spans).join(current, "id", "left").select(*state_columns(entity))
    closed = opened.where("not is_current")
    if state is None:
        return fresh, closed, last_key
    touched = first_close(spans).withColumnRenamed("id", entity.alternate_key)
    ended = current_versions(state, entity).join(touched, entity.alternate_key)
    ended = ended.withColumn("expiration_date", F.col("close_on")).withColumn("is_current", F.lit(False))
    kept = state.join(spans.select("id").distinct(), "id", "left_anti")
    return kept.select(*state_columns(entity)).unionByName(fresh), closed.unionByName(ended.select(*closed.columns)), last_key


def stamp_versions(net: DataFrame, entity: Entity, attrs: Sequence[str] | None = None) -> DataFrame:
    """Net upserts of each day as new current versions with typed validity columns."""
    ups = net.where(F.col("op").isin(*UPSERT_OPS))
    return ups.select(
        F.col("id").alias(entity.alternate_key),
        "dt",
        *(attr_names(entity) if attrs is None else attrs),
        F.date_add("dt", 1).alias("effective_date"),
        F.lit(None).cast("date").alias("expiration_date"),
        F.lit(True).alias("is_current"),
    )


def point_in_time(facts: DataFrame, fact_key: str, on_date: str, dimension: DataFrame, entity: Entity) -> DataFrame:
    """Attach to each fact the version of its key valid on ``on_date`` (left join, one match at most).

    Versions and the days that facts ask about are put in one sequence per key, in which the
    last version is carried forward.  Days are asked about once however many facts fall on
    them, so a key has no more rows there than days, and the cost is facts plus versions,
    not their product.  Versions that open and close on the same day never match.
    """
    versions = dimension.select(F.col(entity.alternate_key).alias("_key"), F.col("effective_date").alias("_at"), F.struct(*dimension.columns).alias("_version"))
    asked = facts.select(F.col(fact_key).alias("_key"), F.col(on_date).alias("_at")).dropna().distinct()
    sequence = versions.unionByName(asked, allowMissingColumns=True)
    carried = F.last("_version", ignorenulls=True).over(Window.partitionBy("_key").orderBy("_at", F.col("_version").isNull()))
    found = sequence.withColumn("_valid", carried).where(F.col("_version").isNull())
    expires = F.col("_valid.expiration_date")
    found = found.where(F.col("_valid").isNotNull() & (expires.isNull() | (F.col("_at") < expires)))
    joined = facts.join(found, (F.col(fact_key) == F.col("_key")) & (F.col(on_date) == F.col("_at")), "left")
    return joined.select(*facts.columns, *[F.col("_valid")[c].alias(c) for c in dimension.columns if c != entity.alternate_key])
