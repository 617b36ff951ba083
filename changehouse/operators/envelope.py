"""Change envelopes: parse, validate, classify and de-duplicate landed messages.

A landed message holds one capture envelope as JSON text, either bare
(``{"before", "after", "source", "op", "ts_ms"}``) or wrapped as
``{"schema": ..., "payload": <envelope>}``.  It is parsed once with a declared
schema (no inference pass) that covers both shapes, and classified:

* tombstone: SQL null, empty text, the text ``null`` or a null payload; dropped silently;
* ``corrupt_json``: the text is not one JSON object and nothing else;
* ``bad_type``: a declared field has another JSON type (a string ``ID``, a number as a name);
* ``unknown_op``: ``op`` is not ``r``, ``c``, ``u`` or ``d``;
* ``missing_image``: no after-image for ``r``/``c``/``u``, no before-image for ``d``;
* ``null_key``: neither image carries the key.

The first matching reason wins.  A message can land more than once (same topic,
partition and offset under another object key); each message counts once and
belongs to the UTC day of its earliest landing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changehouse.specs import ENTITIES, Entity, union_row_type

MESSAGE_KEY = ("topic", "kafka_partition", "kafka_offset")
UPSERT_OPS = ("r", "c", "u")
KNOWN_OPS = ("r", "c", "u", "d")
TOMBSTONE = "tombstone"
REASONS = ("corrupt_json", "bad_type", "unknown_op", "missing_image", "null_key")

_CORRUPT = "_corrupt_record"
_JSON_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}

SOURCE_TYPE = T.StructType(
    [
        T.StructField("db", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("row", T.IntegerType()),
    ]
)


def envelope_type(row: T.StructType) -> T.StructType:
    """The envelope with both images typed as ``row``."""
    return T.StructType(
        [
            T.StructField("before", row),
            T.StructField("after", row),
            T.StructField("source", SOURCE_TYPE),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
        ]
    )


def message_type(row: T.StructType) -> T.StructType:
    """A landed message: a bare envelope, or one wrapped in ``payload``."""
    env = envelope_type(row)
    return T.StructType(
        list(env.fields)
        + [T.StructField("payload", env), T.StructField(_CORRUPT, T.StringType())]
    )


def one_document(value: Column) -> Column:
    """Whether the text is a single JSON value; parsing alone stops at the end of the first one."""
    return F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2


def _untyped_text(value: Column, row: T.StructType) -> Column:
    """Whether an image holds something else than text in a text field.

    The parser turns any JSON value into text, so the fields are looked at once more, but
    only in messages where one of their names is followed by neither a quote nor null.
    """
    names = [f.name for f in row.fields if isinstance(f.dataType, T.StringType)]
    suspect = value.rlike(r"""[{,]\s*"(?:%s)"\s*:\s*(?!["\s]|null)""" % "|".join(names))
    whole = F.try_parse_json(value)

    def wrong(image: str) -> Column:
        objects = [F.try_variant_get(whole, f"$.{path}{image}", "map<string,variant>") for path in ("payload.", "")]
        fields = F.map_entries(F.coalesce(*objects))
        return F.exists(fields, lambda f: f["key"].isin(names) & ~F.schema_of_variant(f["value"]).isin("STRING", "VOID"))

    return suspect & (F.coalesce(wrong("before"), F.lit(False)) | F.coalesce(wrong("after"), F.lit(False)))


def _topics(entities: Iterable[Entity]) -> list[str]:
    return [e.topic for e in entities]


def decode_messages(
    messages: DataFrame, entities: tuple[Entity, ...] = ENTITIES, filter_topics: bool = True
) -> DataFrame:
    """Parse every message of the given entities' topics and classify it.

    Adds ``reason`` (null for a valid change, ``tombstone``, or one of
    ``REASONS``) and the change columns: ``table``, ``db``, ``id``, ``op``,
    ``seq``, ``seq_row``, ``ts_ms``, ``source_ts_ms``, ``is_snapshot``,
    ``before`` and ``after`` (images typed by the entities' declared row type).
    """
    row = union_row_type(entities)
    df = messages.where(F.col("topic").isin(_topics(entities))) if filter_topics else messages
    parsed = F.from_json(
        F.col("value"), message_type(row), _JSON_OPTIONS
    )
    # One parse per message: the parsed struct comes out of a one-element generator,
    # so filters on its fields stay above it instead of being pushed down with a
    # copy of the parse expression.
    df = df.select("*", F.explode(F.array(parsed)).alias("_m"))
    m = F.col("_m")
    bare = F.struct(*[m[f].alias(f) for f in ("before", "after", "source", "op", "ts_ms")])
    env = F.when(m["payload"].isNotNull(), m["payload"]).otherwise(bare)
    df = df.withColumn("_e", env)
    e = F.col("_e")
    corrupt = m[_CORRUPT]
    op = e["op"]
    key = F.coalesce(e["after"]["ID"], e["before"]["ID"])
    as_map = F.from_json(F.col("value"), "map<string,string>", {"allowSingleQuotes": "false"})
    trimmed = F.trim(F.col("value"))
    null_payload = (
        corrupt.isNull()
        & op.isNull()
        & e["before"].isNull()
        & e["after"].isNull()
        & e["source"].isNull()
        & m["payload"].isNull()
        & F.coalesce(F.map_contains_key(as_map, "payload"), F.lit(False))
    )
    tombstone = F.col("value").isNull() | trimmed.isin("", "null") | m.isNull() | null_payload
    reason = (
        F.when(tombstone, F.lit(TOMBSTONE))
        .when((corrupt.isNotNull() & as_map.isNull()) | ~F.coalesce(one_document(F.col("value")), F.lit(False)), F.lit("corrupt_json"))
        .when(corrupt.isNotNull() | _untyped_text(F.col("value"), row), F.lit("bad_type"))
        .when(op.isNull() | ~op.isin(*KNOWN_OPS), F.lit("unknown_op"))
        .when(
            (op.isin(*UPSERT_OPS) & e["after"].isNull()) | ((op == "d") & e["before"].isNull()),
            F.lit("missing_image"),
        )
        .when(key.isNull(), F.lit("null_key"))
    )
    return df.select(
        *[c for c in messages.columns if c != "_m"],
        reason.alias("reason"),
        e["source"]["table"].alias("table"),
        e["source"]["db"].alias("db"),
        key.alias("id"),
        op.alias("op"),
        e["source"]["pos"].alias("seq"),
        e["source"]["row"].alias("seq_row"),
        e["ts_ms"].alias("ts_ms"),
        e["source"]["ts_ms"].alias("source_ts_ms"),
        (e["source"]["snapshot"] == "true").alias("is_snapshot"),
        e["before"].alias("before"),
        e["after"].alias("after"),
    )


def first_landing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Count each message once: one row per message key with its earliest landing.

    ``columns`` are taken from the message (all copies agree on them); ``dt`` is
    the UTC day of the earliest ``landed_at``.  Grouping on the key together with
    those columns keeps the aggregation buffer fixed-width, so Spark combines
    copies map-side before the shuffle.
    """
    cols = [c for c in columns if c not in MESSAGE_KEY and c != "landed_at"]
    out = df.groupBy(*MESSAGE_KEY, *cols).agg(F.min("landed_at").alias("landed_at"))
    return out.withColumn("dt", F.to_date("landed_at"))


CHANGE_COLUMNS = (
    "table",
    "db",
    "id",
    "op",
    "seq",
    "seq_row",
    "ts_ms",
    "source_ts_ms",
    "is_snapshot",
    "before",
    "after",
)


def valid_changes(
    messages: DataFrame,
    entities: tuple[Entity, ...] = ENTITIES,
    columns: Iterable[str] = CHANGE_COLUMNS,
) -> DataFrame:
    """Valid, distinct changes: one row per message with the requested change columns and ``dt``."""
    cols = list(columns)
    decoded = decode_messages(messages, entities)
    valid = decoded.where(F.col("reason").isNull()).select(*MESSAGE_KEY, *cols, "landed_at")
    return first_landing(valid, cols)


def landed_changes(
    messages: DataFrame, entities: tuple[Entity, ...] = ENTITIES, columns: Iterable[str] = CHANGE_COLUMNS
) -> DataFrame:
    """Valid changes, one row per landed copy, ``dt`` the copy's own landing day.

    For results that keep only the highest-ordered change of a key, or only ask
    whether a change exists, copies change nothing (they repeat a change with the
    same order), so the de-duplication shuffle is skipped.
    """
    cols = list(columns)
    decoded = decode_messages(messages, entities)
    return decoded.where(F.col("reason").isNull()).select(*cols, F.to_date("landed_at").alias("dt"))


def entity_changes(messages: DataFrame, entity: Entity, columns: Iterable[str] = CHANGE_COLUMNS) -> DataFrame:
    """Valid, distinct changes of one entity, images typed by its row type."""
    return valid_changes(messages, (entity,), columns)


def rejects(messages: DataFrame, entities: tuple[Entity, ...] = ENTITIES) -> DataFrame:
    """Unusable messages, once per message key, with their raw text and reason."""
    decoded = decode_messages(messages, entities)
    bad = decoded.where(F.col("reason").isNotNull() & (F.col("reason") != TOMBSTONE))
    out = bad.groupBy(*MESSAGE_KEY, F.col("value").alias("raw"), "reason").agg(
        F.min("landed_at").alias("landed_at")
    )
    return out.withColumn("dt", F.to_date("landed_at"))


def image_json(value: Column) -> tuple[Column, Column]:
    """The before and after image objects of a message as compact JSON text (null when absent).

    The images are re-serialised with exactly the fields they were sent with,
    whichever envelope shape the message has.
    """
    raw = F.from_json(value, "before string, after string, payload struct<before: string, after: string>")
    wrapped = raw["payload"].isNotNull()
    before = F.when(wrapped, raw["payload"]["before"]).otherwise(raw["before"])
    after = F.when(wrapped, raw["payload"]["after"]).otherwise(raw["after"])
    return before, after


def redeliveries(messages: DataFrame) -> DataFrame:
    """One row per message key over all landed rows, with its first landing and copy count.

    Copies agree on key, value and broker time; where a copy lost a value, a
    non-null one is taken.
    """
    first = F.min(F.struct("landed_at", "object_key"))
    return messages.groupBy(*MESSAGE_KEY).agg(
        F.any_value(F.col("msg_key"), True).alias("msg_key"),
        F.any_value(F.col("value"), True).alias("value"),
        F.any_value(F.col("kafka_ts"), True).alias("kafka_ts"),
        first["object_key"].alias("first_object_key"),
        first["landed_at"].alias("first_landed_at"),
        F.count(F.lit(1)).alias("copies"),
    )
