"""Fields and value types that change images really carry, whatever the declared schemas name.

Messages are read as variants, which keep every field with its own type, so undeclared
fields and changed types show up without a list of what to look for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changehouse.operators.envelope import MESSAGE_KEY, one_document

_FIELDS = "map<string,variant>"


def _json_type(value: Column) -> Column:
    """The JSON name of a variant's type."""
    kind = F.schema_of_variant(value)
    named = F.create_map(*[F.lit(t) for pair in (("STRING", "string"), ("BOOLEAN", "boolean"), ("VOID", "null")) for t in pair])
    nested = F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
    return F.coalesce(F.try_element_at(named, kind), nested)


def image_fields(messages: DataFrame) -> DataFrame:
    """One row per table, field and JSON type found: ``messages``, ``first_dt`` and ``last_dt``.

    Copies of a message count once, on the day of the earliest landing, and so does a field
    that both images have.  Only a message that is one whole JSON object is looked at.
    """
    # The one-element generator keeps each message from being parsed again for every use.
    whole = messages.where(one_document(F.col("value"))).select(*MESSAGE_KEY, "landed_at", F.explode(F.array(F.try_parse_json("value"))).alias("v"))
    payload = F.try_variant_get("v", "$.payload", "variant")
    envelope = F.when(payload.isNotNull() & ~F.is_variant_null(payload), payload).otherwise(F.col("v"))
    images = [F.map_entries(F.try_variant_get(envelope, f"$.{image}", _FIELDS)) for image in ("before", "after")]
    entries = F.concat(*[F.coalesce(i, F.array().cast("array<struct<key:string,value:variant>>")) for i in images])
    typed = F.transform(entries, lambda e: F.struct(e["key"].alias("field"), _json_type(e["value"]).alias("json_type")))
    # The short list of fields stands for the message, so its text is not shuffled.
    landed = whole.select(*MESSAGE_KEY, "landed_at", F.array_sort(F.array_distinct(typed)).alias("fields"))
    once = landed.groupBy(*MESSAGE_KEY, "fields").agg(F.to_date(F.min("landed_at")).alias("dt"))
    table = F.element_at(F.split("topic", r"\."), -1).alias("table")
    return once.select(table, F.inline("fields"), "dt").groupBy("table", "field", "json_type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")
    )
