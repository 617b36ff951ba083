"""Multiset comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("cdc_messages", "customer_snapshots", "product_snapshots", "loyalty_levels", "lookup_replies")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows(seq) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in seq)


def duck(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con.sql(sql).fetchall()


def spark_rows(df) -> list[tuple]:
    """Collect with timestamps as UTC wall clock, independent of the Python process zone."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "timestamp":
            from pyspark.sql import functions as F

            cols.append(F.col(f.name).cast("timestamp_ntz").alias(f.name))
        else:
            cols.append(f.name)
    return [tuple(r) for r in df.select(*cols).collect()]
