"""SQL over the warehouse: views, dimensions as of a day, and the queries kept here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import brute
from changehouse.plans import sql
from changehouse.plans.dimensions import messages
from compare import rows, spark_rows


def _on(versions, day):
    return [v for v in versions if v["effective_date"] <= day and (v["expiration_date"] is None or v["expiration_date"] > day)]


def test_stock_value_of_every_day(spark, odd):
    versions = brute.history(brute.changes(odd, "products"), brute.product_attrs)
    day = min(v["effective_date"] for v in versions)
    last = max(d for v in versions for d in (v["effective_date"], v["expiration_date"]) if d)
    want = []
    while day <= last:
        live = _on(versions, day)
        value = sum(((v["quantity_in_stock"] or 0) * (v["price"] or 0) for v in live), Decimal(0))
        want.append((day, len(live), sum(v["quantity_in_stock"] or 0 for v in live), value))
        day += dt.timedelta(days=1)
    assert rows(spark_rows(sql.stock_value_daily(spark, odd))) == rows(want)
