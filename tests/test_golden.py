"""A small hand-written product history, applied in one pass and day by day.

The messages are made up for the test: one key is snapshotted, updated, updated
again by a stale change; one is superseded on its first day, soft-deleted and
re-created; one is created and deleted on the same day; one delete names a key
that never existed; one update lands twice.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changehouse.operators import history as H
from changehouse.plans.dimensions import apply_stored
from changehouse.plans.warehouse import Warehouse
from changehouse.sources.files import MESSAGES_SCHEMA
from changehouse.specs import PRODUCTS

UTC = dt.timezone.utc

# (id, seq, landing day, op, price)
CASES = [
    (1, 1, "2024-01-01", "r", "10.00"),
    (2, 2, "2024-01-01", "c", "20.00"),
    (2, 3, "2024-01-01", "u", "21.00"),
    (3, 4, "2024-01-01", "c", "30.00"),
    (3, 5, "2024-01-01", "d", None),
    (1, 7, "2024-01-02", "u", "12.00"),
    (2, 8, "2024-01-02", "d", None),
    (9, 9, "2024-01-02", "d", None),
    (1, 6, "2024-01-03", "u", "11.00"),
    (2, 10, "2024-01-03", "c", "22.00"),
]

EXPECTED = [
    (1, 1, Decimal("10.00"), dt.date(2024, 1, 2), dt.date(2024, 1, 3), False),
    (2, 2, Decimal("21.00"), dt.date(2024, 1, 2), dt.date(2024, 1, 3), False),
    (3, 1, Decimal("12.00"), dt.date(2024, 1, 3), None, True),
    (4, 2, Decimal("22.00"), dt.date(2024, 1, 4), None, True),
]


def _price(text):
    if text is None:
        return None
    n = int(Decimal(text) * 100)
    return base64.b64encode(n.to_bytes(max(1, (n.bit_length() + 8) // 8), "big", signed=True)).decode()


def _image(i, price):
    return {"ID": i, "ProductName": f"p{i}", "Description": None, "Price": _price(price), "QuantityInStock": 1}


def messages(spark):
    rows = []
    for offset, (i, seq, day, op, price) in enumerate(CASES):
        after = None if op == "d" else _image(i, price)
        before = _image(i, "1.00") if op in ("u", "d") else None
        env = {"before": before, "after": after, "op": op, "ts_ms": 1704067200000 + seq,
               "source": {"db": "commerce_db", "table": "products", "pos": seq, "row": 0, "ts_ms": 1704067200000}}
        landed = dt.datetime.fromisoformat(day).replace(hour=12, tzinfo=UTC)
        value = json.dumps(env) if offset % 2 else json.dumps({"schema": {}, "payload": env})
        rows.append((f"products/{day}/{offset}.json", PRODUCTS.topic, 0, offset, landed, json.dumps({"ID": i}), value, landed))
        if seq == 7:  # the same message landed again under another object key
            rows.append((f"products/{day}/{offset}b.json", PRODUCTS.topic, 0, offset, landed, "{}", value,
                         landed + dt.timedelta(minutes=5)))
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def _visible(dim):
    return sorted(
        tuple(r)
        for r in dim.select("product_key", "product_alternate_key", "price", "effective_date", "expiration_date",
                            "is_current").collect()
    )


def test_one_pass(spark):
    changes = H.dimension_changes(messages(spark), PRODUCTS)
    assert _visible(H.build_history(changes, PRODUCTS)) == EXPECTED


def test_day_by_day_and_rerun(spark):
    changes = H.dimension_changes(messages(spark), PRODUCTS).cache()
    wh = Warehouse.fresh(spark, "golden")
    for day in ("2024-01-01", "2024-01-02", "2024-01-03"):
        todays = changes.where(F.col("dt") == F.lit(day))
        for _ in range(2):  # the second application of a day must change nothing
            apply_stored(wh, todays, PRODUCTS)
    assert _visible(wh.dimension(PRODUCTS).read()) == EXPECTED


@pytest.mark.parametrize("day, expected_keys", [("2024-01-01", [1, 2]), ("2024-01-02", [1])])
def test_initial_day(spark, day, expected_keys):
    changes = H.dimension_changes(messages(spark), PRODUCTS).where(F.col("dt") == F.lit(day))
    dim = H.build_history(changes, PRODUCTS).collect()
    assert [r["product_key"] for r in sorted(dim)] == list(range(1, len(expected_keys) + 1))
    assert sorted(r["product_alternate_key"] for r in dim) == expected_keys
