"""Jobs that keep stored tables right over time, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import brute
from changehouse.operators import gold as G
from changehouse.operators.history import point_in_time
from changehouse.plans import dimensions, feed
from changehouse.plans.dimensions import messages, resync
from changehouse.plans.warehouse import Warehouse
from changehouse.specs import CUSTOMERS, PRODUCTS
from compare import rows, spark_rows

UTC = dt.timezone.utc


def _group(change):
    """A line's gold group and what it adds: (year, month, product), (lines, units, revenue)."""
    after = change["after"]
    if change["op"] == "d" or after.get("Status") == "cancelled":
        return None
    at = after.get("OrderedAt")
    day = None if at is None else (dt.datetime.fromtimestamp(at / 1000, UTC) - dt.timedelta(hours=7)).date()
    price, quantity = brute.decode_decimal(after.get("UnitPrice")), after.get("Quantity")
    key = (day and day.year, day and day.month, after.get("ProductID"))
    return key, (1, quantity or 0, (quantity or 0) * (price or Decimal(0)))


def _figures(changes, day):
    last = {}
    for c in changes:
        if c["dt"] <= day and (c["id"] not in last or (c["seq"], c["seq_row"]) > (last[c["id"]]["seq"], last[c["id"]]["seq_row"])):
            last[c["id"]] = c
    out = defaultdict(lambda: (0, 0, Decimal(0)))
    for c in last.values():
        if found := _group(c):
            out[found[0]] = tuple(a + b for a, b in zip(out[found[0]], found[1], strict=True))
    return out


def _daily_changes(changes):
    want, before = [], defaultdict(lambda: (0, 0, Decimal(0)))
    for day in sorted({c["dt"] for c in changes}):
        after = _figures(changes, day)
        for key in {*before, *after}:
            moved = tuple(a - b for a, b in zip(after[key], before[key], strict=True))
            if any(moved):
                want.append((day, *key, *moved))
        before = after
    return want


def _texts_about(wh, path):
    return wh.spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(path).toPandas().to_csv()


def test_resync_agrees_with_the_read(spark, odd):
    got = dimensions.dim_product_resync(spark, odd)
    read = {r["ID"]: r for r in brute.load(odd, "product_snapshots") if r["snapshot_id"] == 3}
    day = min(r["snapshot_at"] for r in read.values()).astimezone(UTC).date()
    old = brute.history([c for c in brute.changes(odd, "products") if c["dt"] < day and c["op"] != "r"], brute.product_attrs)
    names = ["product_name", "description", "price", "quantity_in_stock"]
    source = {i: tuple(r[k] for k in ("ProductName", "Description", "Price", "QuantityInStock")) for i, r in read.items()}
    held = {v["id"]: tuple(v[n] for n in names) for v in old if v["is_current"]}
    after, want = day + dt.timedelta(days=1), []
    for v in old:
        ends = v["is_current"] and source.get(v["id"]) != held[v["id"]]
        want.append((v["key"], v["id"], *[v[n] for n in names], v["effective_date"], after if ends else v["expiration_date"], v["is_current"] and not ends))
    fresh = sorted(i for i, values in source.items() if held.get(i) != values)
    want += [(len(old) + n, i, *source[i], after, None, True) for n, i in enumerate(fresh, 1)]
    assert rows(spark_rows(got)) == rows(want) and fresh


def test_resync_writes_only_what_differs(spark):
    wh = Warehouse.fresh(spark, "resync")
    kind = "id long, dt date, op string, seq long, seq_row int, product_name string, description string, price decimal(18,2), quantity_in_stock long"
    day = dt.date(2024, 1, 1)
    dimensions.apply_stored(wh, spark.createDataFrame([(i, day, "c", i, 0, f"p{i}", None, None, i) for i in range(60)], kind), PRODUCTS)
    source = [(i, f"p{i}", None, None, i + (i == 7)) for i in range(60)]
    read = spark.createDataFrame(source, "id long, product_name string, description string, price decimal(18,2), quantity_in_stock long")
    assert len(resync(wh, PRODUCTS, read, day)) == 1
    version = wh.dimension(PRODUCTS).latest()
    assert resync(wh, PRODUCTS, read, day) == [] and wh.dimension(PRODUCTS).latest() == version


@pytest.mark.parametrize("block", [2, 500])
def test_products_bought_together(spark, monkeypatch, block):
    monkeypatch.setattr(G, "BASKET_BLOCK", block)
    orders = {1: [1, 2, 3, 4, 5, 6, 7, 8, 9], 2: [1, 2], 3: [2, 1, 1], 4: [5], 5: [1, 9, 30]}
    lines = [(o, p, s) for o, ps in orders.items() for p in ps for s in ("paid", None)] + [(4, 1, "cancelled"), (None, 1, "paid"), (4, None, "paid")]
    got = G.bought_together(G.baskets(spark.createDataFrame(lines, "order_id long, product_id long, status string"))).collect()
    baskets = [set(p) for p in orders.values()]
    each = Counter(p for b in baskets for p in b)
    pairs = Counter(pair for b in baskets for pair in combinations(sorted(b), 2))
    assert {tuple(r)[:5] for r in got} == {(a, b, n, each[a], each[b]) for (a, b), n in pairs.items()} and len(got) == len(pairs)
    assert all(r.lift == pytest.approx(r.orders * 5 / (r.orders_a * r.orders_b)) for r in got)


def test_schema_drift(spark, odd):
    names = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    first, found = {}, defaultdict(set)
    for r in brute.load(odd, "cdc_messages"):
        key = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        first[key] = min(r["landed_at"], first.get(key, r["landed_at"]))
        try:
            whole = json.loads(r["value"] or "")
        except ValueError:
            continue
        if isinstance(whole, dict):
            env = whole["payload"] if whole.get("payload") is not None else whole
            for image in (env.get("before"), env.get("after")):
                for field, value in (image or {}).items():
                    found[r["topic"].split(".")[-1], field, names.get(type(value), "number")].add(key)
    want = []
    for what, keys in found.items():
        days = [first[k].astimezone(UTC).date() for k in keys]
        want.append((*what, len(keys), min(days), max(days)))
    assert rows(spark_rows(feed.schema_drift_report(spark, odd))) == rows(want)


def test_facts_of_a_busy_key_meet_versions_once_a_day(spark):
    day = dt.date(2024, 1, 1)
    versions = [(n, 17, "p", None, None, n, day + dt.timedelta(n), day + dt.timedelta(n + 1) if n < 29 else None, n == 29) for n in range(5, 30)]
    versions.append((99, 3, "q", None, None, 0, day, day, False))
    kind = "product_key long, product_alternate_key long, product_name string, description string, price decimal(18,2), quantity_in_stock long, effective_date date, expiration_date date, is_current boolean"
    facts = spark.range(4000).select("id", F.when(F.col("id") % 50 == 0, 3).when(F.col("id") % 51 > 0, 17).alias("product"), F.date_add(F.lit(day), (F.col("id") % 40).cast("int")).alias("at"))
    got = point_in_time(facts, "product", "at", spark.createDataFrame(versions, kind), PRODUCTS).collect()
    assert len(got) == 4000
    for r in got:
        n = (r["at"] - day).days
        assert r.product_key == (min(n, 29) if r["product"] == 17 and n >= 5 else None)
