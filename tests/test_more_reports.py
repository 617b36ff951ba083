"""More jobs against plain-Python versions: capture, dimension reports, steps and lookups."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import brute
from changehouse.operators import envelope as E
from changehouse.plans import reports, steps
from changehouse.sources.files import MESSAGES_SCHEMA
from changehouse.specs import PRODUCTS
from compare import rows, spark_rows

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def product_dim(odd):
    return brute.history(brute.changes(odd, "products"), brute.product_attrs)


@pytest.fixture(scope="module")
def customer_dim(odd):
    return brute.history(brute.changes(odd, "customers"), brute.customer_attrs)


def test_snapshot_events_decode_back_to_the_read(spark, odd):
    events = reports.db_snapshot_changes(spark, odd, 1)
    stored = {r["ID"]: r for r in brute.load(odd, "product_snapshots") if r["snapshot_id"] == 1}
    got = events.collect()
    assert sorted(r["id"] for r in got) == sorted(stored)
    msgs = spark.createDataFrame(
        [("x", PRODUCTS.topic, 0, i, None, None, r["value"], None) for i, r in enumerate(got)], MESSAGES_SCHEMA
    )
    decoded = E.decode_messages(msgs, (PRODUCTS,)).collect()
    assert all(d["reason"] is None and d["op"] == "r" for d in decoded)
    for d in decoded:
        s = stored[d["id"]]
        assert brute.decode_decimal(d["after"]["Price"]) == s["Price"]
        assert (d["after"]["ProductName"], d["after"]["Description"], d["after"]["QuantityInStock"], d["after"]["SKUCode"]) == (
            s["ProductName"], s["Description"], s["QuantityInStock"], s["SKUCode"])
        assert d["seq"] == 1
    assert json.loads(got[0]["value"])["source"] == {"db": "commerce_db", "table": "products", "pos": 1}


def test_dimension_change_feed(spark, odd, product_dim):
    days = {v["effective_date"] for v in product_dim} | {v["expiration_date"] for v in product_dim if v["expiration_date"]}
    want = []
    for d in days:
        opened = sum(1 for v in product_dim if v["effective_date"] == d)
        closed = sum(1 for v in product_dim if v["expiration_date"] == d)
        starting = {v["id"] for v in product_dim if v["effective_date"] == d}
        deleted = len({v["id"] for v in product_dim if v["expiration_date"] == d} - starting)
        current = sum(1 for v in product_dim if v["effective_date"] <= d and (v["expiration_date"] is None or v["expiration_date"] > d))
        want.append((d, opened, closed, deleted, current))
    assert rows(spark_rows(reports.dimension_change_feed(spark, odd))) == rows(want)


def test_integrity_check(spark, odd):
    assert reports.dimension_integrity_check(spark, odd).count() == 0
    # a made-up broken dimension: key 1 has two current rows that overlap, key 2 a bad
    # interval and a wrong flag, key 3 reuses surrogate key 10
    d = dt.date
    broken = spark.createDataFrame(
        [
            (10, 1, d(2024, 1, 1), None, True),
            (11, 1, d(2024, 1, 5), None, True),
            (12, 2, d(2024, 1, 9), d(2024, 1, 3), True),
            (10, 3, d(2024, 1, 1), None, True),
            (13, 4, d(2024, 1, 1), d(2024, 1, 2), False),
            (14, 4, d(2024, 1, 2), None, True),
        ],
        "customer_key long, customer_alternate_key long, effective_date date, expiration_date date, is_current boolean",
    )
    got = rows(spark_rows(reports.dimension_integrity_check(spark, odd, broken)))
    want = rows([(1, "many_current", 2), (1, "overlap", 2), (2, "flag_mismatch", 1), (2, "bad_interval", 1),
                 (1, "duplicate_key", 1), (3, "duplicate_key", 1)])
    assert got == want


def _state(chs, ms):
    last = {}
    for c in chs:
        if c["env"]["source"]["ts_ms"] > ms:
            continue
        if c["id"] not in last or (c["seq"], c["seq_row"]) > (last[c["id"]]["seq"], last[c["id"]]["seq_row"]):
            last[c["id"]] = c
    return {i: c["after"] for i, c in last.items() if c["op"] != "d"}


def test_net_changes_between(spark, odd):
    chs = brute.changes(odd, "products")
    t0 = int(dt.datetime(2024, 1, 10, tzinfo=UTC).timestamp() * 1000)
    t1 = int(dt.datetime(2024, 1, 20, tzinfo=UTC).timestamp() * 1000)
    old, new = _state(chs, t0), _state(chs, t1)
    fields = ["ID", "ProductName", "Description", "Price", "QuantityInStock", "SKUCode"]
    want = []
    for k in set(old) | set(new):
        a, b = old.get(k), new.get(k)
        if a is None:
            op = "c"
        elif b is None:
            op = "d"
        elif [a.get(f) for f in fields] != [b.get(f) for f in fields]:
            op = "u"
        else:
            continue
        want.append((k, op, brute.decode_decimal(b.get("Price")) if b else None, b.get("QuantityInStock") if b else None))
    assert rows(spark_rows(reports.net_changes_between(spark, odd))) == rows(want)


def test_feed_completeness(spark, odd):
    snaps = brute.load(odd, "customer_snapshots")
    start = max(r["snapshot_at"] for r in snaps if r["snapshot_id"] == 1).timestamp() * 1000
    end = min(r["snapshot_at"] for r in snaps if r["snapshot_id"] == 2).timestamp() * 1000
    seen = {c["id"] for c in brute.changes(odd, "customers") if start <= c["env"]["source"]["ts_ms"] <= end}
    diff = reports.snapshot_diff_changes(spark, odd).select("id", "op").collect()
    want = [(r["id"], r["op"]) for r in diff if r["id"] not in seen]
    assert rows(spark_rows(reports.feed_completeness_check(spark, odd))) == rows(want)


def test_current_customer_levels(spark, odd, customer_dim):
    best = {}
    for r in brute.load(odd, "loyalty_levels"):
        key = (r["assigned_at"], r["level"] is not None, r["level"] or "")
        if r["customer_id"] not in best or key > best[r["customer_id"]][0]:
            best[r["customer_id"]] = (key, r["level"])
    ids = {r["level"]: r["id"] for r in steps.dim_level_build(spark, odd).collect()}
    want = []
    for v in customer_dim:
        if v["is_current"]:
            level = best.get(v["id"], (None, None))[1]
            want.append((v["id"], level, ids.get(level) if level is not None else None))
    assert rows(spark_rows(reports.current_customer_levels(spark, odd))) == rows(want)


def test_product_price_history(spark, odd, product_dim):
    by_key = defaultdict(list)
    for v in product_dim:
        by_key[v["id"]].append(v)
    want = []
    for k, vs in by_key.items():
        vs.sort(key=lambda v: v["effective_date"])
        prev = None
        for n, v in enumerate(vs, 1):
            change = v["price"] - prev if (prev is not None and v["price"] is not None) else None
            want.append((k, n, v["price"], prev, change, v["effective_date"], v["expiration_date"]))
            prev = v["price"]
    assert rows(spark_rows(reports.product_price_history(spark, odd))) == rows(want)


def test_invalid_attributes(spark, odd, product_dim, customer_dim):
    want = set()
    for v in product_dim:
        if v["is_current"]:
            if v["price"] is None:
                want.add(("product", v["id"], "null_price"))
            elif v["price"] < 0:
                want.add(("product", v["id"], "negative_price"))
            if v["quantity_in_stock"] is not None and v["quantity_in_stock"] < 0:
                want.add(("product", v["id"], "negative_stock"))
    for v in customer_dim:
        if v["is_current"]:
            if v["dob"] is not None and v["dob"] < dt.date(1900, 1, 1):
                want.add(("customer", v["id"], "dob_before_1900"))
            if v["dob"] is not None and v["dob"] > dt.date(2024, 2, 1):
                want.add(("customer", v["id"], "dob_in_future"))
            if v["email"] is not None and v["email"] != v["email"].strip(" "):
                want.add(("customer", v["id"], "email_untrimmed"))
            if not v["email"]:
                want.add(("customer", v["id"], "no_email"))
    got = spark_rows(reports.invalid_attribute_report(spark, odd))
    assert Counter(got) == Counter(want)


def test_scd2_steps_against_model(spark, odd):
    chs = brute.changes(odd, "products")
    day = max(c["dt"] for c in chs)
    target = brute.history([c for c in chs if c["dt"] < day], brute.product_attrs)
    applied = {}
    for c in chs:
        if c["dt"] < day:
            applied[c["id"]] = max(applied.get(c["id"], (-1, -1)), (c["seq"], c["seq_row"]))
    last = {}
    for c in chs:
        if c["dt"] == day and (c["id"] not in last or (c["seq"], c["seq_row"]) > (last[c["id"]]["seq"], last[c["id"]]["seq_row"])):
            last[c["id"]] = c
    counted = {i: c for i, c in last.items() if (c["seq"], c["seq_row"]) > applied.get(i, (-1, -1))}
    close = day + dt.timedelta(days=1)

    def closed(keys):
        out = []
        for v in target:
            hit = v["is_current"] and v["id"] in keys
            out.append((v["key"], v["id"], v["price"], v["effective_date"], close if hit else v["expiration_date"],
                        False if hit else v["is_current"]))
        return out

    assert rows(spark_rows(steps.scd2_expire(spark, odd, day))) == rows(closed(set(counted)))
    ups = sorted(i for i, c in counted.items() if c["op"] != "d")
    top = max((v["key"] for v in target), default=0)
    applied_rows = [(k, i, p, None, e, x, c) for k, i, p, e, x, c in closed(set(ups))]
    qty = {v["key"]: v["quantity_in_stock"] for v in target}
    applied_rows = [(k, i, p, qty[k], e, x, c) for k, i, p, _, e, x, c in applied_rows]
    for n, i in enumerate(ups, 1):
        a = brute.product_attrs(counted[i]["after"])
        applied_rows.append((top + n, i, a["price"], a["quantity_in_stock"], close, None, True))
    assert rows(spark_rows(steps.scd2_apply(spark, odd, day))) == rows(applied_rows)
    assert len(applied_rows) == len(target) + len(ups)


def test_segment_revenue(spark, odd, customer_dim):
    seg = {r["customer_alternate_key"]: r["value"] for r in reports.lookup_enrich(spark, odd).collect()}
    lines = [r for r in reports.order_items_current(spark, odd).collect() if r["status"] != "cancelled"]
    groups = defaultdict(list)
    for ln in lines:
        groups[seg.get(ln["customer_id"])].append(ln)
    want = []
    for s, ls in groups.items():
        amounts = [ln["quantity"] * ln["unit_price"] for ln in ls if ln["unit_price"] is not None and ln["quantity"] is not None]
        want.append((s, len(ls), len({ln["customer_id"] for ln in ls if ln["customer_id"] is not None}),
                     sum(amounts, Decimal(0)) if amounts else None))
    assert rows(spark_rows(reports.customer_segment_revenue(spark, odd))) == rows(want)
