"""Feed-level jobs against plain-Python versions over the odd tables."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import brute
from changehouse.operators import envelope as E
from changehouse.plans import dimensions, feed, silver, steps
from changehouse.specs import ENTITIES
from compare import rows, spark_rows

HCM = dt.timedelta(hours=7)


def _net(chs):
    net = {}
    counts = Counter()
    for c in chs:
        k = (c["id"], c["dt"])
        counts[k] += 1
        if k not in net or (c["seq"], c["seq_row"]) > (net[k]["seq"], net[k]["seq_row"]):
            net[k] = c
    return net, counts


def test_latest_per_key(spark, odd):
    net, counts = _net(brute.changes(odd, "products"))
    want = []
    for (i, d), c in net.items():
        a = c["after"] or {}
        want.append((i, d, c["op"], c["seq"], c["seq_row"], brute.decode_decimal(a.get("Price")), a.get("QuantityInStock"),
                     counts[(i, d)]))
    assert rows(spark_rows(feed.cdc_latest_per_key(spark, odd))) == rows(want)


def test_stale_changes(spark, odd):
    want = []
    for table in ("products", "customers"):
        net, _ = _net(brute.changes(odd, table))
        by_id = defaultdict(list)
        for (i, d), c in net.items():
            by_id[i].append(c)
        for cs in by_id.values():
            cs.sort(key=lambda c: c["dt"])
            best = None
            for c in cs:
                order = (c["seq"], c["seq_row"])
                if best is not None and order <= best:
                    want.append((table, c["id"], c["dt"], c["seq"], c["seq_row"], c["op"], best[0]))
                best = order if best is None else max(best, order)
    assert rows(spark_rows(feed.stale_changes(spark, odd))) == rows(want)


def test_surrogate_keys(spark, odd):
    ups = [c for c in brute.changes(odd, "customers") if c["op"] != "d"]
    net, _ = _net(ups)
    ordered = sorted(net, key=lambda k: (k[1], k[0]))
    want = [(i, d, n) for n, (i, d) in enumerate(ordered, 1)]
    assert rows(spark_rows(steps.surrogate_keys(spark, odd))) == rows(want)


def test_unwrapped_images_keep_their_fields(spark, odd):
    got = {(r["topic"], r["seq"], r["seq_row"]): r for r in feed.cdc_unwrap(spark, odd).collect()}
    for table in ("customers", "products", "order_items"):
        for c in brute.changes(odd, table):
            r = got[(f"sales.commerce_db.{table}", c["seq"], c["seq_row"])]
            for side in ("before", "after"):
                text = r[f"{side}_json"]
                assert (None if text is None else json.loads(text)) == c[side]
            assert (r["id"], r["op"], r["dt"]) == (c["id"], c["op"], c["dt"])


def test_status_transitions(spark, odd):
    pairs = defaultdict(list)
    for c in brute.changes(odd, "order_items"):
        if c["op"] == "u":
            pairs[(c["before"].get("Status"), c["after"].get("Status"))].append(c["id"])
    want = [(a, b, len(ids), len(set(ids))) for (a, b), ids in pairs.items()]
    assert rows(spark_rows(feed.order_status_transitions(spark, odd))) == rows(want)


def test_approximations_within_bounds(spark, odd):
    exact = defaultdict(set)
    lags = defaultdict(list)
    for table in ("customers", "products", "order_items"):
        for c in brute.changes(odd, table):
            exact[(table, c["dt"])].add(c["id"])
    for r in feed.approx_distinct_changed_keys(spark, odd).collect():
        n = len(exact[(r["table"], r["dt"])])
        assert abs(r["approx_keys"] - n) <= max(0.05 * n, 0 if n >= 100 else 1)
    ch = E.valid_changes(dimensions.messages(spark, odd), ENTITIES, ["table", "source_ts_ms"])
    for r in ch.select("table", (F.unix_millis("landed_at") - F.col("source_ts_ms")).alias("lag")).collect():
        lags[r["table"]].append(r["lag"])
    for r in feed.approx_landing_lag_quantiles(spark, odd).collect():
        values = sorted(lags[r["table"]])
        n = len(values)
        for q, got in ((0.5, r["p50_ms"]), (0.95, r["p95_ms"]), (0.99, r["p99_ms"])):
            assert got in values
            target = math.ceil(q * n)
            lo, hi = values.index(got) + 1, n - values[::-1].index(got)
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * n


def test_uuid_keys_unique(spark, odd):
    got = steps.uuid_keys(spark, odd).collect()
    ids = [r["row_id"] for r in got]
    assert len(ids) == len(set(ids)) == len(brute.load(odd, "loyalty_levels"))
    assert all(len(i) == 36 and i.count("-") == 4 for i in ids)


def test_order_item_silver_day(spark, odd):
    chs = brute.changes(odd, "order_items")
    day = max(c["dt"] for c in chs)
    want = []
    for c in chs:
        if c["dt"] != day:
            continue
        a, b = c["after"] or {}, c["before"] or {}
        at = a.get("OrderedAt")
        want.append((c["id"], a.get("OrderID"), a.get("CustomerID"), a.get("ProductID"), a.get("Quantity"),
                     brute.decode_decimal(a.get("UnitPrice")), a.get("Status"), b.get("Status"), b.get("Quantity"),
                     None if at is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=at) - HCM,
                     c["op"], c["seq"], c["seq_row"], c["dt"]))
    assert rows(spark_rows(silver.bronze_to_silver_order_items(spark, odd, day))) == rows(want)
