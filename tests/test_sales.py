"""Sales facts, audits and scores, and histories of lines and messages, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pytest

import brute
from changehouse.plans import dimensions, feed, reports
from compare import rows, spark_rows

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1)


def _utc(millis):
    return None if millis is None else EPOCH + dt.timedelta(milliseconds=millis) - dt.timedelta(hours=7)


def _last(changes):
    last = {}
    for c in sorted(changes, key=lambda c: (c["seq"], c["seq_row"])):
        last[c["id"]] = c
    return last


def _line(after):
    return {
        "order_id": after.get("OrderID"), "customer_id": after.get("CustomerID"), "product_id": after.get("ProductID"),
        "quantity": after.get("Quantity"), "unit_price": brute.decode_decimal(after.get("UnitPrice")), "status": after.get("Status"),
        "at": _utc(after.get("OrderedAt")),
    }


@pytest.fixture(scope="module")
def lines(odd):
    return {i: _line(c["after"]) for i, c in _last(brute.changes(odd, "order_items")).items() if c["op"] != "d"}


def test_order_line_history(spark, odd):
    spans = brute.history(brute.changes(odd, "order_items"), _line)
    want = [(v["key"], v["id"], *[v[k] for k in ("order_id", "customer_id", "product_id", "quantity", "unit_price", "status", "at")],
             v["effective_date"], v["expiration_date"], v["is_current"]) for v in spans]
    assert rows(spark_rows(dimensions.order_line_history(spark, odd))) == rows(want)


def test_customer_messages_with_their_outcome(spark, odd):
    first, seen = {}, {}
    for r in brute.load(odd, "cdc_messages"):
        if r["topic"].endswith(".customers"):
            key = (r["kafka_partition"], r["kafka_offset"])
            reason, env = brute.classify(r["value"], "customers")
            if reason != "tombstone":  # a copy that lost its text does not count
                first[key] = min(r["landed_at"], first.get(key, r["landed_at"]))
                i = json.loads(r["msg_key"] or "{}").get("ID") if reason else ((env.get("after") or {}).get("ID") or env["before"]["ID"])
                seen[key] = (reason or "silver", r["value"] if reason else None, i, None if reason else env["source"]["pos"])
    got = feed.silver_customer_history(spark, odd)
    want = [(*k, *v, first[k].astimezone(UTC).date()) for k, v in seen.items()]
    assert rows(spark_rows(got.select("kafka_partition", "kafka_offset", "outcome", "raw", "id", "seq", "dt"))) == rows(want)
    refused = got.where("outcome != 'silver'").drop("kafka_partition", "kafka_offset", "outcome", "raw", "id", "dt").collect()
    assert refused and all(v is None for r in refused for v in r)
    some = next(v[2] for v in seen.values())
    assert feed.silver_customer_history(spark, odd, some).count() == sum(v[2] == some for v in seen.values())


@pytest.mark.parametrize("instant", ["2024-01-16 00:00:00", "2030-01-01 00:00:00"])
def test_source_tables_at_an_instant(spark, odd, instant):
    until = (dt.datetime.fromisoformat(instant) - EPOCH) / dt.timedelta(milliseconds=1)
    want = []
    for table in brute.ROW_TYPES:
        last = _last([c for c in brute.changes(odd, table) if c["env"]["source"]["ts_ms"] <= until])
        want += [(table, i, c["seq"], c["seq_row"]) for i, c in last.items() if c["op"] != "d"]
    assert rows(spark_rows(feed.source_restore(spark, odd, instant))) == rows(want)


def test_prices_charged_and_listed(spark, odd, lines):
    changes = defaultdict(list)
    for c in brute.changes(odd, "products"):
        changes[c["id"]].append((c["seq"], c["seq_row"], c))
    want = []
    for i, line in lines.items():
        at = None if line["at"] is None else (line["at"] - EPOCH) / dt.timedelta(milliseconds=1)
        before = [] if at is None else [c for c in changes[line["product_id"]] if c[2]["env"]["source"]["ts_ms"] <= at]
        listing = max(before, key=lambda c: c[:2])[2] if before else None
        listed = listing is not None and listing["op"] != "d"
        price = brute.decode_decimal(listing["after"].get("Price")) if listed else None
        known = None not in (price, line["unit_price"], line["quantity"])
        want.append((i, line["product_id"], line["at"], line["unit_price"], listed, price, line["quantity"] * (line["unit_price"] - price) if known else None))
    assert rows(spark_rows(reports.order_price_audit(spark, odd))) == rows(want)


def test_customers_scored_by_fifths(spark, odd, lines):
    groups = defaultdict(list)
    for line in lines.values():
        if line["status"] != "cancelled" and line["customer_id"] is not None:
            groups[line["customer_id"]].append(line)
    values = {}
    for c, own in groups.items():
        days = [x["at"].date() for x in own if x["at"]]
        revenue = sum(((x["quantity"] or 0) * (x["unit_price"] or 0) for x in own), Decimal(0))
        values[c] = (max(days, default=None), len({x["order_id"] for x in own} - {None}), revenue)
    low = [sorted(v[k] or (dt.date.min if k == 0 else 0) for v in values.values()) for k in range(3)]
    want = [(c, *v, *[1 + 5 * low[k].index(v[k] or (dt.date.min if k == 0 else 0)) // len(values) for k in range(3)]) for c, v in values.items()]
    assert rows(spark_rows(reports.customer_value_scores(spark, odd))) == rows(want)


def test_sales_facts_have_keys(spark, odd, lines):
    keys = {}
    for table, column, attrs in (("customers", "customer_id", brute.customer_attrs), ("products", "product_id", brute.product_attrs)):
        versions = defaultdict(list)
        dim = brute.history(brute.changes(odd, table), attrs)
        for v in dim:
            versions[v["id"]].append((v["effective_date"], v["key"]))
        unknown = sorted({x[column] for x in lines.values()} - set(versions) - {None})
        for n, i in enumerate(unknown, len(dim) + 1):
            versions[i].append((dt.date.min, n))
        keys[column] = versions

    def key(line, column):
        if line[column] is None:
            return None
        versions = sorted(keys[column][line[column]])
        begun = [k for d, k in versions if line["at"] and d <= line["at"].date()]
        return begun[-1] if begun else versions[0][1]

    want = [(i, x["order_id"], key(x, "customer_id"), key(x, "product_id"), x["at"] and f"{x['at']:%Y%m%d}", x["quantity"], x["unit_price"]) for i, x in lines.items()]
    assert rows(spark_rows(reports.sales_star_load(spark, odd))) == rows(want)
