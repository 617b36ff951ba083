"""Report, gold and enrichment jobs against plain-Python versions over the odd tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import brute
from changehouse.plans import feed, reports
from compare import rows, spark_rows

HCM = dt.timedelta(hours=7)


def _sum(values):
    """SQL sum: null when there is nothing to add."""
    values = list(values)
    return sum(values, Decimal(0)) if values else None


def _latest(chs, key=lambda c: c["id"]):
    out = {}
    for c in chs:
        k = key(c)
        if k not in out or (c["seq"], c["seq_row"]) > (out[k]["seq"], out[k]["seq_row"]):
            out[k] = c
    return out


@pytest.fixture(scope="module")
def order_lines(odd):
    lines = {}
    for i, c in _latest(brute.changes(odd, "order_items")).items():
        if c["op"] == "d":
            continue
        a = c["after"]
        at = a.get("OrderedAt")
        lines[i] = {
            "order_item_id": i, "order_id": a.get("OrderID"), "customer_id": a.get("CustomerID"),
            "product_id": a.get("ProductID"), "quantity": a.get("Quantity"),
            "unit_price": brute.decode_decimal(a.get("UnitPrice")), "status": a.get("Status"),
            "ordered_at_utc": None if at is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=at) - HCM,
        }
    return lines


@pytest.fixture(scope="module")
def product_dim(odd):
    return brute.history(brute.changes(odd, "products"), brute.product_attrs)


@pytest.fixture(scope="module")
def customer_dim(odd):
    return brute.history(brute.changes(odd, "customers"), brute.customer_attrs)


def test_order_items_current(spark, odd, order_lines):
    got = rows(spark_rows(reports.order_items_current(spark, odd)))
    want = rows(tuple(v.values()) for v in order_lines.values())
    assert got == want


def _version_at(dim, pid, day):
    for v in dim:
        if v["id"] == pid and v["effective_date"] <= day and (v["expiration_date"] is None or day < v["expiration_date"]):
            return v
    return None


def test_point_in_time(spark, odd, order_lines, product_dim):
    want = []
    for line in order_lines.values():
        day = line["ordered_at_utc"].date() if line["ordered_at_utc"] else None
        v = _version_at(product_dim, line["product_id"], day) if day else None
        want.append((line["order_item_id"], line["product_id"], day, v and v["key"], v and v["price"]))
    assert rows(spark_rows(reports.scd2_point_in_time(spark, odd))) == rows(want)


def test_gold_sales_summary(spark, odd, order_lines, product_dim):
    groups = defaultdict(list)
    for line in order_lines.values():
        if line["status"] == "cancelled":
            continue
        day = line["ordered_at_utc"].date()
        groups[(day.year, day.month, line["product_id"])].append((line, day, _version_at(product_dim, line["product_id"], day)))
    want = []
    for (y, m, pid), items in groups.items():
        matched = [(d, v) for _, d, v in items if v is not None]
        name = max(matched, key=lambda t: t[0])[1]["product_name"] if matched else None
        revenue = _sum(ln["quantity"] * ln["unit_price"] for ln, _, _ in items
                       if ln["unit_price"] is not None and ln["quantity"] is not None)
        want.append((y, m, dt.date(y, m, 1).strftime("%B"), pid, name, len(items),
                     sum(ln["quantity"] or 0 for ln, _, _ in items), revenue,
                     sum(1 for _, _, v in items if v is None)))
    assert rows(spark_rows(reports.gold_sales_summary(spark, odd))) == rows(want)


def test_customer_order_totals(spark, odd, order_lines, customer_dim):
    current = {v["id"]: v for v in customer_dim if v["is_current"]}
    per = defaultdict(list)
    for line in order_lines.values():
        per[line["customer_id"]].append(line)
    want = []
    for cid, ls in per.items():
        known = cid in current
        revenue = _sum(ln["quantity"] * ln["unit_price"] for ln in ls
                       if ln["unit_price"] is not None and ln["quantity"] is not None)
        want.append((cid, known, current[cid]["gender"] if known else None, len({ln["order_id"] for ln in ls}),
                     len(ls), revenue, sum(1 for ln in ls if ln["status"] == "cancelled")))
    assert rows(spark_rows(reports.customer_order_totals(spark, odd))) == rows(want)


def test_lookup_enrich(spark, odd, customer_dim):
    replies = {r["lookup_key"]: r["reply"] for r in brute.load(odd, "lookup_replies")}
    want = []
    for v in customer_dim:
        if not v["is_current"]:
            continue
        value = None
        text = replies.get(f"customer:{v['id']}")
        if text is not None:
            try:
                obj = json.loads(text)
                field = obj.get("segment") if isinstance(obj, dict) else None
                value = None if field is None else (field if isinstance(field, str) else json.dumps(field))
            except ValueError:
                value = None
        want.append((v["key"], v["id"], value))
    assert rows(spark_rows(reports.lookup_enrich(spark, odd))) == rows(want)


def test_identity_clusters(spark, odd, customer_dim):
    import re

    current = [v for v in customer_dim if v["is_current"]]
    parent = {v["id"]: v["id"] for v in current}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(list)
    for v in current:
        email = (v["email"] or "").strip(" ").lower()
        if email:
            owners["e:" + email].append(v["id"])
        digits = re.sub(r"[^0-9]", "", v["phone_number"] or "")
        digits = re.sub(r"^84", "0", digits)
        if digits:
            owners["p:" + digits].append(v["id"])
    for ids in owners.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for v in current:
        comps[find(v["id"])].append(v["id"])
    want = [(i, min(members), len(members)) for members in comps.values() for i in members]
    assert rows(spark_rows(reports.customer_identity_clusters(spark, odd))) == rows(want)


def test_stock_movement(spark, odd):
    per = defaultdict(lambda: [0, 0, 0, 0])
    for c in brute.changes(odd, "products"):
        b, a = c["before"], c["after"]
        if c["op"] != "u" or b is None or a is None or b.get("QuantityInStock") is None or a.get("QuantityInStock") is None:
            continue
        d = a["QuantityInStock"] - b["QuantityInStock"]
        day = dt.datetime.fromtimestamp(c["env"]["source"]["ts_ms"] / 1000, dt.timezone.utc).date()
        s = per[(c["id"], day)]
        s[0] += 1
        s[1] += max(d, 0)
        s[2] += max(-d, 0)
        s[3] += d
    want = [(k[0], k[1], *v) for k, v in per.items()]
    assert rows(spark_rows(feed.stock_movement_daily(spark, odd))) == rows(want)


def test_top_changed_keys(spark, odd):
    want = []
    for table in ("customers", "products", "order_items"):
        counts = Counter(c["id"] for c in brute.changes(odd, table))
        total = sum(counts.values())
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want += [(table, i + 1, k, n, n / total) for i, (k, n) in enumerate(ranked)]
    assert rows(spark_rows(feed.top_changed_keys(spark, odd))) == rows(want)


def test_changed_fields(spark, odd):
    fields = ["FirstName", "MiddleName", "LastName", "Email", "AddressLine1", "AddressLine2", "PhoneNumber", "Gender",
              "DateOfBirth"]
    counts = Counter({f: 0 for f in [*fields, "none"]})
    for c in brute.changes(odd, "customers"):
        if c["op"] != "u" or c["before"] is None or c["after"] is None:
            continue
        changed = [f for f in fields if c["before"].get(f) != c["after"].get(f)]
        for f in changed:
            counts[f] += 1
        if not changed:
            counts["none"] += 1
    assert rows(spark_rows(feed.changed_fields_per_update(spark, odd))) == rows(counts.items())


def test_snapshot_reconcile(spark, odd, product_dim):
    current = {v["id"]: v for v in product_dim if v["is_current"]}
    source = {r["ID"]: r for r in brute.load(odd, "product_snapshots") if r["snapshot_id"] == 3}
    want = []
    for k in set(current) | set(source):
        d, s = current.get(k), source.get(k)
        if d is None:
            want.append((k, "missing_in_dim", None, s["Price"], None, s["QuantityInStock"]))
        elif s is None:
            want.append((k, "missing_in_source", d["price"], None, d["quantity_in_stock"], None))
        elif (d["product_name"], d["description"], d["price"], d["quantity_in_stock"]) != (
            s["ProductName"], s["Description"], s["Price"], s["QuantityInStock"]
        ):
            want.append((k, "mismatch", d["price"], s["Price"], d["quantity_in_stock"], s["QuantityInStock"]))
    assert rows(spark_rows(reports.snapshot_reconcile(spark, odd))) == rows(want)


def test_components_on_a_long_chain(spark):
    from changehouse.operators.identity import components

    # made-up chain 0-1-2-...-39 linked through shared values, plus a separate pair
    n = 40
    nodes = spark.createDataFrame([(i,) for i in range(n)] + [(100,), (101,)], "node long")
    edges = [(i, f"v{i}") for i in range(n - 1)] + [(i + 1, f"v{i}") for i in range(n - 1)]
    edges += [(100, "w"), (101, "w")]
    labels = components(nodes, spark.createDataFrame(edges, "node long, value string"))
    got = {r["node"]: r["label"] for r in labels.collect()}
    assert got == {**{i: 0 for i in range(n)}, 100: 100, 101: 100}
