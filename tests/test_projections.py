"""Projections of the feed and views of the dimensions, value by value, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute
from changehouse.plans import feed, reports, silver, steps
from compare import rows, spark_rows

UTC = dt.timezone.utc
ONE = dt.timedelta(days=1)
TEXTS = {
    "FirstName": "first_name", "MiddleName": "middle_name", "LastName": "last_name", "Email": "email", "AddressLine1": "address_line_1",
    "AddressLine2": "address_line_2", "PhoneNumber": "phone_number", "Gender": "gender",
}
PRODUCT = ["product_name", "description", "price", "quantity_in_stock"]


@pytest.fixture(scope="module")
def products(odd):
    return brute.changes(odd, "products")


@pytest.fixture(scope="module")
def customers(odd):
    return brute.changes(odd, "customers")


def _check(got, want):
    found = rows(spark_rows(got))
    assert found == rows(want) and found


def _values(image, attrs):
    return list(attrs(image).values()) if image else [None] * len(attrs({}))


def _net(changes):
    last, n = {}, Counter()
    for c in changes:
        k = (c["id"], c["dt"])
        n[k] += 1
        if k not in last or (c["seq"], c["seq_row"]) > (last[k]["seq"], last[k]["seq_row"]):
            last[k] = c
    return [(c, n[k]) for k, c in last.items()]


def _date(days):
    return None if days is None else dt.date(1970, 1, 1) + dt.timedelta(days=days)


def test_one_day_of_product_silver(spark, odd, products):
    day = max(r["landed_at"] for r in brute.load(odd, "cdc_messages") if r["topic"].endswith("products")).astimezone(UTC).date()
    want = []
    for c in products:
        if c["dt"] == day:
            source, ms = c["env"]["source"], c["env"]["ts_ms"]
            at = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
            images = _values(c["before"], brute.product_attrs) + _values(c["after"], brute.product_attrs)
            want.append((c["id"], *images, c["op"], source["db"], source["table"], ms, at, c["seq"], c["seq_row"], day))
    _check(silver.bronze_to_silver_products(spark, odd), want)


def test_one_day_of_customer_silver(spark, odd, customers):
    day = sorted(c["dt"] for c in customers)[len(customers) // 2]
    want = []
    for c in customers:
        if c["dt"] == day:
            source, before, after = c["env"]["source"], c["before"] or {}, c["after"] or {}
            texts = [image.get(k) for image in (before, after) for k in TEXTS]
            stamp = (c["op"], source["db"], source["table"], c["env"]["ts_ms"], str(day + ONE), c["seq"], c["seq_row"], day)
            want.append((c["id"], *texts, _date(after.get("DateOfBirth")), *stamp))
    _check(silver.bronze_to_silver_customers(spark, odd, day), want)


def test_product_projections(spark, odd, products):
    upserts = [(c, brute.product_attrs(c["after"])) for c in products if c["op"] != "d"]
    _check(feed.cdc_upserts(spark, odd), [(c["id"], c["op"], c["seq"], c["seq_row"], a["price"], a["quantity_in_stock"], c["dt"]) for c, a in upserts])
    _check(feed.product_attributes(spark, odd), [(c["id"], *[a[n] for n in PRODUCT], c["seq"], c["seq_row"], c["dt"]) for c, a in upserts])
    net = [(c, brute.product_attrs(c["after"])) for c, _ in _net(products) if c["op"] != "d"]
    _check(feed.scd_stamp(spark, odd), [(c["id"], c["dt"], a["price"], a["quantity_in_stock"], c["dt"] + ONE, None, True) for c, a in net])
    names = ("ID", "ProductName", "Description", "Price", "QuantityInStock", "SKUCode")
    images = [tuple(None if c[i] is None else tuple(c[i].get(n) for n in names) for i in ("before", "after")) for c in products]
    got = feed.cdc_align_images(spark, odd).collect()
    assert Counter((r.id, r.op, r.seq, r.seq_row, r.before and tuple(r.before), r.after and tuple(r.after)) for r in got) == Counter(
        (c["id"], c["op"], c["seq"], c["seq_row"], *i) for c, i in zip(products, images, strict=True)
    )


def test_customer_projections(spark, odd, customers):
    upserts = [c for c in customers if c["op"] != "d"]
    want = [(c["id"], *[c["after"].get(k) for k in TEXTS], _date(c["after"].get("DateOfBirth")), c["seq"], c["seq_row"], c["dt"]) for c in upserts]
    _check(feed.customer_attributes(spark, odd), want)
    deletes = [(c["before"]["ID"], c["seq"], c["seq_row"], c["dt"], c["dt"] + ONE) for c in customers if c["op"] == "d"]
    _check(feed.cdc_deletes(spark, odd), deletes)
    _check(feed.load_date_stamp(spark, odd), [(c["id"], c["seq"], c["seq_row"], c["dt"], str(c["dt"] + ONE)) for c in customers])
    want = []
    for c in customers:
        if c["after"] is not None:
            days = c["after"].get("DateOfBirth")
            born = _date(days)
            want.append((c["id"], c["seq"], c["seq_row"], days, born, born and dt.date(1900, 1, 1) <= born <= c["dt"]))
    _check(feed.parse_date_columns(spark, odd), want)


def test_snake_case_names_of_all_fields(spark, odd):
    want = set()
    for table in brute.ROW_TYPES:
        want |= {(table, field) for c in brute.changes(odd, table) if c["after"] for field in c["after"]}
    got = feed.snake_case_columns(spark, odd).collect()
    assert {(r.table, r.source_name) for r in got} == want and len(got) == len(want)
    known = {"ID": "id", "AddressLine1": "address_line_1", "SKUCode": "sku_code", "OrderedAt": "ordered_at", "DateOfBirth": "date_of_birth"}
    assert {r.source_name: r.snake_name for r in got if r.source_name in known} == known


def test_quarantine_counts(spark, odd):
    first, reasons = {}, {}
    for r in brute.load(odd, "cdc_messages"):
        key = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        reason, _ = brute.classify(r["value"], r["topic"].split(".")[-1])
        if reason not in (None, "tombstone"):
            reasons[key] = reason
            first[key] = min(r["landed_at"], first.get(key, r["landed_at"]))
    counts = Counter((first[k].astimezone(UTC).date(), k[0], reason) for k, reason in reasons.items())
    _check(feed.quarantine_reasons_daily(spark, odd), [(*k, n) for k, n in counts.items()])


def test_customers_now_and_then(spark, odd, customers):
    dim = brute.history(customers, brute.customer_attrs)
    live = [v for v in dim if v["is_current"]]
    mail = {v["id"]: None if v["email"] is None else v["email"].strip(" \t\n\r\f\v").lower() for v in live}
    _check(
        reports.current_customers(spark, odd),
        [(v["key"], v["id"], v["first_name"], v["last_name"], mail[v["id"]], v["phone_number"], v["gender"], v["dob"]) for v in live],
    )
    day = dt.date(2024, 1, 16)
    then = [v for v in dim if v["effective_date"] <= day and (v["expiration_date"] is None or day < v["expiration_date"])]
    _check(reports.customer_as_of(spark, odd), [(v["id"], v["key"], v["email"], v["address_line_1"], v["phone_number"], v["effective_date"]) for v in then])
    owners = defaultdict(list)
    for i, m in mail.items():
        if m:
            owners[m].append(i)
    shared = [(m, len(ids), min(ids), max(ids)) for m, ids in owners.items() if len(ids) > 1]
    assert rows(spark_rows(reports.shared_contact_customers(spark, odd))) == rows(shared)


def test_dimension_steps(spark, odd, products, customers):
    first = min(c["dt"] for c in products)
    dim = brute.history([c for c in products if c["dt"] == first], brute.product_attrs)
    _check(steps.scd2_initial_load(spark, odd), [(v["key"], v["id"], *[v[n] for n in PRODUCT], v["effective_date"], None, True) for v in dim])

    tops = [(name, len(brute.history(chs, attrs))) for name, chs, attrs in (
        ("dim_customer", customers, brute.customer_attrs), ("dim_product", products, brute.product_attrs))]
    _check(steps.max_surrogate_key(spark, odd), tops)

    days = sorted({c["dt"] for c in customers if c["op"] == "d"})
    day = days[len(days) // 2]
    before = [c for c in customers if c["dt"] < day]
    applied = {}
    for c in before:
        applied[c["id"]] = max(applied.get(c["id"], (-1, -1)), (c["seq"], c["seq_row"]))
    gone = {c["id"] for c, _ in _net([c for c in customers if c["dt"] == day]) if c["op"] == "d" and (c["seq"], c["seq_row"]) > applied.get(c["id"], (-1, -1))}
    want = []
    for v in brute.history(before, brute.customer_attrs):
        ends = v["is_current"] and v["id"] in gone
        want.append((v["key"], v["id"], v["effective_date"], day + ONE if ends else v["expiration_date"], v["is_current"] and not ends))
    _check(steps.scd2_soft_delete(spark, odd, day), want)


def test_calendar_covers_every_landing_day(spark, odd):
    landed = [r["landed_at"].astimezone(UTC).date() for r in brute.load(odd, "cdc_messages")]
    got = steps.dim_date_build(spark, odd).collect()
    span = [min(landed) + dt.timedelta(n) for n in range((max(landed) - min(landed)).days + 1)]
    assert sorted((r.date_key, r.full_date_alternate_key, r.day_name_of_week) for r in got) == [(f"{d:%Y%m%d}", d, f"{d:%A}") for d in span]


def test_order_lines_enriched(spark, odd, products, customers):
    last = {}
    for c in sorted(brute.changes(odd, "order_items"), key=lambda c: (c["seq"], c["seq_row"])):
        last[c["id"]] = c
    goods = {v["id"]: v for v in brute.history(products, brute.product_attrs) if v["is_current"]}
    people = {v["id"]: v for v in brute.history(customers, brute.customer_attrs) if v["is_current"]}
    want = []
    for i, c in last.items():
        if c["op"] != "d":
            line = c["after"]
            good, person = goods.get(line["ProductID"], {}), people.get(line["CustomerID"], {})
            price, at = brute.decode_decimal(line["UnitPrice"]), line["OrderedAt"]
            day = None if at is None else f"{dt.datetime.fromtimestamp(at / 1000, UTC) - dt.timedelta(hours=7):%Y%m%d}"
            amount = None if price is None or line["Quantity"] is None else price * line["Quantity"]
            want.append((i, good.get("key"), good.get("product_name"), person.get("key"), person.get("gender"), day, amount))
    _check(reports.order_lines_enriched(spark, odd), want)
