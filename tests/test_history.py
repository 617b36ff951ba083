"""One-pass type-2 history against the plain-Python model, on clean and odd tables."""

from __future__ import annotations

import pytest

import brute
from changehouse.plans import dimensions as D

PRODUCT_COLS = ["product_key", "product_alternate_key", "product_name", "description", "price",
                "quantity_in_stock", "effective_date", "expiration_date", "is_current"]


def _expected_products(base):
    spans = brute.history(brute.changes(base, "products"), brute.product_attrs)
    return sorted(
        (s["key"], s["id"], s["product_name"], s["description"], s["price"], s["quantity_in_stock"],
         s["effective_date"], s["expiration_date"], s["is_current"])
        for s in spans
    )


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_product_history_matches_model(spark, request, which):
    base = request.getfixturevalue(which)
    got = D.dim_product_history(spark, base)
    assert got.columns == PRODUCT_COLS
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == _expected_products(base)


def test_customer_history_matches_model(spark, odd):
    got = D.dim_customer_history(spark, odd).collect()
    spans = brute.history(brute.changes(odd, "customers"), brute.customer_attrs)
    expected = sorted(
        (s["key"], s["id"], s["first_name"], s["middle_name"], s["last_name"], s["email"], s["address_line_1"],
         s["address_line_2"], s["phone_number"], s["gender"], s["dob"], s["effective_date"],
         s["expiration_date"], s["is_current"])
        for s in spans
    )
    assert sorted(tuple(r) for r in got) == expected


def test_history_laws(spark, odd):
    dim = D.dim_product_history(spark, odd).collect()
    keys = [r["product_key"] for r in dim]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    by_key = {}
    for r in dim:
        by_key.setdefault(r["product_alternate_key"], []).append(r)
    for versions in by_key.values():
        assert sum(v["is_current"] for v in versions) <= 1
        versions.sort(key=lambda v: v["effective_date"])
        for a, b in zip(versions, versions[1:]):
            assert a["expiration_date"] is not None and a["expiration_date"] <= b["effective_date"]
