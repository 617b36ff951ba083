"""The two-time-line product history against a day-by-day loop in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

import brute
from changehouse.plans import bitemporal
from changehouse.plans.warehouse import Warehouse
from changehouse.sources.store import DayTable


def _expected(base):
    states = {}
    for c in sorted(brute.changes(base, "products"), key=lambda c: c["dt"]):
        states.setdefault((c["id"], c["seq"], c["seq_row"]), c)
    runs = {}
    for day in sorted({c["dt"] for c in states.values()}):
        known = sorted(k for k, c in states.items() if c["dt"] <= day)
        for key, after in zip(known, [*known[1:], None], strict=True):
            end = states[after]["env"]["source"]["ts_ms"] if after and after[0] == key[0] else None
            seen = runs.setdefault(key, [])
            if not seen or seen[-1][1] != end:
                seen.append((day, end))
    rows = Counter()
    for key, seen in runs.items():
        c = states[key]
        for (start, end), (stop, _) in zip(seen, [*seen[1:], (None, None)], strict=True):
            if c["op"] != "d":
                a = c["after"]
                rows[(*key, start, stop, c["env"]["source"]["ts_ms"], end, a.get("ProductName"), brute.decode_decimal(a.get("Price")), a.get("QuantityInStock"))] += 1
    return rows


def _millis(t):
    return None if t is None else round(t.timestamp() * 1000)


def _rows(df):
    return Counter((*r[:5], _millis(r[5]), _millis(r[6]), *r[7:]) for r in df.collect())


def test_history_equals_brute_force(spark, odd):
    assert _rows(bitemporal.product_bitemporal_history(spark, odd)) == _expected(odd)


def test_late_change_reruns_and_skipped_days(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    # Made up: the change at position 20 lands after the one at 30.
    rows = [(1, pos, 0, days[n], "u", dt.datetime(2023, 12, pos), "x", None, pos) for pos, n in ((10, 0), (30, 1), (20, 2))]
    kind = "id long, seq long, seq_row int, dt date, op string, valid_from timestamp, product_name string, price decimal(18,2), quantity_in_stock long"
    changes = spark.createDataFrame(rows, kind)
    table = DayTable(spark, f"{Warehouse.fresh(spark, 'test_bitemporal').root}/states")
    for day in [*days, days[1], days[2]]:
        bitemporal.load_day(table, changes, day)
    got = sorted((r.seq, r.known_from.day, r.known_to and r.known_to.day, r.valid_to and r.valid_to.day) for r in bitemporal.read_history(table).collect())
    assert got == [(10, 1, 2, None), (10, 2, 3, 30), (10, 3, None, 20), (20, 3, None, 30), (30, 2, None, None)]
    with pytest.raises(ValueError):
        bitemporal.load_day(table, changes, dt.date(2023, 12, 31))
