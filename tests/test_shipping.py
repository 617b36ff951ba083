"""The list of order lines to ship against a loop over all changes, whatever order they land in."""

from __future__ import annotations

from collections import Counter

import brute
from changehouse.session import new_run_dir
from changehouse.sources.store import BucketedTable
from changehouse.streaming import jobs, shipping


def _latest(base, table):
    found = {}
    for c in brute.changes(base, table):
        if c["id"] not in found or (c["seq"], c["seq_row"]) > (found[c["id"]]["seq"], found[c["id"]]["seq_row"]):
            found[c["id"]] = c
    return {i: c["after"] for i, c in found.items() if c["op"] != "d"}


def test_lines_to_ship_equal_brute_force(spark, odd):
    run = new_run_dir(spark, "test_shipping")
    messages = spark.read.parquet(f"{odd}/cdc_messages.parquet")
    messages.repartition(4).write.parquet(f"{run}/landed")
    table = BucketedTable(spark, f"{run}/latest", shipping.KEY)
    for _ in range(2):  # the second run finds nothing new
        shipping.keep_latest(jobs.landed_stream(spark, f"{run}/landed", 2), table, f"{run}/checkpoint").awaitTermination()
    customers, products = _latest(odd, "customers"), _latest(odd, "products")
    want = Counter()
    for i, line in _latest(odd, "order_items").items():
        if line.get("Status") in ("placed", "paid"):
            who, what = customers.get(line.get("CustomerID"), {}), products.get(line.get("ProductID"), {})
            person = [who.get(c) for c in ("FirstName", "LastName", "AddressLine1", "AddressLine2", "PhoneNumber")]
            want[(i, *[line.get(c) for c in ("OrderID", "CustomerID", "ProductID", "Quantity")], *person, what.get("ProductName"), what.get("QuantityInStock"))] += 1
    assert want and Counter(map(tuple, shipping.orders_to_ship(table).collect())) == want
