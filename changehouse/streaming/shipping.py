"""Order lines still to ship, with current addresses and stock, kept from the change stream.

The latest change of every customer, product and order line is stored in hash buckets; a
batch writes only the buckets of the keys it changed.  Deleted keys keep their delete, so an
older change that lands later brings nothing back.  The list is put together when it is
read, from one committed version, so a customer's new address reaches all their lines and
readers never see half a batch.  A batch that runs again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changehouse.operators import envelope as E
from changehouse.operators import history as H
from changehouse.sources.store import BucketedTable
from changehouse.specs import CUSTOMERS, ENTITIES, ORDER_ITEMS, PRODUCTS
from changehouse.streaming.jobs import run_available

KEY = ("table", "id")
TO_SHIP = ("placed", "paid")
_VALUES = {
    "order_id": "OrderID",
    "customer_id": "CustomerID",
    "product_id": "ProductID",
    "quantity": "Quantity",
    "status": "Status",
    "first_name": "FirstName",
    "last_name": "LastName",
    "address_line_1": "AddressLine1",
    "address_line_2": "AddressLine2",
    "phone_number": "PhoneNumber",
    "product_name": "ProductName",
    "quantity_in_stock": "QuantityInStock",
}


def keep_latest(stream: DataFrame, table: BucketedTable, checkpoint: str) -> StreamingQuery:
    """Keep the latest change of every key of every captured table; ``table`` is keyed by ``KEY``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = E.landed_changes(batch, ENTITIES, [*KEY, "op", *H.ORDER, "after"])
        values = [F.col("after")[wire].alias(name) for name, wire in _VALUES.items()]
        latest = H.last_change(changes.select(*KEY, "op", *H.ORDER, *values), KEY).persist()
        touched = table.touched(latest)
        stored = table.keyed(touched)
        if touched or stored is None:
            table.commit(latest if stored is None else H.last_change(stored.unionByName(latest), KEY), touched)
        latest.unpersist()

    return run_available(stream.writeStream.foreachBatch(write), checkpoint)


def orders_to_ship(table: BucketedTable) -> DataFrame:
    """One row per order line to ship; columns of a deleted or unknown customer or product are null."""
    live = table.keyed().where("op != 'd'")

    def current(entity, key: str, *columns: str) -> DataFrame:
        return live.where(F.col("table") == entity.table).select(F.col("id").alias(key), *columns)

    lines = current(ORDER_ITEMS, "order_item_id", "order_id", "customer_id", "product_id", "quantity", "status")
    customers = current(CUSTOMERS, "customer_id", "first_name", "last_name", "address_line_1", "address_line_2", "phone_number")
    products = current(PRODUCTS, "product_id", "product_name", "quantity_in_stock")
    found = lines.where(F.col("status").isin(*TO_SHIP)).join(customers, "customer_id", "left").join(products, "product_id", "left")
    return found.select("order_item_id", *[c for c in _VALUES if c != "status"])
