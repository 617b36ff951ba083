"""Erasing customers from every store that holds something about them.

Only the partitions that hold a key to erase are written again.  What stays of them is
first stored beside the warehouse, together with a list of what it replaces, and then put
in place.  If that stops halfway, the next run starts by putting the stored rows in place
once more, so no partition is left half written and none is lost.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changehouse.operators.envelope import MESSAGE_KEY
from changehouse.plans.batch import backfill
from changehouse.plans.dimensions import messages
from changehouse.plans.silver import compact_bronze
from changehouse.plans.warehouse import Warehouse
from changehouse.session import pin
from changehouse.sources.files import write_day_partitions
from changehouse.sources.store import DayTable
from changehouse.specs import CUSTOMERS


@dataclass(frozen=True)
class Place:
    """A Parquet folder, its partition column if it has one, and the columns that name a key."""

    path: str
    partition: str | None
    key: tuple[str, ...]


def bronze(warehouse: Warehouse) -> DayTable:
    """The landed objects of the customer table."""
    return DayTable(warehouse.spark, f"{warehouse.root}/bronze/{CUSTOMERS.table}")


def _owner() -> Column:
    """The customer that a landed object is about, from its message key."""
    return F.from_json("msg_key", "ID bigint")["ID"]


def _places(warehouse: Warehouse) -> list[Place]:
    """Every folder that can hold customer data, versions of tables that are no longer read included."""
    table = warehouse.dimension(CUSTOMERS)
    places = [
        Place(warehouse.silver_path(CUSTOMERS), "dt", ("id",)),
        Place(f"{warehouse.quarantine_path()}/entity={CUSTOMERS.table}", "dt", MESSAGE_KEY),
    ]
    for version in table.fs.children(table.path):
        places += [Place(f"{table.path}/{version}/keyed", "bucket", ("id",)), Place(f"{table.path}/{version}/final", None, (CUSTOMERS.alternate_key,))]
    # Bronze goes last: it tells which quarantined messages belong to a customer.
    places += [Place(f"{bronze(warehouse).path}/{v}/keyed", "bucket", ("msg_key",)) for v in table.fs.children(bronze(warehouse).path)]
    return [p for p in places if any(not n.startswith("_") for n in table.fs.children(p.path))]


def _rest(warehouse: Warehouse, place: Place, gone: DataFrame) -> tuple[DataFrame, list[str]] | None:
    """What stays of the partitions that hold one of the keys ``gone``, and which these are."""
    rows = warehouse.spark.read.parquet(place.path)
    hit = rows.join(gone, list(place.key), "left_semi")
    if place.partition is None:
        return None if hit.isEmpty() else (rows.join(gone, list(place.key), "left_anti"), [])
    touched = [r[0] for r in hit.select(F.col(place.partition).cast("string")).distinct().collect()]
    if not touched:
        return None
    return rows.where(F.col(place.partition).cast("string").isin(touched)).join(gone, list(place.key), "left_anti"), touched


def finish_erasure(warehouse: Warehouse) -> None:
    """Put the stored rows of the last erasure in place, if that has not been done."""
    stage, done = warehouse.table("erasure"), warehouse.table("erasure_done")
    if stage.latest() is None or stage.latest() == done.meta().get("erasure"):
        return
    for name, (place, touched) in stage.meta()["places"].items():
        rows = stage.read(name)
        if place["partition"] is None:
            rows.write.mode("overwrite").parquet(place["path"])
            continue
        write_day_partitions(rows, place["path"], place["partition"])
        left = {r[0] for r in rows.select(F.col(place["partition"]).cast("string")).distinct().collect()}
        for value in set(touched) - left:
            # A partition without rows is not replaced by the write above.
            rows.drop(place["partition"]).limit(0).write.mode("overwrite").parquet(f"{place['path']}/{place['partition']}={value}")
    done.write({}, {"erasure": stage.latest()})


def erase_customers(warehouse: Warehouse, ids: DataFrame) -> None:
    """Remove all that bronze, silver, quarantine and the dimension hold about some customers (``id``)."""
    finish_erasure(warehouse)
    landed = bronze(warehouse).keyed().select("msg_key", *MESSAGE_KEY, _owner().alias("id"))
    landed = pin(landed.join(ids, "id", "left_semi").distinct())
    keys = {
        ("id",): ids,
        (CUSTOMERS.alternate_key,): ids.withColumnRenamed("id", CUSTOMERS.alternate_key),
        MESSAGE_KEY: landed.select(*MESSAGE_KEY).distinct(),
        ("msg_key",): landed.select("msg_key").distinct(),
    }
    parts, places = {}, {}
    for number, place in enumerate(_places(warehouse)):
        if rest := _rest(warehouse, place, keys[place.key]):
            parts[f"place-{number}"], places[f"place-{number}"] = rest[0], (asdict(place), rest[1])
    if parts:
        warehouse.table("erasure").write(parts, {"places": places})
        finish_erasure(warehouse)


def held_about(warehouse: Warehouse, ids: DataFrame) -> DataFrame:
    """How many objects, silver rows and versions the stores hold about each customer."""
    objects = bronze(warehouse).keyed().groupBy(_owner().alias("id")).agg(F.count_distinct("object_key").alias("bronze_objects"))
    silver = warehouse.read_silver(CUSTOMERS).groupBy("id").agg(F.count(F.lit(1)).alias("silver_rows"))
    versions = warehouse.dimension(CUSTOMERS).read().groupBy(F.col(CUSTOMERS.alternate_key).alias("id")).agg(F.count(F.lit(1)).alias("dimension_versions"))
    counts = ids.join(objects, "id", "left").join(silver, "id", "left").join(versions, "id", "left")
    return counts.select(F.col("id").alias("customer_id"), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("bronze_objects", "silver_rows", "dimension_versions")])


def deleted_customers(warehouse: Warehouse) -> DataFrame:
    """Customers whose last change was a delete: the dimension knows them, but has no current version."""
    return warehouse.dimension(CUSTOMERS).keyed().where(F.col(CUSTOMERS.surrogate_key).isNull()).select("id")


def customer_erasure(spark: SparkSession, base_dir: str, customer_ids: list[int] | None = None) -> DataFrame:
    """Erase customers (default: those deleted at the source) from all stores; report what these held.

    The stores are new ones, filled from the landed feed.
    """
    warehouse = Warehouse.fresh(spark, "customer_erasure")
    feed = messages(spark, base_dir)
    backfill(warehouse, feed)
    compact_bronze(feed.where(F.col("topic") == CUSTOMERS.topic), CUSTOMERS.table, bronze(warehouse).path)
    ids = deleted_customers(warehouse) if customer_ids is None else spark.createDataFrame([(i,) for i in set(customer_ids)], "id long")
    ids = pin(ids)
    report = pin(held_about(warehouse, ids))
    erase_customers(warehouse, ids)
    return report
