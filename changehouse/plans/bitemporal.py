"""Product history along two time lines: when a state was valid, and when that was known.

A change that lands late shortens the validity of the state before it, on the day it lands.
What was believed on earlier days stays readable, because nothing is written over: each
landing day adds the runs that begin on it.  A run is one state with one end of validity,
and it goes on until the state's next run begins.

Only the neighbours of a day's changes can change, so of the stored runs of a key those
before the last one below its new changes are left out before anything is sorted.

A day that is loaded again gives the same rows.  A day that was skipped is refused, as the
later days were loaded without it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changehouse.functions.decimals import decode_decimal
from changehouse.functions.times import epoch_millis_to_timestamp
from changehouse.operators.envelope import entity_changes
from changehouse.plans.dimensions import landing_days, messages
from changehouse.plans.warehouse import Warehouse
from changehouse.session import pin
from changehouse.sources.store import DayTable
from changehouse.specs import PRODUCTS

STATE = ["id", "seq", "seq_row"]
VALUES = ["product_name", "price", "quantity_in_stock"]


def product_states(landed: DataFrame) -> DataFrame:
    """Valid distinct product changes: landing day ``dt``, commit time ``valid_from``, values."""
    after = F.col("after")
    return entity_changes(landed, PRODUCTS, [*STATE, "op", "source_ts_ms", "after"]).select(
        *STATE,
        "dt",
        "op",
        epoch_millis_to_timestamp(F.col("source_ts_ms")).alias("valid_from"),
        after["ProductName"].alias("product_name"),
        decode_decimal(after["Price"]).alias("price"),
        after["QuantityInStock"].cast("long").alias("quantity_in_stock"),
    )


def _around(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored runs from the last state below a key's new changes on."""
    order = F.struct("seq", "seq_row")
    lowest = fresh.groupBy("id").agg(F.min(order).alias("lowest"))
    near = stored.join(lowest, "id")
    floor = near.where(order <= F.col("lowest")).groupBy("id").agg(F.max(order).alias("floor"))
    return near.join(floor, "id", "left").where(F.col("floor").isNull() | (order >= F.col("floor"))).select(*stored.columns)


def runs_of_day(stored: DataFrame | None, fresh: DataFrame, day: dt.date) -> DataFrame:
    """The runs that begin on ``day``: its new states, and stored ones whose validity now ends elsewhere."""
    rows = fresh.withColumn("valid_to", F.lit(None).cast("timestamp")).withColumn("known", F.lit(False))
    if stored is not None:
        rows = rows.unionByName(_around(stored, fresh).withColumn("known", F.lit(True)))
    # A state's latest stored run, or the new change if it was not known.
    latest = F.max_by(F.struct(*[c for c in rows.columns if c not in STATE]), F.struct("known", "dt"))
    rows = rows.groupBy(*STATE).agg(latest.alias("run")).select(*STATE, "run.*")
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("seq", "seq_row"))
    rows = rows.withColumn("following", following).where(~F.col("known") | ~F.col("following").eqNullSafe(F.col("valid_to")))
    return rows.withColumn("valid_to", F.col("following")).withColumn("dt", F.lit(day)).drop("following", "known")


def load_day(table: DayTable, changes: DataFrame, day: dt.date) -> None:
    """Load the changes that landed on ``day`` into the stored history."""
    loaded = table.meta().get("loaded", [])
    name = day.isoformat()
    if name not in loaded and loaded and name < max(loaded):
        raise ValueError(f"{name} was skipped: later days are loaded already")
    earlier = [d for d in loaded if d < name]
    stored = table.keyed(earlier) if earlier else None
    runs = runs_of_day(stored, changes.where(F.col("dt") == F.lit(day)), day)
    table.commit(runs, [name], meta={"loaded": sorted({*loaded, name})})


def read_history(table: DayTable) -> DataFrame:
    """Every run of every state, with the days from and to which it was what was known."""
    until = F.lead("dt").over(Window.partitionBy(*STATE).orderBy("dt"))
    runs = table.keyed().where("op != 'd'").withColumn("known_to", until)
    return runs.select(
        F.col("id").alias("product_id"), "seq", "seq_row", F.col("dt").alias("known_from"), "known_to", "valid_from", "valid_to", *VALUES
    )


def product_bitemporal_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product states with their validity as it was known on every day, loaded day by day."""
    changes = pin(product_states(messages(spark, base_dir)))
    table = DayTable(spark, f"{Warehouse.fresh(spark, 'product_bitemporal').root}/product_states")
    for day in landing_days(changes):
        load_day(table, changes, day)
    return read_history(table)
