"""Streams whose files arrive out of order, with copies in later batches and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from changehouse.operators.envelope import entity_changes
from changehouse.operators.history import build_history, dimension_changes
from changehouse.plans.dimensions import apply_stored, messages
from changehouse.plans.warehouse import Warehouse
from changehouse.session import new_run_dir
from changehouse.sources.files import MESSAGES_SCHEMA
from changehouse.specs import CUSTOMERS, ENTITIES, PRODUCTS
from changehouse.streaming import jobs

KEY = ["topic", "kafka_partition", "kafka_offset"]


def _feed_backwards(spark, msgs, start, sink_check):
    """Deliver the newest landing days first, and all of it a second time at the end."""
    folder = f"{new_run_dir(spark, 'feed')}/in"
    days = [r["d"] for r in msgs.select(F.to_date("landed_at").alias("d")).distinct().orderBy(F.desc("d")).collect()]
    parts = [msgs.where(F.to_date("landed_at") <= days[len(days) // 2]), msgs.where(F.to_date("landed_at") > days[len(days) // 2]), msgs]
    for part in (parts[1], parts[0], parts[2]):
        part.coalesce(1).write.mode("append").parquet(folder)
        start(jobs.landed_stream(spark, folder)).awaitTermination()
    sink_check()


def test_landing_keeps_late_messages_and_drops_copies(spark, odd):
    msgs = messages(spark, odd).limit(400).cache()
    run = new_run_dir(spark, "landing")

    def check():
        got = spark.read.parquet(f"{run}/bronze").select(*KEY, "value")
        assert got.count() == msgs.select(*KEY).distinct().count()
        assert got.exceptAll(msgs.select(*KEY, "value").distinct()).isEmpty()

    _feed_backwards(spark, msgs, lambda s: jobs.land_bronze(s, f"{run}/bronze", f"{run}/checkpoint"), check)


def test_landing_writes_all_tables_of_a_batch_at_once(spark, sf001, monkeypatch):
    run = new_run_dir(spark, "one-write")
    some = messages(spark, sf001).where("landed_at < '2024-01-03'")
    untimed = some.limit(5).withColumn("kafka_offset", F.col("kafka_offset") + 10**9).withColumn("kafka_ts", F.lit(None).cast("timestamp"))
    odd = some.limit(3).withColumn("topic", F.lit("sales.commerce_db.a:b")).unionByName(some.limit(3).withColumn("topic", F.lit(None).cast("string")))
    msgs = some.unionByName(untimed).unionByName(odd).cache()
    writes, store = [], jobs._store
    monkeypatch.setattr(jobs, "_store", lambda rows, path, batch_id: (writes.append(batch_id), store(rows, path, batch_id)))
    for _ in range(2):  # everything lands a second time
        msgs.coalesce(1).write.mode("append").parquet(f"{run}/in")
        jobs.land_bronze(jobs.landed_stream(spark, f"{run}/in"), f"{run}/bronze", f"{run}/checkpoint").awaitTermination()
    assert writes == [0, 1]
    got = spark.read.parquet(f"{run}/bronze")
    want = msgs.where(F.col("topic").isNotNull()).withColumn("entity", F.element_at(F.split("topic", r"\."), -1))
    assert got.count() == want.select(*KEY).distinct().count()
    assert _same(got.select(*KEY, "entity", "msg_key", "value"), want.select(*KEY, "entity", "msg_key", "value").distinct())


def test_landing_shuffles_by_the_sessions_setting(spark, sf001, monkeypatch):
    run = new_run_dir(spark, "shuffle")
    messages(spark, sf001).where("landed_at < '2024-01-02'").coalesce(1).write.parquet(f"{run}/in")
    used = []
    monkeypatch.setattr(jobs, "_store", lambda rows, path, batch_id: used.append(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        jobs.land_bronze(jobs.landed_stream(spark, f"{run}/in"), f"{run}/bronze", f"{run}/checkpoint").awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert set(used) == {"37"}


def test_refining_stores_each_change_of_every_table_once(spark, odd):
    msgs = messages(spark, odd).limit(400).cache()
    run = new_run_dir(spark, "refining")

    def check():
        for entity in (CUSTOMERS, PRODUCTS):
            got = spark.read.parquet(f"{run}/silver/{entity.table}")
            assert got.count() == got.select(*KEY).distinct().count() > 0
        assert not spark.read.parquet(f"{run}/rejects").isEmpty()

    _feed_backwards(spark, msgs, lambda s: jobs.refine(s, f"{run}/silver", f"{run}/rejects", f"{run}/checkpoint"), check)


def test_tables_may_first_appear_in_later_batches(spark, sf001):
    msgs = messages(spark, sf001).where("landed_at < '2024-01-03'").cache()
    run = new_run_dir(spark, "later-tables")
    for topic in (PRODUCTS.topic, CUSTOMERS.topic, None):
        part = msgs.where(F.col("topic") == topic) if topic else msgs.withColumn("kafka_ts", F.lit(None).cast("timestamp"))
        part.coalesce(1).write.mode("append").parquet(f"{run}/in")
        jobs.refine(jobs.landed_stream(spark, f"{run}/in"), f"{run}/silver", f"{run}/rejects", f"{run}/checkpoint").awaitTermination()
    for entity in ENTITIES:
        got = spark.read.parquet(f"{run}/silver/{entity.table}")
        assert got.count() == got.select(*KEY).distinct().count() == entity_changes(msgs, entity).count() > 0


def test_refining_leaves_tables_alone_that_a_batch_has_no_change_of(spark, sf001, monkeypatch):
    run = new_run_dir(spark, "quiet-tables")
    msgs = messages(spark, sf001).where("landed_at < '2024-01-03'").cache()
    # Made up for the test: a customer message that is not JSON.
    broken = msgs.where(F.col("topic") == CUSTOMERS.topic).limit(1).withColumn("value", F.lit("{"))
    writes, store = [], jobs._store
    monkeypatch.setattr(jobs, "_store", lambda rows, path, batch_id: (writes.append(path), store(rows, path, batch_id)))
    for _ in range(2):  # everything lands a second time
        msgs.where(F.col("topic") == PRODUCTS.topic).unionByName(broken).coalesce(1).write.mode("append").parquet(f"{run}/in")
        jobs.refine(jobs.landed_stream(spark, f"{run}/in"), f"{run}/silver", f"{run}/rejects", f"{run}/checkpoint").awaitTermination()
    assert writes == [f"{run}/silver/{PRODUCTS.table}"] * 2
    assert spark.read.parquet(f"{run}/silver/{PRODUCTS.table}").count() == entity_changes(msgs, PRODUCTS).count() > 0
    assert jobs.quarantined(spark, f"{run}/rejects").count() == 1


@pytest.mark.parametrize("job", ["landing", "refining"])
def test_streams_start_again_after_a_first_write_that_failed(spark, sf001, monkeypatch, job):
    msgs = messages(spark, sf001).where("landed_at < '2024-01-02'").cache()
    run = new_run_dir(spark, "restart")
    msgs.coalesce(1).write.parquet(f"{run}/in")

    def start():
        stream = jobs.landed_stream(spark, f"{run}/in")
        if job == "landing":
            return jobs.land_bronze(stream, f"{run}/out/bronze", f"{run}/checkpoint")
        return jobs.refine(stream, f"{run}/out", f"{run}/rejects", f"{run}/checkpoint")

    store = jobs._store

    def stop_midway(rows, path, batch_id):
        store(rows.limit(0), path, batch_id)
        store(rows.limit(1), path, batch_id)
        raise OSError("made up for the test: the store went away")

    monkeypatch.setattr(jobs, "_store", stop_midway)
    with pytest.raises(Exception, match="the store went away"):
        start().awaitTermination()
    monkeypatch.undo()
    start().awaitTermination()
    if job == "landing":
        assert spark.read.parquet(f"{run}/out/bronze").count() == msgs.select(*KEY).distinct().count()
    else:
        assert spark.read.parquet(f"{run}/out/products").count() == entity_changes(msgs, PRODUCTS).count()


def _same(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_a_small_batch_writes_only_the_buckets_it_touches(spark, sf001):
    changes = dimension_changes(messages(spark, sf001), PRODUCTS).cache()
    wh = Warehouse.fresh(spark, "buckets")
    days = [r.dt for r in changes.select("dt").distinct().orderBy("dt").collect()]
    apply_stored(wh, changes.where(F.col("dt") < F.lit(days[5])), PRODUCTS)
    table = wh.dimension(PRODUCTS)
    before = table.meta()["buckets"]
    one = changes.where((F.col("dt") == F.lit(days[5])) & (F.col("id") == 17))
    apply_stored(wh, one, PRODUCTS)
    after = table.meta()["buckets"]
    assert len(before) > 8 and sum(after[b] != before[b] for b in before) == 1
    for day in days[5:14]:
        apply_stored(wh, changes.where(F.col("dt") == F.lit(day)), PRODUCTS)
    assert len(table.meta()["final"]) < 5
    want = build_history(changes.where(F.col("dt") < F.lit(days[14])), PRODUCTS).drop("product_key")
    assert _same(table.read().drop("product_key"), want)
