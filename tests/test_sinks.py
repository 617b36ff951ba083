"""Writers, the versioned store and the silver layout."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from changehouse.plans import silver, steps
from changehouse.plans.warehouse import Warehouse
from changehouse.session import new_run_dir
from changehouse.sources import files as io
from changehouse.sources.store import DayTable, VersionedTable
from changehouse.sources.tables import LOYALTY_LEVELS, read_table


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("fmt", ["parquet", "json", "orc"])
def test_file_sink_modes(spark, sf001, fmt):
    levels = read_table(spark, sf001, LOYALTY_LEVELS)
    once = _bag(levels)
    folder = new_run_dir(spark, "sink") + "/out"
    io.write_files(levels, folder, fmt)
    io.write_files(levels, folder, fmt, "append")
    assert _bag(io.read_files(spark, folder, fmt, levels.schema)) == once + once
    io.write_files(levels, folder, fmt, "overwrite")
    assert _bag(io.read_files(spark, folder, fmt, levels.schema)) == once
    io.write_files(levels.limit(1), folder, fmt, "ignore")
    assert _bag(io.read_files(spark, folder, fmt, levels.schema)) == once


def test_file_scan_round_trip(spark, sf001):
    msgs = read_table(spark, sf001, "cdc_messages")
    assert _bag(silver.file_scan(spark, sf001)) == _bag(msgs)


def test_versioned_table_keeps_last_commit_after_failed_write(spark):
    table = VersionedTable(spark, new_run_dir(spark, "store") + "/t")
    assert table.read() is None
    table.write({"rows": spark.range(3)})
    bad = spark.range(5).select((F.lit(1) / (F.col("id") - 4)).cast("int").alias("id"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        table.write({"rows": bad})
    assert sorted(r[0] for r in table.read().collect()) == [0, 1, 2]
    table.write({"rows": spark.range(4)})
    assert table.read().count() == 4


def test_open_or_empty(spark, sf001):
    like = steps.dim_open_or_empty(spark, sf001)
    assert like.count() > 0
    missing = new_run_dir(spark, "absent") + "/dim_product"
    empty = steps.open_or_empty(spark, missing, None, like)
    assert empty.count() == 0 and empty.schema == like.schema
    foreign = new_run_dir(spark, "foreign")
    spark.range(1).write.parquet(foreign)
    with pytest.raises(FileNotFoundError):
        steps.open_or_empty(spark, foreign, None, like)


def test_silver_day_sink_replaces_only_its_day(spark, sf001):
    out = silver.silver_day_sink(spark, sf001)
    keys = Counter((r["id"], r["seq"], r["seq_row"]) for r in out.collect())
    assert max(keys.values()) == 1
    direct = silver.all_silver(spark, sf001, silver.PRODUCTS)
    assert keys == Counter((r["id"], r["seq"], r["seq_row"]) for r in direct.collect())


def test_schema_merge_append(spark, sf001):
    out = silver.schema_merge_append(spark, sf001)
    rows = out.collect()
    assert {r["after_sku_code"] for r in rows if r["after_sku_code"] is not None}
    first = min(r["dt"] for r in rows if r["after_sku_code"] is not None)
    assert all(r["after_sku_code"] is None for r in rows if r["dt"] < first)


def test_schema_conflict_fails(spark):
    path = new_run_dir(spark, "conflict")
    io.append_merging_schema(spark.range(2).select(F.col("id").cast("string").alias("x")), path)
    io.append_merging_schema(spark.range(2).select(F.col("id").cast("int").alias("x")), path)
    with pytest.raises(Exception):
        io.read_merged(spark, path).collect()


def test_bronze_compaction_is_idempotent(spark, sf001):
    msgs = read_table(spark, sf001, "cdc_messages")
    path = Warehouse.fresh(spark, "compaction").root + "/bronze/products"
    first = _bag(silver.compact_bronze(msgs, "products", path).drop("dt"))
    again = _bag(silver.compact_bronze(msgs, "products", path).drop("dt"))
    expected = _bag(msgs.where(F.col("object_key").startswith("products/")).dropDuplicates(["object_key"]))
    assert first == again == expected


def test_compacted_files_have_the_size_asked_for(spark, sf001):
    msgs = read_table(spark, sf001, "cdc_messages")
    store = DayTable(spark, Warehouse.fresh(spark, "sizes").root + "/bronze/products")
    packed = silver.compact_bronze(msgs, "products", store.path, "2024-01-10", target_bytes=500)
    assert packed.select("_metadata.file_path").distinct().count() > 1
    whole = packed.count()
    silver.compact_bronze(msgs, "products", store.path, "2024-01-11")
    assert store.keyed(["2024-01-10"]).count() == whole < store.keyed().count()


def test_bronze_day_scan_range(spark, sf001):
    got = silver.bronze_day_scan(spark, sf001, "customers", "2024-01-02", "2024-01-03").collect()
    assert got and all(r["object_key"].startswith("customers/2024-01-0") for r in got)
    assert {str(r["dt"]) for r in got} <= {"2024-01-02", "2024-01-03"}
