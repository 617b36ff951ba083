"""Day-by-day maintenance agrees with the one-pass history; keys are dense and order-fixed."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changehouse.operators import history as H
from changehouse.operators.keys import dense_keys
from changehouse.plans import dimensions
from changehouse.specs import CUSTOMERS, PRODUCTS

VISIBLE = {
    PRODUCTS: ["product_alternate_key", "product_name", "description", "price", "quantity_in_stock", "effective_date",
               "expiration_date", "is_current"],
    CUSTOMERS: ["customer_alternate_key", "first_name", "email", "dob", "effective_date", "expiration_date", "is_current"],
}


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("entity", [PRODUCTS, CUSTOMERS], ids=lambda e: e.table)
def test_incremental_day_equals_one_pass(spark, odd, entity):
    changes = H.dimension_changes(dimensions.messages(spark, odd), entity).cache()
    days = dimensions.landing_days(changes)
    day = days[len(days) // 2]
    got = dimensions.incremental(spark, odd, entity, day)
    want = H.build_history(changes.where(F.col("dt") <= F.lit(day)), entity)
    assert _rows(got, VISIBLE[entity]) == _rows(want, VISIBLE[entity])
    keys = [r[0] for r in got.select(entity.surrogate_key).collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    older = want.where(F.col("effective_date") <= F.lit(day))
    assert _rows(got.where(F.col("effective_date") <= F.lit(day)), [entity.surrogate_key, entity.alternate_key]) == _rows(
        older, [entity.surrogate_key, entity.alternate_key]
    )


@pytest.mark.parametrize("parts", [1, 7, 64])
def test_dense_keys_match_global_row_number(spark, parts):
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 17).alias("g")
    ).repartition(parts)
    got = dense_keys(df, ["g", "k"], "n", start=100)
    want = df.withColumn("n", F.row_number().over(Window.orderBy("g", "k")) + 100)
    assert _rows(got, ["g", "k", "n"]) == _rows(want, ["g", "k", "n"])
