"""Column conversions on hand-picked values, and message classification against the Python model."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import brute
from changehouse.functions import decode_decimal, encode_decimal
from changehouse.functions.times import epoch_days_to_date, epoch_millis_to_timestamp, wall_time_to_utc
from changehouse.operators import envelope as E
from changehouse.plans import dimensions
from changehouse.session import prepare
from changehouse.specs import ENTITIES

DECIMALS = [
    ("AA==", "0.00"), ("fw==", "1.27"), ("AIA=", "1.28"), ("B88=", "19.99"), ("AYaf", "999.99"),
    ("/w==", "-0.01"), ("gA==", "-1.28"), ("/38=", "-1.29"), ("+DE=", "-19.99"),
    ("f/////////8=", None), ("not base64!", None), ("", None), (None, None),
    ("f/////////w==", None), ("AAAAAAAAAAE=", "0.01"),
]


def test_decode_decimal(spark):
    df = spark.createDataFrame([(t,) for t, _ in DECIMALS], "t string")
    got = [r[0] for r in df.select(decode_decimal(F.col("t"))).collect()]
    assert got == [None if v is None else Decimal(v) for _, v in DECIMALS]


def test_encode_decode_round_trip(spark):
    values = ["0.00", "1.27", "1.28", "-0.01", "-1.28", "-1.29", "19.99", "-19.99", "999.99", "12345678901234.56",
              "-12345678901234.56", None]
    df = spark.createDataFrame([(None if v is None else Decimal(v),) for v in values], "p decimal(18,2)")
    enc = df.select("p", encode_decimal(F.col("p")).alias("t"))
    rows = enc.select("p", "t", decode_decimal(F.col("t")).alias("back")).collect()
    for r in rows:
        assert r["back"] == r["p"]
        if r["p"] is not None:
            assert brute.decode_decimal(r["t"]) == r["p"]
    assert [r["t"] for r in rows[:3]] == ["AA==", "fw==", "AIA="]


def test_times(spark):
    prepare(spark)
    df = spark.createDataFrame([(1704067200123, 7305)], "ms long, days int")
    r = df.select(
        epoch_millis_to_timestamp(F.col("ms")).cast("timestamp_ntz").alias("utc"),
        wall_time_to_utc(F.col("ms"), "Asia/Ho_Chi_Minh").cast("timestamp_ntz").alias("shifted"),
        epoch_days_to_date(F.col("days")).alias("d"),
        epoch_days_to_date(F.lit(-1)).alias("before_epoch"),
    ).first()
    assert r["utc"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    assert r["shifted"] == dt.datetime(2023, 12, 31, 17, 0, 0, 123000)
    assert r["d"] == dt.date(1990, 1, 1)
    assert r["before_epoch"] == dt.date(1969, 12, 31)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_every_message_classified_like_the_model(spark, request, which):
    base = request.getfixturevalue(which)
    decoded = E.decode_messages(dimensions.messages(spark, base), ENTITIES)
    got = Counter(
        (r["topic"], r["kafka_offset"], r["object_key"], r["reason"])
        for r in decoded.select("topic", "kafka_offset", "object_key", "reason").collect()
    )
    want = Counter()
    for r in brute.load(base, "cdc_messages"):
        reason, _ = brute.classify(r["value"], r["topic"].split(".")[-1])
        want[(r["topic"], r["kafka_offset"], r["object_key"], reason)] += 1
    assert got == want


def test_envelope_edge_cases(spark):
    # made-up message texts covering each tombstone and reject shape
    cases = [
        (None, "tombstone"), ("", "tombstone"), ("null", "tombstone"), ('{"schema":null,"payload":null}', "tombstone"),
        ('{"op":', "corrupt_json"), ("[1,2]", "corrupt_json"),
        ('{"after":{"ID":"x"},"op":"c"}', "bad_type"),
        ('{"after":{"ID":3},"op":"t"}', "unknown_op"), ('{"before":null,"after":null,"op":"t"}', "unknown_op"),
        ('{"after":null,"op":"c"}', "missing_image"), ('{"after":{"ID":1},"op":"d"}', "missing_image"),
        ('{"after":{"ProductName":"x"},"op":"c"}', "null_key"),
        ('{"payload":{"after":{"ID":1},"op":"c","source":{"pos":1,"row":0}}}', None),
        ('{"after":{"ID":1},"op":"r"}', None),
    ]
    rows = [("products/2024-01-01/x.json", "sales.commerce_db.products", 0, i, None, None, v, None)
            for i, (v, _) in enumerate(cases)]
    from changehouse.sources.files import MESSAGES_SCHEMA

    df = spark.createDataFrame(rows, MESSAGES_SCHEMA)
    got = {r["kafka_offset"]: r["reason"] for r in E.decode_messages(df).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]
