"""Numbers as contributors type them, profiling of unusual columns, and the latest version of a record."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tidewater.functions.numbers import parse_double, parse_integral, parse_long
from tidewater.plans import jobs
from tidewater.plans.indicators import measurements_by_unit


def test_only_plain_numbers_are_read(spark):
    texts = ["5d", "7f", "0x1p3", "Infinity", "NaN", "1e999", " 12.0 ", "9007199254740993", "-3", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.orderBy("i").select(parse_double("t"), parse_long("t"), parse_integral("t")).collect()
    assert [tuple(r) for r in rows[:6]] == [(None, None, None)] * 6
    assert tuple(rows[6]) == (12.0, 12, 12)
    assert rows[7][1] == 9007199254740993 and rows[7][2] is None
    assert tuple(rows[8]) == (-3.0, -3, -3) and tuple(rows[9]) == (None, None, None)


def test_latest_version_of_a_record_stands_whole(spark, scratch):
    day = [datetime(2020, 1, d) for d in (1, 2, 3)]
    rows = [(1, "x", 5.0, day[0]), (1, "x", None, day[2]), (1, "y", 7.0, day[1]), (2, "z", 1.0, day[0]), (2, "z", 1.0, day[0])]
    spark.createDataFrame(rows, "sample_id long, global_id string, measurement double, received_at timestamp").write.parquet(f"{scratch}/deliveries/plastic_samples.parquet")
    latest = jobs.sample_corrections(spark, f"{scratch}/deliveries")
    assert sorted(map(tuple, latest.collect()), key=lambda r: r[:2]) == [(1, "x", None, day[2]), (1, "y", 7.0, day[1]), (2, "z", 1.0, day[0])]
    assert "ShuffledHashJoin" in latest._jdf.queryExecution().executedPlan().toString()  # whole rows are not sorted


def test_measurements_by_unit(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 2.0), ("g", 4.0), ("g", None), (None, 3.0), ("m", None)], "unit string, measurement double")
    found = {r["unit"]: tuple(r)[1:] for r in measurements_by_unit(df).withColumn("stddev", F.round("stddev", 4)).collect()}
    assert found["g"] == (4, 3, 7.0, 7 / 3, 1.5275, 1.0, 1.5, 2.0, 3.0, 4.0)
    assert found[None] == (1, 1, 3.0, 3.0, None, 3.0, 3.0, 3.0, 3.0, 3.0)
    assert found["m"] == (1, 0, None, None, None, None, None, None, None, None)
