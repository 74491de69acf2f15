"""Surrogate keys and running sums against single-task brute force."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.fanout import replicate
from tidewater.operators.numbering import number_distinct, ordered_ids, running_total


def test_number_distinct_is_dense(spark):
    df = spark.createDataFrame([(f"v{i % 37}",) for i in range(500)], "v string").distinct()
    ids = sorted(r[0] for r in number_distinct(df, ["v"], "id").select("id").collect())
    assert ids == list(range(1, 38))


def test_ordered_ids_follow_the_order(spark):
    rng = random.Random(7)
    rows = list({(rng.choice([None, -1.5, 0.0, 2.25, 3.0]), rng.randint(-5, 5)) for _ in range(300)})
    df = spark.createDataFrame(rows, "a double, b int")
    order = [F.asc_nulls_first("a"), F.asc("b")]
    got = sorted((r["id"], r["a"], r["b"]) for r in ordered_ids(df, order, "id", parts=5).collect())
    want = sorted(rows, key=lambda t: (t[0] is not None, t[0] if t[0] is not None else 0, t[1]))
    assert [(a, b) for _, a, b in got] == want
    assert [i for i, _, _ in got] == list(range(1, len(rows) + 1))


def test_running_total_matches_window(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 20), rng.randint(1, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, k int, w int")
    got = {r["id"]: r["before"] for r in
           running_total(df, [F.asc("k"), F.asc("id")], "before", weight="w", parts=6).collect()}
    brute = df.withColumn("before", F.coalesce(F.sum("w").over(
        Window.orderBy("k", "id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    assert got == {r["id"]: r["before"] for r in brute.collect()}


def test_replicate_counts(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 200_003), ("d", 1)], "k string, n long")
    out = replicate(df, "n", chunk=1000).groupBy("k").count()
    assert {r["k"]: r["count"] for r in out.collect()} == {"a": 3, "c": 200_003, "d": 1}
