"""Rows that a join cannot find are dropped before they travel."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import groups
from tidewater.llm.prefilter import likely_in


def test_rows_with_a_key_stay_and_most_others_go(spark):
    rows = spark.range(-50_000, 50_000).withColumn("other", F.lit(1))
    keys = spark.range(-50_000, 50_000, 100)
    kept = {r.id for r in likely_in(rows, "id", keys.union(keys)).collect()}
    assert kept >= {r.id for r in keys.collect()}
    assert len(kept) < 1_020
    assert likely_in(rows, "id", keys.limit(0)).count() == 0


def test_keys_that_occur_once_are_not_joined(spark, monkeypatch):
    joined = []

    def counted(rows, *args):
        joined.append(rows.count())
        return join_back(rows, *args)

    join_back = groups.join_back
    monkeypatch.setattr(groups, "join_back", counted)
    keys = spark.range(20_000).select(F.col("id").alias("node"), F.when(F.col("id") < 4, 7).otherwise(F.col("id")).cast("long").alias("bucket"))
    texts = spark.range(20_000).select(F.col("id").alias("node"), F.lit("one text").alias("text"))

    def sets(column):
        return np.zeros(len(column), np.uint64), np.arange(len(column)), np.ones(len(column), np.int64)

    found = groups.alike_components(keys, lambda nodes: texts.join(nodes, "node"), sets, 90)
    assert sorted(map(tuple, found.collect())) == [(n, 0) for n in (0, 1, 2, 3, 7)]
    assert joined[0] < 20
