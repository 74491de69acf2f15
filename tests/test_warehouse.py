"""Publishing: a clean star becomes readable as one version; a broken one is never published."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.plans import jobs
from tidewater.plans.star import TABLES, FrameStar
from tidewater.plans.warehouse import ConstraintViolation, current_version, read_star, stored_counts, write_star

from warehouse_helpers import data_dir


@pytest.fixture(scope="module")
def built(spark):
    return jobs.star(spark, data_dir("sf0.001"))


def test_publish_and_rerun(spark, built, scratch):
    target = f"{scratch}/warehouse_ok"
    first = write_star(built, target)
    counts = {r["table_name"]: r["n_rows"] for r in stored_counts(spark, target).collect()}
    assert set(counts) == set(TABLES)
    assert counts["fact_microplastics"] == spark.read.parquet(
        f"{data_dir('sf0.001')}/plastic_samples.parquet").count()
    second = write_star(jobs.star(spark, data_dir("sf0.001")), target)
    assert current_version(spark, target) == max(first, second)
    again = {r["table_name"]: r["n_rows"] for r in stored_counts(spark, target).collect()}
    assert again == counts


def test_violation_is_never_published(spark, built, scratch):
    target = f"{scratch}/warehouse_bad"
    frames = {name: built.table(name) for name in TABLES}
    # Made-up damage for the test: every region gets the same id.
    frames["dim_region"] = frames["dim_region"].withColumn("region_id", F.lit(1))
    with pytest.raises(ConstraintViolation):
        write_star(FrameStar(frames), target)
    assert current_version(spark, target) is None
    with pytest.raises(FileNotFoundError):
        read_star(spark, target)


def test_append_adds_facts_and_reuses_members(spark, built, scratch):
    target = f"{scratch}/warehouse_append"
    first = write_star(built, target)
    before = {r["table_name"]: r["n_rows"] for r in stored_counts(spark, target).collect()}
    write_star(built, target, mode="append")
    after = {r["table_name"]: r["n_rows"] for r in stored_counts(spark, target).collect()}
    assert after == {t: n * 2 if t.startswith("fact_") else n for t, n in before.items()}
    frames = {name: built.table(name) for name in TABLES}
    frames["dim_region"] = frames["dim_region"].withColumn("region_id", F.lit(1))
    with pytest.raises(ConstraintViolation):
        write_star(FrameStar(frames), target, mode="append")
    assert {r["table_name"]: r["n_rows"] for r in stored_counts(spark, target).collect()} == after
    assert {r["table_name"]: r["n_rows"] for r in stored_counts(spark, target, first).collect()} == before
