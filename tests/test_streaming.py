"""Running totals over a folder of sample files."""

from __future__ import annotations

import glob

from tidewater import streaming
from tidewater.plans.cleaning import CleaningRules
from tidewater.sources.tables import DECLARED


def test_totals_are_published_by_the_tasks_that_keep_them(spark, scratch):
    kinds = DECLARED["plastic_samples"]
    # Made up for this test: four samples in each of ten regions.
    rows = [tuple({"sample_id": i, "region": f"Region {i % 10}", "ocean": "Ocean", "measurement": 1.5}.get(c) for c in kinds) for i in range(40)]
    samples = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in kinds.items()))
    samples.repartition(2).write.parquet(f"{scratch}/arrived")
    rules = CleaningRules.from_tables(
        spark.createDataFrame([], "column_name string, raw_value string, canonical_value string"),
        spark.createDataFrame([], "sampling_method string, default_depth double"))
    streaming.drain(streaming.region_totals_stream(
        spark, f"{scratch}/arrived", samples.schema, rules, f"{scratch}/totals", f"{scratch}/progress"))
    assert len(glob.glob(f"{scratch}/totals/batch=*/part-*")) > 1
    found = streaming.region_totals(spark, f"{scratch}/totals").collect()
    assert len(found) == 10 and {(r["sum_measurements"], r["n_samples"]) for r in found} == {(6.0, 4)}
