"""A warehouse that grows by deliveries equals one built over all of them at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.plans import deliveries, jobs
from tidewater.plans.star import DIMENSIONS, SCHEMAS, TABLES, DerivedStar
from tidewater.plans.warehouse import ConstraintViolation, check_constraints, current_version, read_star

from warehouse_helpers import as_bag, data_dir


def _contents(star) -> dict:
    """Every table with labels in place of generated ids."""
    out = {}
    for name in TABLES:
        table = star.table(name)
        for ident in [c for c in table.columns if c.endswith("_id")]:
            dimension = next((d for d in DIMENSIONS if SCHEMAS[d].names[0] == ident and d != name), None)
            if dimension:
                labels = star.table(dimension)
                table = table.join(labels.select(ident, F.struct(*labels.columns[1:]).cast("string").alias(f"of_{ident}")), ident, "left")
            if ident != "date_id":
                table = table.drop(ident)
        out[name] = as_bag(table.select(sorted(table.columns)).collect())
    return out


# Made-up records: a pair that gets its first samples late, one without any, and incomplete pairs.
SPECIES = [(1, 1.0, 1.0, 10), (2, 1.0, 1.0, 10), (3, 2.0, 2.0, 20), (4, None, 3.0, 30), (5, 4.0, 4.0, None)]
PLACES = [[(1.0, 1.0), (5.0, 5.0)], [(2.0, 2.0), (2.0, 2.0), (1.0, 1.0), (None, 3.0), (6.0, 6.0)], [(None, 3.0), (None, None), (2.0, 2.0)]]


def _samples(spark, places, region="Here"):
    rows = [(i, *p, region, float(i)) for i, p in enumerate(places)]
    found = spark.createDataFrame(rows, "sample_id long, latitude double, longitude double, region string, measurement double")
    text = ["ocean", "marine_setting", "sampling_method", "unit", "concentration_class_range", "concentration_class_text", "organization"]
    return found.withColumns({**{c: F.lit(f"a {c}") for c in text}, "water_sample_depth": F.lit(1.0), "full_date": F.lit("2020-01-02").cast("date")})


def test_deliveries_equal_a_rebuild(spark, scratch):
    target = f"{scratch}/deliveries"
    species = spark.createDataFrame(SPECIES, "record_id long, latitude double, longitude double, species_count int")
    parts = [_samples(spark, p, r) for p, r in zip(PLACES, ("Here", "There", "Here"))]
    deliveries.start_warehouse(parts[0], species, target, "one")
    for part, name in zip(parts[1:], ("two", "three")):
        deliveries.add_delivery(part, target, name)
    star = read_star(spark, target)
    assert _contents(star) == _contents(DerivedStar(parts[0].union(parts[1]).union(parts[2]), species))
    assert check_constraints(star).filter("n_violations > 0").isEmpty()
    assert [r["delivery"] for r in deliveries.loads(spark, target).orderBy("version").collect()] == ["one", "two", "three"]

    version = current_version(spark, target)
    assert deliveries.add_delivery(parts[1], target, "two") == version  # repeated
    assert deliveries.add_delivery(parts[1].limit(0), target, "four") == version
    with pytest.raises(ConstraintViolation):  # a region longer than the warehouse allows
        deliveries.add_delivery(_samples(spark, [(1.0, 1.0)], "x" * 300), target, "five")
    assert current_version(spark, target) == version


@pytest.mark.parametrize("cutoff", ["2016-01-01 00:00:00"])
def test_counts_do_not_depend_on_the_cutoff(spark, cutoff):
    folder = data_dir("odd")
    found = {r["table_name"]: r["n_after"] for r in jobs.incremental_refresh(spark, folder, cutoff).collect()}
    assert found == {r["table_name"]: r["n_rows"] for r in jobs.build_star(spark, folder).collect()}
