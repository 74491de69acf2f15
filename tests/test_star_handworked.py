"""A hand-worked star: seven made-up samples and three made-up species records.

The expected values were worked out by hand from the cleaning and query
rules; they exercise stripping, title case, aliases, depth defaults, the
date layouts, NULL coordinates, the species fan-out and the quartile
tie-break.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.plans import queries, quartiles, reports
from tidewater.plans.cleaning import CleaningRules, clean_samples, clean_species
from tidewater.plans.star import DerivedStar
from tidewater.plans.warehouse import check_constraints, table_counts

SAMPLE_COLUMNS = ("sample_id long, latitude double, longitude double, ocean string, region string, "
                  "marine_setting string, sampling_method string, water_sample_depth string, unit string, "
                  "concentration_class_range string, concentration_class_text string, measurement double, "
                  "organization string, sample_date string")

# Made-up records for the test.
SAMPLES = [
    (1, 10.0, 20.0, "Atlantic Ocean", "Rio de la Plata", " Ocean water ", "manta net", None, "pieces/m3",
     "1-10", "high", 2.0, " Org A", "01-15-2020"),
    (2, 10.0, 20.0, " Atlantic Ocean ", "Rio de La Plata", "Ocean water", "Manta Net", "5", "pieces/m3",
     "1-10", "HIGH", 4.0, "Org A", "2/3/2020"),
    (3, -5.0, 190.0, "Pacific Ocean", "Eastern China Sea", "Beach", "hand picking", None, "pieces/10 mins",
     ">200", "very high", None, "Org B", "2021-02-03"),
    (4, 70.0, 30.0, "Arctic Ocean", "Barentsz Sea", "Ocean sediment", "PVC cylinder", None, "pieces kg-1 d.w.",
     "0", "very low", 0.0, "Org B", "7/4/2021 12:00:00 AM"),
    (5, 0.0, 0.0, " None ", " ", "Ocean water", "stainless-steel sampler", "200", "pieces/m3", ">10", None,
     12.0, None, "unknown"),
    (6, None, 30.0, "Arctic Ocean", "Barents Sea", None, None, None, "pieces/m3", "1-10", "High", 1.0, "Org A",
     "12-31-2021"),
    (7, -20.0, 100.0, "Indian Ocean", "Timor Sea", "Beach", "neuston net", "-1", "pieces/10min", ">40000",
     "Very High", 50.0, "Org B", "01-15-2020"),
]
SPECIES = [(1, 10.0, 20.0, "100"), (2, 70.0, 30.0, "5"), (3, 40.0, 40.0, "300")]

ALIASES = [
    ("region", "Rio de la Plata", "Río de la Plata"), ("region", "Rio de La Plata", "Río de la Plata"),
    ("region", "Eastern China Sea", "East China Sea"), ("region", "Barentsz Sea", "Barents Sea"),
    ("sampling_method", "Manta Net", "Manta net"), ("sampling_method", "Neuston Net", "Neuston net"),
    ("sampling_method", "Stainless-Steel Sampler", "Stainless steel sampler"),
    ("unit", "pieces kg-1 d.w.", "pieces/kg dry weight"), ("unit", "pieces/10 mins", "pieces/10 min"),
    ("unit", "pieces/10min", "pieces/10 min"), ("concentration_class_range", "0", "0-0.0005"),
]
DEFAULTS = [("Hand Picking", 2.5), ("Manta net", 0.2), ("Pvc Cylinder", 0.1)]


@pytest.fixture(scope="module")
def star(spark):
    rules = CleaningRules.from_tables(
        spark.createDataFrame(ALIASES, "column_name string, raw_value string, canonical_value string"),
        spark.createDataFrame(DEFAULTS, "sampling_method string, default_depth double"))
    samples = clean_samples(spark.createDataFrame(SAMPLES, SAMPLE_COLUMNS), rules)
    species = clean_species(spark.createDataFrame(
        SPECIES, "record_id long, latitude double, longitude double, species_count string"))
    return DerivedStar(samples, species)


def test_cleaning(star):
    rows = {r["sample_id"]: r for r in star.samples.collect()}
    assert [rows[i]["water_sample_depth"] for i in range(1, 8)] == [0.2, 5.0, 2.5, 0.1, 200.0, None, -1.0]
    five = rows[5]
    assert five["sampling_method"] == "Stainless steel sampler"
    assert (five["ocean"], five["region"], five["full_date"], five["organization"]) == (None, None, None, None)
    assert rows[1]["region"] == "Río de la Plata" and rows[1]["marine_setting"] == "Ocean water"
    assert rows[4]["full_date"] == dt.date(2021, 7, 4)


def test_dimension_sizes(star):
    counts = {r["table_name"]: r["n_rows"] for r in table_counts(star).collect()}
    assert counts == {"dim_location": 6, "dim_ocean": 4, "dim_region": 4, "dim_marine_setting": 3,
                      "dim_sampling_method": 5, "dim_unit": 3, "dim_concentration_class": 4, "dim_date": 5,
                      "dim_organization": 2, "fact_microplastics": 7, "fact_species": 8}


def test_location_ids(star):
    got = sorted((r[0], r[1], r[2]) for r in star.table("dim_location").collect())
    assert got == [(1, -20.0, 100.0), (2, -5.0, 190.0), (3, 0.0, 0.0), (4, 10.0, 20.0), (5, 40.0, 40.0),
                   (6, 70.0, 30.0)]


def test_species_fact_fans_out(star):
    rows = star.table("fact_species").collect()
    assert len(rows) == 8
    assert sum(1 for r in rows if r["species_count"] is None) == 4
    assert sum(1 for r in rows if r["species_count"] is None and r["location_id"] is None) == 1


def test_no_constraint_violations(star):
    rows = check_constraints(star).collect()
    assert len(rows) == 31 and all(r["n_violations"] == 0 for r in rows)


def test_region_averages(star):
    got = [(r[0], r[1], r[2]) for r in queries.region_averages(star).collect()]
    assert got == [("Timor Sea", 50.0, 1), ("Río de la Plata", 3.0, 2), ("Barents Sea", 0.5, 2),
                   ("East China Sea", None, 1)]


def test_depth_bands(star):
    got = {r[0]: (round(r[1], 6), r[2]) for r in queries.depth_band_averages(star).collect()}
    assert got == {"0-5m": (round(52 / 3, 6), 4), "200m+": (12.0, 1), "5-20m": (4.0, 1)}


def test_hotspots_window_only_ranks(star):
    got = sorted(r["measurement"] for r in queries.hotspot_samples(star, "2020-02-01", "2020-03-01").collect())
    assert got == [2.0, 4.0]


def test_paired_observations(star):
    rows = queries.paired_observations(star).collect()
    assert len(rows) == 9
    assert sum(1 for r in rows if (r["latitude"], r["longitude"]) == (10.0, 20.0)) == 4


def test_year_trend_and_peak(star):
    got = {r[0]: (round(r[1], 6), r[2], r[3]) for r in queries.year_trend(star).collect()}
    assert got == {2020: (round(56 / 3, 6), 56.0, 3), 2021: (0.5, 1.0, 3)}
    peaks = [r["year"] for r in reports.year_peak(queries.year_trend(star)).collect() if r["is_peak"]]
    assert peaks == [2020]


def test_critical_zones(star):
    assert quartiles.critical_high_high(star).collect() == []
    got = [(r[0], r[1]) for r in quartiles.critical_low_high(star).collect()]
    assert got == [("Timor Sea", 1)]


def test_seasonal_profile(star):
    rows = reports.seasonal_profile(queries.monthly_trend(star)).collect()
    assert len(rows) == 12
    filled = {r["month_name"]: r["avg_microplastics"] for r in rows if r["n_samples"] is not None}
    assert filled == {"Jan": 26.0, "Feb": 4.0, "Jul": 0.0, "Dec": 1.0}


def test_seasonal_profile_empty(star):
    empty = queries.monthly_trend(star, "1900-01-01", "1900-02-01")
    assert reports.seasonal_profile(empty).count() == 0


def test_location_quartile_pairs_agree_with_counts(star):
    pairs = quartiles.location_quartile_pairs(star)
    low_high = pairs.where((F.col("q_micro") == 4) & (F.col("q_species") == 1) & F.col("region").isNotNull())
    assert [(r[0], r[1]) for r in low_high.groupBy("region").count().collect()] == [("Timor Sea", 1)]
