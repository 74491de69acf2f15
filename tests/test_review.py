"""Unread values, spellings, grid cells and method matrices on made-up records worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.plans import jobs
from tidewater.plans.indicators import richness_and_pollution_by_cell
from tidewater.plans.reports import depth_method_matrix, method_mix_by_year

from warehouse_helpers import data_dir


def test_every_unread_value_is_null_once_cleaned(spark):
    folder = data_dir("odd")
    raw = spark.read.parquet(f"{folder}/plastic_samples.parquet")
    listed = jobs.unreadable_values(spark, folder).filter("column_name = 'sample_date'").agg(F.sum("n_rows")).first()[0]
    cleaned = jobs.cleaned_samples(spark, folder).filter("full_date is null").count()
    missing = raw.filter(F.coalesce(F.trim("sample_date"), F.lit("")).isin("", "NA", "N/A", "n/a", "nan", "NaN", "NULL", "null", "None", "<NA>")).count()
    assert listed > 0 and listed + missing == cleaned


def test_cells(spark):
    samples = spark.createDataFrame(
        [(0.5, 0.0, "u", 1.0), (0.7, 0.49, "u", 3.0), (0.9, 0.1, None, None), (90.0, 180.0, "u", 5.0), (89.6, -179.9, "u", None),
         (10.0, 359.9, "u", 2.0), (91.0, 0.0, "u", 9.0), (None, 0.0, "u", 9.0), (50.0, 50.0, "u", 9.0), (10.0, 600.0, "u", 9.0)],
        "latitude double, longitude double, unit string, measurement double")
    species = spark.createDataFrame(
        [(0.75, 0.25, 10), (0.75, 0.25, 20), (0.5, 0.0, None), (89.75, 180.25, 4), (10.25, -0.25, None), (0.25, 0.25, 99)],
        "latitude double, longitude double, species_count int")
    found = {tuple(r) for r in richness_and_pollution_by_cell(samples, species).select(
        "cell_latitude", "cell_longitude", "unit", "n_samples", "avg_microplastics", "avg_species_count").collect()}
    assert found == {
        (0.75, 0.25, "u", 2, 2.0, 15.0), (0.75, 0.25, None, 1, None, 15.0), (89.75, -179.75, "u", 2, 5.0, 4.0), (10.25, -0.25, "u", 1, 2.0, None)}


def test_matrices_take_any_method_name(spark):
    names = ["Net 0.3 mm", "a `tick`", "Others", "x"]
    rows = [(y, m, n) for y, m, n in [(2000, names[0], 9), (2001, names[1], 8), (2001, names[2], 7), (2002, names[3], 1), (2000, None, 2)]]
    found = {tuple(r) for r in method_mix_by_year(spark.createDataFrame(rows, "year int, sampling_method string, n_samples long"), 3).collect()}
    assert found == {(y, m, 0) for y in (2000, 2001, 2002) for m in names[:3]} - {
        (2000, names[0], 0), (2001, names[1], 0), *((y, "Others", 0) for y in (2000, 2001, 2002))} | {
        (2000, names[0], 9), (2001, names[1], 8), (2000, "Others", 2), (2001, "Others", 7), (2002, "Others", 1)}
    bands = spark.createDataFrame([("0–5m", names[0], 3), ("Unknown", names[2], 2), ("Unknown", None, 9)], "depth_band string, sampling_method string, n_samples long")
    matrix = [tuple(r) for r in depth_method_matrix(bands, 2).collect()]
    assert len(matrix) == 12 and ("0–5m", 1, names[0], 3) in matrix and ("Unknown", 6, names[2], 2) in matrix and sum(r[3] for r in matrix) == 5
    assert depth_method_matrix(bands.limit(0)).count() == method_mix_by_year(spark.createDataFrame([], "year int, sampling_method string, n_samples long")).count() == 0
