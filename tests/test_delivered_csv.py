"""From delivered CSV files to a profile, and to the published warehouse with its reports."""

from __future__ import annotations

import csv
import math
import statistics

import duckdb
import pytest
from tidewater.plans import jobs, pipeline, warehouse
from tidewater.rules import SAMPLE_HEADERS, SPECIES_HEADERS
from tidewater.sources.tables import read_declared
from tidewater.plans.star import TABLES

from warehouse_helpers import as_bag, data_dir


def _write(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out).writerows([header, *rows])
    return str(path)


@pytest.fixture(scope="module")
def refreshed(spark, scratch):
    """The warehouse built from CSV files that hold the test tables, columns and lines in another order."""
    folder, files = data_dir("odd"), []
    for name, named in (("plastic_samples", SAMPLE_HEADERS), ("species_richness", SPECIES_HEADERS)):
        headers = {column: header for header, column in named.items()}
        table = duckdb.sql(f"SELECT * FROM '{folder}/{name}.parquet'")
        rows = [["" if v is None else v for v in reversed(r)] for r in reversed(table.fetchall())]
        files.append(_write(f"{scratch}/{name}.csv", [headers.get(c, c) for c in reversed(table.columns)], rows))
    outputs = pipeline.refresh_from_csv(spark, *files, jobs.rules(spark, folder), f"{scratch}/from_csv", f"{scratch}/from_csv_exports")
    return f"{scratch}/from_csv", {(r["kind"], r["output_name"]): r["n_rows"] for r in outputs.collect()}


def test_refresh_from_csv_delivers_all_outputs(spark, refreshed):
    _, outputs = refreshed
    folder = data_dir("odd")
    built = {("table", r["table_name"]): r["n_rows"] for r in jobs.build_star(spark, folder).collect()}
    assert {k: n for k, n in outputs.items() if k[0] == "table"} == built
    assert {name for kind, name in outputs if kind == "report"} == set(pipeline.REPORT_ORDER)
    assert outputs["csv", "critical_zones_high"] == outputs["report", "critical_zones_table"] == jobs.critical_zones_table(spark, folder).count()
    assert outputs["csv", "conc_matrix"] == outputs["report", "concentration_table"]


def test_sql_over_the_published_tables(spark, refreshed):
    target, outputs = refreshed
    whole = warehouse.query_sql(spark, target)
    assert whole.columns == ["ocean", "unit", "year", "n_samples", "avg_measurement"] and dict(whole.dtypes)["ocean"] == "string"
    assert sum(r["n_samples"] for r in whole.collect()) == outputs["table", "fact_microplastics"]
    by_year = "SELECT year, avg(measurement), sum(measurement), count(*) FROM fact_microplastics JOIN dim_date USING (date_id) " \
              "WHERE full_date >= :start_date AND full_date < :end_date GROUP BY year; "
    window = ("2005-03-01", "2015-06-30")
    found, query = (df.collect() for df in (warehouse.query_sql(spark, target, by_year, *window), pipeline.run_named_query(spark, target, "year_trend", *window)))
    assert len(found) > 5 and as_bag(found) == as_bag(query)
    spellings = [warehouse.query_sql(spark, target, f"SELECT count(*) FROM dim_ocean WHERE ocean = '{o}'").first()[0] for o in ("Atlantic Ocean", "ATLANTIC océan", "Atlantic Ocean ")]
    assert spellings[0] == spellings[1] > 0 == spellings[2]
    assert not {t.name for t in spark.catalog.listTables()} & set(TABLES)


def test_a_wrong_column_type_is_named(spark, scratch):
    spark.createDataFrame([(1, "north", 2.0)], "record_id long, latitude string, longitude double").write.parquet(f"{scratch}/wrong/species_richness.parquet")
    with pytest.raises(TypeError, match="latitude is string, not double; species_count is missing"):
        read_declared(spark, f"{scratch}/wrong", "species_richness")
