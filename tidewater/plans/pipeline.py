"""The batch jobs: run every report, and the full warehouse refresh."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.labels import class_key
from tidewater.plans import queries, quartiles, reports
from tidewater.plans.cleaning import CleaningRules, clean_samples, clean_species
from tidewater.plans.star import TABLES, DerivedStar, Star
from tidewater.plans.warehouse import read_star, write_star
from tidewater.sources.csv import export_csv, read_export, read_raw_samples, read_raw_species

CRITICAL_ZONES_FILE = "critical_zones_high"
CONCENTRATION_FILE = "conc_matrix"

CRITICAL_ZONES_SCHEMA = "region string, ocean string, sum_measurements double, n_samples bigint"
CONCENTRATION_SCHEMA = "region string, class_text string, avg_measurement double, n_samples bigint"

# Query name -> function of (star, start_date, end_date).
QUERIES: dict[str, Callable] = {
    "region_averages": queries.region_averages,
    "depth_band_averages": queries.depth_band_averages,
    "region_ocean_totals": queries.region_ocean_totals,
    "hotspot_samples": queries.hotspot_samples,
    "method_effects": queries.method_effects,
    "concentration_by_region": queries.concentration_by_region,
    "paired_observations": lambda star, s=None, e=None: queries.paired_observations(star),
    "year_trend": queries.year_trend,
    "ocean_ranking": queries.ocean_ranking,
    "organization_activity": queries.organization_activity,
    "critical_high_high": lambda star, s=None, e=None: quartiles.critical_high_high(star),
    "critical_low_high": lambda star, s=None, e=None: quartiles.critical_low_high(star),
    "samples_per_year": queries.samples_per_year,
    "methods_by_year": queries.methods_by_year,
    "methods_by_depth": lambda star, s=None, e=None: queries.methods_by_depth(star),
    "marine_setting_ranking": queries.marine_setting_ranking,
    "monthly_trend": queries.monthly_trend,
    "region_averages_by_year": queries.region_averages_by_year,
    "location_quartile_pairs": lambda star, s=None, e=None: quartiles.location_quartile_pairs(star),
}

REPORT_ORDER = [
    "region_averages", "depth_band_averages", "region_ocean_totals", "hotspot_samples", "method_effects",
    "concentration_by_region", "paired_observations", "year_trend", "ocean_ranking", "organization_activity",
    "critical_high_high", "critical_low_high", "samples_per_year", "methods_by_year", "methods_by_depth",
    "marine_setting_ranking", "monthly_trend", "year_peak", "ocean_shares", "top_organizations",
    "method_mix_by_year", "depth_method_matrix", "seasonal_profile", "hotspot_totals", "concentration_table",
    "concentration_matrix", "map_points", "critical_zones_table",
]


def run_query(star: Star, name: str, start_date=None, end_date=None) -> DataFrame:
    """Run one analytical query by name; undated queries ignore the bounds."""
    try:
        query = QUERIES[name]
    except KeyError:
        raise KeyError(f"unknown query {name!r}; known: {', '.join(sorted(QUERIES))}") from None
    return query(star, start_date, end_date)


def run_named_query(spark: SparkSession, warehouse: str, name: str, start_date=None, end_date=None) -> DataFrame:
    """Run one query by name over the published warehouse."""
    return run_query(read_star(spark, warehouse), name, start_date, end_date)


def report_tables(star: Star, start_date=None, end_date=None, keep: Callable[[str, DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """All seventeen queries and the eleven chart tables for one window.

    ``keep(name, result)`` may store a query's result and return the stored
    copy; chart tables are then built from that copy.  The two quartile counts
    share one tile computation.
    """
    keep = keep or (lambda name, df: df)
    r = {name: keep(name, run_query(star, name, start_date, end_date)) for name in REPORT_ORDER[:17]
         if name not in ("critical_high_high", "critical_low_high")}
    positioned, n = quartiles.tiled_groups(star)
    r["critical_high_high"] = keep("critical_high_high", quartiles._critical(positioned, n, 4, 4, "n_high_high"))
    r["critical_low_high"] = keep("critical_low_high", quartiles._critical(positioned, n, 4, 1, "n_low_high"))
    r["year_peak"] = reports.year_peak(r["year_trend"])
    r["ocean_shares"] = reports.ocean_shares(r["ocean_ranking"])
    r["top_organizations"] = reports.top_organizations(r["organization_activity"])
    r["method_mix_by_year"] = reports.method_mix_by_year(r["methods_by_year"])
    r["depth_method_matrix"] = reports.depth_method_matrix(r["methods_by_depth"])
    r["seasonal_profile"] = reports.seasonal_profile(r["monthly_trend"])
    r["hotspot_totals"] = reports.hotspot_totals(r["hotspot_samples"])
    r["concentration_table"] = reports.concentration_table(r["concentration_by_region"])
    r["concentration_matrix"] = reports.concentration_matrix(r["concentration_table"])
    r["map_points"] = reports.map_points(star)
    r["critical_zones_table"] = reports.critical_zones_table(r["region_ocean_totals"])
    return {name: r[name] if name in REPORT_ORDER[:17] else keep(name, r[name]) for name in REPORT_ORDER}


def export_reports(results: dict[str, DataFrame], export_dir: str) -> dict[str, str]:
    """Write the critical-zone and concentration tables as headered CSV files."""
    root = export_dir.rstrip("/")
    paths = {CRITICAL_ZONES_FILE: f"{root}/{CRITICAL_ZONES_FILE}", CONCENTRATION_FILE: f"{root}/{CONCENTRATION_FILE}"}
    export_csv(results["critical_zones_table"], paths[CRITICAL_ZONES_FILE],
               [F.desc_nulls_last("sum_measurements"), F.asc(class_key(F.col("region")))])
    export_csv(results["concentration_table"], paths[CONCENTRATION_FILE],
               [F.asc(class_key(F.col("region"))), F.asc(class_key(F.col("class_text")))])
    return paths


def _counts(frames: dict[str, DataFrame], key: str) -> DataFrame:
    out = None
    for name, df in frames.items():
        one = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias(key), "n_rows")
        out = one if out is None else out.unionByName(one)
    return out


def run_reports(star: Star, start_date=None, end_date=None, export_dir: str = ""):
    """Run every report for one window, and write each result and the two CSV tables under ``export_dir``.

    Results are Parquet tables ``results/<name>``.  Returns ``(results, counts)``:
    the stored results by name, and a DataFrame of ``(result_name, n_rows)``.
    """
    spark = star.table("dim_ocean").sparkSession

    def keep(name: str, df: DataFrame) -> DataFrame:
        path = f"{export_dir.rstrip('/')}/results/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    results = report_tables(star, start_date, end_date, keep)
    export_reports(results, export_dir)
    return results, _counts(results, "result_name")


def etl_full_refresh(spark: SparkSession, raw_samples: DataFrame, raw_species: DataFrame, rules: CleaningRules,
                     warehouse: str, export_dir: str) -> DataFrame:
    """Clean, model, check and publish the warehouse, then write every report and export the CSVs.

    The eleven tables are written to a fresh version that becomes visible only
    after its checks pass (see ``warehouse.write_star``); reports then read the
    published tables.  A rerun, or a rerun after a stop, publishes the same
    tables and rewrites the same two files.  Returns one row per delivered
    output: ``(output_name, kind, n_rows)``.
    """
    outputs = refresh(spark, raw_samples, raw_species, rules, warehouse, export_dir)
    return outputs.filter("kind != 'report'").select("output_name", "kind", "n_rows")


def refresh(spark: SparkSession, raw_samples: DataFrame, raw_species: DataFrame, rules: CleaningRules,
            warehouse: str, export_dir: str, start_date=None, end_date=None) -> DataFrame:
    """As ``etl_full_refresh``, with reports for one window; returns ``(kind, output_name, n_rows)`` for tables, reports and files."""
    star = DerivedStar(clean_samples(raw_samples, rules), clean_species(raw_species))
    version = write_star(star, warehouse)
    stored = read_star(spark, warehouse, version)
    _, report_counts = run_reports(stored, start_date, end_date, export_dir)
    paths = {name: f"{export_dir.rstrip('/')}/{name}" for name in (CRITICAL_ZONES_FILE, CONCENTRATION_FILE)}
    tables = _counts({name: stored.table(name) for name in TABLES}, "output_name").withColumn("kind", F.lit("table"))
    files = _counts({
        CRITICAL_ZONES_FILE: read_export(spark, paths[CRITICAL_ZONES_FILE], CRITICAL_ZONES_SCHEMA),
        CONCENTRATION_FILE: read_export(spark, paths[CONCENTRATION_FILE], CONCENTRATION_SCHEMA),
    }, "output_name").withColumn("kind", F.lit("csv"))
    delivered = report_counts.select(F.lit("report").alias("kind"), F.col("result_name").alias("output_name"), "n_rows")
    return delivered.unionByName(tables).unionByName(files)


def refresh_from_csv(spark: SparkSession, samples_csv: str, species_csv: str, rules: CleaningRules,
                     warehouse: str, export_dir: str, start_date=None, end_date=None) -> DataFrame:
    """One call from the two delivered CSV files to the published warehouse, all reports and both exports.

    Columns are bound by their header and read with declared types.  The files are
    read once: the refresh stores cleaned records before it builds any table.
    """
    return refresh(spark, read_raw_samples(spark, samples_csv), read_raw_species(spark, species_csv), rules,
                   warehouse, export_dir, start_date, end_date)
