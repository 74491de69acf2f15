"""Runnable jobs: each takes a session and the folder of delivered tables.

Every job reads the delivered Parquet tables (``plastic_samples``,
``species_richness``, ``label_aliases``, ``depth_defaults``) from
``data_dir``, derives what it needs with Spark, and returns a DataFrame.
Date-windowed reports also take optional ``start_date`` and ``end_date``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.labels import class_key
from tidewater.operators import profiling
from tidewater.plans import cleaning, deliveries, indicators, pipeline, queries, quartiles, reports, review, warehouse
from tidewater.plans.star import DerivedStar
from tidewater.session import checkpoint_dir
from tidewater.sources.csv import export_csv, read_export
from tidewater.sources.tables import read_declared, read_input


def rules(spark: SparkSession, data_dir: str) -> cleaning.CleaningRules:
    return cleaning.CleaningRules.from_tables(
        read_input(spark, data_dir, "label_aliases"), read_input(spark, data_dir, "depth_defaults"))


def cleaned_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_samples(read_input(spark, data_dir, "plastic_samples"), rules(spark, data_dir))


def cleaned_species(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_species(read_input(spark, data_dir, "species_richness"))


def star(spark: SparkSession, data_dir: str) -> DerivedStar:
    """The star derived from the delivered tables (lazy; nothing is written)."""
    return DerivedStar(cleaned_samples(spark, data_dir), cleaned_species(spark, data_dir))


# cleaning and modelling -------------------------------------------------------

def clean_samples(spark, data_dir):
    return cleaned_samples(spark, data_dir)


def clean_species(spark, data_dir):
    return cleaned_species(spark, data_dir)


def align_on_location(spark, data_dir):
    from tidewater.plans.star import align_on_location as align
    return align(cleaned_samples(spark, data_dir), cleaned_species(spark, data_dir))


def _table(name):
    def job(spark, data_dir):
        return star(spark, data_dir).table(name)
    job.__name__ = name
    job.__doc__ = f"The warehouse table ``{name}`` built from the delivered tables."
    return job


dim_ocean = _table("dim_ocean")
dim_region = _table("dim_region")
dim_location = _table("dim_location")
dim_marine_setting = _table("dim_marine_setting")
dim_sampling_method = _table("dim_sampling_method")
dim_unit = _table("dim_unit")
dim_concentration_class = _table("dim_concentration_class")
dim_date = _table("dim_date")
dim_organization = _table("dim_organization")
fact_microplastics = _table("fact_microplastics")
fact_species = _table("fact_species")


# report queries ---------------------------------------------------------------

def region_averages(spark, data_dir, start_date=None, end_date=None):
    return queries.region_averages(star(spark, data_dir), start_date, end_date)


def depth_band_averages(spark, data_dir, start_date=None, end_date=None):
    return queries.depth_band_averages(star(spark, data_dir), start_date, end_date)


def region_ocean_totals(spark, data_dir, start_date=None, end_date=None):
    return queries.region_ocean_totals(star(spark, data_dir), start_date, end_date)


def hotspot_samples(spark, data_dir, start_date=None, end_date=None):
    return queries.hotspot_samples(star(spark, data_dir), start_date, end_date)


def method_effects(spark, data_dir, start_date=None, end_date=None):
    return queries.method_effects(star(spark, data_dir), start_date, end_date)


def concentration_by_region(spark, data_dir, start_date=None, end_date=None):
    return queries.concentration_by_region(star(spark, data_dir), start_date, end_date)


def paired_observations(spark, data_dir):
    return queries.paired_observations(star(spark, data_dir))


def year_trend(spark, data_dir, start_date=None, end_date=None):
    return queries.year_trend(star(spark, data_dir), start_date, end_date)


def ocean_ranking(spark, data_dir, start_date=None, end_date=None):
    return queries.ocean_ranking(star(spark, data_dir), start_date, end_date)


def organization_activity(spark, data_dir, start_date=None, end_date=None):
    return queries.organization_activity(star(spark, data_dir), start_date, end_date)


def critical_high_high(spark, data_dir):
    return quartiles.critical_high_high(star(spark, data_dir))


def critical_low_high(spark, data_dir):
    return quartiles.critical_low_high(star(spark, data_dir))


def location_quartile_pairs(spark, data_dir):
    return quartiles.location_quartile_pairs(star(spark, data_dir))


def samples_per_year(spark, data_dir, start_date=None, end_date=None):
    return queries.samples_per_year(star(spark, data_dir), start_date, end_date)


def methods_by_year(spark, data_dir, start_date=None, end_date=None):
    return queries.methods_by_year(star(spark, data_dir), start_date, end_date)


def methods_by_depth(spark, data_dir):
    return queries.methods_by_depth(star(spark, data_dir))


def marine_setting_ranking(spark, data_dir, start_date=None, end_date=None):
    return queries.marine_setting_ranking(star(spark, data_dir), start_date, end_date)


def monthly_trend(spark, data_dir, start_date=None, end_date=None):
    return queries.monthly_trend(star(spark, data_dir), start_date, end_date)


def region_averages_by_year(spark, data_dir):
    return queries.region_averages_by_year(star(spark, data_dir))


# chart tables -----------------------------------------------------------------

def year_peak(spark, data_dir, start_date=None, end_date=None):
    return reports.year_peak(queries.year_trend(star(spark, data_dir), start_date, end_date))


def ocean_shares(spark, data_dir, start_date=None, end_date=None):
    return reports.ocean_shares(queries.ocean_ranking(star(spark, data_dir), start_date, end_date))


def top_organizations(spark, data_dir, start_date=None, end_date=None):
    return reports.top_organizations(queries.organization_activity(star(spark, data_dir), start_date, end_date))


def method_mix_by_year(spark, data_dir, start_date=None, end_date=None):
    return reports.method_mix_by_year(queries.methods_by_year(star(spark, data_dir), start_date, end_date))


def depth_method_matrix(spark, data_dir):
    return reports.depth_method_matrix(queries.methods_by_depth(star(spark, data_dir)))


def seasonal_profile(spark, data_dir, start_date=None, end_date=None):
    return reports.seasonal_profile(queries.monthly_trend(star(spark, data_dir), start_date, end_date))


def hotspot_totals(spark, data_dir, start_date=None, end_date=None):
    return reports.hotspot_totals(queries.hotspot_samples(star(spark, data_dir), start_date, end_date))


def concentration_table(spark, data_dir, start_date=None, end_date=None):
    return reports.concentration_table(
        queries.concentration_by_region(star(spark, data_dir), start_date, end_date))


def concentration_matrix(spark, data_dir, start_date=None, end_date=None):
    return reports.concentration_matrix(concentration_table(spark, data_dir, start_date, end_date))


def map_points(spark, data_dir):
    return reports.map_points(star(spark, data_dir))


def critical_zones_table(spark, data_dir, start_date=None, end_date=None):
    return reports.critical_zones_table(queries.region_ocean_totals(star(spark, data_dir), start_date, end_date))


# warehouse and batch jobs -----------------------------------------------------

def _work_dir(spark, job: str) -> str:
    """A fresh folder for a job's outputs under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tidewater/{job}/{uuid.uuid4().hex}"


def stored_star(spark, data_dir, star_dir=None):
    """The star's eleven tables built from the delivered tables and written under ``star_dir``."""
    return warehouse.stage(star(spark, data_dir), star_dir or _work_dir(spark, "star"))


def build_star(spark, data_dir, star_dir=None):
    """Write the eleven tables, then count the rows of each stored one."""
    return warehouse.table_counts(stored_star(spark, data_dir, star_dir))


def check_constraints(spark, data_dir):
    """Violations per warehouse rule of the star built from the delivered tables."""
    return warehouse.check_constraints(stored_star(spark, data_dir))


def load_star_parquet(spark, data_dir, warehouse_dir=None, mode="overwrite"):
    """Publish the star as Parquet tables, then count the stored rows."""
    target = warehouse_dir or _work_dir(spark, "warehouse")
    version = warehouse.write_star(star(spark, data_dir), target, mode)
    return warehouse.stored_counts(spark, target, version)


def etl_full_refresh(spark, data_dir, warehouse_dir=None, export_dir=None):
    """The whole batch job from the delivered tables to the published warehouse and CSV files."""
    root = _work_dir(spark, "refresh")
    return pipeline.etl_full_refresh(
        spark, read_declared(spark, data_dir, "plastic_samples"), read_declared(spark, data_dir, "species_richness"),
        rules(spark, data_dir), warehouse_dir or f"{root}/warehouse", export_dir or f"{root}/exports")


def table_counts(spark, data_dir, warehouse_dir=None):
    """Row counts of the warehouse tables as stored by a full refresh."""
    target = warehouse_dir or _work_dir(spark, "warehouse")
    warehouse.write_star(star(spark, data_dir), target)
    return warehouse.stored_counts(spark, target)


def run_reports(spark, data_dir, start_date=None, end_date=None, export_dir=None):
    """Write every report result of one window and the two CSV tables; returns the row count of each result."""
    _, counts = pipeline.run_reports(stored_star(spark, data_dir), start_date, end_date,
                                     export_dir or _work_dir(spark, "exports"))
    return counts


def run_named_query(spark, data_dir, name="region_averages", start_date=None, end_date=None, warehouse_dir=None):
    """Run one query by name over the published warehouse; without one, publish it first."""
    target = warehouse_dir or _work_dir(spark, "warehouse")
    if warehouse.current_version(spark, target) is None:
        warehouse.write_star(star(spark, data_dir), target)
    return pipeline.run_named_query(spark, target, name, start_date, end_date)


def export_critical_zones_csv(spark, data_dir, export_dir=None):
    """Export the critical-zone table as one headered CSV file and read it back."""
    path = f"{export_dir or _work_dir(spark, 'exports')}/{pipeline.CRITICAL_ZONES_FILE}"
    table = critical_zones_table(spark, data_dir)
    export_csv(table, path, [F.desc_nulls_last("sum_measurements"), F.asc(class_key(F.col("region")))])
    return read_export(spark, path, pipeline.CRITICAL_ZONES_SCHEMA)


def export_concentration_csv(spark, data_dir, export_dir=None):
    """Export the long-form concentration table as one headered CSV file and read it back."""
    path = f"{export_dir or _work_dir(spark, 'exports')}/{pipeline.CONCENTRATION_FILE}"
    table = concentration_table(spark, data_dir)
    export_csv(table, path, [F.asc(class_key(F.col("region"))), F.asc(class_key(F.col("class_text")))])
    return read_export(spark, path, pipeline.CONCENTRATION_SCHEMA)


# profiling of the delivered tables --------------------------------------------

RAW_TABLES = ("plastic_samples", "species_richness")


def _raw(spark, data_dir):
    return {name: read_input(spark, data_dir, name) for name in RAW_TABLES}


def _union(frames):
    out = None
    for df in frames:
        out = df if out is None else out.unionByName(df)
    return out


def profile_columns(spark, data_dir):
    """Spark type, non-NULL count and row count of every raw column."""
    return _union(profiling.column_counts(df, t) for t, df in _raw(spark, data_dir).items())


def profile_raw_inputs(spark, data_dir):
    """Type, row count, non-NULL count and exact distinct count of every raw column, both tables in one job."""
    parts = []
    for table, df in _raw(spark, data_dir).items():
        counts = profiling.column_counts(df, table)
        distinct = profiling.distinct_counts(profiling.value_counts(
            profiling.long_values(df, table, df.columns)))
        parts.append(counts.join(distinct, ["table_name", "column_name"], "left"))
    return _union(parts).select("table_name", "column_name", "data_type", "n_rows", "n_non_null",
                                F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"))


def describe_numeric(spark, data_dir):
    """Exact count, mean, sd, min, interpolated quartiles and max of every numeric raw column."""
    return _union(profiling.describe_numeric(df, t, exact=True) for t, df in _raw(spark, data_dir).items())


def describe_numeric_approx(spark, data_dir):
    """As ``describe_numeric`` with approximate quartiles, for very large tables."""
    return _union(profiling.describe_numeric(df, t, exact=False) for t, df in _raw(spark, data_dir).items())


def describe_strings(spark, data_dir):
    """Count, distinct count, a most frequent value and its frequency per raw text column."""
    return _union(profiling.string_summary(df, t) for t, df in _raw(spark, data_dir).items())


def distinct_values(spark, data_dir):
    """Every distinct value of every raw text column, with the column's distinct count."""
    return _union(profiling.distinct_value_rows(df, t) for t, df in _raw(spark, data_dir).items())


def distinct_counts_approx(spark, data_dir):
    """Approximate distinct count and exact row count of every raw column."""
    return _union(profiling.approx_distinct(df, t) for t, df in _raw(spark, data_dir).items())


def preview_rows(spark, data_dir, n=5):
    """The first ``n`` sample records in (sample_id, received_at) order."""
    samples = read_input(spark, data_dir, "plastic_samples")
    return samples.orderBy("sample_id", "received_at").limit(n).select(
        "sample_id", "global_id", "region", "measurement", "sample_date", "received_at")


def drop_sparse_columns(spark, data_dir, max_nulls=10_000, output_dir=None):
    """Write each raw table without its columns of more than ``max_nulls`` NULLs; returns the decision per column."""
    root = output_dir or _work_dir(spark, "sparse_free")
    for name, table in sparse_free_tables(spark, data_dir, max_nulls).items():
        table.write.mode("overwrite").parquet(f"{root}/{name}")
    return _union(profiling.sparse_columns(df, t, max_nulls) for t, df in _raw(spark, data_dir).items())


def sparse_free_tables(spark, data_dir, max_nulls=10_000):
    """Each raw table without its sparse columns."""
    return {t: profiling.drop_sparse(df, t, max_nulls) for t, df in _raw(spark, data_dir).items()}


# indicators -------------------------------------------------------------------

def biodiversity_pollution_correlation(spark, data_dir):
    """Correlation between species richness and microplastics across locations."""
    return indicators.biodiversity_pollution_correlation(star(spark, data_dir))


def reports_by_country(spark, data_dir):
    """Sample count, totals and map centre per contributing country."""
    return indicators.country_totals(read_input(spark, data_dir, "plastic_samples"))


def measurements_by_unit(spark, data_dir):
    """Numeric summary of the measurements of each cleaned unit, since unlike units do not add."""
    return indicators.measurements_by_unit(cleaned_samples(spark, data_dir))


def sample_corrections(spark, data_dir):
    """The latest delivered version of every sample record, with all its columns."""
    samples = read_input(spark, data_dir, "plastic_samples")
    placed = samples.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
    # Versions are compared without their columns, so whole rows travel once and are never sorted.
    order = F.struct("received_at", F.xxhash64(*samples.columns).alias("row_hash"), "_place")
    latest = placed.groupBy("sample_id", "global_id").agg(F.max(order).alias("latest")).select("latest._place")
    return placed.join(latest.hint("shuffle_hash"), "_place", "left_semi").select(*samples.columns)


def incremental_refresh(spark, data_dir, cutoff="2022-01-01 00:00:00", warehouse_dir=None):
    """Publish the samples received before ``cutoff`` (UTC), add the later ones, and count each table's rows after either load."""
    target = warehouse_dir or _work_dir(spark, "warehouse")
    samples = read_input(spark, data_dir, "plastic_samples")
    instant = F.to_timestamp(F.lit(f"{cutoff}+00:00"))
    early, late = (cleaning.clean_samples(samples.filter(some), rules(spark, data_dir)) for some in (F.col("received_at") < instant, F.col("received_at") >= instant))
    first = deliveries.start_warehouse(early, cleaned_species(spark, data_dir), target, f"before {cutoff}")
    second = deliveries.add_delivery(late, target, f"from {cutoff}")
    before, after = (warehouse.stored_counts(spark, target, v).withColumnRenamed("n_rows", n) for v, n in ((first, "n_before"), (second, "n_after")))
    return before.join(after, "table_name")


# review of the cleaning rules ---------------------------------------------------

def unreadable_values(spark, data_dir):
    """Delivered dates, depths and species counts that cleaning turns into NULL."""
    return review.unreadable_values(*(read_input(spark, data_dir, t) for t in RAW_TABLES))


def alias_candidates(spark, data_dir):
    """Regions, methods and units that still occur in several spellings."""
    return review.alias_candidates(cleaned_samples(spark, data_dir))


def richness_and_pollution_by_cell(spark, data_dir):
    """Species richness beside microplastics per half-degree cell and unit."""
    return indicators.richness_and_pollution_by_cell(cleaned_samples(spark, data_dir), cleaned_species(spark, data_dir))


def query_warehouse_sql(spark, data_dir, statement=warehouse.SAMPLES_BY_YEAR, start_date=None, end_date=None, warehouse_dir=None):
    """Run a SQL statement over the published warehouse; without one, publish it first."""
    target = warehouse_dir or _work_dir(spark, "warehouse")
    if warehouse.current_version(spark, target) is None:
        warehouse.write_star(star(spark, data_dir), target)
    return warehouse.query_sql(spark, target, statement, start_date, end_date)
