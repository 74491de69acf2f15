"""Indicators beyond the fixed reports: richness against pollution, and totals by country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.profiling import exact_quartiles
from tidewater.functions.coordinates import cell_centre, on_map
from tidewater.functions.text import blank_to_null, null_missing
from tidewater.operators.labels import class_key, display_key
from tidewater.plans.star import Star
from tidewater.rules import BLANK_LABELS


def location_profile(star: Star) -> DataFrame:
    """Per location with both kinds of data: mean measurement and mean species count."""
    pollution = (star.fact(["location_id", "measurement"]).where(F.col("location_id").isNotNull())
                 .groupBy("location_id").agg(F.avg("measurement").alias("mean_measurement")))
    # The species fact repeats each species row once per sample, which leaves the mean unchanged.
    richness = (star.table("fact_species").where(F.col("location_id").isNotNull())
                .groupBy("location_id").agg(F.avg("species_count").alias("mean_species")))
    return pollution.join(richness, "location_id").where(
        F.col("mean_measurement").isNotNull() & F.col("mean_species").isNotNull())


def biodiversity_pollution_correlation(star: Star) -> DataFrame:
    """Pearson correlation across locations, on the raw means and on ``log1p`` of them.

    One row: ``n_locations``, ``pearson_r`` and ``pearson_r_log``.  The log form
    tempers the heavy right tail of the measurements.
    """
    prof = location_profile(star)
    return prof.agg(
        F.count(F.lit(1)).alias("n_locations"),
        F.corr("mean_measurement", "mean_species").alias("pearson_r"),
        F.corr(F.log1p("mean_measurement"), F.log1p("mean_species")).alias("pearson_r_log"),
    )


def richness_and_pollution_by_cell(samples: DataFrame, species: DataFrame) -> DataFrame:
    """Mean measurement per half-degree cell and unit beside the cell's mean species count, from cleaned records.

    Samples seldom lie exactly on the species grid, so both are brought to cells
    first.  Only cells with both kinds of records are kept.  Species are averaged
    before the join, so the number of samples gives none of them more weight.
    """
    cell = [c.alias(n) for c, n in zip(cell_centre(), ("cell_latitude", "cell_longitude"))]
    pollution = on_map(samples).groupBy(*cell, "unit").agg(
        F.count(F.lit(1)).alias("n_samples"), F.avg("measurement").alias("avg_microplastics"))
    richness = on_map(species).groupBy(*cell).agg(F.avg("species_count").alias("avg_species_count"))
    return pollution.join(richness, ["cell_latitude", "cell_longitude"])


def country_totals(raw_samples: DataFrame) -> DataFrame:
    """Per country (stripped, blanks as NULL, grouped ignoring case and accents).

    Sample count, total and mean measurement, and the mean position of the
    samples with in-range coordinates (longitudes above 180 wrapped once) as
    the country's marker on a map.
    """
    country = blank_to_null(null_missing("country"), BLANK_LABELS)
    lon = F.when(F.col("longitude") > 180, F.col("longitude") - 360).otherwise(F.col("longitude"))
    placed = F.col("latitude").between(-90, 90) & lon.between(-180, 180)
    rows = raw_samples.select(country.alias("country"), "measurement", "latitude", lon.alias("longitude"),
                              placed.alias("_placed"))
    g = rows.groupBy(class_key(F.col("country")).alias("_k")).agg(
        F.min(display_key("country")).alias("_label"),
        F.count(F.lit(1)).alias("n_samples"),
        F.sum("measurement").alias("total_microplastics"),
        F.avg("measurement").alias("avg_microplastics"),
        F.avg(F.when(F.col("_placed"), F.col("latitude"))).alias("map_latitude"),
        F.avg(F.when(F.col("_placed"), F.col("longitude"))).alias("map_longitude"),
    )
    return g.select(F.substring("_label", 3, 1 << 30).alias("country"), "n_samples", "total_microplastics",
                    "avg_microplastics", "map_latitude", "map_longitude").orderBy(F.desc("n_samples"))


def measurements_by_unit(samples: DataFrame) -> DataFrame:
    """Count, sum, mean, deviation, minimum, exact quartiles and maximum of the measurements per unit.

    Samples without a unit form one group.  A unit without measurements keeps
    its row with count 0.
    """
    m = F.col("measurement")
    stats = samples.groupBy("unit").agg(
        F.count(F.lit(1)).alias("n_samples"), F.count(m).alias("n"), F.sum(m).alias("total"), F.avg(m).alias("mean"),
        F.stddev_samp(m).alias("stddev"), F.min(m).alias("min"), F.max(m).alias("max"))
    key = F.to_json(F.struct("unit"))  # a null unit has a key of its own
    long = samples.select(F.lit("samples").alias("table_name"), key.alias("column_name"), m.alias("value"))
    quartiles = exact_quartiles(long).select(F.col("column_name").alias("_key"), *(F.col(f"q{i}").alias(p) for i, p in enumerate(("p25", "p50", "p75"))))
    return stats.join(quartiles, key == F.col("_key"), "left").select(
        "unit", "n_samples", "n", "total", "mean", "stddev", "min", "p25", "p50", "p75", "max")
