"""Chart tables: the reshaping behind each report figure, done on the cluster.

Each function takes the result of one query and returns the table a chart is
drawn from.  Inputs are aggregated query results (one row per year, ocean,
method or region), except ``map_points``, which reads the star itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.coordinates import on_map
from tidewater.operators.labels import class_key
from tidewater.plans.star import Star
from tidewater.rules import CLASS_TEXT_COLUMNS, CLASS_TEXT_ORDER, DEPTH_BANDS_EN_DASH, MONTH_NAMES, UNKNOWN_BAND


def _one(df: DataFrame) -> DataFrame:
    """A constant join key, for attaching a one-row aggregate to every row."""
    return df.withColumn("_one", F.lit(1))


def year_peak(year_trend: DataFrame) -> DataFrame:
    """Yearly rows plus ``is_peak`` on the largest non-NULL total (earliest year on a tie)."""
    peak = (
        year_trend.where(F.col("total_microplastics").isNotNull())
        .orderBy(F.desc("total_microplastics"), F.asc("year")).limit(1)
        .select(F.col("year").alias("_peak_year"))
    )
    out = year_trend.join(F.broadcast(peak), F.col("year") == F.col("_peak_year"), "left")
    return out.select(
        "year", "avg_microplastics", "total_microplastics", "n_samples",
        F.col("_peak_year").isNotNull().alias("is_peak"),
    ).orderBy("year")


def ocean_shares(ocean_ranking: DataFrame, top: int = 6) -> DataFrame:
    """Share of the grand total per ocean: the ``top`` largest plus an ``Others`` slice.

    NULL oceans and totals are dropped before the shares are taken.  ``Others``
    appears only when the remaining shares add up to more than 0.
    """
    known = ocean_ranking.where(F.col("ocean").isNotNull() & F.col("total_microplastics").isNotNull())
    grand = known.agg(F.sum("total_microplastics").alias("_grand"))
    shared = _one(known).join(F.broadcast(_one(grand)), "_one").select(
        "ocean", F.try_divide(F.col("total_microplastics"), F.when(F.col("_grand") != 0, F.col("_grand"))).alias("share"))
    kept = shared.orderBy(F.desc_nulls_last("share"), F.asc(class_key(F.col("ocean")))).limit(top)
    rest = shared.join(F.broadcast(kept.select("ocean")), "ocean", "left_anti")
    others = rest.agg(F.sum("share").alias("share")).where(F.col("share") > 0).select(
        F.lit("Others").alias("ocean"), "share")
    out = kept.unionByName(others)
    label = F.format_string("%s (%.1f%%)", F.col("ocean"), F.col("share") * 100)
    return out.select("ocean", "share", label.alias("label")).orderBy(F.desc_nulls_last("share"))


def top_organizations(organization_activity: DataFrame, top: int = 12) -> DataFrame:
    """The ``top`` organizations with most samples (the NULL organization included)."""
    kept = organization_activity.orderBy(F.desc("n_samples"), F.asc_nulls_last(class_key(F.col("organization"))))
    return kept.limit(top).orderBy(F.asc("n_samples"))


def _most_used(methods: DataFrame, top: int) -> DataFrame:
    """The ``top`` methods by their samples over all rows; at most ``top`` rows."""
    totals = (methods.where(F.col("sampling_method").isNotNull())
              .groupBy("sampling_method").agg(F.sum("n_samples").alias("_total")))
    return totals.orderBy(F.desc("_total"), F.asc(class_key(F.col("sampling_method")))).limit(top).select("sampling_method")


def _dense(rows: DataFrame, frame: DataFrame, keys: list[str]) -> DataFrame:
    """``n_samples`` summed for every row of ``frame``, 0 where ``rows`` has none."""
    sums = rows.groupBy(*keys).agg(F.sum("n_samples").alias("n_samples"))
    return frame.join(sums, keys, "left").withColumn("n_samples", F.coalesce("n_samples", F.lit(0)).cast("long"))


def _every_pair(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each of the few report ``rows`` with each of the few ``groups``."""
    return _one(rows).join(F.broadcast(_one(groups)), "_one").drop("_one")


def method_mix_by_year(methods_by_year: DataFrame, top_methods: int = 6) -> DataFrame:
    """Samples per year for the ``top_methods`` most used methods, the rest as ``Others``.

    Long form and dense: every year of the input with every method group that
    occurs, 0 where a year lacks one.  A method that is itself called ``Others``
    falls together with the rest.
    """
    kept = _most_used(methods_by_year, top_methods).withColumn("method_group", F.col("sampling_method"))
    grouped = methods_by_year.join(F.broadcast(kept), "sampling_method", "left").withColumn(
        "method_group", F.coalesce("method_group", F.lit("Others")))
    frame = _every_pair(grouped.select("year").distinct(), grouped.select("method_group").distinct())
    return _dense(grouped, frame, ["year", "method_group"]).select("year", "method_group", "n_samples")


def depth_method_matrix(methods_by_depth: DataFrame, top_methods: int = 8) -> DataFrame:
    """Samples per band for the ``top_methods`` most used methods, all six bands, 0 where absent.

    Other methods and the NULL method are dropped.  ``band_order`` runs from
    shallow (1) to ``Unknown`` (6).
    """
    bands = [(band, i + 1) for i, band in enumerate([*DEPTH_BANDS_EN_DASH, UNKNOWN_BAND])]
    order = methods_by_depth.sparkSession.createDataFrame(bands, "depth_band string, band_order int")
    frame = _every_pair(order, _most_used(methods_by_depth, top_methods))
    return _dense(methods_by_depth, frame, ["depth_band", "sampling_method"]).select(
        "depth_band", "band_order", "sampling_method", "n_samples").orderBy("band_order", "sampling_method")


def seasonal_profile(monthly_trend: DataFrame) -> DataFrame:
    """Monthly means padded to all twelve months with names; empty input stays empty."""
    spark = monthly_trend.sparkSession
    months = spark.createDataFrame([(i + 1, name) for i, name in enumerate(MONTH_NAMES)],
                                   "month int, month_name string")
    present = monthly_trend.select(F.lit(1).alias("_one")).limit(1)
    months = _one(months).join(F.broadcast(present), "_one", "left_semi").drop("_one")
    return months.join(monthly_trend, "month", "left").select(
        "month", "month_name", "avg_microplastics", "n_samples").orderBy("month")


def hotspot_totals(hotspot_samples: DataFrame, top: int = 10) -> DataFrame:
    """Total measurement per exact region spelling among hotspot samples; top ``top``."""
    g = (hotspot_samples.where(F.col("region").isNotNull()).groupBy("region")
         .agg(F.coalesce(F.sum("measurement"), F.lit(0.0)).alias("measurement")))
    return g.orderBy(F.desc("measurement"), F.asc("region")).limit(top)


def concentration_table(concentration_by_region: DataFrame, top: int = 20) -> DataFrame:
    """Complete rows of the ``top`` regions by summed count, in long form."""
    rows = concentration_by_region.dropna(subset=["avg_measurement", "class_text", "region"])
    totals = rows.groupBy("region").agg(F.sum("n_samples").alias("_n"))
    kept = totals.orderBy(F.desc("_n"), F.asc(class_key(F.col("region")))).limit(top).select("region")
    return rows.join(F.broadcast(kept), "region", "left_semi").orderBy(
        F.asc(class_key(F.col("region"))), F.asc(class_key(F.col("class_text"))))


def concentration_matrix(concentration_table: DataFrame) -> DataFrame:
    """One row per region, one column per ordered class, 0 where a class is absent."""
    cells = [
        F.coalesce(F.max(F.when(class_key(F.col("class_text")) == class_key(F.lit(text)), F.col("avg_measurement"))),
                   F.lit(0.0)).alias(column)
        for text, column in zip(CLASS_TEXT_ORDER, CLASS_TEXT_COLUMNS)
    ]
    return concentration_table.groupBy("region").agg(*cells).orderBy(F.asc(class_key(F.col("region"))))


def _top_points(star: Star, groups: DataFrame, layer: str, value: str, top: int) -> DataFrame:
    """The ``top`` highest rows of one map layer, from groups of equal rows with their number ``weight``."""
    order = [F.desc("value"), F.asc("latitude"), F.asc("longitude")]
    placed = on_map(groups.where(F.col(value).isNotNull()).join(star.table("dim_location"), "location_id")).select(
        F.lit(layer).alias("layer"), "latitude", "longitude", F.col(value).cast("double").alias("value"), "weight")
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.col("weight"), F.lit(top).cast("long"))))
    expanded = placed.orderBy(*order).limit(top).select("*", copies.alias("_copy"))
    return expanded.orderBy(*order).limit(top).select("layer", "latitude", "longitude", "value")


def map_points(star: Star, top: int = 200) -> DataFrame:
    """The ``top`` richest species points and ``top`` most polluted sample points, with marker sizes.

    Points are rows of ``paired_observations``, where a location's rows repeat
    once per partner.  Equal rows are ranked as one group with their number,
    and only the highest groups are expanded, so the pairs are never built.

    Coordinates are kept in range: latitude within [-90, 90], a longitude above
    180 has 360 subtracted once, and longitudes outside [-180, 180] are dropped.
    """
    n, partners = F.count(F.lit(1)).alias("_n"), F.sum("_n").alias("_partners")
    species = star.table("fact_species").where(F.col("location_id").isNotNull()).groupBy("location_id", "species_count").agg(n)
    samples = star.fact(["location_id", "measurement"]).where(F.col("location_id").isNotNull())
    samples = samples.groupBy("location_id", "measurement").agg(n)
    weight = (F.col("_n") * F.coalesce("_partners", F.lit(1))).alias("weight")
    rich = species.join(samples.groupBy("location_id").agg(partners), "location_id", "left").select("location_id", "species_count", weight)
    polluted = samples.join(species.groupBy("location_id").agg(partners), "location_id").select("location_id", "measurement", weight)
    points = _top_points(star, rich, "species", "species_count", top).unionByName(
        _top_points(star, polluted, "microplastics", "measurement", top))
    scale = F.when(F.col("layer") == "species", F.lit(20.0)).otherwise(F.lit(50.0))
    return points.withColumn("size", scale * F.log1p("value"))


def critical_zones_table(region_ocean_totals: DataFrame) -> DataFrame:
    """The critical-zone table as exported: region and ocean totals without NULL regions."""
    return region_ocean_totals.where(F.col("region").isNotNull()).orderBy(
        F.desc_nulls_last("sum_measurements"), F.asc(class_key(F.col("region"))))
