"""The analytical queries over the star.

Every query is ``name(star, start_date=None, end_date=None) -> DataFrame``.
The optional window keeps samples with ``start_date <= date < end_date`` and
is applied to the fact's integer ``date_id`` (yyyymmdd), so it is pushed into
the fact scan; either bound drops undated samples.  Year and month are read
from the same key, which spares the join with ``dim_date``.

Reports group labels case- and accent-insensitively: each dimension id is
first mapped to its class label (see ``operators.labels``) by a broadcast of
the small dimension, so the fact is aggregated map-side on plain strings.

``n_samples`` counts rows, NULL measurements included, while averages and
sums skip NULLs; a group whose measurements are all NULL has a NULL sum and
sorts last.  Totals add measurements in whatever unit each sample used, as the
warehouse has always done; no query reads the unit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.bands import depth_band
from tidewater.functions.dates import key_of
from tidewater.operators.labels import class_key, label_classes
from tidewater.operators.relational import keep_top_groups
from tidewater.plans.star import LABEL_DIMENSIONS, Star
from tidewater.rules import DEPTH_BANDS_EN_DASH, DEPTH_BANDS_HYPHEN, LABEL_COLLATION, UNKNOWN_BAND


# building blocks --------------------------------------------------------------

def date_window(df: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Keep rows with ``start_date <= date < end_date``; each bound is optional."""
    if start_date is not None:
        df = df.where(F.col("date_id") >= key_of(start_date))
    if end_date is not None:
        df = df.where(F.col("date_id") < key_of(end_date))
    return df


def windowed_fact(star: Star, columns: Sequence[str], start_date=None, end_date=None) -> DataFrame:
    """The sample fact with ``columns`` (plus ``date_id``), restricted to the window."""
    cols = list(dict.fromkeys([*columns, "date_id"]))
    return date_window(star.fact(cols), start_date, end_date)


def classes(star: Star, dim: str) -> DataFrame:
    """``id -> class label`` for a label dimension, proven small before broadcast."""
    label, id_col = LABEL_DIMENSIONS[dim]
    return star.memo(("classes", dim), lambda: label_classes(star.table(dim), id_col, label))


def with_class(star: Star, df: DataFrame, dim: str) -> DataFrame:
    """Add the case- and accent-insensitive class label of ``dim`` (NULL for a NULL id)."""
    _, id_col = LABEL_DIMENSIONS[dim]
    return df.join(classes(star, dim), id_col, "left")


def with_label(star: Star, df: DataFrame, dim: str) -> DataFrame:
    """Add the exact label of ``dim`` (NULL for a NULL id)."""
    label, id_col = LABEL_DIMENSIONS[dim]
    labels = star.memo(("labels", dim), lambda: star.table(dim).select(id_col, label))
    return df.join(labels, id_col, "left")


def year_of(date_id: str = "date_id") -> Column:
    return (F.col(date_id) / 10000).cast("int")


def month_of(date_id: str = "date_id") -> Column:
    return (F.col(date_id) / 100).cast("int") % 100


def date_of(date_id: str = "date_id") -> Column:
    return F.make_date(year_of(date_id), month_of(date_id), F.col(date_id) % 100)


def _avg():
    return F.avg("measurement").alias("avg_microplastics")


def _total():
    return F.sum("measurement").alias("total_microplastics")


def _count():
    return F.count(F.lit(1)).alias("n_samples")


def _label_order(c: str) -> Column:
    return F.asc_nulls_last(class_key(F.col(c), LABEL_COLLATION))


# the seventeen report queries -------------------------------------------------

def region_averages(star: Star, start_date=None, end_date=None) -> DataFrame:
    """Top 10 regions by mean measurement, with sample counts."""
    f = with_class(star, windowed_fact(star, ["region_id", "measurement"], start_date, end_date), "dim_region")
    g = f.where(F.col("region").isNotNull()).groupBy("region").agg(_avg(), _count())
    return g.orderBy(F.desc_nulls_last("avg_microplastics"), _label_order("region")).limit(10)


def depth_band_averages(star: Star, start_date=None, end_date=None) -> DataFrame:
    """Mean measurement and count per water-depth band (hyphen spelling), depth known."""
    f = windowed_fact(star, ["water_sample_depth", "measurement"], start_date, end_date)
    f = f.where(F.col("water_sample_depth").isNotNull())
    g = f.groupBy(depth_band("water_sample_depth", DEPTH_BANDS_HYPHEN).alias("depth_band")).agg(_avg(), _count())
    return g.orderBy(F.desc_nulls_last("avg_microplastics"), "depth_band")


def region_ocean_totals(star: Star, start_date=None, end_date=None) -> DataFrame:
    """Total measurement and count per region and ocean; NULL ocean is its own group."""
    f = windowed_fact(star, ["region_id", "ocean_id", "measurement"], start_date, end_date)
    f = with_class(star, with_class(star, f, "dim_region"), "dim_ocean").where(F.col("region").isNotNull())
    g = f.groupBy("region", "ocean").agg(F.sum("measurement").alias("sum_measurements"), _count())
    return g.orderBy(F.desc_nulls_last("sum_measurements"), _label_order("region"), _label_order("ocean"))


def hotspot_samples(star: Star, start_date=None, end_date=None) -> DataFrame:
    """Every sample of the 10 regions with the largest total; the window only ranks regions.

    Rows keep their own region spelling; the ranking groups spellings.
    """
    ranked = with_class(star, windowed_fact(star, ["region_id", "measurement"], start_date, end_date), "dim_region")
    totals = ranked.where(F.col("region").isNotNull()).groupBy("region").agg(F.sum("measurement").alias("_total"))
    rows = star.fact(["region_id", "measurement"]).where(F.col("region_id").isNotNull())
    cls = classes(star, "dim_region").withColumnRenamed("region", "_class")
    rows = with_label(star, rows.join(cls, "region_id", "left"), "dim_region")
    kept = keep_top_groups(rows.withColumnRenamed("_class", "_key"), totals.withColumnRenamed("region", "_key"),
                           "_key", [F.desc_nulls_last("_total"), _label_order("_key")], 10)
    return kept.select("region", "measurement")


def method_effects(star: Star, start_date=None, end_date=None) -> DataFrame:
    """Mean, sample standard deviation and count per sampling method; top 10 by mean."""
    f = with_class(star, windowed_fact(star, ["method_id", "measurement"], start_date, end_date),
                   "dim_sampling_method")
    g = f.groupBy("sampling_method").agg(
        _avg(), F.stddev_samp("measurement").alias("sd_micro"), _count())
    return g.orderBy(F.desc_nulls_last("avg_microplastics"), _label_order("sampling_method")).limit(10)


def concentration_by_region(star: Star, start_date=None, end_date=None) -> DataFrame:
    """Mean and count per class text for the 20 busiest regions; the window only ranks regions."""
    ranked = with_class(star, windowed_fact(star, ["region_id"], start_date, end_date), "dim_region")
    counts = ranked.where(F.col("region").isNotNull()).groupBy("region").agg(F.count(F.lit(1)).alias("_n"))
    rows = star.fact(["region_id", "concentration_id", "measurement"]).where(
        F.col("region_id").isNotNull() & F.col("concentration_id").isNotNull())
    rows = with_class(star, rows, "dim_region")
    kept = keep_top_groups(rows, counts, "region", [F.desc("_n"), _label_order("region")], 20)
    text = label_classes(star.table("dim_concentration_class"), "concentration_id", "concentration_class_text")
    kept = kept.join(text, "concentration_id", "left")
    g = kept.groupBy("region", F.col("concentration_class_text").alias("class_text")).agg(
        F.avg("measurement").alias("avg_measurement"), _count())
    return g.orderBy(_label_order("region"), _label_order("class_text"))


def paired_observations(star: Star) -> DataFrame:
    """Each species row paired with each sample at its location; species rows without samples kept.

    A location with m samples and s species rows gives m*m*s rows, because the
    species fact already repeats once per sample.  The species side is joined to
    its coordinates first, so the large pair output is produced by one join on
    ``location_id`` whose left side is already partitioned on that key.
    """
    fs = star.table("fact_species").where(F.col("location_id").isNotNull()).select("location_id", "species_count")
    located = fs.join(star.table("dim_location"), "location_id")
    fm = star.fact(["location_id", "region_id", "ocean_id", "measurement", "water_sample_depth", "date_id"])
    fm = fm.where(F.col("location_id").isNotNull())
    fm = with_label(star, with_label(star, fm, "dim_region"), "dim_ocean").withColumn("full_date", date_of())
    pairs = located.join(fm, "location_id", "left")
    return pairs.select("region", "ocean", "location_id", "species_count", "measurement", "water_sample_depth",
                        "latitude", "longitude", "full_date")


def year_trend(star: Star, start_date=None, end_date=None) -> DataFrame:
    """Mean, total and count per sampling year; undated samples never count."""
    f = windowed_fact(star, ["measurement"], start_date, end_date).where(F.col("date_id").isNotNull())
    return f.groupBy(year_of().alias("year")).agg(_avg(), _total(), _count()).orderBy("year")


def ocean_ranking(star: Star, start_date=None, end_date=None) -> DataFrame:
    """Total, mean and count per ocean; NULL ocean is its own group."""
    f = with_class(star, windowed_fact(star, ["ocean_id", "measurement"], start_date, end_date), "dim_ocean")
    g = f.groupBy("ocean").agg(_total(), _avg(), _count())
    return g.orderBy(F.desc_nulls_last("total_microplastics"), _label_order("ocean"))


def organization_activity(star: Star, start_date=None, end_date=None) -> DataFrame:
    """Count, total and mean per contributing organization; NULL is its own group."""
    f = with_class(star, windowed_fact(star, ["organization_id", "measurement"], start_date, end_date),
                   "dim_organization")
    g = f.groupBy("organization").agg(_count(), _total(), _avg())
    return g.orderBy(F.desc("n_samples"), _label_order("organization"))


def samples_per_year(star: Star, start_date=None, end_date=None) -> DataFrame:
    """Number of dated samples per year."""
    f = windowed_fact(star, [], start_date, end_date).where(F.col("date_id").isNotNull())
    return f.groupBy(year_of().alias("year")).agg(_count()).orderBy("year")


def methods_by_year(star: Star, start_date=None, end_date=None) -> DataFrame:
    """Number of dated samples per year and sampling method; NULL method is a group."""
    f = windowed_fact(star, ["method_id"], start_date, end_date).where(F.col("date_id").isNotNull())
    f = with_class(star, f, "dim_sampling_method")
    g = f.groupBy(year_of().alias("year"), "sampling_method").agg(_count())
    return g.orderBy("year", F.desc("n_samples"), _label_order("sampling_method"))


def methods_by_depth(star: Star) -> DataFrame:
    """Samples per depth band (en dash, with Unknown) and lower-cased method, over all dates."""
    dim = star.table("dim_sampling_method")
    lowered = dim.select("method_id", F.trim(F.lower("sampling_method")).alias("sampling_method"))
    method = label_classes(lowered, "method_id", "sampling_method")
    f = star.fact(["method_id", "water_sample_depth"]).join(method, "method_id", "left")
    band = depth_band("water_sample_depth", DEPTH_BANDS_EN_DASH, UNKNOWN_BAND).alias("depth_band")
    g = f.groupBy(band, "sampling_method").agg(_count())
    return g.orderBy("depth_band", F.desc("n_samples"), _label_order("sampling_method"))


def marine_setting_ranking(star: Star, start_date=None, end_date=None) -> DataFrame:
    """Top 10 marine settings by mean measurement, with totals and counts."""
    f = with_class(star, windowed_fact(star, ["marine_setting_id", "measurement"], start_date, end_date),
                   "dim_marine_setting")
    g = f.where(F.col("marine_setting").isNotNull()).groupBy("marine_setting").agg(_avg(), _total(), _count())
    return g.orderBy(F.desc_nulls_last("avg_microplastics"), _label_order("marine_setting")).limit(10)


def monthly_trend(star: Star, start_date=None, end_date=None) -> DataFrame:
    """Mean and count per calendar month, all years pooled."""
    f = windowed_fact(star, ["measurement"], start_date, end_date).where(F.col("date_id").isNotNull())
    return f.groupBy(month_of().alias("month")).agg(_avg(), _count()).orderBy("month")


def region_averages_by_year(star: Star, start_date=None, end_date=None) -> DataFrame:
    """For each year, the 10 regions with the highest mean measurement that year.

    One aggregation by (year, region) and a window per year over the
    aggregated groups, instead of one query per year.
    """
    f = windowed_fact(star, ["region_id", "measurement"], start_date, end_date).where(F.col("date_id").isNotNull())
    f = with_class(star, f, "dim_region").where(F.col("region").isNotNull())
    g = f.groupBy(year_of().alias("year"), "region").agg(_avg(), _count())
    rank = F.row_number().over(
        Window.partitionBy("year").orderBy(F.desc_nulls_last("avg_microplastics"), _label_order("region")))
    return g.withColumn("_rank", rank).where(F.col("_rank") <= 10).drop("_rank").orderBy(
        "year", F.desc_nulls_last("avg_microplastics"))


# queries without a date window take the star only
