"""Keeping the warehouse up to date, one delivery of sample records at a time.

Every version published here holds, beside the eleven tables, what later
deliveries need: how many samples each coordinate pair has, the cleaned species
records, and the names of the deliveries so far.  A further delivery is
cleaned alone and added to the stored tables; samples that are stored already
are copied but never cleaned, modelled or matched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import warehouse as store
from tidewater.plans.star import DIMENSIONS, SCHEMAS, DerivedStar, FrameStar, species_rows

PLACES, SPECIES, DELIVERIES = "sample_places", "species_records", "deliveries"
_POINT = ["latitude", "longitude"]


def _counted(samples: DataFrame) -> DataFrame:
    return samples.groupBy(*_POINT).agg(F.count(F.lit(1)).alias("n_samples"))


def start_warehouse(samples: DataFrame, species: DataFrame, warehouse: str, delivery: str) -> str:
    """Publish the star of the first ``delivery`` of cleaned samples and of all cleaned species records; returns the version."""
    spark, version = samples.sparkSession, store.new_version()
    folder = store.staging_folder(spark, version)
    staged = store.stage(DerivedStar(samples, species), folder)
    cleaned = {name: spark.read.parquet(f"{folder}/cleaned/clean_{name}") for name in ("samples", "species")}
    store.publish(staged, warehouse, version, {
        PLACES: _counted(cleaned["samples"]), SPECIES: cleaned["species"],
        DELIVERIES: spark.createDataFrame([(delivery, version)], "delivery string, version string"),
    })
    return version


def add_delivery(samples: DataFrame, warehouse: str, delivery: str) -> str:
    """Add cleaned samples to the newest version, which ``start_warehouse`` or this function published; returns the new version.

    The result equals a rebuild over all deliveries, except that stored rows keep
    their ids.  Nothing is published before all tables are checked, so a load
    that fails or stops changes nothing.  A ``delivery`` of a name that the version
    knows was added before: it is left out, and so is one without rows.
    """
    spark = samples.sparkSession
    current = store.current_version(spark, warehouse)
    old = store.read_star(spark, warehouse, current)
    places, species, known = (spark.read.parquet(f"{old.path}/{name}") for name in (PLACES, SPECIES, DELIVERIES))
    if not known.filter(F.col("delivery") == delivery).isEmpty() or samples.isEmpty():
        return current
    version = store.new_version()
    folder = store.staging_folder(spark, version)
    # The new samples alone: species records have their locations already.
    new = store.stage(DerivedStar(samples, species.limit(0)), f"{folder}/new", [*DIMENSIONS, "fact_microplastics"])
    arrived = _counted(spark.read.parquet(f"{folder}/new/cleaned/clean_samples"))
    frames = store.appended(old, new, ["fact_microplastics"]).frames
    store.stage(FrameStar(frames), f"{folder}/all", [*DIMENSIONS, "fact_microplastics"])
    merged = store.StoredStar(spark, f"{folder}/all")
    together = places.unionByName(arrived).groupBy(*_POINT).agg(F.sum("n_samples").alias("n_samples"))
    species_fact = updated_species_fact(old.table("fact_species"), places, arrived, together, species, merged.table("dim_location"))
    store.stage(FrameStar({"dim_ocean": merged.table("dim_ocean"), "fact_species": species_fact}), f"{folder}/all", ["fact_species"])
    store.publish(merged, warehouse, version, {
        PLACES: together, SPECIES: species,
        DELIVERIES: known.unionByName(spark.createDataFrame([(delivery, version)], known.schema)),
    })
    return version


def updated_species_fact(fact: DataFrame, before: DataFrame, arrived: DataFrame, together: DataFrame, species: DataFrame, locations: DataFrame) -> DataFrame:
    """``fact_species`` after samples ``arrived`` at some coordinate pairs, each table of pairs with its number of samples.

    A new sample adds one row for every species record at its pair, or one without
    a count.  The first samples at a pair replace the rows that stood for its
    species records alone.  Rows without a location don't tell their incomplete
    pair, so these few are made anew from all samples and species records there.
    """
    complete = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    complete_arrived = arrived.filter(complete)
    matched_first = complete_arrived.join(before, _POINT, "left_anti").join(locations, _POINT).select("location_id")
    kept = fact.filter("location_id is not null").join(matched_first, "location_id", "left_anti")
    at_arrived = species.filter(complete).join(complete_arrived.select(*_POINT), _POINT, "left_semi")
    added = species_rows(complete_arrived, at_arrived, locations).unionByName(
        species_rows(together.filter(~complete), species.filter(~complete), locations))
    ident = SCHEMAS["fact_species"].names[0]
    last = fact.agg(F.coalesce(F.max(ident), F.lit(-1))).first()[0]
    return kept.select(*SCHEMAS["fact_species"].names).unionByName(added.withColumn(ident, F.monotonically_increasing_id() + last + 1))


def loads(spark: SparkSession, warehouse: str, version: str | None = None) -> DataFrame:
    """The deliveries that a version holds, with the version that added each."""
    return spark.read.parquet(f"{store.read_star(spark, warehouse, version).path}/{DELIVERIES}")
