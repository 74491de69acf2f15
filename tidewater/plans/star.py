"""The star schema: nine dimensions and two facts built from cleaned records.

``Star`` is the read interface every query uses.  ``DerivedStar`` builds the
tables lazily from cleaned inputs; ``StoredStar`` reads a written warehouse.
Queries ask for the sample fact with only the keys they need, so a report on
regions never pays for the location or organization lookups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.dates import date_key
from tidewater.operators.fanout import replicate
from tidewater.operators.numbering import number_distinct, ordered_ids
DIMENSIONS = [
    "dim_ocean", "dim_region", "dim_location", "dim_marine_setting", "dim_sampling_method",
    "dim_unit", "dim_concentration_class", "dim_date", "dim_organization",
]
FACTS = ["fact_microplastics", "fact_species"]
TABLES = DIMENSIONS + FACTS

# Single-label dimensions: table -> (label column, id column).
LABEL_DIMENSIONS = {
    "dim_ocean": ("ocean", "ocean_id"),
    "dim_region": ("region", "region_id"),
    "dim_marine_setting": ("marine_setting", "marine_setting_id"),
    "dim_sampling_method": ("sampling_method", "method_id"),
    "dim_unit": ("unit", "unit_id"),
    "dim_organization": ("organization", "organization_id"),
}

_INT, _LONG, _DOUBLE, _STRING, _DATE = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


# The warehouse layout: column names, types and nullability of every table.
SCHEMAS = {
    "dim_ocean": _schema(("ocean_id", _INT, False), ("ocean", _STRING, False)),
    "dim_region": _schema(("region_id", _INT, False), ("region", _STRING, False)),
    "dim_location": _schema(("location_id", _INT, False), ("latitude", _DOUBLE, True), ("longitude", _DOUBLE, True)),
    "dim_marine_setting": _schema(("marine_setting_id", _INT, False), ("marine_setting", _STRING, True)),
    "dim_sampling_method": _schema(("method_id", _INT, False), ("sampling_method", _STRING, True)),
    "dim_unit": _schema(("unit_id", _INT, False), ("unit", _STRING, True)),
    "dim_concentration_class": _schema(
        ("concentration_id", _INT, False), ("concentration_class_range", _STRING, True),
        ("concentration_class_text", _STRING, True)),
    "dim_date": _schema(("date_id", _INT, False), ("full_date", _DATE, True), ("year", _INT, True),
                        ("month", _INT, True), ("day", _INT, True)),
    "dim_organization": _schema(("organization_id", _INT, False), ("organization", _STRING, True)),
    "fact_microplastics": _schema(
        ("unique_id", _LONG, False), ("location_id", _INT, True), ("ocean_id", _INT, True),
        ("region_id", _INT, True), ("marine_setting_id", _INT, True), ("method_id", _INT, True),
        ("unit_id", _INT, True), ("concentration_id", _INT, True), ("date_id", _INT, True),
        ("organization_id", _INT, True), ("measurement", _DOUBLE, True), ("water_sample_depth", _DOUBLE, True)),
    "fact_species": _schema(("species_id", _LONG, False), ("location_id", _INT, True), ("species_count", _INT, True)),
}

FACT_COLUMNS = [f.name for f in SCHEMAS["fact_microplastics"].fields]


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast ``df`` to the warehouse layout of ``table``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


class Star:
    """Read interface over the eleven warehouse tables."""

    def table(self, name: str) -> DataFrame:
        raise NotImplementedError

    def memo(self, key, build):
        """Build a derived table once per star (e.g. label classes reused by many queries)."""
        cache = self.__dict__.setdefault("_memo", {})
        if key not in cache:
            cache[key] = build()
        return cache[key]

    def fact(self, columns: Sequence[str]) -> DataFrame:
        """``fact_microplastics`` restricted to ``columns``."""
        return self.table("fact_microplastics").select(*columns)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLES}


class StoredStar(Star):
    """A warehouse already written as Parquet, one folder per table."""

    def __init__(self, spark, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.path}/{name}")


class FrameStar(Star):
    """A star held as a dict of DataFrames."""

    def __init__(self, frames: dict[str, DataFrame]):
        self.frames = frames

    def table(self, name: str) -> DataFrame:
        return self.frames[name]


def label_dimension(samples: DataFrame, label: str, id_col: str) -> DataFrame:
    """Distinct non-NULL values of ``label`` (exact, case-sensitive), ids 1..n."""
    values = samples.select(label).where(F.col(label).isNotNull()).distinct()
    return number_distinct(values, [label], id_col).select(id_col, label)


def dim_concentration_class(samples: DataFrame) -> DataFrame:
    """Distinct (range, text) pairs with both parts present, ids 1..n."""
    cols = ["concentration_class_range", "concentration_class_text"]
    pairs = samples.select(*cols).dropna(subset=cols).distinct()
    return number_distinct(pairs, cols, "concentration_id").select("concentration_id", *cols)


def dim_date(samples: DataFrame) -> DataFrame:
    """One row per distinct sampling date, keyed by its yyyymmdd integer."""
    dates = samples.select("full_date").where(F.col("full_date").isNotNull()).distinct()
    return dates.select(
        date_key("full_date").alias("date_id"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
    )


def dim_location(samples: DataFrame, species: DataFrame) -> DataFrame:
    """Distinct complete coordinate pairs of both inputs, numbered by latitude then longitude.

    Pairs are compared as exact doubles with no range check or wrapping.  The
    numbering is a global order computed bucket by bucket (see ``ordered_ids``).
    """
    coords = (
        samples.select("latitude", "longitude")
        .unionByName(species.select("latitude", "longitude"))
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .distinct()
    )
    numbered = ordered_ids(coords, [F.col("latitude").asc(), F.col("longitude").asc()], "location_id")
    return numbered.select("location_id", "latitude", "longitude")


def align_on_location(samples: DataFrame, species: DataFrame) -> DataFrame:
    """Full outer match of samples and species records on exact coordinates.

    NULL matches NULL, so a sample at (NULL, 30) meets a species record at
    (NULL, 30).  The match is written as an inner join plus two anti joins
    rather than one full outer join: adaptive execution can split a hot
    coordinate pair of an inner join across tasks, which it cannot do for a
    full outer join.
    """
    s = samples.select("latitude", "longitude", "sample_id")
    p = species.select(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "record_id", "species_count")
    on = F.col("latitude").eqNullSafe(F.col("_lat")) & F.col("longitude").eqNullSafe(F.col("_lon"))
    matched = s.join(p, on, "inner").select("latitude", "longitude", "sample_id", "record_id", "species_count")
    sample_only = s.join(p, on, "left_anti").select(
        "latitude", "longitude", "sample_id", F.lit(None).cast("long").alias("record_id"),
        F.lit(None).cast("int").alias("species_count"))
    s_keys = s.select(F.col("latitude").alias("_slat"), F.col("longitude").alias("_slon")).distinct()
    species_only = (
        p.join(s_keys, F.col("_lat").eqNullSafe(F.col("_slat")) & F.col("_lon").eqNullSafe(F.col("_slon")), "left_anti")
        .select(F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"),
                F.lit(None).cast("long").alias("sample_id"), "record_id", "species_count")
    )
    return matched.unionByName(sample_only).unionByName(species_only)


def species_rows(places: DataFrame, species: DataFrame, locations: DataFrame) -> DataFrame:
    """``location_id, species_count`` for every row of the coordinate match of samples and species records.

    ``places`` holds the number of samples per coordinate pair, so the match
    joins distinct pairs only; the copies a pair needs are then produced by a
    balanced fan-out, above which nothing is joined: a busy site never
    becomes one skewed join task.
    """
    counts = places.join(locations, ["latitude", "longitude"], "left")
    p = species.select(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "species_count")
    on = F.col("latitude").eqNullSafe(F.col("_lat")) & F.col("longitude").eqNullSafe(F.col("_lon"))
    matched = counts.join(p, on, "inner").select("location_id", "species_count", "n_samples")
    sample_only = counts.join(p, on, "left_anti").select(
        "location_id", F.lit(None).cast("int").alias("species_count"), "n_samples")
    species_only = p.join(counts, on, "left_anti").select(
        F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"), "species_count").join(locations, ["latitude", "longitude"], "left")
    rows = replicate(matched.unionByName(sample_only), "n_samples").select("location_id", "species_count")
    return rows.unionByName(species_only.select("location_id", "species_count"))


class DerivedStar(Star):
    """The star built lazily from cleaned samples and species records.

    Dimensions are memoized per instance.  ``fact`` performs only the lookups
    that the requested columns need; the full fact is ``fact(FACT_COLUMNS)``.
    """

    def __init__(self, samples: DataFrame, species: DataFrame):
        self.samples = samples
        self.species = species
        self._dims: dict[str, DataFrame] = {}

    def staged(self, path: str) -> "DerivedStar":
        """The same star built from Parquet copies of the cleaned records written under ``path``.

        Cleaning runs once instead of once per table, and the copies cut the
        lineage back to the raw files, so a lost executor recomputes from them.
        The sample copy carries its stable ``unique_id``.
        """
        spark = self.samples.sparkSession
        self.samples.withColumn("unique_id", F.monotonically_increasing_id()).write.mode("overwrite").parquet(
            f"{path}/clean_samples")
        self.species.write.mode("overwrite").parquet(f"{path}/clean_species")
        return DerivedStar(spark.read.parquet(f"{path}/clean_samples"), spark.read.parquet(f"{path}/clean_species"))

    def use_dimension(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (for example the stored copy) as dimension ``name`` from now on."""
        self._dims[name] = df

    # dimensions -------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        if name == "fact_microplastics":
            return self.fact(FACT_COLUMNS)
        if name == "fact_species":
            return self.fact_species()
        if name not in self._dims:
            if name in LABEL_DIMENSIONS:
                label, id_col = LABEL_DIMENSIONS[name]
                # Label dimensions are small and read by most queries: keep them.
                self._dims[name] = label_dimension(self.samples, label, id_col).cache()
            elif name == "dim_concentration_class":
                self._dims[name] = dim_concentration_class(self.samples).cache()
            elif name == "dim_date":
                self._dims[name] = dim_date(self.samples)
            elif name == "dim_location":
                self._dims[name] = dim_location(self.samples, self.species)
            else:
                raise KeyError(name)
        return self._dims[name]

    def _with_location(self, df: DataFrame) -> DataFrame:
        return df.join(self.table("dim_location"), ["latitude", "longitude"], "left")

    # facts ------------------------------------------------------------------
    def fact(self, columns: Sequence[str]) -> DataFrame:
        df = self.samples
        wanted = set(columns)
        if "unique_id" in wanted and "unique_id" not in df.columns:
            # Assigned straight after the scan, before any shuffle, so it is stable.
            df = df.withColumn("unique_id", F.monotonically_increasing_id())
        if "location_id" in wanted:
            df = self._with_location(df)
        for name, (label, id_col) in LABEL_DIMENSIONS.items():
            if id_col in wanted:
                df = df.join(self.table(name), [label], "left")
        if "concentration_id" in wanted:
            df = df.join(self.table("dim_concentration_class"),
                         ["concentration_class_range", "concentration_class_text"], "left")
        if "date_id" in wanted:
            df = df.withColumn("date_id", date_key("full_date"))
        return df.select(*columns)

    def fact_species(self) -> DataFrame:
        """One row per row of the coordinate match, with location id and count."""
        places = self.samples.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n_samples"))
        rows = species_rows(places, self.species, self.table("dim_location"))
        return rows.select(F.monotonically_increasing_id().alias("species_id"), "location_id", "species_count")


def build_star(samples: DataFrame, species: DataFrame) -> DerivedStar:
    """The star over cleaned samples and cleaned species records."""
    return DerivedStar(samples, species)
