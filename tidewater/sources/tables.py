"""The delivered input tables, read from Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ["plastic_samples", "species_richness", "label_aliases", "depth_defaults"]


#: Columns of the raw tables that the jobs rely on, and their types.
DECLARED = {
    "plastic_samples": {
        "sample_id": "bigint", "latitude": "double", "longitude": "double", "ocean": "string", "region": "string", "marine_setting": "string",
        "sampling_method": "string", "water_sample_depth": "string", "unit": "string", "concentration_class_range": "string",
        "concentration_class_text": "string", "measurement": "double", "organization": "string", "sample_date": "string",
    },
    "species_richness": {"record_id": "bigint", "latitude": "double", "longitude": "double", "species_count": "string"},
}


def read_declared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The declared columns of a raw table; ``TypeError`` names those that are missing or of another type."""
    wanted = DECLARED[name]
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    stored = dict(spark.read.parquet(path).dtypes)
    wrong = [f"{column} is {stored.get(column, 'missing')}, not {kind}" for column, kind in wanted.items() if stored.get(column) != kind]
    if wrong:
        raise TypeError(f"{name}: {'; '.join(wrong)}")
    return spark.read.schema(", ".join(f"{c} {t}" for c, t in wanted.items())).parquet(path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One delivered table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All four delivered tables by name."""
    return {name: read_input(spark, data_dir, name) for name in INPUT_TABLES}
