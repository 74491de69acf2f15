"""Streaming cleaning and running region totals.

The stream source is a folder of delivered sample files (Parquet) that keeps
receiving new files.  Cleaning is a stateless projection, so the cleaned
table is an exactly-once file sink.  The totals are a stateful aggregation
keyed by the exact region and ocean spellings; each micro-batch rewrites the
small published totals table, and readers merge spellings that differ only in
case or accents when they read it (the merge needs every spelling seen so
far, which only the state holds).  Late records simply add to their group: no
watermark is needed because the groups are not time windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.labels import class_key, display_key
from tidewater.plans.cleaning import CleaningRules, clean_samples


def _source(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def clean_samples_stream(spark: SparkSession, source_dir: str, schema, rules: CleaningRules, table_dir: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending cleaned records to the Parquet table ``table_dir``.

    The file sink commits each micro-batch once, recorded in ``checkpoint``; a
    restarted query skips committed batches and redoes an interrupted one.
    """
    cleaned = clean_samples(_source(spark, source_dir, schema, max_files_per_trigger), rules)
    return (cleaned.writeStream.format("parquet").option("path", table_dir)
            .option("checkpointLocation", checkpoint).outputMode("append").start())


def region_totals_stream(spark: SparkSession, source_dir: str, schema, rules: CleaningRules, totals_dir: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start maintaining the totals per exact (region, ocean) spelling in ``totals_dir``.

    State lives in ``checkpoint``.  Every micro-batch writes the complete,
    small totals table to ``totals_dir/batch=<id>`` and readers take the
    highest batch, so a batch replayed after a restart rewrites the same
    folder with the same rows.
    """
    cleaned = clean_samples(_source(spark, source_dir, schema, max_files_per_trigger), rules)
    totals = (
        cleaned.where(F.col("region").isNotNull())
        .groupBy("region", "ocean")
        .agg(F.sum("measurement").alias("sum_measurements"), F.count(F.lit(1)).alias("n_samples"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Every task writes the groups that it keeps; one task for all would hold the state of all.
        batch.write.mode("overwrite").parquet(f"{totals_dir.rstrip('/')}/batch={batch_id:012d}")

    return (totals.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).start())


def drain(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def region_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The latest published totals, spellings merged ignoring case and accents."""
    published = spark.read.parquet(totals_dir)
    latest = published.agg(F.max("batch").alias("batch"))
    current = published.join(F.broadcast(latest), "batch")
    merged = current.groupBy(class_key(F.col("region")).alias("_r"), class_key(F.col("ocean")).alias("_o")).agg(
        F.min(display_key("region")).alias("_region"),
        F.min(display_key("ocean")).alias("_ocean"),
        F.sum("sum_measurements").alias("sum_measurements"),
        F.sum("n_samples").alias("n_samples"),
    )
    return merged.select(
        F.substring("_region", 3, 1 << 30).alias("region"),
        F.substring("_ocean", 3, 1 << 30).alias("ocean"),
        "sum_measurements", F.col("n_samples").cast("long").alias("n_samples"),
    ).orderBy(F.desc_nulls_last("sum_measurements"))
