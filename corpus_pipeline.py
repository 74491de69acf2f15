"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of corpus tables.  All but the last return documents.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import contamination, credentials, language, near_copies, packing
from tidewater.session import checkpoint_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is recognised, and set ``lang`` to the one found.

    If no document names its language there is nothing to learn from, and only texts without letters are dropped.
    """
    if docs.select("lang", "text").dropna().isEmpty():
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, language.learn(docs))
    return found.filter(F.col("language.lang") != language.UNKNOWN).withColumn("lang", F.col("language.lang")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of every class of near-copies, and all that are copies of nothing."""
    classed = near_copies.near_copy_classes(docs)
    # An aggregate, unlike a window, leaves one row of each class in every task before any row travels.
    first = F.min_by(F.struct(*docs.columns), F.struct("doc_id", F.xxhash64("text")))
    kept = classed.filter("copy_class is not null").groupBy("copy_class").agg(first.alias("first"))
    return kept.select("first.*").union(classed.filter("copy_class is null").select(docs.columns))


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return contamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def no_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts, and count their characters anew."""
    kind = docs.schema["n_chars"].dataType
    return credentials.redact_credentials(docs).withColumn("n_chars", F.length("text").cast(kind)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens; one row per piece."""
    return packing.pack(docs).withColumnRenamed("row", "doc_id")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("benchmark passages", no_benchmarks),
    ("credentials", no_credentials),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written to the shared checkpoint folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
