"""Jobs over a folder of corpus tables; each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import contamination, credentials, language, licences, near_copies, neighbours, packing, passages, personal_data, set_join, vector_codes, whitening
from tidewater.llm.shares import join_back, shares_held


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _span_report(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the kinds that are always reported, their digest, and all spans as text."""
    counts = [F.size(_of(spans, k)).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(_listed(_of(spans, *kinds)), 256).alias("base_sha256"), _listed(F.col(spans)).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors.filter("vec_id % 50 = 0"), neighbours.build_index(vectors))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    return _span_report(found.select("doc_id", "personal_data"), "personal_data", personal_data.CERTAIN)


def credential_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind and the places of all spans."""
    found = credentials.find_credentials(_table(spark, folder, "documents").select("doc_id", "text"))
    return _span_report(found.select("doc_id", "credentials"), "credentials", credentials.STRONG)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in every document, with its place and the words that differ from the licence's own."""
    found = licences.find_licences(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.explode("licences").alias("notice")).select("doc_id", "notice.*")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    pieces = packing.pack(_table(spark, folder, "documents"))
    return pieces.select(F.col("row").alias("doc_id"), "piece", "start", "length", packing.ids_crc32(F.col("ids")).alias("ids_crc32"), "offset", "sequence_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the words that they cover."""
    found = contamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.withColumnsRenamed({"doc": "doc_id", "item": "item_id"})


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 35 words that occur again are gone."""
    kept = passages.remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-copies of every document, named by its smallest ``doc_id``, and the class's size."""
    classed = near_copies.near_copy_classes(_table(spark, folder, "documents")).select("doc_id", "copy_class").checkpoint()
    alone = F.col("copy_class").isNull()
    some = classed.filter(~alone).withColumn("row", F.xxhash64("doc_id"))
    sizes = some.groupBy("copy_class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"), shares_held("row").alias("held"))
    named = join_back(some, sizes, ["copy_class"], "row").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "class_size")
    return named.union(classed.filter(alone).select("doc_id", "doc_id", F.lit(1)))


def held_out(ident: str = "doc_id") -> Column:
    """Whether a document is kept out of learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(ident).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the three quarters that are not held out."""
    docs = _table(spark, folder, "documents")
    found = language.identify(docs.select("doc_id", "text"), language.learn(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the size of its set of three-word runs, and the smallest ``doc_id`` that links of 90 percent overlap lead to."""
    found = set_join.similar_sets(_table(spark, folder, "documents"))
    return found.select("doc_id", F.col("set_size").alias("n_shingles"), F.col("component").alias("component_id"))


def vector_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector, its error and that of its label, and a digest of the codebooks."""
    coded, books = vector_codes.encode(_table(spark, folder, "embeddings"))
    found = vector_codes.with_label_error(coded)
    return found.select(
        F.col("vec").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every vector, one row each."""
    found = whitening.whiten(_table(spark, folder, "embeddings"))
    each = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("position", "values"))
    return each.select(
        F.col("vec").alias("vec_id"), (F.col("position") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        "values.whitened", "values.explained", "identity_error")
