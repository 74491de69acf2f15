"""Row replication that stays balanced when one row stands for many."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import shuffle_partitions

CHUNK_ROWS = 1 << 16


def replicate(df: DataFrame, count_col: str, chunk: int = CHUNK_ROWS) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with a count below 1 vanish).

    A row first becomes one row per chunk of at most ``chunk`` copies; the
    chunks are hash-spread over the cluster before they are expanded, so a row
    standing for millions of copies is expanded by many tasks, not one.
    """
    n = F.col(count_col)
    chunks = (
        df.where(n > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / F.lit(chunk)).cast("long"))))
        .withColumn("_len", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * F.lit(chunk)))
    )
    spread = chunks.repartition(shuffle_partitions(df.sparkSession), *[F.col(c) for c in df.columns], F.col("_chunk"))
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_len")))).drop(
        "_chunk", "_len", "_copy")
