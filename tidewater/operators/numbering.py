"""Surrogate keys and global running sums without a single-partition window.

A window with no ``partitionBy`` moves the whole table into one task.  These
helpers cut the table into buckets instead, count each bucket, turn the counts
into offsets (a table with one row per bucket, so its size is fixed by the
bucket count), and number rows within each bucket in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_dir, shuffle_partitions

_BUCKET = "_bucket"
_OFFSET = "_offset"


def _offsets(sizes: DataFrame, weight: str) -> DataFrame:
    # One row per bucket, so this small unpartitioned window is bounded.
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(_BUCKET, F.coalesce(F.sum(weight).over(before), F.lit(0)).alias(_OFFSET))


def number_distinct(df: DataFrame, keys: Sequence[str], id_col: str, buckets: int | None = None) -> DataFrame:
    """Give the distinct rows of ``df`` the ids 1..n; which row gets which id is open.

    Rows go to hash buckets of their key; ids are the bucket's offset plus the
    row's position within the bucket in key order.  The result depends only on
    the data, never on how it happens to be partitioned.
    """
    n = buckets or shuffle_partitions(df.sparkSession)
    keyed = df.withColumn(_BUCKET, F.pmod(F.xxhash64(*keys), F.lit(n)).cast("int"))
    sizes = keyed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    within = F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*keys))
    return (
        keyed.join(F.broadcast(_offsets(sizes, "_n")), _BUCKET)
        .withColumn(id_col, (F.col(_OFFSET) + within).cast("int"))
        .drop(_BUCKET, _OFFSET)
    )


def running_total(
    df: DataFrame,
    order: Sequence[Column],
    out: str,
    weight: str | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (1 per row by default) over all rows before this one.

    ``order`` is a list of sort expressions (with their NULL placement).  Rows
    are range-partitioned on the whole sort key, so a large tie on the leading
    column is still split by the later ones.  The range partitioning is
    checkpointed to the session's shared checkpoint folder before it is used
    twice, because sampled range boundaries may differ between evaluations.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = parts or shuffle_partitions(spark)
    ranged = df.repartitionByRange(n, *order).withColumn(_BUCKET, F.spark_partition_id()).checkpoint(eager=True)
    w = F.col(weight) if weight else F.lit(1)
    sizes = ranged.groupBy(_BUCKET).agg(F.sum(w).alias("_w"))
    before = Window.partitionBy(_BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(_offsets(sizes, "_w")), _BUCKET)
        .withColumn(out, (F.col(_OFFSET) + F.coalesce(F.sum(w).over(before), F.lit(0))).cast("long"))
        .drop(_BUCKET, _OFFSET)
    )


def ordered_ids(df: DataFrame, order: Sequence[Column], id_col: str, parts: int | None = None) -> DataFrame:
    """Number the rows 1..n without gaps in the global ``order``."""
    numbered = running_total(df, order, "_before", parts=parts)
    return numbered.withColumn(id_col, (F.col("_before") + 1).cast("int")).drop("_before")
