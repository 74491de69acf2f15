"""Whitening of vectors with distributed block matrices.

Vectors become rows of a matrix that lies in blocks over the cluster.  The
centred matrix, turned over and multiplied with itself, gives the covariance;
only that small square is decomposed on one machine.  A second multiplication
projects all rows on the directions of largest variance, each scaled to
variance one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.vector_codes import usable
from tidewater.session import checkpoint_dir

COMPONENTS = 32
#: Components are rounded down to whole steps of 1/64 and moved above zero.
SCALE, SHIFT = 64, 1_000_000
BLOCK_ROWS = 4096
#: Directions whose share of all variance is smaller hold rounding errors alone.
LEAST_SHARE = 1e-12


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``at``, a number from 0 without gaps, and keep it fixed by a checkpoint."""
    held = rows.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    sizes = held.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.col("_at").bitwiseAND((1 << 33) - 1)
    return held.withColumn("_part", part).join(starts, "_part").withColumn("at", F.col("_start") + within).drop("_at", "_part", "_start")


def _matrix(rows: DataFrame, values: str) -> BlockMatrix:
    """Rows ``at, values`` as a matrix in blocks over the cluster."""
    vectors = rows.select("at", array_to_vector(F.col(values)).alias("row"))
    indexed = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "row"))
    return indexed.toBlockMatrix(BLOCK_ROWS, max(1, indexed.numCols()))


def _covariance(centred: BlockMatrix, n: int) -> np.ndarray:
    """The covariance of the columns, with divisor ``n``."""
    turned = centred.transpose()._java_matrix_wrapper
    # One task for each block of rows; by default a single task would multiply them all.
    product = turned.call("multiply", centred._java_matrix_wrapper._java_model, centred.numRowBlocks)
    return BlockMatrix(product, centred.colsPerBlock, centred.colsPerBlock).toLocalMatrix().toArray() / n


def _rows(matrix: BlockMatrix, values: str) -> DataFrame:
    """The rows of a block matrix as ``at`` and ``values``."""
    rows = callMLlibFunc("getIndexedRows", matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.toDF("at", "row").select("at", vector_to_array("row").alias(values))


def _sums(rows: DataFrame, values: str) -> tuple[int, list]:
    """The number of rows and the sum of every column."""
    columns = rows.select(F.posexplode(values).alias("column", "x")).groupBy("column")
    found = columns.agg(F.count("x").alias("n"), F.sum("x").alias("total")).orderBy("column").collect()
    if len({r["n"] for r in found}) > 1:
        raise ValueError("the vectors differ in length")
    return (found[0]["n"] if found else 0), [r["total"] for r in found]


def directions(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The matrix that whitens centred rows, one column per component, and each component's share of all variance."""
    variance, vectors = np.linalg.eigh(covariance)
    share = variance[::-1] / max(np.trace(covariance), np.finfo(float).tiny)
    some = np.flatnonzero(share > LEAST_SHARE)[:components]
    return vectors[:, ::-1][:, some] / np.sqrt(variance[::-1][some]), share[some]


def whiten(vectors: DataFrame, ident: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Return ``vec, n, deviation, whitened, explained, identity_error`` for every usable vector.

    ``whitened`` holds the vector's first ``components`` coordinates, by falling
    variance, ``explained`` each one's share of all variance.  ``n`` vectors were
    fitted.  ``deviation`` is the exact sum of ``(n * x - sum of x) ** 2`` over the
    dimensions, where ``x`` is a component in steps of 1/64.  ``identity_error``
    tells how far the covariance of the result is from the identity at most.

    Vectors that are null or empty, or hold a null, an infinity or no number, are
    left out; repeated rows count as often as they occur.  Directions without
    variance have no whitened form: a table with fewer of others gives shorter
    arrays, and one of equal vectors empty ones.  Vectors of different length are refused.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    x = F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    rows = _numbered(vectors.filter(usable(F.col(vector))).select(F.col(ident).alias("vec"), x.alias("x")))
    n, sums = _sums(rows, "x")
    apart = F.zip_with("x", F.array(*map(F.lit, sums)), lambda c, total: c * n - total)
    square = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda a, c: (a + c.cast("decimal(19,0)") * c.cast("decimal(19,0)")).cast("decimal(38,0)"))
    fitted = rows.select("at", "vec", F.lit(n).cast("long").alias("n"), square.alias("deviation"))
    basis, share = np.zeros((len(sums), 0)), np.zeros(0)
    if n:
        centred = _matrix(rows.select("at", F.transform(apart, lambda c: c / F.lit(float(n))).alias("centred")), "centred")
        basis, share = directions(_covariance(centred, n), components)
    if not len(share):
        nothing = F.array().cast("array<double>")
        return fitted.drop("at").withColumns({"whitened": nothing, "explained": nothing, "identity_error": F.lit(0.0)})
    block = spark.sparkContext.parallelize([((0, 0), Matrices.dense(*basis.shape, basis.ravel(order="F")))], 1)
    whitened = _rows(centred.multiply(BlockMatrix(block, *basis.shape)), "whitened").checkpoint()
    means = F.array(*(F.lit(total / n) for total in _sums(whitened, "whitened")[1]))
    again = whitened.select("at", F.zip_with("whitened", means, lambda c, mean: c - mean).alias("centred"))
    error = np.abs(_covariance(_matrix(again, "centred"), n) - np.eye(len(share))).max()
    return fitted.join(whitened, "at").drop("at").withColumns({"explained": F.array(*(F.lit(float(s)) for s in share)), "identity_error": F.lit(float(error))})
