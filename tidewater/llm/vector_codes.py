"""Short codes for vectors: each part of a vector is named by the nearest entry of its codebook.

Codebooks are trained by Ball k-means (Xia et al., 2020).  The members of an
entry lie in a ball around it.  Only entries nearer than twice the ball's
radius can take members over; they cut the ball into rings.  A member in the
core, nearer to its entry than half the way to the next one, stays without
any further work, and a member in a ring meets only the entries of the rings
up to its own.  All arithmetic is in whole numbers, so codes are exact
whatever the order of rows and tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shares import join_back, shares_held

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Whole steps that one unit of a component is cut into.
SCALE = 4096


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of rows."""
    return ((points - entries) ** 2).sum(axis=-1)


def reassign(points: np.ndarray, own: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point (the first of equally near ones) and the squared distance, starting from ``own``."""
    nearest, best = own.copy(), distances(points, entries[own])
    start = best.copy()
    between = distances(entries[:, None], entries[None, :])
    ranked = np.argsort(between, axis=1, kind="stable")
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, own, start)
    # Squares: an entry is a neighbour if it lies within two radii.
    neighbours = (between <= 4 * radius[:, None]).sum(axis=1)
    left = np.arange(len(points))
    for rank in range(len(entries)):
        left = left[rank < neighbours[own[left]]]
        other = ranked[own[left], rank]
        ring = between[own[left], other] <= 4 * start[left]
        left, other = left[ring], other[ring]
        if not len(left):
            break
        found = distances(points[left], entries[other])
        nearer = (found < best[left]) | ((found == best[left]) & (other < nearest[left]))
        nearest[left[nearer]], best[left[nearer]] = other[nearer], found[nearer]
    return nearest, best


def _assign(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Codes and error of every vector; the first row of a batch also carries the sums of its members by entry."""
    parts, entries, width = books.shape
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        points = np.asarray(batch["steps"].flatten()).reshape(n, parts, width)
        codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(n, parts).astype(np.int64)
        error, sums = np.zeros(n, np.int64), np.zeros((parts, entries, width + 1), np.int64)
        for p in range(parts):
            codes[:, p], found = reassign(points[:, p], codes[:, p], books[p])
            error += found
            np.add.at(sums[p], codes[:, p], np.column_stack([points[:, p], np.ones(n, np.int64)]))
        code = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())
        members = pa.array([sums.ravel().tolist()] + [None] * (n - 1), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["vec"], batch["label"], batch["steps"], code, pa.array(error), members], ["vec", "label", "steps", "code", "error", "members"])


def _moved(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its members, rounded down; an entry without members stays."""
    sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    totals = assigned.select(F.posexplode("members").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("total"))
    for at, total in totals.collect():  # one row for each component of the codebooks
        sums.flat[at] = total
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)


def encode(
    vectors: DataFrame, ident: str = "vec_id", vector: str = "embedding", label: str = "label",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Train one codebook for each of ``parts`` equal parts and code all vectors; returns the codes and the codebooks.

    Components become whole steps of 1/4096, rounded down.  The codebooks start
    from the ``entries`` vectors with the smallest ``ident`` (fewer, if there are
    fewer) and move ``rounds`` times.  The frame holds ``vec, label, code, error``:
    one byte per part, and the squared distance to the coded vector in steps.

    Vectors that are null or empty, or hold a null, an infinity or no number, are
    left out; repeated rows are coded alike.  All others must have one length that
    ``parts`` divides, and components below 2**16.  The codes are held in the
    executors; a lost part is worked out again from the table.  Without vectors the
    result is empty and so are the codebooks.
    """
    steps = F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * SCALE))
    no_code = F.lit(bytes(parts))
    kept = vectors.filter(usable(F.col(vector))).select(F.col(ident).alias("vec"), F.col(label).alias("label"), steps.alias("steps"), no_code.alias("code"))
    first = [r["steps"] for r in kept.orderBy("vec", "steps").select("steps").limit(entries).collect()]
    if not first:
        return kept.withColumn("error", F.lit(0).cast("long")).drop("steps"), np.zeros((parts, 0, 0), np.int64)
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    schema = kept.withColumns({"error": F.lit(0).cast("long"), "members": F.lit(None).cast("array<long>")}).schema
    assigned = kept
    for _ in range(rounds):
        before, assigned = assigned, _coded(assigned, books, schema).persist()
        books = _moved(assigned, books)
        before.unpersist()
    return _coded(assigned, books, schema).select("vec", "label", "code", "error"), books


def _coded(vectors: DataFrame, books: np.ndarray, schema) -> DataFrame:
    return vectors.drop("error", "members").mapInArrow(lambda batches: _assign(batches, books), schema)


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over equal labels; vectors without a label belong together."""
    keys = {"_none": F.col("label").isNull(), "_label": F.coalesce(F.col("label").cast("string"), F.lit("")), "_row": F.xxhash64("vec", "code")}
    keyed = coded.withColumns(keys)
    totals = keyed.groupBy("_none", "_label").agg(F.sum("error").alias("label_error"), shares_held("_row").alias("held"))
    return join_back(keyed, totals, ["_none", "_label"], "_row").drop(*keys)


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components of the codebooks as decimal numbers, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
