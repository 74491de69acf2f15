"""Near-copies of documents by weighted MinHash, confirmed on whole texts.

A document is the multiset of its five-word shingles.  BagMinHash (Ertl, 2018)
gives it a signature in which two documents agree at each place with
probability equal to their weighted Jaccard similarity: every shingle owns
Poisson processes over doubling ranges of weight, a point counts if its weight
lies within the shingle's count, and each place of the signature keeps its
earliest point.  Bands of the signature propose pairs; the multisets of both
whole texts decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.groups import alike_components
from tidewater.llm.prefilter import likely_in
from tidewater.llm.words import MULTIPLIER, U64, mix, row_slices, shingle_counts, text_key, words_of
from tidewater.session import checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair of similarity 0.8 shares no band with probability 3e-6.
BANDS, BAND_ROWS = 32, 5
#: The lowest bits of a band's hash, which hold the band's number.
NUMBER = 63


def bag_minhash(items: np.ndarray, rows: np.ndarray, counts: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """BagMinHash signatures, one row of ``size`` places per text; infinite where a text has no items.

    Points later than a horizon are not drawn.  It is set where nearly every
    place of a text has its earliest point; texts with an open place go on
    with a horizon twice as far, so results never depend on it.
    """
    earliest = np.full(n_rows * size, np.inf)
    total = np.bincount(rows, counts, n_rows)
    horizon = (np.log(size) + 3) / np.maximum(total, 1)
    while len(items):
        _draw(items, rows, counts, horizon, earliest, size)
        is_open = np.isinf(earliest.reshape(n_rows, size)).any(axis=1)
        horizon *= 2
        again = is_open[rows]
        items, rows, counts = items[again], rows[again], counts[again]
    return earliest.reshape(n_rows, size).astype(np.float32)


def _draw(items, rows, counts, horizon, earliest, size: int) -> None:
    width, below, level = 1, 0, 0
    while len(items):
        state, at, row, most, until = mix(items + U64(level)), np.zeros(len(items)), rows, counts, horizon[rows]
        while len(state):
            state = mix(state + U64(MULTIPLIER))
            at = at - np.log(((state >> U64(11)).astype(np.float64) + 0.5) * 2.0**-53) / (size * width)
            soon = at <= until
            state, at, row, most, until = state[soon], at[soon], row[soon], most[soon], until[soon]
            chosen = mix(state ^ U64(MULTIPLIER))
            weight = below + 1 + ((chosen & U64(0xFFFFFFFF)).astype(np.float64) * (width * 2.0**-32)).astype(np.int64)
            counted = weight <= most
            place = ((chosen >> U64(32)) % U64(size)).astype(np.int64)
            np.minimum.at(earliest, (row * size + place)[counted], at[counted])
        below, width, level = below + width, below + width, level + 1
        heavy = counts > below
        items, rows, counts = items[heavy], rows[heavy], counts[heavy]


def band_hashes(signatures: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One hash per band, with the band's number in its lowest bits."""
    places = signatures.view(np.uint32).astype(U64).reshape(len(signatures), bands, signatures.shape[1] // bands)
    number = np.arange(bands, dtype=U64)
    out = np.tile(number, (len(signatures), 1))
    for i in range(places.shape[2]):
        out = mix(out * U64(MULTIPLIER) + places[:, :, i])
    return (out & ~U64(NUMBER) | number).view(np.int64)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in row_slices([batch["text"]]):
            part = batch.slice(a, b - a)
            items, rows, counts = shingle_counts(words_of(part["text"]), SHINGLE_WORDS)
            signed = bag_minhash(items, rows, counts, b - a, BANDS * BAND_ROWS)
            full = np.isfinite(signed[:, 0])
            hashes = band_hashes(signed[full])
            lists = pa.ListArray.from_arrays(np.arange(len(hashes) + 1, dtype=np.int32) * BANDS, hashes.ravel())
            kept = part.filter(pa.array(full))
            yield pa.RecordBatch.from_arrays([kept["key_a"], kept["key_b"], lists], ["key_a", "key_b", "bands"])


def weighted_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingle multisets of texts as sets: a shingle's second occurrence is an item of its own, and so on."""
    items, rows, counts = shingle_counts(words_of(column), SHINGLE_WORDS)
    occurrence = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    items, rows = mix(np.repeat(items, counts) + occurrence.astype(U64) * U64(MULTIPLIER)), np.repeat(rows, counts)
    return items, rows, np.bincount(rows, minlength=len(column))


def near_copy_classes(docs: DataFrame, text: str = "text", threshold: float = SIMILARITY) -> DataFrame:
    """Add ``copy_class``, a number equal for documents joined by links of similarity ``threshold`` or more.

    Exact copies fall together by their text's key and are compared once.  Every
    two texts that share a band are compared or joined by links of others.  A
    null, empty or blank text has a null class: it is a copy of nothing.
    Repeated rows, null ids and further columns pass through; a column named
    ``copy_class`` is replaced.
    """
    checkpoint_dir(docs.sparkSession)
    keys = ["key_a", "key_b"]
    texts = docs.select(*text_key(F.col(text)), F.col(text).alias("text")).filter("text is not null")
    signed = (
        texts.mapInArrow(_bands, "key_a long, key_b long, bands array<long>")
        .groupBy(*keys).agg(F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()).checkpoint()  # the numbers hold from here on
    )

    def whole(nodes: DataFrame) -> DataFrame:
        wanted = signed.select(*keys, "node").join(nodes, "node")
        some = likely_in(texts, "key_a", wanted).groupBy(*keys).agg(F.first("text").alias("text"))  # first, so that exact copies do not travel
        return some.join(wanted, keys).select("node", "text")

    linked = alike_components(signed.select("node", F.explode("bands").alias("bucket")), whole, weighted_sets, round(100 * threshold, 6))
    classes = signed.select("node", *(F.col(k).alias(f"_{k}") for k in keys)).join(linked, "node", "left")
    classes = classes.select("_key_a", "_key_b", F.coalesce("component", "node").alias("copy_class"))
    keyed = docs.drop("copy_class").withColumns(dict(zip(("_key_a", "_key_b"), text_key(F.col(text)))))
    return keyed.join(classes, ["_key_a", "_key_b"], "left").drop("_key_a", "_key_b")
