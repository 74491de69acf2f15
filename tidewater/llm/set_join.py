"""Exact joins of documents whose sets of word n-grams overlap nearly wholly.

The universe of n-grams is cut into as many segments, less one, as two similar
sets can differ in n-grams.  By the pigeonhole principle two similar sets then
agree on all n-grams of at least one segment, so the join looks for equal
segments instead of pairs.  How far sets can differ depends on their size, so
every band of sizes has a segmentation of its own.

A segment with hardly any n-grams is equal in many sets and costs much to look
up.  Sets with such segments spend their budget elsewhere: they list some
segments with all their one-deletion neighbours, which finds a partner whose
segment differs in one n-gram.  Candidates are decided on their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.groups import alike_components
from tidewater.llm.prefilter import likely_in
from tidewater.llm.shares import join_back, shares_held
from tidewater.llm.words import MULTIPLIER, U64, mix, row_slices, shingle_counts, words_of
from tidewater.session import checkpoint_dir

SHINGLE_WORDS = 3
PERCENT = 90
#: Segments with fewer n-grams are costly to look up.
CHEAP_ITEMS = 2

_KEYS = ["key_a", "key_b"]


def _sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of every text with their row, sorted by row, and the size of every set."""
    items, rows, _ = shingle_counts(words_of(pc.ascii_lower(column)), size)
    return items, rows, np.bincount(rows, minlength=len(column))


def band_limits(percent: int, most: int = 1 << 40) -> np.ndarray:
    """The smallest set size of each band; similar sets lie in one band or in neighbouring ones."""
    limits = [1]
    while limits[-1] <= most:
        limits.append(max(limits[-1] + 1, int(limits[-1] * 121.5 / percent)))
    return np.array(limits)


def _differing(total: np.ndarray, percent: int) -> np.ndarray:
    """In how many items two similar sets with ``total`` items together can differ."""
    return total * (100 - percent) // (100 + percent)


def signatures(items: np.ndarray, rows: np.ndarray, sizes: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of segments with their row; sets of similarity ``percent`` or more share one.

    A set is listed under its own band and, if a smaller partner can lie there,
    under the band below.
    """
    limits = band_limits(percent)
    own = np.searchsorted(limits, sizes, "right") - 1
    reach = limits[1:] * 100 // percent  # the largest partner of a set in the band
    out = []
    for lower in (0, 1):
        band = own - lower
        part = (sizes > 0) & (band >= 0)
        part[part] &= sizes[part] <= reach[band[part]]
        segments = np.where(part, _differing(2 * reach[np.maximum(band, 0)], percent) + 1, 0)
        # A partner can have at most 100 / percent times as many items.
        listed = np.minimum(segments, _differing(sizes + sizes * 100 // percent, percent) + 1)
        listed[listed == 1] = 0  # only an equal set is similar
        chosen = part[rows]
        out.append(_segment_hashes(items[chosen], rows[chosen], band, segments, listed))
    return np.concatenate([s for s, _ in out]), np.concatenate([r for _, r in out])


def _segment_hashes(items, rows, band, segments, listed) -> tuple[np.ndarray, np.ndarray]:
    first = np.concatenate([[0], np.cumsum(segments)])
    within = ((items >> U64(32)) * segments[rows].astype(U64) >> U64(32)).astype(np.int64)
    place = first[rows] + within
    sums, counts = np.zeros(first[-1], U64), np.bincount(place, minlength=first[-1])
    np.add.at(sums, place, items)
    row = np.repeat(np.arange(len(segments)), segments)
    number = np.arange(first[-1]) - first[row]
    name = mix((band[row].astype(U64) << U64(40)) + number.astype(U64))
    used = number < listed[row]
    costly = used & (counts < CHEAP_ITEMS)
    # Similar sets that agree on costly segments alone, e of them, differ by one item in one of the first 2e segments:
    # each of the others differs, and all together in fewer items than there are segments.
    spread = np.minimum(2 * np.bincount(row[costly], minlength=len(segments)), listed)
    near = number < spread[row]
    whole = used & (~costly | near)
    taken = near[place]
    hashes = [mix(sums[whole] ^ name[whole]), mix((sums[place] - items)[taken] ^ name[place][taken])]
    return np.concatenate(hashes), np.concatenate([row[whole], rows[taken]])


def _listed(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in row_slices([batch["text"]]):
            items, rows, sizes = _sets(batch["text"].slice(a, b - a), size)
            found, owner = signatures(items, rows, sizes, percent)
            order = np.argsort(owner, kind="stable")
            bounds = np.searchsorted(owner[order], np.arange(b - a + 1)).astype(np.int32)
            keys = [np.zeros(b - a, U64) for _ in _KEYS]
            for i, key in enumerate(keys):
                np.add.at(key, rows, mix(items + U64(i) * U64(MULTIPLIER)))
            columns = [pa.array(k.view(np.int64)) for k in keys]
            columns += [pa.array(sizes.astype(np.int64)), pa.ListArray.from_arrays(bounds, found[order].view(np.int64))]
            yield pa.RecordBatch.from_arrays([batch["node"].slice(a, b - a), *columns], ["node", *_KEYS, "size", "segments"])


def similar_sets(docs: DataFrame, ident: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Return ``ident, set_size, component`` for every row: its number of n-grams and the smallest ``ident`` that links lead to.

    A document's set holds its distinct runs of ``size`` words, ASCII letters in
    lower case; a shorter text is one run.  Two documents are linked if
    their intersection has at least ``percent`` percent of their union.  Every link
    between different sets is found or already implied by others.

    A document without words, or a null text, has size 0 and is linked with
    nothing.  ``ident`` is a whole number that names one text; repeated rows share
    their component, and a row without ``ident`` gets that of its equals, if any.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(ident).cast("long").alias("node"), F.col(text).alias("text"))
    listed = texts.mapInArrow(lambda b: _listed(b, size, percent), "node long, key_a long, key_b long, size long, segments array<long>")
    listed = listed.withColumn("row", F.xxhash64("node")).checkpoint()
    sets = listed.filter("size > 0").groupBy(*_KEYS).agg(F.min("node").alias("node"), shares_held("row").alias("held")).checkpoint()
    # One of several equal sets is enough; should another stay, it is linked like any similar set.
    rows = likely_in(listed.filter("size > 0 and node is not null"), "node", sets.filter("node is not null"))
    joined = alike_components(
        rows.select("node", F.explode("segments").alias("bucket")),
        lambda nodes: likely_in(texts, "node", nodes).join(nodes, "node").dropDuplicates(["node"]), lambda column: _sets(column, size), percent)
    found = sets.select(*_KEYS, "node", "held").join(joined, "node", "left").select(*_KEYS, "held", F.coalesce("component", "node").alias("component"))
    some = join_back(listed.filter("size > 0"), found, _KEYS, "row").unionByName(listed.filter("size = 0").withColumn("component", F.col("node")))
    return some.select(F.col("node").alias(ident), F.col("size").alias("set_size"), "component")
