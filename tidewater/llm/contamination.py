"""Detection of benchmark passages in training documents, tolerant of replaced words.

Spaced seeds hash fixed patterns of word positions and ignore the positions in
between, so a changed word spoils only the seeds that look at it.  Documents
are screened against a filter of the benchmark's seeds whose size is fixed; the
few hits join the benchmark's seeds, and each alignment that they propose is
verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import MULTIPLIER, PUNCTUATION, U64, mix, row_slices, text_key, words_of
from tidewater.session import checkpoint_dir

#: Each mask reads the words marked 1.  Together they hit every overlap that the shares below
#: allow: those of the first line if it has eight equal words or more, those of the second if three.
MASKS = ("1101111", "11110011", "110101011", "111111", "111001011")
SHORT_MASKS = ("111", "1101")
#: Words of the shortest item that can be found, and of the shortest whose overlaps have eight equal words.
LEAST_WORDS, LONG_WORDS = 5, 15
#: The share of equal words in an overlap, and the share of an item that must be covered.
IDENTITY, COVERAGE = 0.8, 0.5
#: Bits of the filter; it is broadcast, so 2 MB whatever the benchmark's size.
FILTER_BITS, PROBES = 1 << 24, 4


def seeds(hashes: np.ndarray, rows: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words under ``mask`` at each place where it fits into a row, and those places."""
    n = max(0, len(hashes) - len(mask) + 1)
    out = np.full(n, int(mask, 2), U64)
    for i, used in enumerate(mask):
        if used == "1":
            out = out * U64(MULTIPLIER) + hashes[i : i + n]
    at = np.flatnonzero(rows[:n] == rows[len(mask) - 1 :][:n])
    return mix(out[at]), at


def filter_bit(values: np.ndarray, probe: int) -> np.ndarray:
    """The place in the filter that one of its four probes gives each seed."""
    return (mix(values + U64(probe)) % U64(FILTER_BITS)).astype(np.int64)


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in row_slices([batch["text"]]):
            part = batch.slice(a, b - a)
            words = words_of(part["text"], PUNCTUATION)
            for mask in (*MASKS, *SHORT_MASKS):
                found, at = seeds(words.hashes, words.rows, mask)
                row = words.rows[at]
                length = np.diff(words.bounds)[row]
                meant = length >= LONG_WORDS if mask in MASKS else (length >= LEAST_WORDS) & (length < LONG_WORDS)
                found, at, row = found[meant], at[meant], row[meant]
                place = pa.array((at - words.bounds[row]).astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), part["item"].take(pa.array(row)), place], ["seed", "item", "place"])


def _bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.asarray(batch["seed"]).view(U64)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([filter_bit(values, i) for i in range(PROBES)]))], ["bit"])


def seed_filter(seeds_of_items: DataFrame) -> np.ndarray:
    """Mark the places of all seeds in an array of ``FILTER_BITS`` bits, sent here as 64-bit cells at most once each."""
    cells = seeds_of_items.select("seed").distinct().mapInArrow(_bits, "bit long")
    cells = cells.groupBy(F.shiftright("bit", 6).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("bits"))
    out = np.zeros(FILTER_BITS // 64, np.int64)
    found = cells.toPandas()
    out[found["cell"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out.view(np.uint8)


def _hits(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in row_slices([batch["text"]]):
            part = batch.slice(a, b - a)
            words = words_of(part["text"], PUNCTUATION)
            rows, values, places = [], [], []
            for mask in (*MASKS, *SHORT_MASKS):
                found, at = seeds(words.hashes, words.rows, mask)
                for probe in range(PROBES):
                    bit = filter_bit(found, probe)
                    there = np.flatnonzero(table[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                    found, at = found[there], at[there]
                row = words.rows[at]
                rows, values, places = [*rows, row], [*values, found], [*places, at - words.bounds[row]]
            rows, values, places = (np.concatenate(x) for x in (rows, values, places))
            order = np.argsort(rows, kind="stable")
            rows, values, places = rows[order], values[order], places[order]
            having, first = np.unique(rows, return_index=True)
            cuts = pa.array(np.append(first, len(rows)).astype(np.int32))
            hit = pa.StructArray.from_arrays([pa.array(values.view(np.int64)), pa.array(places.astype(np.int64))], ["seed", "at"])
            yield pa.RecordBatch.from_arrays([*part.take(pa.array(having)).columns, pa.ListArray.from_arrays(cuts, hit)], [*part.schema.names, "hits"])


def longest_overlap(same: np.ndarray, identity: float = IDENTITY) -> tuple[int, int]:
    """The longest stretch in which at least the share ``identity`` of words is equal."""
    surplus = np.concatenate([[0.0], np.cumsum(np.where(same, 1 - identity, -identity))])
    lowest = np.minimum.accumulate(surplus)
    first = np.searchsorted(-lowest, -surplus - 1e-9)  # the first start that is no higher than each end
    end = int(np.argmax(np.arange(len(surplus)) - first))
    return int(first[end]), end


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for a, b in row_slices([batch["text"], batch["item_text"]]):
            part = batch.slice(a, b - a)
            docs, items = (words_of(part[c], PUNCTUATION) for c in ("text", "item_text"))
            for i, shifts in enumerate(part["shifts"].to_pylist()):
                doc, item = (w.hashes[w.bounds[i] : w.bounds[i + 1]] for w in (docs, items))
                for shift in shifts:
                    begin, end = max(0, shift), min(len(doc), shift + len(item))
                    same = doc[begin:end] == item[begin - shift : end - shift]
                    first, last = longest_overlap(same)
                    equal = int(same[first:last].sum())
                    if equal >= COVERAGE * len(item):
                        found.append((a + i, begin + first, begin + last, equal, len(item)))
        columns = [pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 5)]
        kept = batch.select(["doc", "item"]).take(columns[0])
        yield pa.RecordBatch.from_arrays([*kept.columns, *columns[1:]], ["doc", "item", "first_word", "end_word", "equal_words", "item_words"])


def _keyed(table: DataFrame, text: str, key: str, as_text: str = "text") -> DataFrame:
    lower = F.lower(F.col(text))
    return table.select(F.struct(*text_key(F.col(text))).alias(key), lower.alias(as_text)).filter(F.col(as_text).isNotNull())


def shared_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text") -> DataFrame:
    """Overlaps between texts and benchmark items: ``doc, item, first_word, end_word, equal_words, item_words``.

    ``doc`` and ``item`` are the keys of the texts (``text_key``), so copies of
    a text are searched once.  An overlap counts if at least 80 in 100 of its
    words are equal in place and they make up half of the item or more.  Words
    are runs of letters and digits, compared in lower case.  Null texts and
    items of fewer than five words are never found.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    key = "struct<key_a:bigint,key_b:bigint>"
    items = _keyed(benchmark, item_text, "item").dropDuplicates(["item"])
    item_seeds = items.mapInArrow(_seed_rows, f"seed long, item {key}, place long").distinct().checkpoint()
    table = spark.sparkContext.broadcast(seed_filter(item_seeds))
    near = (
        _keyed(docs, text, "doc")
        .mapInArrow(lambda b: _hits(b, table.value), f"doc {key}, text string, hits array<struct<seed:bigint,at:bigint>>")
        .dropDuplicates(["doc"]).checkpoint()
    )
    shifts = (
        near.select("doc", F.explode("hits").alias("hit")).select("doc", "hit.*")
        .join(item_seeds, "seed").groupBy("doc", "item").agg(F.collect_set(F.col("at") - F.col("place")).alias("shifts"))
    )
    both = shifts.join(near.select("doc", "text"), "doc").join(items.withColumnRenamed("text", "item_text"), "item")
    counts = "first_word long, end_word long, equal_words long, item_words long"
    return both.mapInArrow(_verify, f"doc {key}, item {key}, {counts}")


def contamination(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """One row per document, benchmark item and place where the document holds the item: ``doc, item`` and the overlap.

    Repeated rows on either side each get their rows; ids may be null.
    """
    found = shared_passages(docs, benchmark, text, text).withColumnsRenamed({"doc": "doc_key", "item": "item_key"})
    docs = docs.select(F.struct(*text_key(F.col(text))).alias("doc_key"), F.col(doc).alias("doc"))
    items = benchmark.select(F.struct(*text_key(F.col(text))).alias("item_key"), F.col(item).alias("item"))
    return found.join(docs, "doc_key").join(items, "item_key").drop("doc_key", "item_key")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Keep the documents that hold no benchmark passage; those with a null text stay."""
    found = shared_passages(docs, benchmark, text, text).select(F.col("doc").alias("_found")).distinct()
    return docs.join(found, F.struct(*text_key(F.col(text))) == F.col("_found"), "left_anti")
