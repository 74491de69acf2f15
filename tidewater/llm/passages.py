"""Removal of passages that occur more than once in a corpus, found with suffix automata.

Two equal windows of ``size`` words hold the same anchor: their smallest hash
of ten consecutive words.  So documents are cut at anchors, and only passages
whose anchor occurs again are compared, each with the passages of its own
anchor.  These reference passages form a suffix automaton that counts how often
each of its strings occurs; streaming the passages through it gives the longest
repeated match that ends at every word, and matches of ``size`` words or more
are removed.  Work and traffic grow with the text, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shares import join_back, shares_held
from tidewater.llm.words import MULTIPLIER, U64, mix, row_slices, text_key, window_hashes, words_of

PASSAGE_WORDS = 35
ANCHOR_WORDS = 10
#: Anchors of more texts than this are compared window by window, which any number of tasks can share.
BUSY = 2000

_KEY = ["key_a", "key_b"]
_RESULT = ["n_words", "n_removed", "kept_text"]


def leftmost_minimum(values: np.ndarray, span: int) -> np.ndarray:
    """The position of the smallest value, the leftmost of equal ones, among every ``span`` values."""
    at, low, width = np.arange(len(values)), values, 1
    while width < span and len(low):
        step = min(width, span - width)
        n = max(0, len(low) - step)
        later = low[step:] < low[:n]
        at, low = np.where(later, at[step:], at[:n]), np.where(later, low[step:], low[:n])
        width += step
    return at


def cut(column: pa.Array, size: int):
    """Cut texts into runs of windows that share an anchor.

    Returns the words, and for each run its anchor's hash, its row, its first
    word (counted in the whole column) and its number of windows.
    """
    words = words_of(column)
    rows, anchor = words.rows, min(ANCHOR_WORDS, size)
    grams = window_hashes(words.hashes, anchor)
    at = leftmost_minimum(grams, size - anchor + 1)
    if not len(at):
        return words, *(np.zeros(0, t) for t in (U64, np.int64, np.int64, np.int64))
    whole = np.flatnonzero(rows[: len(at)] == rows[size - 1 :])
    at = at[whole]
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (whole[1:] != whole[:-1] + 1))[: len(at)])
    return words, grams[at[first]], rows[whole[first]], whole[first], np.diff(np.append(first, len(at)))


def repeated_windows(passages: list[list], copies: list[int], size: int) -> list[int]:
    """For each passage a bit mask of its windows of ``size`` words that occur at least twice in all.

    ``copies`` says how often each passage stands in the corpus.  The passages
    are put into one suffix automaton, occurrences are summed along its suffix
    links, and every passage is then streamed through it.
    """
    step, link, length, seen = [{}], [-1], [0], [0]

    def split(state: int, before: int, word) -> int:
        step.append(dict(step[state]))
        link.append(link[state])
        length.append(length[before] + 1)
        seen.append(0)
        link[state] = clone = len(step) - 1
        while before >= 0 and step[before].get(word) == state:
            step[before][word] = clone
            before = link[before]
        return clone

    for words, n in zip(passages, copies):
        last = 0
        for word in words:
            there = step[last].get(word)
            if there is None:
                step.append({})
                length.append(length[last] + 1)
                seen.append(0)
                link.append(0)
                new, before = len(step) - 1, last
                while before >= 0 and word not in step[before]:
                    step[before][word] = new
                    before = link[before]
                if before >= 0:
                    there = step[before][word]
                    link[new] = there if length[there] == length[before] + 1 else split(there, before, word)
                last = new
            else:
                last = there if length[there] == length[last] + 1 else split(there, last, word)
            seen[last] += n
    order = sorted(range(1, len(step)), key=length.__getitem__)
    for state in reversed(order):
        seen[link[state]] += seen[state]
    longest = [0] * len(step)
    for state in order:
        longest[state] = length[state] if seen[state] > 1 else longest[link[state]]
    masks = []
    for words in passages:
        state = mask = 0
        for i, word in enumerate(words):
            state = step[state][word]
            if i + 1 >= size and longest[state] >= size:
                mask |= 1 << (i + 1 - size)
        masks.append(mask)
    return masks


def _anchors(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in row_slices([batch["text"]]):
            part = batch.slice(a, b - a)
            _, anchors, rows, _, _ = cut(part["text"], size)
            order = np.lexsort((anchors, rows))
            anchors, rows = anchors[order], rows[order]
            new = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1]))[: len(rows)])
            times = np.diff(np.append(new, len(rows)))  # a text names each of its anchors once
            keys = part.select(_KEY).take(pa.array(rows[new]))
            found = pa.array(np.asarray(part["copies"])[rows[new]] * times)
            yield pa.RecordBatch.from_arrays([pa.array(anchors[new].view(np.int64)), *keys.columns, found], ["anchor", *_KEY, "copies"])


def _passages(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "passage", "single", *_KEY, "copies", "first", "windows"]
    for batch in batches:
        for a, b in row_slices([batch["text"]]):
            part = batch.slice(a, b - a)
            words, anchors, rows, firsts, windows = cut(part["text"], size)
            wanted = part["anchors"].flatten()
            wanted, busy = (np.asarray(wanted.field(c)) for c in ("anchor", "busy"))
            order = np.argsort(wanted)
            wanted, busy = wanted[order], busy[order]
            place = np.minimum(np.searchsorted(wanted, anchors.view(np.int64)), max(len(wanted) - 1, 0))
            known = wanted[place] == anchors.view(np.int64)
            often = known & busy[place]
            usual = np.flatnonzero(known & ~often)
            begins, ends = words.starts[firsts[usual]], words.ends[firsts[usual] + windows[usual] + size - 2]
            texts = [words.data[x:y].tobytes() for x, y in zip(begins.tolist(), ends.tolist())]
            at, row, anchor, held = firsts[usual], rows[usual], anchors[usual], windows[usual]
            single = np.zeros(len(at), np.int64)
            if often.any():
                each = np.repeat(firsts[often], windows[often])
                each += np.arange(len(each)) - np.repeat(np.cumsum(windows[often]) - windows[often], windows[often])
                one, two = (window_hashes(h, size)[each] for h in (words.hashes, mix(words.hashes ^ U64(MULTIPLIER))))
                at, row, anchor = np.append(at, each), np.append(row, np.repeat(rows[often], windows[often])), np.append(anchor, one)
                single, held = np.append(single, two.view(np.int64)), np.append(held, np.ones(len(each), np.int64))
                texts += [b""] * len(each)
            taken = part.select([*_KEY, "copies"]).take(pa.array(row))
            first = pa.array((at - words.bounds[row]).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(texts, pa.binary()), pa.array(single), *taken.columns, first, pa.array(held)], names)


def _match(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "single", "passage_a", "passage_b", "copies", "windows", "passage", "held"]
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in names)))
    out: list[tuple] = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        if len(group) == 1 or not group[0][6]:  # all copies read alike, so every window occurs as often as they do
            found = [(1 << row[5]) - 1 if row[4] > 1 else 0 for row in group]
        else:
            found = repeated_windows([row[6].split() for row in group], [row[4] for row in group], size)
        out += [(*row[:4], row[7], mask) for row, mask in zip(group, found) if mask]
        if len(out) >= 10_000:
            yield _matches(out)
            out = []
    yield _matches(out)


def _matches(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 6
    names = ["anchor", "single", "passage_a", "passage_b", "held", "repeated"]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _remove(columns: Iterator[tuple[pa.Array, pa.Array]], size: int) -> Iterator[pa.Array]:
    for texts, runs in columns:
        totals, removed, kept = [], [], []
        for text, found in zip(texts, runs):
            words = text.as_py().encode().split()
            totals.append(len(words))
            removed.append(0)
            if found.is_valid:
                covered = np.zeros(len(words) + 1, np.int64)
                for run in found.as_py():
                    starts = [run["first"] + i for i in range(run["repeated"].bit_length()) if run["repeated"] >> i & 1]
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, [i + size for i in starts], -1)
                keep = np.cumsum(covered)[:-1] == 0
                removed[-1] = len(words) - int(keep.sum())
                words = compress(words, keep)
            kept.append(b" ".join(words))
        columns = [pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.StructArray.from_arrays(columns, _RESULT)


def remove_repeated_passages(docs: DataFrame, text: str = "text", size: int = PASSAGE_WORDS, busy: int = BUSY) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to every document.

    Words are runs of characters other than ASCII white space.  Every word
    within ``size`` consecutive words that also start anywhere else, in this or
    another document, is removed; kept words are joined by one space.  Repeats
    are judged on the texts as given, so all copies of a passage go.  A null text counts
    as empty.  Repeated rows are copies of each other; null ids and further
    columns pass through.  ``size`` is at most 72 words, as one run's windows
    are kept in 63 bits.
    """
    if not 1 <= size < ANCHOR_WORDS + 63:
        raise ValueError("size must be from 1 to 72 words")
    given = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(*text_key(given), given.alias("text"))
    texts = texts.groupBy(*_KEY).agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies")).filter("copies > 0")
    # The filter drops nothing: it keeps the count in every use of ``texts``, so that all of them share one shuffle.
    anchors = texts.mapInArrow(lambda b: _anchors(b, size), "anchor long, key_a long, key_b long, copies long")
    repeated = (
        anchors.groupBy("anchor").agg(F.sum("copies").alias("n"), F.count(F.lit(1)).alias("texts"), shares_held("key_a").alias("held"))
        .filter("n > 1").select("anchor", (F.col("texts") > busy).alias("busy"), "held")
    )
    wanted = join_back(anchors, repeated, ["anchor"], "key_a").groupBy(*_KEY).agg(F.collect_set(F.struct("anchor", "busy")).alias("anchors"))
    runs = texts.join(wanted, _KEY).mapInArrow(
        lambda b: _passages(b, size),
        "anchor long, passage binary, single long, key_a long, key_b long, copies long, first long, windows long",
    )
    passage = [c.alias(n) for c, n in zip(text_key(F.col("passage")), ("passage_a", "passage_b"))]
    runs = runs.select("*", *passage)
    name = ["anchor", "single", "passage_a", "passage_b"]
    found = (
        runs.groupBy(*name)
        .agg(F.sum("copies").alias("copies"), F.first("windows").alias("windows"), F.first("passage").alias("passage"), shares_held("key_a").alias("held"))
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(lambda b: _match(b, size), "anchor long, single long, passage_a long, passage_b long, held long, repeated long")
    )
    spans = join_back(runs, found, name, "key_a").groupBy(*_KEY).agg(F.collect_list(F.struct("first", "repeated")).alias("found"))

    def remove(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return _remove(columns, size)

    remove.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    removed = F.arrow_udf(remove, "n_words long, n_removed long, kept_text string").asNondeterministic()
    # Texts, spans and rows meet by one key, so that each text travels once; what is left of it is worked out where they meet.
    keys = ("_key_a", "_key_b")
    whole = texts.join(spans, _KEY, "left").select(*(F.col(c).alias(k) for c, k in zip(_KEY, keys)), F.struct("text", "found").alias("_repeats"))
    keyed = docs.withColumns(dict(zip(keys, text_key(given)))).drop(*_RESULT)
    found = keyed.join(whole, list(keys)).withColumn("_kept", removed("_repeats.text", "_repeats.found"))
    return found.select("*", "_kept.*").drop(*keys, "_repeats", "_kept")
