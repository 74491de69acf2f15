"""Words of whole Arrow columns as 64-bit hashes, found and hashed in NumPy.

A word is a run of bytes between separators.  Its hash depends on its bytes
alone, so equal words have equal hashes in every task and on every machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 1 << 18
U64 = np.uint64
MULTIPLIER = 0x9E3779B97F4A7C15

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Every ASCII byte that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK, base, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(MULTIPLIER), _powers(pow(MULTIPLIER, -1, 1 << 64))
_CODES = mix(np.arange(1, 257, dtype=U64) * U64(MULTIPLIER))


@dataclass
class Words:
    """The words of some rows: byte ranges in ``data``, hashes, and where each row's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def row_slices(columns: list[pa.Array], max_bytes: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts together stay near ``max_bytes``; a longer text stands alone."""
    sizes = sum(np.asarray(pc.fill_null(pc.binary_length(c), 0)).astype(np.int64) for c in columns)
    total, start = np.concatenate([[0], np.cumsum(sizes)]), 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + max_bytes, "right")) - 1)
        yield start, stop
        start = stop


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the byte ranges, from running sums over blocks of bytes."""
    out, i = np.empty(len(starts), U64), 0
    while i < len(starts):
        a = starts[i]
        j = int(np.searchsorted(ends, a + BLOCK - 1, "right"))
        if j == i:  # one word longer than a block
            out[i] = int.from_bytes(hashlib.blake2b(data[a : ends[i]].tobytes(), digest_size=8).digest(), "little")
            i += 1
            continue
        n = ends[j - 1] - a
        sums = np.zeros(n + 1, U64)
        np.cumsum(_CODES[data[a : a + n]] * _POWERS[:n], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - a] - sums[starts[i:j] - a]) * _INVERSES[starts[i:j] - a]
        i = j
    return mix(out)


def words_of(column: pa.Array, separators: np.ndarray = WHITESPACE) -> Words:
    """Find and hash the words of every text in ``column``; a null text has none."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # words end where a text ends
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, starts, ends, hash_words(data, starts, ends), np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` consecutive words, row ends ignored."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, U64)
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= U64(MULTIPLIER)
        out += hashes[i : i + n]
    return mix(out)


def shingle_counts(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles with their row and count; a text of fewer than ``size`` words is one shingle."""
    rows, bounds = words.rows, words.bounds
    whole = rows[: max(0, len(rows) - size + 1)] == rows[size - 1 :]
    found, owner = window_hashes(words.hashes, size)[whole], rows[: len(whole)][whole]
    lengths = np.diff(bounds)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short):
        joined = lengths[short].astype(U64)
        for i in range(size - 1):
            there = lengths[short] > i
            joined[there] = mix(joined[there] * U64(MULTIPLIER) + words.hashes[bounds[short[there]] + i])
        found, owner = np.concatenate([found, joined]), np.concatenate([owner, short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return found[first], owner[first], np.diff(np.append(first, len(found)))


def text_key(text: Column) -> list[Column]:
    """Two independent 64-bit hashes, ``key_a`` and ``key_b``, which together name a text."""
    return [F.xxhash64(text).alias("key_a"), F.xxhash64(F.lit(1), text).alias("key_b")]
