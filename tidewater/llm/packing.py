"""Packing of tokenised documents into training sequences of a fixed length.

Documents are tokenised where they lie, cut into pieces and written once.  Every
task packs the lengths of its own pieces best-fit, longest first; nearly full
sequences are done.  The rest travel as whole items to fewer tasks and are packed
again, round by round, until one task holds few enough or a round joins nothing.
The token ids then join the final places.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_dir, shuffle_partitions

SEQUENCE_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"
#: A sequence with at most this many free tokens is not packed again.
SLACK = 8
#: Pieces that one task packs at once, and how many tasks of a round feed one of the next.
AT_ONCE, FAN_IN = 100_000, 8
#: Distinct parts of texts whose ids a process remembers, and the longest part it remembers.
REMEMBERED, LONGEST = 600_000, 64

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Common characters that no contraction or special token can hold.
_PLAIN = "!-&(-;=-~À-ÖØ-öø-ÿ"
_letters = re.compile(f"[{_LETTERS}]+").fullmatch
_others = re.compile(f"[^{_LETTERS} ]+").sub
_uncommon = re.compile(f"[^{_PLAIN} ]").search
# Words with another character stay whole.
_mixed = re.compile(f"(?<![^ ])[{_PLAIN}]*+[^{_PLAIN} ][^ ]*|[{_LETTERS}]+|[^{_LETTERS} ]+").findall

#: Token ids that travel to Spark together.
BATCH_TOKENS = 1 << 20

_PIECE = {"number": pa.int64(), "length": pa.int64(), "offset": pa.int64()}
_BIN = "used long, pieces array<struct<number:long,length:long,offset:long>>"
_TOKENS = "row long, piece int, start long, length long, ids array<int>"


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition, read once by the session's own process and sent along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return json.dumps(json.load(f))


def _parts(text: str) -> list[str]:
    """Words of a text, parted into runs of Latin letters and of others where all their characters are common."""
    text = text.replace("\n", " ")
    return _mixed(text) if _uncommon(text) else _others(r" \g<0> ", text).split(" ")


class WordIds:
    """Token ids of texts as packed 32-bit little-endian bytes.

    Made for tokenizers that drop white space, spell every Latin letter alike wherever
    it stands, part letters from other characters and mark the last token of each part
    by a suffix.  The ids of a text are then those of its parts, one after another, and
    those of frequent parts are kept.  Special tokens, which begin with ``<``, keep
    their own ids.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self._tokenizer = whole = Tokenizer.from_str(definition)
        vocabulary, suffix = whole.get_vocab(), whole.model.end_of_word_suffix
        self._last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        # Runs of letters are spelt here, as the tokenizer's own rules for any text take as long as finding the ids.
        self._speller = Tokenizer(whole.model)
        self._speller.pre_tokenizer = WhitespaceSplit()
        letters = filter(_letters, map(chr, range(256)))
        self._spelt = str.maketrans({x: whole.pre_tokenizer.pre_tokenize_str(whole.normalizer.normalize_str(x))[0][0] for x in letters})
        self._known: dict[str, bytes] = {}

    def _learn(self, parts: list[str]) -> None:
        found = self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        self._known.update((w, array("I", x.ids).tobytes()) for w, x in zip(parts, found))

    def _learn_letters(self, runs: list[str]) -> None:
        """Learn runs of letters together, which takes half the time."""
        spelt = " ".join(runs).translate(self._spelt)
        ids = np.array(self._speller.encode_batch_fast([spelt], add_special_tokens=False)[0].ids, np.uint32)
        ends = (4 * np.flatnonzero(self._last[ids]) + 4).tolist()
        self._known.update(zip(runs, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))))

    def __call__(self, text: str) -> bytes:
        parts, known = _parts(text), self._known
        ids = list(map(known.get, parts))
        if None in ids:
            if len(known) > REMEMBERED:
                known.clear()
            missing = [i for i, x in enumerate(ids) if x is None]
            new = {parts[i] for i in missing}
            letters = list(filter(_letters, new))
            if letters:
                self._learn_letters(letters)
            if len(letters) < len(new):
                self._learn(list(new.difference(letters)))
            for i in missing:
                ids[i] = known[parts[i]]
            for part in new:
                if len(part) > LONGEST:
                    del known[part]
        return b"".join(ids)


#: Tasks that run in one process share what it remembers.
word_ids = lru_cache(1)(WordIds)


def best_fit(sizes: list[int], room: int) -> list[list[int]]:
    """Put items, longest first, each into the fullest bin that still takes it; returns item numbers by bin.

    Bins wait in lists by free room; the bits of ``free`` say which lists have any.
    """
    bins: list[list[int]] = []
    waiting: list[list[int]] = [[] for _ in range(room + 1)]
    free = 0
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        fits = free >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            at = waiting[left].pop()
            if not waiting[left]:
                free ^= 1 << left
            left -= size
        else:
            bins.append([])
            at, left = len(bins) - 1, room - size
        bins[at].append(item)
        if left:
            waiting[left].append(at)
            free |= 1 << left
    return bins


def _packed(items: list[tuple[int, list[dict]]], room: int) -> pa.RecordBatch:
    used, pieces = [], []
    for numbers in best_fit([size for size, _ in items], room):
        members, offset = [p for i in numbers for p in items[i][1]], 0
        for piece in members:
            piece["offset"] = offset
            offset += piece["length"]
        used.append(offset)
        pieces.append(members)
    kinds = pa.list_(pa.struct(list(_PIECE.items())))
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(pieces, kinds)], ["used", "pieces"])


def _in_parts(batch: pa.RecordBatch, rows: int = 2000) -> Iterator[pa.RecordBatch]:
    for i in range(0, batch.num_rows, rows):
        yield batch.slice(i, rows)


def _token_rows(pieces: list[tuple[int | None, int, int, bytes]]) -> pa.RecordBatch:
    rows, numbers, starts, parts = zip(*pieces)
    lengths = np.array([len(p) // 4 for p in parts], np.int64)
    bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    ids = pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(parts), np.int32))
    columns = [pa.array(rows, pa.int64()), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths), ids]
    return pa.RecordBatch.from_arrays(columns, ["row", "piece", "start", "length", "ids"])


def _tokenised(batches: Iterator[pa.RecordBatch], definition: str, room: int, end: int) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    ids_of, pieces, held, stop = word_ids(definition), [], 0, end.to_bytes(4, "little")
    for batch in batches:
        for row, text in zip(batch["row"].to_pylist(), batch["text"]):
            ids = ids_of(text.as_py() or "") + stop
            for piece, at in enumerate(range(0, len(ids), 4 * room)):
                part = ids[at : at + 4 * room]
                pieces.append((row, piece, at // 4, part))
                held += len(part) // 4
                if held >= BATCH_TOKENS:
                    yield _token_rows(pieces)
                    pieces, held = [], 0
    if pieces:
        yield _token_rows(pieces)


def _repacked(batches: Iterator[pa.RecordBatch], room: int) -> Iterator[pa.RecordBatch]:
    items: list[tuple[int, list[dict]]] = []
    held = 0
    for batch in batches:
        for part in _in_parts(batch):
            items += zip(part["used"].to_pylist(), part["pieces"].to_pylist())
            held += len(part["pieces"].flatten())
            if held >= AT_ONCE:
                yield from _in_parts(_packed(items, room))
                items, held = [], 0
    yield from _in_parts(_packed(items, room))


def pack(
    docs: DataFrame, row: str = "doc_id", text: str = "text", room: int = SEQUENCE_TOKENS, end: int = 0, tokenizer: str | None = None
) -> DataFrame:
    """Pack every text, followed by the token ``end``, into sequences of at most ``room`` tokens.

    Returns one row per piece: ``row`` (the value of that column), ``piece``
    from 0, ``start`` (the text's ids before it), ``length``, its token
    ``ids``, ``offset`` (its place in the sequence) and ``sequence_id``.
    Only texts of more than ``room`` tokens are cut.  A null text counts as
    empty and still takes its end token; rows with equal or null ``row`` are
    packed one by one, and further columns are ignored.  ``tokenizer`` is a
    file's path, by default in ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    written = f"{checkpoint_dir(spark)}/tokens-{uuid4().hex}"
    definition = spark.sparkContext.broadcast(tokenizer_json(tokenizer))
    given = docs.select(F.col(row).cast("long").alias("row"), F.col(text).alias("text"))
    tokens = given.mapInArrow(lambda b: _tokenised(b, definition.value, room, end), _TOKENS)
    tokens.withColumn("number", F.monotonically_increasing_id()).write.parquet(written)
    tokens = spark.read.parquet(written)
    single = F.array(F.struct("number", "length", F.lit(0).cast("long").alias("offset"))).alias("pieces")
    bins = tokens.select(F.col("length").alias("used"), single).mapInArrow(lambda b: _repacked(b, room), _BIN).checkpoint()
    tasks, done = shuffle_partitions(spark), []
    loose = F.col("used") < room - SLACK
    count = bins.filter(loose).count()
    while count > 1:
        tasks = max(1, tasks // FAN_IN, count // AT_ONCE)
        done.append(bins.filter(~loose))
        bins = bins.filter(loose).repartition(tasks).mapInArrow(lambda b: _repacked(b, room), _BIN).checkpoint()
        left = bins.filter(loose).count()
        if tasks == 1 or left > 0.99 * count:
            break
        count = left
    for full in done:
        bins = bins.union(full)
    numbered = bins.withColumn("sequence_id", F.monotonically_increasing_id())
    places = numbered.select("sequence_id", F.explode("pieces").alias("p")).select("p.number", "p.offset", "sequence_id")
    return tokens.join(places, "number").drop("number")


def _crc32(ids: pa.Array) -> pa.Array:
    return pa.array([zlib.crc32(np.asarray(x.values, "<u4").tobytes()) for x in ids], pa.int64())


def ids_crc32(ids: Column) -> Column:
    """The CRC-32 of token ids packed as 32-bit little-endian numbers."""
    return F.arrow_udf(_crc32, "long")(ids)
