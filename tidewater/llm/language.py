"""Language identification of words, spans and whole texts.

Every language is learnt from labelled texts as the frequencies of its letter
sequences.  A word's script narrows the languages to choose from; each of them
scores the word, and the Viterbi path with a penalty for every switch labels
runs of words, so a foreign name does not split a text but a foreign sentence does.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.words import mix

UNKNOWN = "und"
#: Labelled texts learnt per language: a fixed choice by hash, enough for stable frequencies.
SAMPLE = 1000
#: Cells for letter sequences of one to four letters; the model has one number per cell and language.
CELLS, LONGEST = 1 << 16, 4
#: What a switch of language costs, in nats.
SWITCH = 12.0
#: Distinct words whose scores a task remembers.
REMEMBERED = 300_000

#: First code points of script ranges, each up to the next; 0 stands for scripts without a range of their own.
SCRIPTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0900: "devanagari", 0x0980: "bengali", 0x0A00: "indic", 0x0E00: "thai", 0x0E80: "other", 0x10A0: "georgian",
    0x1100: "hangul", 0x1200: "other", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana",
    0x3100: "han", 0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "other",
}
_FIRST = list(SCRIPTS)
#: Characters such as fractions and Roman numerals, which count as word characters but are no letters.
_NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
_ANY_WORD = re.compile(rf"[^\W\d_{_NUMERALS}]+")
# The letters up to U+FFFF as plain ranges, which are looked up many times faster than classes with exceptions.
_COMMON_WORD = re.compile(f"[{''.join(f'{run[0]}-{run[-1]}' for run in _ANY_WORD.findall(''.join(map(chr, range(0x10000)))))}]+")
_RARE = re.compile("[\U00010000-\U0010ffff]")


def word_pattern(text: str) -> re.Pattern:
    """The pattern that finds the words of ``text``: its runs of letters."""
    return _ANY_WORD if _RARE.search(text) else _COMMON_WORD


def words_in(text: str) -> list[str]:
    """The words of a text in lower case."""
    lower = text.lower()
    return word_pattern(lower).findall(lower)


def script(word: str) -> str:
    """The script of a word's first letter."""
    return SCRIPTS[_FIRST[bisect_right(_FIRST, ord(word[0])) - 1]]


def sequence_cells(words: list[str]) -> Iterator[np.ndarray]:
    """Cells of the letter sequences of many words at once, for lengths one to four.

    The words are joined by spaces, which mark their ends.  Each array has one
    entry per letter or space; ``CELLS`` stands where no sequence begins.
    """
    letters = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    space = letters == 32
    for n in range(1, LONGEST + 1):
        out = np.full(len(letters), CELLS, np.int64)
        count = len(letters) - n + 1
        if count > 0:
            joined, broken = np.full(count, n, np.uint64), space[:count].copy() if n == 1 else np.zeros(count, bool)
            for i in range(n):
                joined = joined * np.uint64(1_000_003) + letters[i : i + count]
                if 0 < i < n - 1:
                    broken |= space[i : i + count]
            out[:count] = np.where(broken, CELLS, (mix(joined) % np.uint64(CELLS)).astype(np.int64))
        yield out


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["lang", "script", "cell", "n"]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64()]
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            words: dict[str, Counter] = {}
            for lang, text in zip(batch["lang"][at : at + 500].to_pylist(), batch["text"][at : at + 500]):
                words.setdefault(lang, Counter()).update(words_in(text.as_py()))
            for lang, counted in words.items():
                if not counted:
                    continue
                times = np.array(list(counted.values()))
                each = np.repeat(times, [len(w) + 1 for w in counted])
                table = sum(np.bincount(cells[:-1], each, CELLS + 1) for cells in sequence_cells(list(counted)))[:CELLS]
                used: Counter = Counter()
                for word, n in counted.items():
                    used[script(word)] += n
                cells = np.flatnonzero(table)
                columns = [[lang] * (len(cells) + len(used)), [None] * len(cells) + list(used), [*cells.tolist(), *[0] * len(used)], [*table[cells].astype(int).tolist(), *used.values()]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


@dataclass
class Model:
    """Languages, the log-frequency of every cell in each, and the languages that use each script."""

    languages: list[str]
    frequencies: np.ndarray
    scripts: dict[str, np.ndarray]


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> Model:
    """Learn the languages of ``labelled`` from at most ``sample`` of its texts per language.

    The sample is chosen by a hash of the text.  Only totals by language and
    cell come back, so what is gathered is bounded by languages times cells.
    Rows with a null text or language are ignored.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna().withColumn("key", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("key")
    first = rows.select("lang", "key").distinct().withColumn("n", F.row_number().over(order)).filter(F.col("n") <= sample)
    last = first.groupBy("lang").agg(F.max("key").alias("last"))
    # One row per language is sent to all tasks: far less than the model, which has a number per cell and language.
    keys = rows.join(F.broadcast(last), "lang").filter("key <= last").groupBy("lang", "key").agg(F.first("text").alias("text"))
    counted = keys.mapInArrow(_count_cells, "lang string, script string, cell long, n long")
    found = counted.groupBy("lang", "script", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    number = found["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    cells = found["script"].isna().to_numpy()
    table = np.full((CELLS, max(1, len(languages))), 0.5)
    table[found["cell"].to_numpy()[cells].astype(np.int64), number[cells].astype(np.int64)] += found["n"].to_numpy()[cells]
    used: dict[str, np.ndarray] = {}
    for name, i, n in zip(found["script"][~cells], number[~cells], found["n"][~cells]):
        used.setdefault(name, np.zeros(len(languages)))[i] = n
    total = sum(used.values()) if used else 0
    frequencies = np.vstack([np.log(table / table.sum(axis=0)), np.zeros(table.shape[1])])  # the last cell counts for nothing
    return Model(languages, frequencies.astype(np.float32), {k: v > total / 1000 for k, v in used.items()})


class Labeller:
    """Labels the words of texts with the languages of a model."""

    def __init__(self, model: Model):
        self._model, self._known = model, {}
        self._scores = np.zeros((0, len(model.languages)), np.float32)
        self._letters = np.zeros(0, np.int64)

    def learn_words(self, words: set[str]) -> None:
        """Score new words by every language that their script allows; each letter counts about once."""
        new = [w for w in words if w not in self._known]
        if len(self._known) + len(new) > REMEMBERED:
            self._known.clear()
            self._scores, self._letters, new = self._scores[:0], self._letters[:0], list(words)
        for at in range(0, len(new), 20_000):
            some = new[at : at + 20_000]
            starts = np.cumsum([0, *(len(w) + 1 for w in some[:-1])])
            scores = sum(np.add.reduceat(self._model.frequencies[cells], starts) for cells in sequence_cells(some)) / LONGEST
            named = np.array([script(w) for w in some])
            for name in set(named.tolist()):
                allowed = self._model.scripts.get(name)
                if allowed is not None and allowed.any():
                    rows = np.flatnonzero(named == name)[:, None]
                    scores[rows, np.flatnonzero(~allowed)] = scores[rows[:, 0]].min(axis=1, keepdims=True) - 2 * SWITCH
            self._known.update(zip(some, range(len(self._scores), len(self._scores) + len(some))))
            self._scores = np.concatenate([self._scores, scores.astype(np.float32)])
            self._letters = np.append(self._letters, [len(w) for w in some])

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of learnt words, one column per language, and their numbers of letters."""
        rows = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        return self._scores.take(rows, axis=0).astype(np.float64), self._letters.take(rows)

    def path(self, scores: np.ndarray) -> np.ndarray:
        """The best language for every word.

        Where no stretch of words gains half a switch in any other language,
        one language throughout is best and nothing else need be tried.
        """
        best = int(scores.sum(axis=0).argmax())
        gain = np.cumsum(np.vstack([np.zeros(scores.shape[1]), scores - scores[:, [best]]]), axis=0)
        if (gain - np.minimum.accumulate(gain, axis=0)).max() <= SWITCH / 2:
            return np.full(len(scores), best)
        return viterbi(scores)


def viterbi(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The labels with the highest sum of scores, less ``switch`` for each change of label."""
    total = scores[0].tolist()
    totals = [total]
    for row in scores[1:].tolist():
        top = max(total) - switch
        total = [(t if t >= top else top) + s for t, s in zip(total, row)]
        totals.append(total)
    reached = np.array(totals)
    best = reached.argmax(axis=1)
    left = reached < reached.max(axis=1, keepdims=True) - switch  # where the next word's label was entered by a switch
    out = np.empty(len(scores), np.int64)
    end, label = len(scores), int(best[-1])
    while end:
        switches = np.flatnonzero(left[: end - 1, label])
        begin = int(switches[-1]) + 1 if len(switches) else 0
        out[begin:end] = label
        end, label = begin, int(best[begin - 1])
    return out


def _with_words(texts: pa.Array, labeller: Labeller) -> Iterator[tuple[str, list[str]]]:
    for at in range(0, len(texts), 200):
        some = [t or "" for t in texts[at : at + 200].to_pylist()]
        words = [words_in(t) for t in some]
        labeller.learn_words(set().union(*words))
        yield from zip(some, words)


def label(texts: pa.Array, labeller: Labeller, languages: list[str]) -> pa.Array:
    """The main language of every text, its share of the letters, and the spans of each language."""
    out = []
    for text, words in _with_words(texts, labeller):
        if not words or not languages:
            out.append({"lang": UNKNOWN, "score": 0.0, "spans": []})
            continue
        scores, sizes = labeller.look_up(words)
        path = labeller.path(scores)
        letters = np.bincount(path, sizes, len(languages))
        main = int(letters.argmax())
        cuts = np.flatnonzero(np.diff(path)) + 1
        spans = [{"start": 0, "end": len(text), "lang": languages[main]}]
        if len(cuts):
            places = [m.start() for m in word_pattern(text).finditer(text)]
            if len(places) == len(words):  # else lower case has changed the number of words
                edges = [0, *(places[c] for c in cuts), len(text)]
                spans = [{"start": a, "end": b, "lang": languages[path[c]]} for a, b, c in zip(edges, edges[1:], [0, *cuts])]
        out.append({"lang": languages[main], "score": float(letters[main] / letters.sum()), "spans": spans})
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
    return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))]))


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``language``: ``lang``, ``score`` (its share of the letters) and ``spans`` (``start, end, lang``).

    Texts that are null or have no letter, and all texts under a model without
    languages, are ``und`` with score 0.  Rows keep their columns; one named
    ``language`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def labelled(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labeller = Labeller(sent.value)
        for texts in columns:
            yield label(texts, labeller, sent.value.languages)

    labelled.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    kind = "struct<lang:string,score:double,spans:array<struct<start:int,end:int,lang:string>>>"
    # Declared nondeterministic so that a filter on the result does not label every text a second time.
    return docs.withColumn("language", F.arrow_udf(labelled, kind).asNondeterministic()(F.col(text)))
