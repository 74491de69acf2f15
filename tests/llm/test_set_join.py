"""The join of similar sets against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tidewater.llm import groups, set_join

SCHEMA = "doc_id long, text string, component int"  # `component` clashes with a column of the result


def _set(text: str | None, size: int = 3) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def _components(texts: list[str | None], percent: int = 90) -> list[int]:
    sets, root = [_set(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


def _edited(words: list[str], rng: random.Random, n: int) -> str:
    words = list(words)
    for _ in range(n):
        at = rng.randrange(len(words))
        if rng.random() < 0.5:
            words[at] = f"new{rng.random()}"
        else:
            del words[at]
    return " ".join(words)


def _texts() -> list[str | None]:
    rng, texts = random.Random(5), []
    for length in (12, 13, 22, 31, 60, 75, 120, 400):
        base = [f"w{rng.randrange(10**6)}" for _ in range(length)]
        texts += [_edited(base, rng, rng.randrange(1 + length // 25)) for _ in range(12)] + [" ".join(base[: length - n]) for n in range(3)]
    return texts + [None, "", " \t", "One", "one", "two words", "TWO\nwords", "É a b c", "é a b c", "la " * 300, "la la la"]


def test_components_equal_all_pairs(spark):
    texts = _texts()
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r for r in set_join.similar_sets(rows).collect()}
    assert [found[i]["set_size"] for i in range(len(texts))] == [len(_set(t)) for t in texts]
    assert [found[i]["component"] for i in range(len(texts))] == _components(texts)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    # Copies of one original, most of them too far from each other for a link.
    rng = random.Random(3)
    base = [f"w{i}" for i in range(80)]
    texts = [_edited(base, rng, 1 + i % 2) for i in range(150)]
    monkeypatch.setattr(groups, "BLOCK_CHARS", 20_000)
    found = set_join.similar_sets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["component"] for r in sorted(found)] == _components(texts)


@pytest.mark.parametrize("percent", [90, 60])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(0)
    for size in range(1, 240):
        base = rng.integers(0, 2**64, size + 400, np.uint64)
        kept = -(-size * percent // 100)
        for left, right in ((base[:size], base[:kept]), (base[:size], np.append(base[: size - 1], base[-1]))):
            common = len(np.intersect1d(left, right))
            if 100 * common < percent * (len(left) + len(right) - common) or common == len(left) == len(right):
                continue
            hashes, rows = set_join.signatures(np.concatenate([left, right]), np.repeat([0, 1], [len(left), len(right)]), np.array([len(left), len(right)]), percent)
            assert np.intersect1d(hashes[rows == 0], hashes[rows == 1]).size


def test_repeated_rows_and_missing_ids(spark):
    rows = [(3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (None, None), (4, "a b c e")]
    found = set_join.similar_sets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(3, 2, 3), (3, 2, 3), (None, 2, 3), (None, 0, None), (4, 2, 4)], key=str)
    assert set_join.similar_sets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_travel_once_to_each_block(spark, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK_CHARS", 1000)
    rows = [(1, node, node % 3, 0, 600 * 40, 600 * 26) for node in range(40)]
    members = spark.createDataFrame(rows, "group long, node long, component long, main long, all_chars long, rest_chars long")
    dealt = groups._blocks(members).collect()
    assert len(dealt) == len({(r["across"], r["down"], r["node"]) for r in dealt})
    sides = {}
    for r in dealt:
        for side in ("left", "right"):
            if r[side]:
                sides.setdefault((r["across"], r["down"]), {"left": [], "right": []})[side].append(r["node"])
    met = sorted((a, b) for block in sides.values() for a in block["left"] for b in block["right"])
    assert met == [(a, b) for a in range(40) if a % 3 for b in range(40)]
