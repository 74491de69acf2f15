"""Vector codes and whitening against plain NumPy, on made-up vectors with nulls, repeats and ties."""

from __future__ import annotations

import numpy as np
import pytest

from tidewater.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<double>, label string, code int, n int"  # the last two clash with new columns
ODD = [(900, None, "a", 1, 1), (901, [], None, 1, 1), (902, [float("nan")] * 16, "b", 1, 1), (903, [None] * 16, "b", 1, 1), (904, [float("inf")] * 16, "b", 1, 1)]


def _table(spark, x):
    return spark.createDataFrame([(i, v.tolist(), [None, "a", "b"][i % 3], 7, 7) for i, v in enumerate(x)] + ODD, SCHEMA)


def _plain_codes(x, parts=8, entries=16, rounds=6):
    points = np.floor(4096 * x).astype(int).reshape(len(x), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        apart = ((points[:, :, None] - books[None]) ** 2).sum(axis=-1)
        codes = apart.argmin(axis=-1)
        if last:
            return codes, apart.min(axis=-1).sum(axis=1), books
        for p, e in np.ndindex(parts, len(books[0])):
            if (codes[:, p] == e).any():
                books[p, e] = points[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()


@pytest.mark.parametrize("n", [300, 5])
def test_codes_equal_plain_k_means(spark, n):
    x = np.random.default_rng(2).normal(size=(n, 16)).round(1)  # rounded, so that distances tie
    x[3] = x[1]
    coded, books = vector_codes.encode(_table(spark, x))
    rows = {r["vec"]: r for r in vector_codes.with_label_error(coded).collect()}
    codes, errors, plain = _plain_codes(x)
    assert (books == plain).all() and sorted(rows) == list(range(n))
    for i in range(n):
        assert (list(rows[i]["code"]), rows[i]["error"], rows[i]["label_error"]) == (codes[i].tolist(), errors[i], errors[i % 3 :: 3].sum())


def test_stable_cores_and_rings_lose_no_entry():
    rng = np.random.default_rng(4)
    for spread in (2, 5, 50):
        points, entries = rng.integers(-spread, spread, (500, 3)), rng.integers(-spread, spread, (16, 3))
        found, apart = vector_codes.reassign(points, rng.integers(0, 16, 500), entries)
        plain = ((points[:, None] - entries[None]) ** 2).sum(axis=-1)
        assert (found == plain.argmin(axis=1)).all() and (apart == plain.min(axis=1)).all()


def test_whitened_vectors(spark):
    x = np.random.default_rng(6).normal(size=(200, 16)) * np.arange(1, 17)
    x[9] = x[8]
    rows = {r["vec"]: r for r in whitening.whiten(_table(spark, x), components=12).collect()}
    steps = np.floor(64 * x).astype(int) + 1_000_000
    apart = 200 * steps - steps.sum(axis=0)
    variance, vectors = np.linalg.eigh((apart / 200).T @ (apart / 200) / 200)
    plain = ((apart / 200) @ vectors / np.sqrt(variance))[:, ::-1][:, :12]
    found = np.array([rows[i]["whitened"] for i in range(200)])
    assert sorted(rows) == list(range(200))
    assert np.abs(found * np.sign((found * plain).sum(axis=0)) - plain).max() < 1e-9
    assert [int(rows[i]["deviation"]) for i in range(200)] == (apart**2).sum(axis=1).tolist()
    assert np.allclose(rows[0]["explained"], variance[::-1][:12] / variance.sum())
    assert rows[0]["n"] == 200 and rows[0]["identity_error"] < 1e-9


def test_directions_without_variance_are_left_out(spark):
    x = np.zeros((6, 16))
    assert [r["whitened"] for r in whitening.whiten(_table(spark, x)).collect()] == [[]] * 6
    x[0, 0] = 1
    assert [len(r["whitened"]) for r in whitening.whiten(_table(spark, x)).collect()] == [1] * 6


def test_no_vectors(spark):
    none = _table(spark, np.zeros((0, 16)))
    coded, books = vector_codes.encode(none)
    assert vector_codes.with_label_error(coded).count() == 0 and books.size == 0
    assert whitening.whiten(none).count() == 0
    with pytest.raises(ValueError):
        whitening.whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>"))
