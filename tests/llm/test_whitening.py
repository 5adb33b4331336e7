"""Whitening against a plain eigenvalue solution in double precision, on small vectors made for the test."""

from __future__ import annotations

import math

import numpy as np

from cohortly.llm.whitening import refined_eigenvectors, whiten, whitened_components


def symmetric(values: np.ndarray) -> np.ndarray:
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    matrix = turn @ np.diag(values) @ turn.T
    return (matrix + matrix.T) / 2


def test_eigenvectors_reach_double_precision():
    cases = {
        "apart": np.arange(1.0, 31), "steep": 10.0 ** np.arange(0, -15, -1), "close": 1 + np.array([0, 1e-9, 2e-9, 3e-5, 0.5, 0.5 + 1e-11, 2]),
        "equal": np.array([3.0, 3, 3, 2, 2, 1]), "zero": np.zeros(4), "one": np.array([7.0]),
    }
    for name, wanted in cases.items():
        matrix = symmetric(wanted)
        values, vectors = refined_eigenvectors(matrix)
        size = max(np.abs(wanted).max(), 1e-300)
        assert np.allclose(values, np.sort(wanted)[::-1], atol=1e-14 * size), name
        assert np.abs(vectors.T @ vectors - np.eye(len(wanted))).max() < 1e-14, name
        assert np.abs(matrix @ vectors - vectors * values).max() <= 4e-15 * size, name


def test_whitened_components(spark):
    dice = np.random.default_rng(7)
    vectors = dice.normal(size=(400, 6)) @ np.diag([5, 3, 2, 1, 0.5, 0.2]) + 1000
    vectors = np.float32(np.concatenate([vectors, vectors[:150]]))
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n string")
    found = {(r["vec_id"], r["component"]): r for r in whitened_components(table).collect()}
    x = np.floor(256 * vectors.astype(float))
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == len(x) * 4
    for component in range(1, 5):
        rows = [found[i, component] for i in range(len(x))]
        plain = (x - total / n) @ axes[:, component - 1] / math.sqrt(values[component - 1])
        whitened = np.array([r["whitened"] for r in rows])
        assert np.allclose(whitened * np.sign(whitened @ plain), plain, atol=1e-9)
        assert all(r["n"] == n and math.isclose(r["explained"], values[component - 1] / values.sum()) for r in rows)
        assert [r["deviation"] for r in rows] == [int(d) for d in ((n * x - total) ** 2).sum(axis=1)]
    assert found[0, 1]["identity_error"] < 1e-9


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 1.0]), (2, None), (3, [math.nan, 1.0]), (4, [None, 1.0]), (5, []), (6, [-math.inf, 0.0]), (7, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = whiten(table).collect()
    assert sorted((r["vec_id"] or 0, r["n"], len(r["whitened"])) for r in found) == [(0, 2, 2), (1, 2, 2), (1, 2, 2)]
    assert all(math.isclose(abs(r["whitened"][0]), 1) and r["whitened"][1] is None for r in found)

    same = whiten(table.where("vec_id = 1")).collect()
    assert [(r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in same] == [(0, [None, None], [None, None], None)] * 2
    huge = spark.createDataFrame([(1, [3e38, 1.0]), (2, [-3e38, 0.0])], "vec_id long, embedding array<float>")
    assert {r["component"]: r["deviation"] for r in whitened_components(huge).collect()} == {1: None, 2: None}
    assert whiten(table.where("false")).count() == whitened_components(table.where("false")).count() == 0
