"""Nearest neighbours against computing every inner product, on small vectors made for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortly.llm.nearest_neighbours import estimates, nearest_neighbours, quantised

TABLE = "vec_id long, embedding array<float>, rank string"


def plain_search(rows: list[tuple], asked: list[tuple], k: int) -> dict[tuple[int, int], tuple[int, float]]:
    found = {}
    for query, vector, _ in asked:
        near = [(-math.fsum(a * b for a, b in zip(vector, other)), i) for i, other, _ in rows if i != query]
        found |= {(query, rank): (i, -far) for rank, (far, i) in enumerate(sorted(near)[:k], start=1)}
    return found


@pytest.mark.parametrize("sizes", [{}, {"query_block": 7, "candidate_block": 90}])
def test_equals_every_product(spark, sizes):
    dice = np.random.default_rng(2)
    # Few different directions and many equal vectors, so that ties and near ties are common.
    base = dice.integers(-3, 4, size=(60, 8))
    rows = [(i, (base[dice.integers(60)] * dice.choice([1, 1, 1, 1.5])).tolist(), "x") for i in range(500)]
    rows = [r for r in rows if any(r[1])]
    table = spark.createDataFrame(rows, TABLE)
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=9, **sizes).collect()
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == plain_search(rows, [r for r in rows if r[0] % 20 == 0], 9)


def test_estimates_stay_within_their_error():
    dice = np.random.default_rng(4)
    a, b = dice.normal(size=(50, 30)), dice.normal(size=(70, 30)) * 10.0 ** dice.integers(-9, 9, size=(70, 1))
    near, error = estimates(quantised(a), quantised(b))
    assert (np.abs(near - a @ b.T) <= error).all()
    assert (error < 0.02 * np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))).all()


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 0.0], "a"), (2, [1.0, 0.0], "a"), (2, [1.0, 0.0], "a"), (3, [5.0, 1.0], None), (4, None, "a"), (5, [0.0, 0.0], "a"),
        (6, [math.nan, 1.0], "a"), (7, [None, 1.0], "a"), (8, [math.inf, 1.0], "a"), (None, [9.0, 0.0], "a"), (9, [], "a"), (0, [-1.0, 1e-30], "a"),
    ]
    table = spark.createDataFrame(rows, TABLE)
    found = sorted(map(tuple, nearest_neighbours(table, table.where("vec_id in (1, 4, 5)"), k=2).collect()))
    assert found == [(1, 1, 3, 5.0), (1, 2, 2, 1.0)]
    assert len(nearest_neighbours(table, table.where("vec_id = 1")).collect()) == 3
    assert nearest_neighbours(table.where("false"), table).count() == 0
    assert nearest_neighbours(table, table.where("false")).count() == 0
