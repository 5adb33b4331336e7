"""Embedding links against comparing every pair, on small vectors made for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortly.llm import embedding_links
from cohortly.llm.embedding_links import link_embeddings, link_recall


def made_vectors(n: int, size: int = 12) -> list[tuple]:
    dice = np.random.default_rng(3)
    rows = []
    for i in range(n):
        if i % 3 and rows:
            base = np.array(rows[int(dice.integers(max(0, len(rows) - 30), len(rows)))][1])
            vector = base + dice.normal(size=size) * dice.choice([0, 0.05, 0.12, 0.3])
        else:
            vector = dice.normal(size=size)
        rows.append((i, np.float32(vector).tolist(), i % 2, "x"))
    return rows


def plain_links(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    x = np.array([r[1] for r in rows], float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    near = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    root = np.arange(len(rows))
    for _ in rows:
        root = np.where(near, root, len(rows)).min(axis=1)
    return {r[0]: (int(near[i].sum()) - 1, int(root[i])) for i, r in enumerate(rows)}


SIZES = [{}, {"cluster_vectors": 60}, {"block_vectors": 50}, {"cluster_vectors": 60, "search_vectors": 20, "overlap": 2}]


@pytest.mark.parametrize("sizes", SIZES)
def test_links_and_components(spark, sizes):
    rows = made_vectors(600)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, kept string")
    links = link_embeddings(table, **sizes)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in links.collect()}
    wanted = plain_links(rows)
    assert all(found[i][0] <= wanted[i][0] for i in wanted)
    right = sum(found[i] == wanted[i] for i in wanted) / len(wanted)
    # A label searched as a whole is complete; in parts, a few links may be missing.
    assert right == 1 if "search_vectors" not in sizes else right > 0.95
    assert link_recall(table, links, every=7) >= 0.99


def pairs_of_near_vectors(n: int) -> list[tuple]:
    dice = np.random.default_rng(5)
    x = dice.normal(size=(n, 64))
    x = np.concatenate([x, x + 0.36 * dice.normal(size=x.shape)])
    return [(i, v.tolist(), 1) for i, v in enumerate(x)]


@pytest.mark.parametrize("searches", [1, 3])
def test_search_is_repeated_until_few_links_are_missing(spark, monkeypatch, searches):
    table = spark.createDataFrame(pairs_of_near_vectors(500), "vec_id long, embedding array<float>, label int")
    sizes = {"cluster_vectors": 10, "search_vectors": 10, "overlap": 1}
    monkeypatch.setattr(embedding_links, "SEARCHES", searches)
    # After a single search, all vectors are compared.
    assert link_recall(table, link_embeddings(table, **sizes), every=1) >= (1 if searches == 1 else 0.99)
    monkeypatch.setattr(embedding_links, "MIN_RECALL", 0)
    assert link_recall(table, link_embeddings(table, **sizes), every=1) < 0.9


def test_a_large_label_is_complete(spark):
    table = spark.createDataFrame(pairs_of_near_vectors(4500), "vec_id long, embedding array<float>, label int")
    assert link_recall(table, link_embeddings(table), every=3) >= 0.99


def test_rows_that_share_an_id(spark):
    rows = [(5, [1.0, 0.0], 1), (5, [0.0, 1.0], 1), (5, [0.0, 1.0], 1), (3, [0.1, 1.0], 1), (9, [1.0, 0.1], 1)]
    found = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted(map(tuple, found)) == [(3, 2, 3, True), (5, 1, 5, True), (5, 2, 3, False), (5, 2, 3, False), (9, 1, 5, False)]


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [1.0, 0.0], None), (5, None, 1), (6, [0.0, 0.0], 1),
        (7, [math.nan, 1.0], 1), (8, [None, 1.0], 1), (9, [math.inf, 1.0], 1), (None, [1.0, 0.0], 1), (10, [], 1), (0, [1.0, 0.0], 1),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: tuple(r)[1:] for r in link_embeddings(table).collect()}
    linked = {0: (2, 0, True), 1: (2, 0, False), 2: (2, 0, False)}
    assert found == {i: linked.get(i, (0, i, True)) for i in [*range(11), None]}
    assert link_embeddings(table.where("false")).count() == 0
