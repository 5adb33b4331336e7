"""Scores by the distributed automaton against the model's plain recursive definition, over small texts made for the test."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortly.llm.language_model import ADDED, END, PRIOR, packed_sequences, score_texts, totalled, words_of

TEXTS = ["the cat sat", "the cat sat on the mat", "The cat ran", "a dog sat on the mat", "", None, "the the the", "on the mat"]
ODD = [*TEXTS, "unseen words only", "the\tmat\x0bÉcole", "cat " * 3000, "the cat sat on unseen mat the cat"]


def plain_score(text: str | None, training: list[str | None], order: int) -> float:
    """Every probability from its definition."""
    counts = Counter()
    for t in training:
        read = [END, *words_of(t and t.encode())]
        for n in range(2, order + 1):
            counts.update(tuple(read[i : i + n]) for i in range(len(read) - n + 1))
        counts.update((w,) for w in read[1:])
    total = sum(n for g, n in counts.items() if len(g) == 1)
    distinct = sum(len(g) == 1 for g in counts)

    def chance(history: tuple, word: bytes) -> float:
        if not history:
            return (counts[(word,)] + ADDED) / (total + ADDED * (distinct + 1))
        return (counts[(*history, word)] + PRIOR * chance(history[1:], word)) / (counts[history] + PRIOR)

    read = [END, *words_of(text and text.encode())]
    return sum(math.log10(chance(tuple(read[max(0, i - order + 1) : i]), read[i])) for i in range(1, len(read)))


@pytest.mark.parametrize("order, group_bytes", [(1, 1000), (2, 1000), (3, 1 << 20), (3, 1500), (4, 900)])
def test_scores_equal_the_plain_model_in_any_number_of_groups(spark, order, group_bytes):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, score string")
    found = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") < 8, order, group_bytes=group_bytes).collect()}
    assert len(found) == len(ODD)
    for i, text in enumerate(ODD):
        assert found[i]["score"] == pytest.approx(plain_score(text, TEXTS, order))
        assert found[i]["base_score"] == pytest.approx(plain_score(text, TEXTS, 1))
        assert found[i]["n_tokens"] == len(words_of(text and text.encode()))
    assert found[8]["n_known"] == 1 and found[10]["n_known"] == 3001
    assert found[0]["train_tokens"] == sum(len(words_of(t and t.encode())) for t in TEXTS)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "any text"), (None, None), (None, None)], "doc_id long, text string")
    rows = score_texts(docs, F.lit(False)).collect()
    assert len(rows) == 3 and all(r["score"] == 0 and r["n_known"] == 0 for r in rows)
    assert score_texts(docs.where("false"), F.lit(True)).count() == 0


def test_every_group_learns_the_size_of_the_training_texts_with_its_totals(spark):
    texts = spark.createDataFrame([(b"a b a", True, 0), (b"b c", True, 1), (b"d e f", False, 2)], "text binary, trains boolean, group int")
    sizes = totalled(packed_sequences(texts, 3, 50)).groupBy("group").agg(F.sum("tokens"), F.sum("different")).collect()
    # Two ends among the tokens, one among the distinct ones.
    assert sorted(map(tuple, sizes)) == [(0, 7, 4), (1, 7, 4), (2, 7, 4)]
