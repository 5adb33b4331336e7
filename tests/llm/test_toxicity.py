"""Clause kinds, learned stems and held-out accuracy. All texts, insults included, are made up for the test."""

from __future__ import annotations

import random

from cohortly.llm.toxicity import KINDS, ClauseGrammar, evaluate_toxicity, labelled_texts, score_toxicity


def test_clause_kinds():
    grammar = ClauseGrammar(["blorg"])

    def kind(text):
        return [k for k, n in zip(KINDS, grammar.features(text)) if n]

    assert kind("What an idiot.") == ["insult"]
    assert kind("You blorgish thing") == ["targeted insult"]
    assert kind("I will kill you") == ["targeted threat"]
    assert kind("She is not an idiot") == ["denied"]
    assert kind("It is not here. An idiot came") == ["insult"]
    assert kind("He said it was an idiot") == ["reported"]
    assert kind("") == kind(None) == kind("Nothing to see, you all.") == []


def test_held_out_accuracy_and_learned_stems(spark):
    dice = random.Random(5)
    words = ["".join(dice.choices("abcdefghij", k=6)) for _ in range(500)]
    docs, labels = [], []
    for i in range(900):
        text = dice.choices(words, k=40)
        if i % 5 == 0:
            text[7], text[20] = "zugrok" + dice.choice("abcd"), "zugrok"
        docs.append((i, " ".join(text), "kept"))
        labels.append((i, int(i % 5 == 0)))
    docs = spark.createDataFrame(docs, "doc_id long, text string, predicted string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = [r for r in evaluate_toxicity(docs, labels).collect() if r["held_out"]]
    right = sum(r["predicted"] == (r["doc_id"] % 5 == 0) for r in found)
    assert len(found) > 200 and right / len(found) > 0.98


def test_odd_rows_without_labels(spark):
    rows = [(None, None, "x"), (None, None, "x"), (1, "", "x"), (2, "you idiot, you scum! " * 2000, "x"), (2, "…", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = score_toxicity(docs, docs, docs.selectExpr("doc_id", "cast(null as int) toxic")).collect()
    assert len(found) == 5 and sorted(r["predicted"] for r in found) == [0, 0, 0, 0, 1]
    assert all(0 <= r["score"] <= 1 for r in found)
    assert score_toxicity(docs.where("false"), docs, docs.selectExpr("doc_id", "1 toxic")).count() == 0


def test_only_few_texts_are_read_for_learning(spark):
    texts = [(i % 400, f"text {i % 400}") for i in range(1200)]
    docs = spark.createDataFrame([*texts, (7, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(500)] + [(None, 1), (3, None), (4, 2)], "doc_id long, toxic int")
    found = labelled_texts(docs, labels, 20).collect()
    assert sorted(r["toxic"] for r in found) == [0] * 20 + [1] * 20
    assert sum(r["documents"] for r in found) == 1200
    assert all(int(r["text"].split()[1]) % 2 == r["toxic"] for r in found)
