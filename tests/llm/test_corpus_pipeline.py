"""The whole corpus pipeline over small documents made up for the test, odd rows among them."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from cohortly.llm.storage import checkpoint_root

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, score string"
QUESTION = "A farmer sells eggs at the market every day and keeps some for breakfast. How many eggs are left at the end of the week?"


def made_documents(labelled: bool) -> list[tuple]:
    dice = random.Random(8)
    words = ["".join(dice.choices("abcdefghijklmnop", k=dice.randint(3, 9))) for _ in range(4000)]
    texts = [" ".join(dice.choices(words, k=80)) for _ in range(60)]
    texts[7] += f" {QUESTION} {texts[7]}"
    rows = [(i, text, "en" if labelled and i % 4 else None, ("web", "book")[i % 3 == 0], len(text), "x") for i, text in enumerate(texts)]
    odd = [(100, None, "en", "web", 0, "x"), (101, "", None, None, 0, "x"), (102, "12 34 !", None, "web", 7, "x")]
    # A repeated row, copies under other ids, and a text without an id.
    return rows + odd + [rows[1], (110, texts[2], None, "web", 1, "x"), (111, texts[2], None, None, 1, "x"), (None, texts[3] + " more", None, None, 1, "x")]


@pytest.fixture
def write(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")

    def written(rows: list[tuple]) -> str:
        spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return written


@pytest.mark.parametrize("labelled", [True, False])
def test_each_stage_and_the_whole(spark, write, labelled):
    folder = write(made_documents(labelled))
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        columns, docs = docs.columns, stage(spark, docs, folder)
        assert docs.columns == columns
        kept[name] = docs.collect()
    ids = {name: sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in rows) for name, rows in kept.items()}
    assert ids["known languages"] == sorted([*range(60), 1, 110, 111, -1])
    assert {r["lang"] for r in kept["known languages"]} == ({"en"} if labelled else {None})
    assert len(ids["near duplicates"]) == len(set(ids["near duplicates"])) and {110, 111}.isdisjoint(ids["near duplicates"])
    assert set(range(4, 60)) <= set(ids["near duplicates"])
    assert set(ids["near duplicates"]) - set(ids["benchmark leaks"]) == {7}

    before = set(os.listdir(checkpoint_root(spark)))
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in tokens} <= {None if i < 0 else i for i in ids["benchmark leaks"]} and len(tokens) > 40
    # Of the tables between the stages, none but the last one's input is left.
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(checkpoint_root(spark))) - before}
    assert left == {"source-mixture", "token-files", "token-manifest", "training-tokens"}


def test_no_documents(spark, write):
    assert corpus_pipeline.run(spark, write([])).count() == 0
