"""Strict spans against the plain patterns in Python, and what the trees add. All personal data is made up for the test."""

from __future__ import annotations

import hashlib
import re
import time

import pytest

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from cohortly.llm.personal_data import KINDS, personal_data_digest, scored_candidates

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "Écrivez à jo.doe@mail.example.org ou a@b.co_d@e.fr, 😀 x@y", "10.0.0.1 and 1.2.3.4.5.6.7.8 but 300.1.1.1, 001.002.003.255",
    "4111 1111 1111 1111, 4111-1111-1111-1112; 4111  1111 1111 1111", "+1 (415) 555-0100 or +49 30 1234567. +12", "", None,
    "@@@ ... +++ 1", "9" * 40_000, "a." * 40_000, "1 2 " * 20_000, "a@b" + ".c" * 20_000, "x@a.b" * 30, "4111111111111111 +1 (415) 555-0100",
]


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind in KINDS:
        for m in re.finditer(PLAIN[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))] if len(digits) < 20 else []
            right = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in double) % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            if right[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def test_strict_spans_equal_the_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    found = {r["doc_id"]: r for r in personal_data_digest(docs).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        # The scan for addresses would take too long in Python on the long runs; they hold none.
        wanted = [] if text and text.startswith(("9999", "a.a.")) else plain_spans(text or "")
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in wanted)
        assert found[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), text and text[:40]
        assert [found[i][f"n_{k}"] for k in KINDS] == [sum(w[0] == k for w in wanted) for k in KINDS]
        assert set(filter(None, listed.split(","))) <= set(found[i]["spans"].split(","))


def test_trees_add_numbers_that_look_like_strict_ones(spark):
    rows = [(i, f"call +1 (415) 555-{i:04d} now") for i in range(300)]
    rows += [(1000 + i, f"order {10_000_000 + 37 * i} was sent") for i in range(300)]
    rows += [(5000, "call (415) 555-0199 now"), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in personal_data_digest(docs).collect()}
    assert found[5000] == "phone:5:19" and found[0] == "phone:5:22"
    assert all(found[1000 + i] == "" for i in range(300))


@pytest.mark.parametrize("without_sign", [100, 225])
def test_numbers_are_added_where_many_lack_the_sign(spark, without_sign):
    rows = [(i, f"call {'' if i < without_sign else '+1 '}(415) 555-{i:04d} now") for i in range(300)]
    rows += [(1000 + i, f"order {10_000_000 + 37 * i} was sent") for i in range(300)]
    rows += [(2000 + i, f"sent on 20{i % 30:02d}-{1 + i % 12:02d}-{1 + i % 28:02d} by post") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in personal_data_digest(docs).collect()}
    assert all(found[i] == ("phone:5:19" if i < without_sign else "phone:5:22") for i in range(300))
    assert all(found[i] == "" for i in found if i >= 1000)


def test_trees_learn_from_every_candidate(spark, monkeypatch):
    # Made-up phone and order numbers.
    found = spark.range(60_000).select(
        F.col("id").alias("row"), F.lit("phone").alias("kind"), F.lit(6).alias("start"), F.lit(17).alias("end"),
        F.format_string("555-01%05d", "id").alias("value"), F.when(F.col("id") % 2 == 0, "call ").otherwise("order ").alias("before"),
        F.lit(" now").alias("after"), (F.col("id") % 2 == 0).alias("strict"),
    )
    learnt, fit = [], GBTClassifier.fit
    monkeypatch.setattr(GBTClassifier, "fit", lambda self, rows: learnt.append(rows.agg(F.sum("weight")).first()[0]) or fit(self, rows))
    assert scored_candidates(found).where((F.col("chance") >= F.col("threshold")) != F.col("strict")).count() == 0
    assert max(learnt) == 60_000


def test_no_documents(spark):
    assert personal_data_digest(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_long_contact_list_takes_seconds(spark):
    # Made-up addresses and numbers.
    line = "person{0}@example.org +49 30 {1:07d}\n"
    text = "".join(line.format(i, i) for i in range(20_000))
    table = spark.createDataFrame([(1, text), (2, "none")], "doc_id long, text string")
    began = time.monotonic()
    found = {r["doc_id"]: r for r in personal_data_digest(table).collect()}
    assert (found[1]["n_email"], found[1]["n_phone"], found[2]["n_email"]) == (20_000, 20_000, 0)
    kind, start, end = found[1]["spans"].split(",")[19_999].split(":")
    assert (kind, text[int(start) : int(end)]) == ("email", "person19999@example.org")
    assert time.monotonic() - began < 120
