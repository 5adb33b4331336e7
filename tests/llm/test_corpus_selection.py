"""Language, benchmark leaks and source mixture on small documents made for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cohortly.llm.decontamination import find_leaks, without_leaks
from cohortly.llm.language import evaluate_languages, identify_languages, in_known_language, linked, phrases, suffix_automaton
from cohortly.llm.mixing import mixed, mixing_rates

SYLLABLES = {"aa": "ba ko mi ta ru se".split(), "bb": "schu ein tz pf lich ung".split()}


def documents(n: int) -> list[tuple]:
    dice = random.Random(4)
    rows = []
    for i in range(n):
        lang = ("aa", "bb")[i % 2]
        words = ["".join(dice.choices(SYLLABLES[lang], k=dice.randint(1, 3))) for _ in range(30)]
        rows.append((i, " ".join(words), lang if i % 7 else None, ("big", "big", "big", "small")[i % 4] if i % 5 else None, "x"))
    return rows


COLUMNS = "doc_id long, text string, lang string, source string, score string"


def longest_matches(text: str, sample: str) -> int:
    count = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        count, at = count + 1, end
    return count


def test_phrases_are_the_longest_matches():
    dice = random.Random(6)
    for _ in range(300):
        sample, text = ("".join(dice.choices(letters, k=dice.randint(0, 60))) for letters in ("ab c", "ab cd"))
        assert phrases(text, linked(suffix_automaton(sample))) == longest_matches(text, sample)


def test_held_out_language_accuracy_and_odd_texts(spark):
    odd = [(1000, None, "aa", None, "x"), (1001, "12 34 !!", None, None, "x"), (1001, "12 34 !!", None, None, "x")]
    docs = spark.createDataFrame([*documents(400), *odd], COLUMNS)
    rows = evaluate_languages(docs).collect()
    apart = [r for r in rows if r["held_out"] and r["doc_id"] < 1000]
    assert len(rows) == 403 and len(apart) > 50
    assert sum(r["lang_pred"] == ("aa", "bb")[r["doc_id"] % 2] for r in apart) / len(apart) > 0.98
    assert all(r["lang_pred"] == "und" for r in rows if r["doc_id"] >= 1000)
    assert in_known_language(docs).columns == docs.columns and in_known_language(docs).count() == 400


def test_word_order_tells_languages_with_the_same_words_apart(spark):
    texts = {"aa": "the red house stands here", "bb": "house the here red stands"}
    rows = [(i, texts[lang], lang) for i, lang in enumerate(["aa", "aa", "aa", "bb"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert all(r["lang_pred"] == r["lang"] and r["score"] > 0.5 for r in identify_languages(docs, docs).collect())


def test_leaks_with_other_values_are_found(spark):
    question = "A train leaves the station at 40 miles per hour and Anna walks for 3 hours. How far apart are they after 3 hours?"
    changed = question.replace("40", "55").replace("3", "7").replace("Anna", "Peter")
    unequal = question.replace("3 hours.", "9 hours.")
    filler = "nothing of note was said here today. "
    texts = [filler * 20 + question + filler, filler + changed, filler + unequal, filler * 400, None, "", question[:40]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(5, question), (6, question), (7, None), (8, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["changed"] for r in find_leaks(docs, benchmark).collect()}
    assert found == {(0, 5): False, (1, 5): True}
    assert {r["doc_id"] for r in without_leaks(docs, benchmark).collect()} == {2, 3, 4, 5, 6}
    assert without_leaks(docs, benchmark.where("false")).count() == len(texts)


def leaks_of(spark, item: str, texts: list[str]) -> set[int]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"] for r in find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}


def test_leaks_with_words_added_or_left_out_are_found(spark):
    words = [f"{a}{b}" for a in ("ba", "ko", "mi", "ta", "ru", "se") for b in ("lo", "ne", "di", "fu", "ga", "pi")]
    question = " ".join([*words[:18], "then Anna", *words[18:]])
    added = " ".join([*words[:10], "really", *words[10:18], "then Anna", *words[18:]])
    left_out = " ".join([*words[:18], "then Anna", *words[18:25], *words[26:]])
    two_names = question.replace("Anna", "Peter Miller")
    half = " ".join(words[:18])
    assert leaks_of(spark, question, [added, left_out, two_names, half, f"{half} {'other words ' * 60} {' '.join(words[18:])}"]) == {0, 1, 2}


def test_near_copies_with_one_of_two_equal_values_changed_are_found(spark):
    question = "A train leaves the station at 40 miles per hour and Anna walks for 3 hours. How far apart are they after 3 hours?"
    assert leaks_of(spark, question, [question.replace("3 hours?", "9 hours?"), question.replace("3 hours.", "9 hours.")]) == {0}


def test_short_questions_need_all_their_windows(spark):
    texts = [
        "they asked what is the capital of the north",
        "we know that Paris is the capital of France",
        "now answer What is the capital of France? and go on",
        "What is the capital of Spain?",
    ]
    assert leaks_of(spark, "What is the capital of France?", texts) == {2, 3}


def test_mixture_meets_the_target_shares(spark):
    docs = spark.createDataFrame([*documents(2000), (9000, None, None, None, "x"), (9000, None, None, None, "x")], COLUMNS)
    rates = mixing_rates(docs, {"big": 1.0, "small": 1.0}).collect()
    assert len(rates) == 2002 and all(r["rate"] >= 0 for r in rates)
    # Where every source is known and fully trusted, memberships are certain and shares can be summed up.
    tokens = Counter()
    for r in mixing_rates(docs.where("source is not null"), {"big": 1.0, "small": 1.0}, trust=1.0).collect():
        tokens[r["source"]] += r["rate"] * r["n_tokens"]
    assert abs(tokens["small"] / tokens["big"] - 1) < 0.01
    drawn = mixed(docs, {"big": 1.0, "small": 1.0})
    assert drawn.columns == docs.columns and abs(drawn.count() / 2000 - 1) < 0.05
    assert mixed(docs, {}).count() == 2002 and mixed(docs.where("false"), {"big": 1.0}).count() == 0


def test_targets_out_of_reach_are_reported(spark):
    docs = spark.createDataFrame(documents(200), COLUMNS)
    with pytest.warns(UserWarning, match="away from its target after 2 steps"):
        mixing_rates(docs, {"big": 1.0, "small": 40.0}, max_steps=2)
