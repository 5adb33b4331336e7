"""Benchmark questions in training documents, also with other numbers, names and units put in.

Texts become templates: numbers, units after a number and names inside a
sentence turn into typed placeholders. Windows of template words are joined by
hash, also across words added or left out. A match counts if its slots are
consistent, so that one value of the question always stands for the same value
of the document, or if enough of the windows are equal word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortly.llm.storage import store

WINDOW_WORDS = 5
SIMILARITY = 0.8
BROADCAST_WINDOWS = 2_000_000

# Units of measure and money that can follow a number.
UNITS = (
    "mm|cm|m|km|inch|inches|feet|foot|ft|yards?|miles?|mg|g|kg|grams?|tons?|pounds?|lbs?|ounces?|oz|"
    "ml|l|lit(?:er|re)s?|gallons?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|"
    "percent|dollars?|cents?|euros?|usd|eur|gbp"
)
_NUMBER = r"[0-9]+(?:[.,][0-9]+)*"
# Private-use characters that mark a slot's type in front of its value.
_NUMBER_MARK, _UNIT_MARK, _NAME_MARK = "\ue001", "\ue002", "\ue003"
_MARKS = _NUMBER_MARK + _UNIT_MARK + _NAME_MARK


def _words(text: Column) -> Column:
    """Words in lower case, those in a slot with their mark in front. A name is a capitalised word after a lower-case one."""
    named = F.regexp_replace(text, r"(?<=[\p{Ll},;] )(\p{Lu}\p{Ll}+)", f"{_NAME_MARK}$1")
    measured = F.regexp_replace(
        named, rf"({_NUMBER}) ?({UNITS})(?![\p{{L}}0-9])", f" {_NUMBER_MARK}$1 {_UNIT_MARK}$2 "
    )
    numbered = F.regexp_replace(
        measured, rf"(?<![\p{{L}}0-9.,{_NUMBER_MARK}])({_NUMBER})(?![\p{{L}}0-9])", f" {_NUMBER_MARK}$1 "
    )
    marked = F.when(text.rlike("[0-9]"), numbered).otherwise(named)
    return F.filter(F.split(F.lower(marked), rf"[^\p{{L}}\p{{M}}\p{{N}}{_MARKS}]+"), lambda w: w != "")


def _templates(words: Column) -> Column:
    """A hash per word; slots of one type are equal."""
    return F.transform(
        words,
        lambda w: F.when(w.rlike(f"^[{_MARKS}]"), F.ascii(w).cast("long")).otherwise(F.xxhash64(w)),
    )


def _windows(template: str, width: int) -> Column:
    """A hash per window of ``width`` words; of the whole text if it is shorter; none if it is empty."""
    several = F.transform(
        F.sequence(F.lit(0), F.size(template) - width),
        lambda i: F.xxhash64(*[F.get(template, i + k) for k in range(width)]),
    )
    whole = F.when(F.size(template) > 0, F.array(F.xxhash64(template)))
    return F.when(F.size(template) >= width, several).otherwise(whole)


def _stretches(offset: Column, words: Column) -> Column:
    """The groups of offsets to judge together: each one alone, and all within ``words`` of each other.

    Words added to or left out of a copy move the rest of it to another offset.
    """
    band = F.floor(offset / words)
    alone = F.struct(F.lit(True).alias("alone"), offset.cast("long").alias("at"))
    return F.array(alone, *[F.struct(F.lit(False).alias("alone"), at.alias("at")) for at in (band, band + 1)])


def _unmarked(word: Column) -> Column:
    return F.translate(word, _MARKS, "")


def _value(words: str, at: Column, first: Column, last: Column) -> Column:
    """The word at a place; for a name, with up to two names on each side, so that a full name is one value."""

    def name(i: Column) -> Column:
        word = F.get(words, i)
        return F.when(i.between(first, last) & word.startswith(_NAME_MARK), word)

    before, after = name(at - 1), name(at + 1)
    full = F.concat_ws(
        " ", F.when(before.isNotNull(), name(at - 2)), before, name(at), after, F.when(after.isNotNull(), name(at + 2))
    )
    return F.when(name(at).isNotNull(), full).otherwise(F.get(words, at))


def leaking_texts(documents: DataFrame, benchmark: DataFrame, window_words: int, similarity: float) -> DataFrame:
    """``(copy, item_id, similarity, changed)`` for each distinct text with a leak; ``copy`` is the text's hash.

    Copies of a text meet in one group whose positions are sets, so they are
    combined before the shuffle however many there are.
    """
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = items.select("item_id", _words(F.col("text")).alias("item_words"))
    items = items.select("*", _templates(F.col("item_words")).alias("template"))
    # An item's first word counts as a name or not by what stands before it, so its window is looked for both ways.
    named = F.transform("template", lambda w, i: F.when(i == 0, F.lit(ord(_NAME_MARK)).cast("long")).otherwise(w))
    items = items.withColumn("named", named).select(
        "item_id", "item_words", _windows("template", window_words).alias("wanted"), F.get(_windows("named", window_words), F.lit(0)).alias("first")
    )
    items = store(items.where("wanted is not null"), "benchmark-items")
    places = F.transform("wanted", lambda w, i: F.struct(i.alias("item_at"), w.alias("window")))
    first = F.struct(F.lit(0).alias("item_at"), F.col("first").alias("window"))
    windows = items.select("item_id", F.size("wanted").alias("windows"), F.inline(F.array_append(places, first)))
    if windows.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)

    texts = documents.where("text is not null").select(F.xxhash64("text").alias("copy"), _words(F.col("text")).alias("words"))
    templates = texts.select("copy", _templates(F.col("words")).alias("template"))
    found = templates.select("copy", F.posexplode(_windows("template", window_words)).alias("at", "window"))
    found = found.join(windows, "window").withColumn("offset", F.col("at") - F.col("item_at"))
    aligned = found.groupBy("copy", "item_id", "windows", "offset").agg(F.collect_set("item_at").alias("places"))
    aligned = aligned.select("*", F.explode(_stretches(F.col("offset"), F.greatest("windows", F.lit(window_words)))).alias("stretch"))
    # Where a window is met at several offsets, the one with most windows counts.
    offsets = F.reverse(F.array_sort(F.collect_list(F.struct(F.size("places").alias("hits"), "offset", "places"))))
    aligned = aligned.groupBy("copy", "item_id", "windows", "stretch").agg(offsets.alias("offsets"))
    hits = F.size(F.array_distinct(F.flatten("offsets.places")))
    aligned = store(aligned.withColumn("hits", hits).where(F.col("hits") / F.col("windows") >= similarity), "alignments")

    # Only the texts that align with an item get their words back, to compare the slots.
    matched = texts.join(aligned.select("copy").distinct(), "copy", "left_semi").groupBy("copy").agg(F.first("words").alias("words"))
    near = aligned.join(items.select("item_id", "item_words"), "item_id").join(matched, "copy")

    def met(i: Column) -> Column:
        offset = F.get(F.filter("offsets", lambda o: F.array_contains(o["places"], i)), F.lit(0))["offset"]
        last = F.size("item_words") - 1
        return F.transform(
            F.sequence(i, i + window_words - 1),
            lambda k: F.struct(
                _value("item_words", k, F.lit(0), last).alias("item"),
                _value("words", k + offset, offset, last + offset).alias("doc"),
                _unmarked(F.get("item_words", k)).eqNullSafe(_unmarked(F.get("words", k + offset))).alias("same"),
            ),
        )

    # Per window of the item, its words beside those of the document; null where it isn't met.
    pairs = F.transform(F.sequence(F.lit(0), F.col("windows") - 1), met)
    near = store(near.select("copy", "item_id", "windows", "hits", pairs.alias("pairs")), "met-windows")
    # A first word met as a name must be the same word.
    start = F.get(F.get("pairs", F.lit(0)), F.lit(0))
    other = start["doc"].startswith(_NAME_MARK) & ~start["item"].startswith(_NAME_MARK) & ~start["same"]
    hits = F.col("hits") - F.coalesce(other, F.lit(False)).cast("int")
    near = near.withColumn("similarity", hits / F.col("windows")).where(F.col("similarity") >= similarity)
    is_slot = f"^[{_MARKS}]"
    slots = F.filter(F.flatten("pairs"), lambda p: p["item"].rlike(is_slot) & p["doc"].rlike(is_slot))
    slots = F.array_distinct(F.transform(slots, lambda p: F.struct(p["item"], p["doc"])))
    equal = F.size(F.filter("pairs", lambda window: F.forall(window, lambda p: p["same"])))
    near = near.withColumn("slots", slots).withColumn("copied", equal >= similarity * F.col("windows"))
    consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda p: p["item"])))
    changed = F.exists("slots", lambda p: p["item"] != p["doc"])
    return near.where(consistent | F.col("copied")).groupBy("copy", "item_id").agg(
        F.max("similarity").alias("similarity"), F.min(changed).alias("changed")
    )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """``(doc_id, item_id, similarity, changed)`` for each document that holds a benchmark item.

    ``similarity`` is the share of the item's template windows found in the
    document close together, at least the parameter. Slots must be consistent
    unless that share of the windows is equal without placeholders.
    ``changed`` tells that some number, name or unit differs. An item shorter
    than a window must make up the whole document. Null texts and texts
    without words match nothing; repeated items count once, under their
    smallest id; repeated documents, and those without an id, keep their rows.
    """
    leaks = store(leaking_texts(documents, benchmark, window_words, similarity), "leaks")
    copies = documents.select("doc_id", F.xxhash64("text").alias("copy"))
    return copies.join(leaks, "copy").select("doc_id", "item_id", "similarity", "changed")


def without_leaks(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = store(leaking_texts(documents, benchmark, window_words, similarity).select("copy").distinct(), "leaks")
    return documents.join(leaks, F.xxhash64(documents["text"]) == leaks["copy"], "left_anti")
