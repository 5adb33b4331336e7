"""Personal data in texts: strict patterns, and boosted trees over looser candidates.

Strict patterns with their checks (such as the Luhn digit of a card number) find
the certain spans. Looser generators propose every number and address that
might be personal, overlapping ones too. Gradient-boosted trees learn from the
strict spans what the shape and context of personal data look like; they never
see the sign or check digit that the strict patterns rely on, so they also
recognise a phone number without its country sign or an address spelt out.
Candidates known to be something else, such as order numbers, are the
counterexamples; the rest may be personal data that the strict patterns miss, so
it counts little in learning and not at all in calibrating the threshold for what
is added. Everything runs as DataFrame expressions and Spark's own tree learner.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortly.llm.storage import store

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.95
# What a candidate of unknown nature weighs in learning. Personal data is still recognised where
# about twenty times as many spans miss the strict patterns as match them.
UNSURE_WEIGHT = 0.05

# A match can only start where a run of its first characters does, or where the last match ended,
# which spares trying every character of a long run. Possessive loops (++) keep long matches off the stack.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be worth trying.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
NUMBERS = r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}+(?![0-9])"
ADDRESSES = r"[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)++"

FEATURES = {
    "address": "int(kind = 'email')",
    "digits": "length(digits)",
    "groups": "size(split(regexp_replace(value, '[^0-9]+', ' '), ' '))",
    "brackets": "int(value like '%(%')",
    "dots": "length(value) - length(replace(value, '.', ''))",
    "dashes": "length(value) - length(replace(value, '-', ''))",
    "spaces": "length(value) - length(replace(value, ' ', ''))",
    "inside_word": "int(before rlike '[0-9A-Za-z_/#=]$' or after rlike '^[0-9A-Za-z_/]')",
    "named": "int(lower(before) rlike 'phone|tel|call|mobile|fax|card|visa|mail|contact|address')",
    "numbered": "int(lower(before) rlike 'order|invoice|version|item|isbn|serial|id[: ]')",
}

# Candidates that are certainly something else: named as such, within a word, or failing the check of their form.
OTHER = {
    "named": r"lower(before) rlike r'(?<!to )\b(order|invoice|version|item|isbn|serial|id)( (no|number)\.?)?[:# ]*$'",
    "within_word": "before rlike '[A-Za-z]$' and after rlike '^[A-Za-z]'",
    "card": r"value rlike r'^[0-9]{4}([ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}$'",
    "ip": r"value rlike r'^[0-9]+(\.[0-9]+){3}$'",
}

_BLOCK = 200
_SPAN = "struct<kind:string,start:long,end:long,value:string,before:string,after:string>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and in whatever loops it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def spans(text: Column, pattern: str, kind: str) -> Column:
    """Every leftmost match of ``pattern`` with its place in code points and the characters around it.

    Matches are added up in blocks, so the time a text takes follows their number.
    """
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    after = _with(gaps, lambda g: F.slice(g, F.lit(2), F.size(g)))
    pieces = F.arrays_zip(hits.alias("hit"), gaps.alias("gap"), after.alias("next"))
    starts = F.when(F.size(hits) > 0, F.sequence(F.lit(1), F.size(hits), F.lit(_BLOCK))).otherwise(F.array().cast("array<int>"))
    # Behind the last match is one more gap, without a hit.
    blocks = _with(pieces, lambda p: F.transform(starts, lambda i: F.filter(F.slice(p, i, F.lit(_BLOCK)), lambda x: x["hit"].isNotNull())))
    nothing = F.array().cast(f"array<{_SPAN}>")

    def add(read: Column, piece: Column) -> Column:
        start = read["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["hit"].alias("value"),
            F.right(piece["gap"], F.lit(24)).alias("before"), F.left(piece["next"], F.lit(8)).alias("after"),
        )
        return F.struct(end.alias("at"), F.concat(read["found"], F.array(span)).alias("found"))

    def add_block(read: Column, block: Column) -> Column:
        found = F.aggregate(block, F.struct(read["at"].alias("at"), nothing.alias("found")), add)
        return _with(found, lambda f: F.struct(f["at"].alias("at"), F.concat(read["found"], F.array(f["found"])).alias("found")))

    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("found"))
    return F.aggregate(blocks, none, add_block, lambda read: F.flatten(read["found"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    places = F.sequence(F.lit(1), F.length(digits))
    from_end = F.transform(places, lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int"))
    doubled = F.transform(from_end, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """Whether a strict match passes the checks of its kind."""
    digits = _digits(value)
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def strict_spans(text: Column) -> Column:
    """Valid spans of all kinds, by kind and then by start."""

    def of_kind(kind: str) -> Column:
        valid = F.filter(spans(text, STRICT[kind], kind), lambda s: is_valid(kind, s["value"]))
        return F.when(text.rlike(HINTS[kind]), valid).otherwise(F.array().cast(f"array<{_SPAN}>"))

    return F.concat(*map(of_kind, KINDS))


def marked(read: DataFrame) -> DataFrame:
    """The spans of ``read(row, base, loose)`` in ``loose``, a row each, with ``strict``: whether one in ``base`` overlaps.

    In the order of the text, it does if the farthest end of those begun before the
    span's end lies behind the span's start.
    """
    loose = read.select("row", F.explode("loose").alias("span")).select("row", F.col("span.end").alias("at"), F.lit(None).cast("long").alias("until"), "span")
    base = read.select("row", F.explode("base").alias("span")).select("row", F.col("span.start").alias("at"), F.col("span.end").alias("until"))
    so_far = Window.partitionBy("row").orderBy("at", F.asc_nulls_first("until")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = loose.unionByName(base, allowMissingColumns=True).withColumn("farthest", F.max("until").over(so_far))
    strict = F.coalesce(F.col("farthest") > F.col("span.start"), F.lit(False))
    return both.where(F.col("span").isNotNull()).select("row", strict.alias("strict"), "span.*")


def is_other() -> Column:
    """Whether a loose number is known not to be personal data."""
    failed = [F.expr(OTHER[kind]) & ~is_valid(kind, F.col("value")) for kind in ("card", "ip")]
    return (F.col("kind") == "phone") & (F.expr(OTHER["named"]) | F.expr(OTHER["within_word"]) | failed[0] | failed[1])


def scored_candidates(candidates: DataFrame) -> DataFrame | None:
    """Candidates with their ``chance`` of being personal data and the ``threshold`` to apply; none if strict spans teach nothing."""
    # The country code that strict phone numbers start with would give them away.
    rows = candidates.withColumn("other", ~F.col("strict") & is_other())
    rows = rows.withColumn("weight", F.when(F.col("strict") | F.col("other"), 1.0).otherwise(UNSURE_WEIGHT))
    rows = rows.withColumn("value", F.regexp_replace("value", r"^[0-9]{1,3}[ -](?=\()", ""))
    rows = rows.withColumn("digits", _digits(F.col("value")))
    rows = rows.withColumns({name: F.expr(rule).cast("double") for name, rule in FEATURES.items() if name != "digits"})
    rows = rows.withColumn("digits", F.length("digits").cast("double")).withColumn("label", F.col("strict").cast("double"))
    # Candidates of one shape count together, so the trees learn from every candidate over few rows.
    half = F.pmod(F.xxhash64("row", "start", "end", "kind"), F.lit(2)).alias("half")
    shapes = rows.groupBy(half, "label", "other", *FEATURES).agg(F.sum("weight").alias("weight"), F.count("*").alias("n"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    shapes = vectors.transform(store(shapes, "personal-data-shapes"))
    if shapes.select("half", "label").distinct().count() < 4:
        return None

    def learn(known: DataFrame) -> GBTClassificationModel:
        return GBTClassifier(maxIter=10, maxDepth=4, seed=7, weightCol="weight").fit(known.select("features", "label", "weight"))

    def with_chance(trees: GBTClassificationModel, found: DataFrame) -> DataFrame:
        return trees.transform(found).withColumn("chance", F.round(vector_to_array("probability")[1], 2))

    # The threshold is calibrated on every known candidate, each judged by trees that learnt from the other half.
    known = shapes.where((F.col("label") == 1) | F.col("other"))
    first, second = (with_chance(learn(shapes.where(F.col("half") == h)), known.where(F.col("half") != h)) for h in (0, 1))
    seen = first.unionByName(second).groupBy("chance").agg(F.sum("n"), F.sum(F.col("n") * F.col("label")))
    scored = with_chance(learn(shapes), vectors.transform(rows))
    threshold, proposed, right = 1.01, 0, 0
    for chance, n, strict in seen.orderBy(F.desc("chance")).collect():
        proposed, right = proposed + n, right + strict
        if right >= PRECISION * proposed and chance > 0.5:
            threshold = chance
    return scored.withColumn("threshold", F.lit(float(threshold)))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``(doc_id, base, added)`` for each row of ``documents(doc_id, text)``.

    ``base`` holds the strict spans by kind and start, ``added`` those the trees
    select beyond them, which overlap no strict one. Places count code points
    from 0; the end is exclusive. Null text counts as empty. Repeated rows and
    rows without an id stay. Where no strict span is found there is nothing to
    learn from, and nothing is added.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.array().cast(f"array<{_SPAN}>")
    numbers = F.when(text.rlike("[0-9]"), spans(text, NUMBERS, "phone")).otherwise(none)
    addresses = F.when(text.rlike(r"@|\(at\)|\[at\]"), spans(text, ADDRESSES, "email")).otherwise(none)
    read = documents.select("doc_id", strict_spans(text).alias("base"), F.concat(numbers, addresses).alias("loose"))
    read = store(read.withColumn("row", F.monotonically_increasing_id()), "personal-data")

    scored = scored_candidates(store(marked(read), "personal-data-candidates"))
    places = F.struct("kind", "start", "end")
    if scored is None:
        return read.select("doc_id", "base", F.array().cast("array<struct<kind:string,start:long,end:long>>").alias("added"))
    chosen = scored.where((F.col("chance") >= F.col("threshold")) & ~F.col("strict"))
    kind = F.when(F.col("digits") >= 13, "card").when((F.col("dots") == 3) & (F.col("groups") == 4), "ip").otherwise(F.col("kind"))
    chosen = chosen.withColumn("kind", F.when(F.col("kind") == "email", "email").otherwise(kind))
    added = chosen.groupBy("row").agg(F.sort_array(F.collect_set(places)).alias("added"))
    return read.join(added, "row", "left").select("doc_id", "base", F.coalesce("added", F.array()).alias("added"))


def personal_data_digest(documents: DataFrame) -> DataFrame:
    """Strict spans counted per kind and digested, and all spans listed as ``kind:start:end``, for each document."""

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(found: Column, kind: str) -> Column:
        return F.filter(found, lambda s: s["kind"] == kind)

    slim = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    every = F.concat(*[F.sort_array(of_kind(F.concat(slim, "added"), kind)) for kind in KINDS])
    counts = [F.size(of_kind(F.col("base"), kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(documents).select(
        "doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(every).alias("spans")
    )
