"""Mixing sources to target weights with soft membership.

A document may belong to a source only in part, or carry no source at all. A
naive Bayes classifier, trained on the labelled documents, gives each document
a probability per source. Projected-gradient least squares then finds a
non-negative rate per document such that the expected tokens of every source,
weighted by rate and membership, match the targets.

Documents with equal features have equal probabilities and so equal rates.
The fit therefore runs on one row per feature profile, and each step brings
back one number per source.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortly.llm.storage import store

TRUST = 0.9
TOLERANCE = 1e-4
MAX_STEPS = 60
BROADCAST_PROFILES = 100_000

_FEATURES = ("language", "size", "digits", "lines", "links")
_PROFILE = ("domain", *_FEATURES)


def _token_count(text: Column) -> Column:
    return F.when(text.rlike(r"\S"), F.size(F.split(F.trim(text), r"\s+"))).otherwise(0).cast("long")


def _profiled(documents: DataFrame, domains: list[str]) -> DataFrame:
    """The documents with ``_tokens`` and ``_profile``, the features the classifier sees."""
    text, tokens = F.coalesce("text", F.lit("")), F.col("_tokens")
    features = F.struct(
        F.when(F.col("source").isin(domains), F.col("source")).otherwise("").alias("domain"),
        F.coalesce("lang", F.lit("")).alias("language"),
        F.floor(F.log2(tokens + 1)).cast("string").alias("size"),
        text.rlike("[0-9]").cast("string").alias("digits"),
        text.contains("\n").cast("string").alias("lines"),
        text.contains("://").cast("string").alias("links"),
    )
    return documents.withColumn("_tokens", _token_count(text)).withColumn("_profile", features)


def _memberships(profiles: DataFrame, domains: list[str], trust: float) -> DataFrame:
    """``profiles`` with ``member``: a probability per domain.

    A known source keeps ``trust`` of the probability; the classifier deals out the rest.
    """
    of_domain = [F.sum(F.when(F.col("domain") == d, F.col("documents")).otherwise(0)) for d in domains]
    totals = F.array(*[F.lit(float(n or 0)) for n in profiles.agg(*of_domain).first()])
    scored = profiles.withColumn("evidence", F.transform(totals, lambda n: F.log(n + 1)))
    for feature in _FEATURES:
        seen = profiles.groupBy(feature).agg(F.array(*of_domain).alias("seen"))
        likelihood = F.zip_with("seen", totals, lambda k, n: F.log((k + 1) / (n + 20)))
        scored = scored.join(seen.select(feature, likelihood.alias("likelihood")), feature)
        scored = scored.withColumn("evidence", F.zip_with("evidence", "likelihood", lambda a, b: a + b)).drop("likelihood")
    scored = scored.withColumn("raised", F.transform("evidence", lambda e: F.exp(e - F.array_max("evidence"))))
    scored = scored.withColumn("total", F.aggregate("raised", F.lit(0.0), lambda s, x: s + x))
    own = F.array(*[(F.col("domain") == d).cast("double") for d in domains])
    kept = F.when(F.col("domain") == "", 0.0).otherwise(trust)
    member = F.zip_with(own, "raised", lambda o, x: kept * o + (1 - kept) * x / F.col("total"))
    return scored.select(*profiles.columns, member.alias("member"))


def _rate(steps: list[list[float]]) -> Column:
    """Rates after the gradient steps so far, starting from 1 and never below 0."""
    if not steps:
        return F.lit(1.0)
    taken = F.array(*[F.array(*map(F.lit, step)) for step in steps])

    def along(step: Column) -> Column:
        return F.aggregate(F.zip_with("member", step, lambda m, g: m * g), F.lit(0.0), lambda s, x: s + x)

    return F.aggregate(taken, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - along(step)))


def fit_rates(profiles: DataFrame, targets: list[float], tolerance: float, max_steps: int) -> DataFrame:
    """``profiles`` with ``rate``, fitted so that the expected tokens per domain match the target shares.

    Each domain's error is measured relative to its tokens at rate 1. In that
    scale a gradient step of length 1 can't overshoot, because the memberships
    of a document add up to 1. Warns if the targets aren't met after
    ``max_steps``, as when no document belongs to a source.
    """
    tokens = [F.sum(F.col("tokens") * F.get("member", F.lit(d))) for d in range(len(targets))]
    start = [float(x or 0) for x in profiles.agg(*tokens).first()]
    wanted = [sum(start) * t / sum(targets) for t in targets]
    steps: list[list[float]] = []
    while True:
        rated = [F.sum(F.col("tokens") * F.col("rate") * F.get("member", F.lit(d))) for d in range(len(targets))]
        reached = [float(x or 0) for x in profiles.withColumn("rate", _rate(steps)).agg(*rated).first()]
        off = max(abs(r - w) for r, w in zip(reached, wanted))
        if off <= tolerance * sum(start):
            break
        if len(steps) == max_steps:
            warnings.warn(f"a source is still {off / sum(start):.2%} of all tokens away from its target after {max_steps} steps")
            break
        steps.append([(r - w) / max(s, 1.0) for r, w, s in zip(reached, wanted, start)])
    return profiles.withColumn("rate", _rate(steps))


def flattened_shares(documents: DataFrame, exponent: float = 0.5) -> dict[str, float]:
    """Target weights per source: its number of documents to a power below 1, which lifts small sources."""
    counts = documents.where("source is not null and source != ''").groupBy("source").count().collect()
    return {row["source"]: row["count"] ** exponent for row in counts}


def mixing_rates(
    documents: DataFrame,
    targets: dict[str, float],
    trust: float = TRUST,
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """``documents`` with ``n_tokens``, ``rate`` and ``copies`` added.

    ``targets`` gives each source's weight among the tokens; the total stays
    the same in expectation. ``copies`` rounds the rate up or down by a hash of
    id and text, so that its mean is the rate and reruns agree. A null source,
    or one without a target, counts by its classified membership. Null text
    has no tokens, and its rate follows from its other features. Without
    targets, or without rows, every rate is 1. Existing columns of the three
    names are replaced.
    """
    documents = documents.drop("n_tokens", "rate", "copies")
    domains = sorted(targets)
    profiled = _profiled(documents, domains)
    if domains:
        groups = profiled.groupBy("_profile").agg(F.sum("_tokens").alias("tokens"), F.count("*").alias("documents"))
        profiles = store(_memberships(store(groups.select("_profile.*", "tokens", "documents"), "profiles"), domains, trust), "memberships")
        rates = fit_rates(profiles, [targets[d] for d in domains], tolerance, max_steps)
        rates = store(rates.select(F.struct(*_PROFILE).alias("_profile"), "rate"), "rates")
        if rates.count() <= BROADCAST_PROFILES:
            rates = F.broadcast(rates)
        rated = profiled.join(rates, "_profile")
    else:
        rated = profiled.withColumn("rate", F.lit(1.0))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")
    return rated.select(*documents.columns, F.col("_tokens").alias("n_tokens"), "rate", copies.alias("copies"))


def mixed(documents: DataFrame, targets: dict[str, float], **parameters: float) -> DataFrame:
    """The documents drawn at their rates: each appears as often as its ``copies`` say, with its own columns."""
    rated = mixing_rates(documents.select("doc_id", "text", "lang", "source", F.struct("*").alias("_row")), targets, **parameters)
    return rated.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("_row.*")
