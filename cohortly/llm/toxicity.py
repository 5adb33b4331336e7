"""Toxicity of texts by a weighted finite-state grammar of clauses.

Small machines each follow one thing through a clause: an insult, a threat, a
target, a negation close before a match, reported speech. Composed, they are
one machine that reads a clause word by word and names its kind at the end. A
clause that insults someone thus counts more than one that denies or quotes an
insult. Weights per kind, and insulting word stems beyond the known words, are
learned from labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortly.llm.storage import held_out, store

THRESHOLD = 0.7
SAMPLE_DOCUMENTS = 4000
STEM_PURITY = 0.99

# Words by role, in English, German, French and Spanish.
INSULTS = "idiot moron stupid scum loser pathetic worthless disgusting trash clown dumb vermin " \
    "abschaum trottel dummkopf imbécile connard crétin imbécil estúpido basura"
THREATS = "kill murder stab shoot strangle hurt töten umbringen erschießen tuer égorger matar matarte apuñalar"
TARGETS = "you your yourself they them he she people du dich euch ihr sie tu toi vous eux usted ustedes vosotros ellos"
NEGATIONS = "not never no isn't aren't don't won't nicht kein keine nie pas jamais nunca jamás"
REPORTS = "said says called wrote reported quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó"
ROLES = {"i": INSULTS, "v": THREATS, "t": TARGETS, "n": NEGATIONS, "r": REPORTS}

# Kinds of clauses with the log-odds they add before anything is learned.
KINDS = {"insult": 2.0, "targeted insult": 3.0, "threat": 0.5, "targeted threat": 3.0, "denied": 0.2, "reported": 0.5}
BIAS = -3.0

# Each machine starts in state 0, stays where a symbol is not listed, and takes "*" for any other.
_MATCH = {"i": 9, "v": 9}
MACHINES = {
    "insult": {0: {"i": 1}},
    "threat": {0: {"v": 1}},
    "target": {0: {"t": 1}},
    "denied": {0: {"n": 3}, 3: {**_MATCH, "n": 3, "*": 2}, 2: {**_MATCH, "n": 3, "*": 1}, 1: {**_MATCH, "n": 3, "*": 0}},
    "reported": {0: {"r": 1}, 1: _MATCH},
}

_TOKENS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]")
_STEMS = range(4, 8)
_REMEMBERED_WORDS = 500_000


def clause_kind(states: dict[str, int]) -> str | None:
    """What a clause is, by the state of each machine at its end."""
    if not states["insult"] and not states["threat"]:
        return None
    for kind in ("denied", "reported"):
        if states[kind] == 9:
            return kind
    kind = "threat" if states["threat"] else "insult"
    return f"targeted {kind}" if states["target"] else kind


def compose(machines: dict[str, dict]) -> tuple[list[dict[str, int]], list[str | None]]:
    """One machine that runs all the given ones: arcs per state, and the kind of a clause that ends there."""
    start = (0,) * len(machines)
    places, arcs, kinds, queue = {start: 0}, [], [], [start]
    for states in queue:
        kinds.append(clause_kind(dict(zip(machines, states))))
        arcs.append({".": 0})
        for symbol in [*ROLES, "o"]:
            rows = [m.get(s, {}) for m, s in zip(machines.values(), states)]
            after = tuple(row.get(symbol, row.get("*", s)) for row, s in zip(rows, states))
            if after not in places:
                places[after] = len(places)
                queue.append(after)
            arcs[-1][symbol] = places[after]
    return arcs, kinds


class ClauseGrammar(dict):
    """Counts clauses by kind; as a dictionary, it remembers each word's role."""

    def __init__(self, stems: list[str]):
        super().__init__()
        self.roles = {word: role for role, words in ROLES.items() for word in words.split()}
        self.stems = frozenset(stems)
        self.arcs, self.kinds = compose(MACHINES)

    def __missing__(self, word: str) -> str:
        if not word[0].isalpha():
            role = "."
        else:
            role = self.roles.get(word, "o")
            if role == "o" and any(word[:n] in self.stems for n in _STEMS):
                role = "i"
        if len(self) > _REMEMBERED_WORDS:
            self.clear()
        self[word] = role
        return role

    def features(self, text: str | None) -> list[float]:
        """Per kind, the logarithm of one plus the number of insults and threats in such clauses."""
        read = "".join(map(self.__getitem__, _TOKENS.findall((text or "").lower())))
        found: Counter = Counter()
        if "i" in read or "v" in read:
            state = matches = 0
            for symbol in read + ".":
                if symbol == "." and matches:
                    found[self.kinds[state]] += matches
                    matches = 0
                matches += symbol in "iv"
                state = self.arcs[state][symbol]
        return [float(np.log1p(found[kind])) for kind in KINDS]


def learned_stems(sample: DataFrame) -> list[str]:
    """Word beginnings far more frequent in toxic texts of ``sample(toxic, text)`` than chance allows.

    A beginning counts once per text, and near copies of a text, which share
    their smallest shingle hash, count as one. It passes if so many toxic texts
    among those that hold it are less likely than one in the number of beginnings.
    """
    words = F.split(F.lower("text"), r"\s+")
    shingles = F.transform(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.xxhash64(F.slice("words", i + 1, 5)))
    sample = sample.withColumn("words", words).withColumn("sketch", F.array_min(shingles))
    sample = sample.select("toxic", "text", "sketch").dropDuplicates(["toxic", "sketch"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for toxic, texts in batches:
            for label, text in zip(toxic.to_pylist(), texts):
                words = set(_TOKENS.findall(text.as_py().lower()))
                found[label].update({w[:n] for w in words for n in _STEMS if len(w) >= n})
        for label, counts in enumerate(found):
            columns = [pa.array(counts.keys(), pa.string()), pa.array([label] * len(counts), pa.int64()), pa.array(counts.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["stem", "toxic", "n"])

    counts = sample.drop("sketch").mapInArrow(counted, "stem string, toxic long, n long")
    toxic, clean = (F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0)) for label in (1, 0))
    stems = store(counts.groupBy("stem").agg(toxic.alias("toxic"), clean.alias("clean")), "word-stems")
    share = sample.agg(F.avg("toxic")).first()[0] or 0.5
    tried = max(stems.count(), 2)
    # Chernoff bound on the chance of at least this share of toxic texts.
    rate = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    clean_part = F.when(rate < 1, (1 - rate) * F.log((1 - rate) / (1 - share))).otherwise(0.0)
    surprise = (F.col("toxic") + F.col("clean")) * (rate * F.log(rate / share) + clean_part)
    chosen = stems.where((F.col("toxic") > 0) & (rate > STEM_PURITY) & (share < 1)).where(surprise > float(np.log(tried)))
    return [row["stem"] for row in chosen.select("stem").collect()]


def fit_weights(features: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression that starts from the weights in ``KINDS`` and leaves them only as far as labels say so."""
    prior = np.array([BIAS, *KINDS.values()])
    rows, weights = np.column_stack([np.ones(len(features)), features]), prior.copy()
    for _ in range(30):
        chance = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (counts * (chance - toxic)) + (weights - prior) / 4
        curve = (rows * (counts * chance * (1 - chance))[:, None]).T @ rows + np.eye(len(prior)) / 4
        weights = weights - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights


def _features(grammar) -> Column:
    @F.arrow_udf("array<double>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.value.features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return found("text")


def labelled_texts(training: DataFrame, labels: DataFrame, texts_per_label: int) -> DataFrame:
    """``(toxic, text, documents)``: at most ``texts_per_label`` texts of each label, spread evenly by id.

    Ids are dealt into as many cells as texts are wanted; each cell gives the one
    with the smallest hash and the number of documents it stands for. Only ids and
    labels are shuffled; texts are read for the chosen ids alone.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    rank = F.xxhash64("doc_id")
    cells = training.where("text is not null").select("doc_id").join(known, "doc_id").groupBy("toxic", F.pmod(rank, F.lit(texts_per_label)))
    chosen = cells.agg(F.min_by("doc_id", rank).alias("doc_id"), F.count("*").alias("documents")).select("doc_id", "toxic", "documents")
    found = training.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id", "toxic", "documents").agg(F.min("text").alias("text")).drop("doc_id")


def score_toxicity(documents: DataFrame, training: DataFrame, labels: DataFrame, texts_per_label: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``documents`` with ``score``, the chance that the whole text is toxic, and ``predicted``, 1 from 0.7 on.

    Learns from the texts of ``training(doc_id, text)`` that ``labels(doc_id, toxic)``
    marks, of which at most ``texts_per_label`` for each label are read, chosen
    evenly by id; rows without id, text or label teach nothing, and of different
    texts with one id the smallest does. Without any, the built-in words and
    weights decide. Null and empty texts get the score of a text without
    matches. Existing columns of the two names are replaced.
    """
    spark = documents.sparkSession
    sample = store(labelled_texts(training, labels, texts_per_label), "toxicity-sample")
    grammar = spark.sparkContext.broadcast(ClauseGrammar(learned_stems(sample)))

    rows = sample.select(_features(grammar).alias("features"), "toxic", "documents").collect()
    features = np.array([r["features"] for r in rows]).reshape(len(rows), len(KINDS))
    counts = np.array([r["documents"] for r in rows], float)
    weights = fit_weights(features, np.array([r["toxic"] for r in rows], float), counts / counts.mean() if rows else counts)

    bias, *by_kind = map(float, weights)
    total = sum((F.get("_found", F.lit(k)) * w for k, w in enumerate(by_kind)), F.lit(bias))
    scored = documents.drop("score", "predicted").withColumn("_found", _features(grammar))
    scored = scored.withColumn("score", 1 / (1 + F.exp(-total))).drop("_found")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def evaluate_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``, learned from the labels of two thirds of the documents."""
    apart = held_out("doc_id", 3, 1)
    scored = score_toxicity(documents.select("doc_id", apart.alias("held_out"), "text"), documents.where(~apart), labels)
    return scored.drop("text")
