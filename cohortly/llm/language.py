"""Language identification by cross-parsing entropy.

For each language, a suffix automaton of labelled text accepts every string
that occurs in it. A new text is parsed greedily into the longest phrases an
automaton accepts (Ziv and Merhav, 1993): the fewer phrases per character, the
closer the text is to that language. Phrases run on over word ends, so the order
of words counts as well. Only letters and the spaces between words count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortly.llm.storage import held_out

SAMPLE_DOCUMENTS = 48
SAMPLE_CHARACTERS = 60_000
UNKNOWN = "und"
_DEAD_END: dict = {}


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 starts."""
    arcs, links, lengths, last = [{}], [-1], [0], 0
    for letter in text:
        new = len(arcs)
        arcs.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at = last
        while at >= 0 and letter not in arcs[at]:
            arcs[at][letter] = new
            at = links[at]
        if at >= 0:
            target = arcs[at][letter]
            if lengths[target] != lengths[at] + 1:
                copy = len(arcs)
                arcs.append(dict(arcs[target]))
                links.append(links[target])
                lengths.append(lengths[at] + 1)
                while at >= 0 and arcs[at].get(letter) == target:
                    arcs[at][letter] = copy
                    at = links[at]
                links[target] = copy
                target = copy
            links[new] = target
        last = new
    return arcs


def linked(arcs: list[dict[str, int]]) -> dict[str, dict]:
    """The automaton's start, with each letter leading straight to the next state's own letters."""
    states = [{} for _ in arcs]
    for state, following in zip(states, arcs):
        for letter, target in following.items():
            state[letter] = states[target]
    return states[0]


def phrases(text: str, start: dict[str, dict]) -> int:
    """Number of longest phrases from the automaton's text that make up ``text``; an unseen letter is one phrase."""
    count, state = 0, _DEAD_END
    for letter in text:
        if letter in state:
            state = state[letter]
        else:
            count += 1
            state = start.get(letter, _DEAD_END)
    return count


def _letters(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def _spaced(text: str) -> str:
    return f" {' '.join(filter(None, map(_letters, text.lower().split())))} "


def labelled_sample(documents: DataFrame, documents_per_language: int) -> DataFrame:
    """``(lang, text, documents)``: at most ``documents_per_language`` texts of each language, spread evenly by id.

    Ids are dealt into as many cells as texts are wanted; each cell gives the
    one with the smallest hash and the number of documents it stands for. Only hashes are aggregated; texts
    are read for the chosen rows alone.
    """
    ranked = F.xxhash64("doc_id")
    keyed = documents.where("lang is not null and text is not null").select(
        "lang", "text", F.pmod(ranked, F.lit(documents_per_language)).alias("cell"), ranked.alias("rank")
    )
    chosen = keyed.groupBy("lang", "cell").agg(F.min("rank").alias("rank"), F.count("*").alias("documents"))
    return keyed.join(F.broadcast(chosen), ["lang", "cell", "rank"]).select("lang", "text", "documents")


class LanguageModel:
    """Suffix automata per language, the commonest language first."""

    def __init__(self, labelled: Iterable[tuple[str, str, int]], characters: int = SAMPLE_CHARACTERS):
        texts, documents = defaultdict(list), Counter()
        for lang, text, n in labelled:
            texts[lang].append(_spaced(text))
            documents[lang] += n
        joined = {lang: "".join(sorted(parts, key=lambda t: (len(t), t)))[:characters] for lang, parts in texts.items()}
        self.languages = sorted(joined, key=lambda lang: (-documents[lang], lang))
        self.samples = [joined[lang] for lang in self.languages]

    def __getstate__(self) -> dict:
        # The texts are far smaller than their automata, and quickly turned into them where the model arrives.
        return {"languages": self.languages, "samples": self.samples}

    @cached_property
    def _starts(self) -> list[dict[str, dict]]:
        return [linked(suffix_automaton(sample)) for sample in self.samples]

    def total_phrases(self, text: str) -> np.ndarray:
        """Phrases of the whole text under each language."""
        spaced = _spaced(text)
        return np.array([phrases(spaced, start) for start in self._starts])

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language needing fewest phrases, and how clearly: 0.5 is a tie, towards 1 no other comes near."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        counts = self.total_phrases(text)
        best = int(counts.argmin())
        others = np.delete(counts, best)
        return self.languages[best], float(others.min() / (others.min() + counts[best])) if others.size else 1.0


def identify_languages(
    documents: DataFrame,
    training: DataFrame,
    documents_per_language: int = SAMPLE_DOCUMENTS,
    characters_per_language: int = SAMPLE_CHARACTERS,
) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` added, predicted from the whole text alone.

    The automata are built from a sample of ``training(doc_id, text, lang)``
    bounded by documents and characters per language; rows without text or
    label teach nothing. Text that is null or has no letter, and any text when
    nothing was learned, gives ``und`` with score 0. Ties go to the language
    with most labelled documents. Existing columns of those two names are replaced.
    """
    sample = labelled_sample(training, documents_per_language).collect()
    model = documents.sparkSession.sparkContext.broadcast(LanguageModel(sample, characters_per_language))

    @F.arrow_udf("lang string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [model.value.predict(text.as_py()) for text in texts]
        langs, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    found = documents.drop("lang_pred", "score").withColumn("_found", predicted("text"))
    return found.select("*", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score")).drop("_found")


def evaluate_languages(documents: DataFrame) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)``, learned from three quarters of the documents.

    Documents whose id hashes to the fourth quarter teach nothing, so their
    predictions measure accuracy.
    """
    apart = held_out("doc_id", 4, 2)
    found = identify_languages(documents.select("doc_id", "text", apart.alias("held_out")), documents.where(~apart))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def in_known_language(documents: DataFrame, **parameters: int) -> DataFrame:
    """The documents whose text is in some language, with a missing ``lang`` filled in from the text.

    Learns from the documents' own labels. Rejects texts that are null, empty or
    without a letter. If no document has a label, the others stay and none gets one.
    All columns stay, and so do repeated rows; an empty table gives an empty result.
    """
    clashing = {c: f"_{c}" for c in documents.columns if c in ("lang_pred", "score")}
    found = identify_languages(documents.withColumnsRenamed(clashing), documents, **parameters)
    known = F.coalesce("lang", F.nullif("lang_pred", F.lit(UNKNOWN)))
    columns = [known.alias(c) if c == "lang" else F.col(clashing.get(c, c)).alias(c) for c in documents.columns]
    return found.where((F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}")).select(columns)
