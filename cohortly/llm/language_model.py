"""Log-probability of texts under a word model, read by a weighted automaton with failure arcs.

Every word and every longer sequence of the training texts counts, so the model
grows with the corpus. A history gives each next word its own frequency there,
mixed with what the next shorter history says (MacKay and Peto, "A hierarchical
Dirichlet language model", 1995).

No task holds the whole model. Texts are dealt into groups of bounded size. Each
group sends its distinct sequences, as sorted and packed hashes, to be totalled
over all groups, and gets the totals back in the same order. From these it
builds the part of the automaton that its texts can reach: a state per history,
an arc per known next word, and a failure arc to the next shorter history. One
pass from left to right through a text then adds up its log-probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cohortly.llm.storage import held_out

ORDER = 3
# What a history's own counts are weighed against: so many occurrences of the next shorter one.
PRIOR = 32.0
ADDED = 0.1
END = b""
GROUP_BYTES = 8 << 20
# Enough for next to no two sequences to share a key, even among trillions; fewer bits pack better.
KEY_BITS = 52
_WORDS_AT_ONCE = 20_000
_PACKED = "range int, group int, keys binary, counts binary"


def words_of(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 text, with A-Z in lower case and split at ASCII white space, then the end token."""
    return [*(text or b"").lower().split(), END]


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, each text led by an end token too, and where each text starts."""
    found, starts = [], [0]
    for text in texts:
        words = [END, *words_of(text.as_py())]
        found.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
        starts.append(starts[-1] + len(words))
    return np.concatenate([np.zeros(0, np.uint64), *found]), np.array(starts)


def sequence_keys(words: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """A row per length up to ``order``: the key of the sequence that ends at each word; 0 where it would begin before the text.

    Keys of single words are odd, all others even.
    """
    place = np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))
    spare = np.uint64(64 - KEY_BITS)
    lowest = np.uint64(1) << spare
    second = lowest << np.uint64(1)
    keys = [words | lowest]
    for length in range(2, order + 1):
        x = np.zeros_like(words)
        x[1:] = keys[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + keys[-1][1:]
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        keys.append(np.where(place >= length - 1, (x ^ (x >> np.uint64(29))) & ~lowest | second, 0))
    return np.stack(keys) >> spare


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers with their bytes sorted by place, compressed."""
    numbers = numbers.astype(np.uint64, copy=False)
    return _compressor.compress(b"".join((numbers >> np.uint64(bits)).astype(np.uint8) for bits in range(0, 64, 8)))


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(_decompressor.decompress(data), np.uint8).reshape(8, -1)
    numbers = planes[0].astype(np.uint64)
    for i in range(1, 8):
        numbers |= planes[i].astype(np.uint64) << np.uint64(8 * i)
    return numbers


_compressor, _decompressor = zstandard.ZstdCompressor(1), zstandard.ZstdDecompressor()


def _range_ends(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of all possible keys ends in the sorted ``keys``."""
    return np.searchsorted(keys, np.array([(i << KEY_BITS) // ranges for i in range(ranges + 1)], np.uint64))


def _packed(words: np.ndarray, starts: np.ndarray, trains: np.ndarray, group: int, order: int, ranges: int) -> pa.RecordBatch:
    """Per range of keys, the distinct sequences in order, with their number in texts that train."""
    keys = sequence_keys(words, starts, order)
    # The last bit tells whether an occurrence counts. The leading end token is only a history.
    marked = keys << np.uint64(1) | np.repeat(trains.astype(np.uint64), np.diff(starts))
    marked[0, starts[:-1]] &= ~np.uint64(1)
    marked = np.sort(marked, axis=None)
    found = marked >> np.uint64(1)
    firsts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    distinct, counts = found[firsts], np.add.reduceat(marked & np.uint64(1), firsts)
    ends = _range_ends(distinct, ranges)
    # Ranges without keys are sent too, so that the group learns the size of each.
    parts = list(zip(ends, ends[1:]))
    columns = [
        pa.array(range(ranges), pa.int32()),
        pa.array([group] * ranges, pa.int32()),
        pa.array([pack(np.diff(distinct[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
        pa.array([pack(counts[a:b]) for a, b in parts], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["range", "group", "keys", "counts"])


def packed_sequences(texts: DataFrame, order: int, ranges: int) -> DataFrame:
    """The sequences of each group of ``texts(text, trains, group)``, packed by range of keys."""

    def counted(group: pa.Table) -> pa.Table:
        words, starts = read_words(group["text"].combine_chunks())
        return pa.Table.from_batches([_packed(words, starts, group["trains"].to_numpy(), group["group"][0].as_py(), order, ranges)])

    return texts.groupBy("group").applyInArrow(counted, _PACKED)


def totalled(sequences: DataFrame) -> DataFrame:
    """``(group, range, totals, tokens, different)``: for every group's sequences, in their order, the number in all texts that train.

    ``tokens`` and ``different`` count the range's tokens and distinct tokens in those texts.
    """

    def added(rows: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k.as_py()), dtype=np.uint64) for k in rows["keys"]]
        counts = np.concatenate([unpack(c.as_py()) for c in rows["counts"]])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, counts, len(distinct))
        ends = np.cumsum([0, *map(len, keys)]).tolist()
        found = [pack(totals[place[a:b]]) for a, b in zip(ends, ends[1:])]
        words = totals[distinct & np.uint64(1) == 1]
        sizes = {"tokens": [int(words.sum())] * len(keys), "different": [int((words > 0).sum())] * len(keys)}
        return pa.table({"group": rows["group"], "range": rows["range"], "totals": pa.array(found, pa.binary()), **sizes})

    return sequences.groupBy("range").applyInArrow(added, "group int, range int, totals binary, tokens long, different long")


class Automaton:
    """The states that some texts can reach, and their arcs.

    An arc leads from a state by its next word. A state without an arc for a word
    fails, at a cost, to the state of the next shorter history. States and arcs go by
    a place where their sequence occurs: ``length * size + place of its last word``.
    Places below ``size`` thus stand for the state without history. The arrays given
    have a row per length of sequences and a column per word of the texts: the
    sequence's number, whether training texts hold it, the chance of its last word
    after the others, and the cost of failing after it.
    """

    def __init__(self, ids: np.ndarray, known: np.ndarray, chances: np.ndarray, costs: np.ndarray):
        order, self.size = ids.shape
        longest, self.words = max(order - 1, 1), ids[0].tolist()
        step = int(ids.max()) + 2
        # Without a history, a state's number is 0.
        state = np.concatenate([np.zeros((1, self.size), np.int64), ids[:longest] + 1]) * step
        place, arcs = np.arange(self.size), {}
        following = [np.where(known[0] & (order > 1), self.size + place, place)]
        # Words that never occur in training lead from the first state back to it.
        arcs.update(zip(self.words, range(self.size)))
        for length in range(1, order):
            # Where a longer history has an arc for the word, no text takes this one.
            at = np.flatnonzero(known[length] if length + 1 == order else known[length] & ~known[length + 1])
            arcs.update(zip((state[length, at - 1] + ids[0, at]).tolist(), (length * self.size + at).tolist()))
            following.append(min(length + 1, longest) * self.size + place)
        self.arcs, self.states, self.after_end = arcs, state.ravel().tolist(), following[0]
        self.following, self.gains = np.concatenate(following).tolist(), np.log10(chances).ravel()
        self.costs = np.concatenate([np.zeros((1, self.size)), costs]).ravel()

    def traverse(self, start: int, end: int) -> float:
        """The log-probability of the text whose leading end token is word ``start``, read from left to right."""
        find, states, following = self.arcs.get, self.states, self.following
        state, taken, failed = int(self.after_end[start]), [], []
        for word in self.words[start + 1 : end]:
            while (arc := find(states[state] + word)) is None:
                failed.append(state)
                state -= self.size
            taken.append(arc)
            state = following[arc]
        return float(self.gains[taken].sum() + self.costs[np.array(failed, int)].sum())


def _scores(texts: pa.Array, ranges: pa.Table, order: int, prior: float) -> Iterator[tuple]:
    """Number of tokens, of known ones and of those in training, score by single words and score by the automaton, per text."""
    tokens, different = (sum(ranges[c].to_pylist()) for c in ("tokens", "different"))
    floor = tokens + ADDED * (different + 1)
    words, starts = read_words(texts)
    keys = sequence_keys(words, starts, order)
    distinct, place = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(distinct))
    ends = _range_ends(distinct, len(ranges))
    for number, data in zip(ranges["range"].to_pylist(), ranges["totals"]):
        totals[ends[number] : ends[number + 1]] = unpack(data.as_py())
    totals[distinct == 0] = 0
    ids = place.reshape(keys.shape)
    counts = totals[ids]
    chances = np.ones(counts.shape)
    chances[0] = (counts[0] + ADDED) / floor
    for length in range(1, order):
        chances[length, 1:] = (counts[length, 1:] + prior * chances[length - 1, 1:]) / (counts[length - 1, :-1] + prior)
    known, costs = counts > 0, np.log10(prior / (counts[: max(order - 1, 1)] + prior))

    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + _WORDS_AT_ONCE)) - 1)
        first, part = starts[low], slice(starts[low], starts[high])
        reached = Automaton(*(table[:, part] for table in (ids, known, chances, costs)))
        for a, b in zip(starts[low:high], starts[low + 1 : high + 1]):
            yield b - a - 1, known[0, a + 1 : b].sum(), tokens, np.log10(chances[0, a + 1 : b]).sum(), reached.traverse(a - first, b - first)
        low = high


def score_texts(
    documents: DataFrame, trains: Column, order: int = ORDER, prior: float = PRIOR, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """``documents``, without their text, with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows for which ``trains`` is true. Scores are log10
    probabilities of the whole text and its end: ``score`` by the model,
    ``base_score`` by single words. ``n_known`` counts tokens that occur in
    training. Null text counts as empty and has its end as only token. Without
    training rows all tokens are unknown and both scores are 0. Repeated rows
    stay; existing columns of the added names are replaced; an empty table gives
    an empty result. A text is always read whole, by one task.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = documents.drop(*added, "text")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-size // group_bytes))
    group = F.pmod(F.xxhash64(*documents.columns), F.lit(groups)).cast("int")
    texts = documents.select(
        F.struct(*kept.columns).alias("row"), F.col("text").cast("binary").alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"), group.alias("group")
    )

    def scored(group: pa.Table, ranges: pa.Table) -> pa.Table:
        found = list(_scores(group["text"].combine_chunks(), ranges, order, prior)) if len(group) else []
        columns = zip(*found) if found else [[]] * 5
        kinds = [pa.int64()] * 3 + [pa.float64()] * 2
        return pa.table({"row": group["row"], **{name: pa.array(map(kind_of(kind), column), kind) for name, kind, column in zip(added, kinds, columns)}})

    def kind_of(kind: pa.DataType) -> type:
        return int if pa.types.is_integer(kind) else float

    schema = StructType(
        [
            texts.schema["row"],
            StructField("n_tokens", LongType()),
            StructField("n_known", LongType()),
            StructField("train_tokens", LongType()),
            StructField("base_score", DoubleType()),
            StructField("score", DoubleType()),
        ]
    )
    # Both uses of the texts are grouped alike, so Spark shuffles them once.
    totals = totalled(packed_sequences(texts, order, groups))
    found = texts.groupBy("group").cogroup(totals.groupBy("group")).applyInArrow(scored, schema)
    return found.select("row.*", *added)


def evaluate_scores(documents: DataFrame) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``, learned from nine tenths of the documents."""
    return score_texts(documents.select("doc_id", held_out("doc_id", 10, 0).alias("held_out"), "text"), ~held_out("doc_id", 10, 0))
