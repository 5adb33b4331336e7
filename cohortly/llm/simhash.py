"""Near-duplicate documents by SimHash, with covering locality-sensitive hashing.

A document's 64-bit fingerprint takes the majority of each bit over the hashes
of its word shingles. Documents whose fingerprints differ in few bits are near
duplicates. To find every such pair without comparing all pairs, each
fingerprint is looked up under a family of bit masks built so that two
fingerprints within the radius agree on at least one mask (Pagh, "Locality-
Sensitive Hashing without False Negatives", 2016): bit positions carry
non-zero codes of ``radius + 1`` binary digits, and mask ``v`` keeps the
positions whose code has an odd number of ones in common with ``v``. Any
``radius`` codes leave some ``v`` orthogonal to all of them, so that mask hides
every differing bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortly.llm.components import connected_components
from cohortly.llm.storage import store

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 text as a signed 64-bit integer; 0 without words.

    ASCII letters are lower-cased and words are split at ASCII white space, as
    ``bytes`` does both; repeated shingles count each time.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j], HASH_SEED) for i, j in spans], dtype=">u8")
    # Count byte values at each of the eight positions, then the bits they hold.
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256, dtype=np.uint16)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    majority = (2 * counts > len(hashes)).astype(np.uint8)
    return int(np.packbits(majority.ravel()).view(">i8")[0])


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """Masks such that two numbers differing in at most ``radius`` bits agree under at least one."""
    codes = [1 + i % (2 ** (radius + 1) - 1) for i in range(bits)]
    return [
        sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2)
        for v in range(1, 2 ** (radius + 1))
    ]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def linked_in_bucket(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect exactly the fingerprints reachable from each other in one bucket.

    A search from each unreached fingerprint takes all that lie within the
    radius out of the remaining ones at once, so a dense group of near copies
    costs about its size, not its square, and yields one link per member.
    """
    links, left, queue = [], np.arange(len(prints)), []
    while left.size:
        if not queue:
            queue.append(int(left[0]))
            left = left[1:]
        at = queue.pop()
        near = np.bitwise_count(prints[left] ^ prints[at]) <= radius
        queue.extend(left[near].tolist())
        links.extend((at, other) for other in left[near].tolist())
        left = left[~near]
    return links


def _links(radius: int):
    """Links between neighbours in a stream sorted by bucket."""

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows = rows if rest is None else np.concatenate([rest, rows])
            new = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            last = new[-1] if new.size else 0
            yield found(rows[:last], np.concatenate(([0], new)))
            rest = rows[last:]
        if rest is not None:
            yield found(rest, np.array([0, len(rest)]))

    def found(rows: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
        ids = rows[:, 2]
        prints = ids.view(np.uint64)
        size = np.diff(edges)
        pairs = edges[:-1][size == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= radius]
        a, b = [ids[pairs]], [ids[pairs + 1]]
        for k in np.flatnonzero(size > 2):
            start = edges[k]
            links = linked_in_bucket(prints[start : edges[k + 1]], radius)
            if links:
                i, j = np.array(links).T + start
                a.append(ids[i])
                b.append(ids[j])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return buckets


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents(doc_id, text)``.

    ``fingerprint`` is 16 hexadecimal digits. ``component_id`` is the smallest
    doc_id reachable over fingerprints that differ in at most ``max_bits``
    bits, itself included. Null text counts as empty; texts without words
    share fingerprint zero. Repeated rows stay, and equal fingerprints are one
    node, so groups of copies cost one row each. A null doc_id never names a
    component, but its row links others; a component of such rows alone has a
    null component_id.
    """

    def prints_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([ids, pa.array(prints, pa.int64())], ["doc_id", "print"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    prints = store(rows.mapInArrow(prints_of, "doc_id long, print long"), "fingerprints")
    classes = store(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "fingerprint-classes")

    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(max_bits)])
    keys = classes.select("print", F.posexplode(masks).alias("mask", "bits"))
    keys = keys.select(F.col("mask").cast("long"), F.col("bits").bitwiseAND(F.col("print")).alias("key"), "print")
    sorted_keys = keys.repartition("mask", "key").sortWithinPartitions("mask", "key")
    links = sorted_keys.mapInArrow(_links(max_bits), "a long, b long")
    groups = connected_components(links)

    members = classes.join(groups, classes["print"] == groups["node"], "left")
    members = store(members.select("print", "first", F.coalesce("component", "print").alias("component")), "fingerprint-members")
    firsts = store(members.groupBy("component").agg(F.min("first").alias("component_id")), "fingerprint-firsts")
    named = store(members.join(firsts, "component").select("print", "component_id"), "fingerprint-components")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(documents: DataFrame, **parameters: int) -> DataFrame:
    """The documents with one left of each group of near duplicates: that with the smallest doc_id.

    All columns stay. Rows without an id belong to no group that could name
    one of them, so they all stay; of rows that repeat an id, one stays.
    """
    found = near_duplicates(documents, **parameters)
    firsts = found.where("doc_id = component_id").select("doc_id").distinct()
    kept = documents.where("doc_id is not null").join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(documents.columns).union(documents.where("doc_id is null"))
