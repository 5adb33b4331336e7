"""Nearest neighbours by inner product, from products of small integers that rule out nearly all pairs.

Vectors are rounded to 8-bit integers with a scale of their own. Queries and
candidates meet in blocks, and one matrix product of the integers estimates all
inner products of a block. The length of what rounding took away bounds each
estimate's error, so a pair whose best possible product lies below the worst
possible one of enough others is out for certain. The pairs left are computed
from the original vectors in double precision, and the sorted lists of all
blocks are merged by a heap. No neighbour is missed.
"""

from __future__ import annotations

import heapq
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortly.llm.storage import store

NEIGHBOURS = 20
QUERY_BLOCK = 20_000
CANDIDATE_BLOCK = 100_000
_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 500, 4_000
_PAIRS_AT_ONCE = 100_000


def usable(vector: str) -> Column:
    """Whether a vector has a component other than zero and none that is null or not finite."""
    finite = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, each vector's scale, and the lengths of the rounded vector and of what rounding took away."""
    scale = np.maximum(np.abs(x).max(axis=1, keepdims=True) / 127, np.finfo(float).tiny)
    whole = np.rint(x / scale)
    rounded = whole * scale
    return whole.astype(np.int8), scale[:, 0], np.linalg.norm(rounded, axis=1), np.linalg.norm(x - rounded, axis=1)


def estimates(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of quantised vectors and the largest possible error of each."""
    (a, a_scale, a_length, a_lost), (b, b_scale, b_length, b_lost) = left, right
    # Sums of 8-bit products are exact in single precision up to 1,040 components.
    kind = np.float32 if a.shape[1] <= 1040 else np.float64
    near = (a.astype(kind) @ b.astype(kind).T) * a_scale[:, None] * b_scale
    error = np.outer(a_length, b_lost) + np.outer(a_lost, b_length + b_lost)
    # Room for the rounding of these few operations themselves.
    return near, error + 1e-9 * np.outer(a_length + a_lost, b_length + b_lost)


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """``(query, place, score)`` of each query's ``k`` nearest rows of ``x``, best first; rows with the query's id don't count."""
    asked = quantised(queries)
    worst = np.full((len(queries), k), -np.inf)
    q, n, best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for low in range(0, len(x), _CANDIDATES_AT_ONCE):
        part = slice(low, low + _CANDIDATES_AT_ONCE)
        near, error = estimates(asked, quantised(x[part]))
        near[query_ids[:, None] == ids[part]] = -np.inf
        worst = np.concatenate([worst, near - error], axis=1)
        worst = -np.partition(-worst, k - 1, axis=1)[:, :k]
        limit = worst.min(axis=1)
        possible = near + error
        new_q, new_n = np.nonzero((possible >= limit[:, None]) & (near > -np.inf))
        old = best >= limit[q]
        q, n, best = np.concatenate([q[old], new_q]), np.concatenate([n[old], new_n + low]), np.concatenate([best[old], possible[new_q, new_n]])
    score = np.zeros(len(q))
    for low in range(0, len(q), _PAIRS_AT_ONCE):
        part = slice(low, low + _PAIRS_AT_ONCE)
        score[part] = np.einsum("ij,ij->i", queries[q[part]], x[n[part]])
    order = np.lexsort([ids[n], -score, q])
    q, n, score = q[order], n[order], score[order]
    first = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[first], n[first], score[first]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    query_block: int = QUERY_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of ``vectors`` nearest to each row of ``queries``.

    Both tables have ``vec_id`` and ``embedding``, of one length. Nearest means
    the largest inner product; ties go to the smaller vec_id, and rows with the
    query's own vec_id don't count. A query with fewer candidates gets them
    all. Rows without an id, and vectors that are null, empty, zero or hold
    null or non-finite components, take no part on either side. Rows repeated
    with id and vector count once. Other columns are ignored, and empty tables
    give an empty result.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long"), "embedding")
        return rows.where(usable("embedding") & F.col("vec_id").isNotNull()).dropDuplicates()

    # Of equal vectors, only those with the smallest ids can be among the nearest; one may be the query itself.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    candidates = prepared(vectors).withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    at = F.monotonically_increasing_id().alias("at")
    candidates = store(candidates.select("*", at), "neighbour-candidates")
    asked = store(prepared(queries).select("*", at), "neighbour-queries")
    query_blocks, blocks = (max(1, -(-t.count() // size)) for t, size in ((asked, query_block), (candidates, candidate_block)))

    def tiles(own: str, count: int, other: str, others: int, is_query: bool) -> list[Column]:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return ["vec_id", "embedding", "at", F.lit(is_query).alias("is_query"), F.pmod("at", F.lit(count)).cast("int").alias(own), every]

    left = asked.select(*tiles("query_block", query_blocks, "block", blocks, True))
    right = candidates.select(*tiles("block", blocks, "query_block", query_blocks, False))

    def search(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"].to_numpy()
        ids, at = tile["vec_id"].to_numpy(), tile["at"].to_numpy()
        x = tile["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        asked, own, others = x[is_query], ids[is_query], (x[~is_query], ids[~is_query])
        lows = range(0, len(asked), _QUERIES_AT_ONCE)
        found = [nearest_in_block(asked[low : low + _QUERIES_AT_ONCE], own[low : low + _QUERIES_AT_ONCE], *others, k) for low in lows]
        q = np.concatenate([np.zeros(0, np.int64), *(q + low for low, (q, _, _) in zip(lows, found))])
        n = np.concatenate([np.zeros(0, np.int64), *(n for _, n, _ in found)])
        score = np.concatenate([np.zeros(0), *(score for _, _, score in found)])
        ends = np.searchsorted(q, np.arange(is_query.sum() + 1)).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(-score), pa.array(ids[~is_query][n])], ["far", "vec_id"])
        return pa.table({"at": at[is_query], "query_id": ids[is_query], "found": pa.ListArray.from_arrays(pa.array(ends), pairs)})

    kind = "array<struct<far: double, vec_id: long>>"
    found = left.unionByName(right).groupBy("query_block", "block").applyInArrow(search, f"at long, query_id long, found {kind}")

    @F.arrow_udf(kind)
    def merged(lists: pa.Array) -> pa.Array:
        pairs = [[[(p["far"], p["vec_id"]) for p in one] for one in some] for some in lists.to_pylist()]
        best = [[{"far": far, "vec_id": v} for far, v in islice(heapq.merge(*some), k)] for some in pairs]
        return pa.array(best, pa.list_(pa.struct([("far", pa.float64()), ("vec_id", pa.int64())])))

    found = found.groupBy("at", "query_id").agg(F.collect_list("found").alias("lists"))
    ranked = found.select("query_id", F.posexplode(merged("lists")).alias("place", "pair"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "pair.vec_id", (-F.col("pair.far")).alias("score"))
