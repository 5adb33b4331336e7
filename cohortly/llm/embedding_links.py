"""Near-duplicate embeddings through a robust-pruned flat graph.

Vectors of a label are dealt into small overlapping cluster shards. Each shard
gets a graph whose edges lead to near vectors in different directions (Subramanya
et al., "DiskANN", 2019), and the edge lists of a vector from all its shards are
united. That makes one graph of the label, or of each of its large parts if it
doesn't fit into one task. A greedy search walks through it from medoids and from
the vector itself, and once it meets vectors in range, it goes on from all of
them until no new one turns up. Every link is checked in double precision. A
sample of the vectors is compared with all others; labels in which too many of
its links are missing are searched again with more overlap between the parts,
and compared in full if that doesn't help.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortly.llm.components import connected_components
from cohortly.llm.storage import store

MIN_COSINE = 0.93
CLUSTER_VECTORS = 1000
MAX_CLUSTERS = 20_000
SEARCH_VECTORS = 20_000
OVERLAP = 4
MIN_RECALL = 0.99
RECALL_VECTORS = 2000
BLOCK_VECTORS = 4000
SEARCHES = 3
EDGES, CANDIDATES, FAR_CANDIDATES, SLACK = 16, 48, 16, 1.2
MEDOIDS, ENTRIES = 8, 512
_QUERIES_AT_ONCE, _ROWS_AT_ONCE = 64, 500


def unit_vectors(rows: pa.Array) -> np.ndarray:
    """The vectors in double precision, scaled to length 1."""
    x = np.asarray(rows.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(rows), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def build_graph(x: np.ndarray) -> np.ndarray:
    """Up to ``EDGES`` neighbours of each vector, as places in ``x``; unused ones are -1.

    Candidates are the nearest vectors and some spread over the whole shard.
    The nearest becomes an edge and rules out those that lie clearly closer to
    it than to the vector itself; then the nearest one left, and so on.
    """
    n = len(x)
    close = (x @ x.T).astype(np.float32)
    np.fill_diagonal(close, -2)
    nearest = np.argpartition(-close, min(CANDIDATES, n - 1), axis=1)[:, :CANDIDATES]
    far = (np.arange(n)[:, None] + np.linspace(1, max(n - 1, 1), FAR_CANDIDATES).astype(int)) % n
    options = np.concatenate([nearest, far], axis=1)
    apart = 1 - np.take_along_axis(close, options, axis=1)
    left = options != np.arange(n)[:, None]
    edges, each = np.full((n, EDGES), -1), np.arange(n)
    for step in range(EDGES):
        pick = np.where(left, apart, np.inf).argmin(axis=1)
        chosen, open_ = options[each, pick], left[each, pick]
        edges[open_, step] = chosen[open_]
        left &= SLACK * (1 - close[chosen[:, None], options]) > apart
        left &= options != chosen[:, None]
    return edges


def medoids(x: np.ndarray, n: int = MEDOIDS) -> list[int]:
    """Central vectors that lie apart: the one nearest to the mean, then each time that farthest from all chosen."""
    chosen = [int((x @ x.mean(axis=0)).argmax())]
    near = x @ x[chosen[0]]
    while len(chosen) < min(n, len(x)):
        chosen.append(int(near.argmin()))
        near = np.maximum(near, x @ x[chosen[-1]])
    return chosen


def search_range(x: np.ndarray, edges: np.ndarray, queries: np.ndarray, own: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """``(query, place)`` pairs with a cosine of at least ``min_cosine``.

    ``own`` is a query's place in ``x``, or -1 if it is not part of it; the walk
    also starts there, or else from the nearest of ``ENTRIES`` vectors spread over
    ``x``. A round follows the edges of every vector in range and
    of those that came nearer to the query than any before.
    """
    found_q, found_n = [], []
    starts, entries = np.array(medoids(x)), np.linspace(0, len(x) - 1, min(ENTRIES, len(x))).astype(int)
    for low in range(0, len(queries), _QUERIES_AT_ONCE):
        part, mine = queries[low : low + _QUERIES_AT_ONCE], own[low : low + _QUERIES_AT_ONCE]
        seen = np.zeros((len(part), len(x)), bool)
        seen[:, starts] = True
        seen[np.flatnonzero(mine >= 0), mine[mine >= 0]] = True
        if (mine < 0).any():
            close = part[mine < 0] @ x[entries].T
            nearest = np.argpartition(-close, min(MEDOIDS, len(entries) - 1), axis=1)[:, :MEDOIDS]
            seen[np.flatnonzero(mine < 0)[:, None], entries[nearest]] = True
        q, n = np.nonzero(seen)
        best = np.full(len(part), -2.0)
        while len(q):
            cosine = np.einsum("ij,ij->i", part[q], x[n])
            near = cosine >= min_cosine
            found_q.append(q[near] + low)
            found_n.append(n[near])
            nearer = cosine > best[q]
            np.maximum.at(best, q, cosine)
            follow = near | nearer
            ahead = edges[n[follow]]
            known = seen.copy()
            ahead_q = np.repeat(q[follow], ahead.shape[1])[ahead.ravel() >= 0]
            seen[ahead_q, ahead[ahead >= 0]] = True
            q, n = np.nonzero(seen & ~known)
    return np.concatenate([np.zeros(0, int), *found_q]), np.concatenate([np.zeros(0, int), *found_n])


def _with_clusters(classes: DataFrame, cluster_vectors: int, overlap: int) -> DataFrame:
    """``classes`` once per cluster that holds the vector, with ``cluster`` and ``home``, true for the nearest one."""
    sizes = classes.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") > 2 * cluster_vectors)
    total = sizes.agg(F.sum("n")).first()[0] or 0
    # Clusters over all labels stay within MAX_CLUSTERS, which bounds the broadcast; shards beyond a block are split.
    each = F.ceil(F.col("n") / max(cluster_vectors, total / MAX_CLUSTERS))
    ranked = classes.join(sizes, "label").withColumn("rank", F.xxhash64("node"))
    cells = ranked.groupBy("label", F.pmod("rank", each).alias("cell")).agg(F.min_by("embedding", "rank").alias("centre"))
    centres: dict[int, list] = {}
    for label, centre in cells.select("label", "centre").collect():
        centres.setdefault(label, []).append(centre)
    units = {label: unit_vectors(pa.array(found, pa.list_(pa.float32()))) for label, found in centres.items()}
    shared = classes.sparkSession.sparkContext.broadcast(units)

    @F.arrow_udf("array<int>")
    def nearest(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        labels, found = labels.to_numpy(zero_copy_only=False), np.empty(len(labels), object)
        for label in np.unique(labels).tolist():
            at = np.flatnonzero(labels == label)
            if label not in shared.value:
                found[at] = [np.zeros(1, np.int32)] * len(at)
                continue
            centres = shared.value[label]
            for low in range(0, len(at), _ROWS_AT_ONCE):
                some = at[low : low + _ROWS_AT_ONCE]
                close = unit_vectors(vectors.take(pa.array(some))) @ centres.T
                best = np.argpartition(-close, min(overlap, len(centres)) - 1, axis=1)[:, :overlap]
                order = np.argsort(-np.take_along_axis(close, best, axis=1), axis=1)
                found[some] = list(np.take_along_axis(best, order, axis=1).astype(np.int32))
        return pa.array(found, pa.list_(pa.int32()))

    placed = classes.select("*", F.posexplode(nearest("label", "embedding")).alias("_rank", "cluster"))
    return placed.withColumn("home", F.col("_rank") == 0).drop("_rank")


def _in_blocks(placed: DataFrame, block_vectors: int) -> DataFrame:
    """``placed`` with the number of ``blocks`` of its shard, one for all but the largest, and the ``block`` it is in."""
    blocks = placed.groupBy("label", "cluster").agg(F.ceil(F.count("*") / block_vectors).cast("int").alias("blocks"))
    return placed.join(blocks, ["label", "cluster"]).withColumn("block", F.pmod(F.xxhash64("node", "cluster"), "blocks").cast("int"))


def label_graph(classes: DataFrame, cluster_vectors: int, overlap: int, block_vectors: int) -> DataFrame:
    """``(node, edges)``: for every vector its neighbours in the graphs of all its shards."""

    def edges_of(shard: pa.Table) -> pa.Table:
        ids = shard["node"].to_numpy()
        edges = build_graph(unit_vectors(shard["embedding"].combine_chunks())) if len(ids) > 1 else np.full((1, 1), -1)
        lists = [ids[row[row >= 0]] for row in edges]
        return pa.table({"node": ids, "edges": pa.array(lists, pa.list_(pa.int64()))})

    placed = _in_blocks(store(_with_clusters(classes, cluster_vectors, overlap), "embedding-shards"), block_vectors)
    edges = placed.groupBy("label", "cluster", "block").applyInArrow(edges_of, "node long, edges array<long>")
    return store(edges.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges")), "embedding-graph")


def _places(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted id in ``ids``, -1 if it isn't there."""
    order = np.argsort(ids)
    at = order[np.minimum(np.searchsorted(ids, wanted, sorter=order), len(ids) - 1)]
    return np.where(ids[at] == wanted, at, -1)


def near_links(classes: DataFrame, graph: DataFrame, min_cosine: float, search_vectors: int, overlap: int, in_full: bool = False) -> DataFrame:
    """``(label, node, linked, root)`` per vector and block searched: rows in range, and a vector it is connected to there.

    ``in_full`` compares all vectors of a label instead of walking through its graph.
    """
    placed = classes.withColumn("cluster", F.lit(0)).withColumn("home", F.lit(True)) if in_full else _with_clusters(classes, search_vectors, overlap)
    placed = _in_blocks(store(placed, "embedding-parts"), 2 * overlap * search_vectors)

    # A block of a part's vectors is searched for each block of the vectors at home there.
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    fields = ["label", "cluster", "node", "embedding", "copies"]
    nodes = placed.join(graph, "node").select(*fields, "edges", "block", others.alias("of"))
    no_edges = F.lit(None).cast("array<long>").alias("edges")
    queries = placed.where("home").select(*fields, no_edges, others.alias("block"), F.col("block").alias("of"))

    def search(rows: pa.Table) -> pa.Table:
        is_node = rows["edges"].is_valid().to_numpy()
        ids, copies, x = rows["node"].to_numpy(), rows["copies"].to_numpy(), unit_vectors(rows["embedding"].combine_chunks())
        node_ids, query_ids = ids[is_node], ids[~is_node]
        if not len(node_ids) or not len(query_ids):
            return pa.table({"label": rows["label"].filter(pa.array(~is_node)), "node": query_ids, "linked": np.zeros(len(query_ids), np.int64), "root": query_ids})
        own = _places(node_ids, query_ids)
        if in_full:
            found = [np.nonzero(x[~is_node][low : low + _QUERIES_AT_ONCE] @ x[is_node].T >= min_cosine) for low in range(0, len(query_ids), _QUERIES_AT_ONCE)]
            q = np.concatenate([part + i * _QUERIES_AT_ONCE for i, (part, _) in enumerate(found)])
            n = np.concatenate([part for _, part in found])
        else:
            q, n = search_range(x[is_node], _edge_table(rows["edges"].filter(pa.array(is_node)).combine_chunks(), node_ids), x[~is_node], own, min_cosine)
        other = own[q] != n
        q, n = q[other], n[other]
        linked = np.bincount(q, copies[is_node][n], len(query_ids)).astype(np.int64)
        return connected(rows["label"][0].as_py(), node_ids, query_ids, q, n, linked)

    def connected(label: int, node_ids: np.ndarray, query_ids: np.ndarray, q: np.ndarray, n: np.ndarray, linked: np.ndarray) -> pa.Table:
        # One link per vector joins what is connected in this block, instead of all its pairs.
        every, place = np.unique(np.concatenate([query_ids, node_ids]), return_inverse=True)
        a, b, root = place[q], place[len(query_ids) + n], np.arange(len(every))
        while True:
            lower = root.copy()
            np.minimum.at(lower, a, root[b])
            np.minimum.at(lower, b, root[a])
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        count = np.zeros(len(every), np.int64)
        count[place[: len(query_ids)]] = linked
        return pa.table({"label": np.full(len(every), label), "node": every, "linked": count, "root": every[root]})

    schema = "label long, node long, linked long, root long"
    return nodes.union(queries).groupBy("label", "cluster", "block", "of").applyInArrow(search, schema)


def _edge_table(lists: pa.ListArray, ids: np.ndarray) -> np.ndarray:
    """Edges as places in ``ids``, a row per vector; unused ones and those that lead elsewhere are -1."""
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    column = np.arange(len(row)) - np.searchsorted(row, row)
    edges = np.full((len(lists), int(column.max(initial=0)) + 1), -1)
    edges[row, column] = _places(ids, lists.flatten().to_numpy())
    return edges


def link_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    cluster_vectors: int = CLUSTER_VECTORS,
    overlap: int = OVERLAP,
    block_vectors: int = BLOCK_VECTORS,
    search_vectors: int = SEARCH_VECTORS,
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``embeddings(vec_id, embedding, label)``.

    Vectors with equal labels link if their cosine is at least ``min_cosine``.
    ``component_id`` is the smallest vec_id reachable by links, and ``kept``
    marks the row that has it. Equal vectors are one node of the graph with a
    number of copies. Rows with a null id or label, and vectors that are null,
    empty, zero or hold null or non-finite components, link with nothing; rows
    with the same id but other vectors are vectors of their own. All vectors of a
    label need the same length. A label of up to twice ``search_vectors`` vectors is
    searched as a whole, larger ones in parts; a vector is first put into the
    ``overlap`` nearest parts, and into twice as many each time fewer than
    ``MIN_RECALL`` of a sample's links were found. After ``SEARCHES`` times, or if the
    label was searched as a whole, its vectors are all compared.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"), F.col("label").cast("long"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    usable = finite & F.exists("embedding", lambda v: v != 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    usable = F.coalesce(usable, F.lit(False))
    classes = rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    classes = store(classes.withColumn("node", F.monotonically_increasing_id()), "embedding-classes")

    graph = label_graph(classes, cluster_vectors, overlap, block_vectors)
    left, found = classes, []
    for search in range(1, SEARCHES + 1):
        links = store(near_links(left, graph, min_cosine, search_vectors, overlap * 2 ** (search - 1)), "embedding-links")
        poor = store(_poorly_found(left, links, min_cosine), "embedding-labels")
        found.append(links.join(poor, "label", "left_anti"))
        if poor.isEmpty():
            break
        # More overlap helps only labels that were searched in parts.
        compared = poor.where((F.col("size") <= 2 * search_vectors) | F.lit(search == SEARCHES))
        in_full = near_links(left.join(compared, "label", "left_semi").select(left.columns), graph, min_cosine, search_vectors, overlap, in_full=True)
        found.append(store(in_full, "embedding-links"))
        left = left.join(poor.join(compared, "label", "left_anti"), "label", "left_semi").select(left.columns)
    found = reduce(DataFrame.union, found)

    linked = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = classes.join(linked, "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = store(named.select("label", "embedding", "vec_id", "component", (F.col("linked") + F.col("copies") - 1).alias("n_links")), "embedding-components")
    smallest = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = named.join(smallest, "component").select("label", "embedding", "n_links", "component_id")
    members = rows.where(usable).join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return members.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _poorly_found(classes: DataFrame, links: DataFrame, min_cosine: float) -> DataFrame:
    """``(label, size)`` of those in which fewer than ``MIN_RECALL`` of a sample's links were found."""
    total = classes.count()
    every = max(1, total // RECALL_VECTORS)
    asked = store(classes.where(F.pmod(F.xxhash64("node"), F.lit(every)) == 0), "recall-queries")
    wanted = _true_links(asked, classes, min_cosine, max(16, total // 20_000))
    counted = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    shares = wanted.join(counted, "node").groupBy("label").agg(F.sum(F.least("linked", "wanted")).alias("met"), F.sum("wanted").alias("all"))
    sizes = classes.groupBy("label").agg(F.count("*").alias("size"))
    return shares.where(F.col("met") < MIN_RECALL * F.col("all")).join(sizes, "label").select("label", "size")


def _true_links(asked: DataFrame, classes: DataFrame, min_cosine: float, n_blocks: int) -> DataFrame:
    """``(label, node, wanted)``: links of the vectors asked for to other classes, by comparing with all of them in blocks."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"label": pa.array([], pa.int64()), "node": pa.array([], pa.int64()), "wanted": pa.array([], pa.int64())})
        near = unit_vectors(left["embedding"].combine_chunks()) @ unit_vectors(right["embedding"].combine_chunks()).T >= min_cosine
        near &= left["node"].to_numpy()[:, None] != right["node"].to_numpy()
        return pa.table({"label": left["label"], "node": left["node"], "wanted": near @ right["copies"].to_numpy()})

    blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    left = asked.select("label", "node", "embedding", blocks.alias("block")).groupBy("label", "block")
    right = classes.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(n_blocks)).cast("int")).groupBy("label", "block")
    found = left.cogroup(right).applyInArrow(compare, "label long, node long, wanted long")
    return found.groupBy("label", "node").agg(F.sum("wanted").alias("wanted"))


def link_recall(embeddings: DataFrame, links: DataFrame, min_cosine: float = MIN_COSINE, every: int = 100, n_blocks: int = 16) -> float:
    """Share of the true links of vectors with an id divisible by ``every`` that ``links(vec_id, n_links)`` counts.

    These vectors are compared with all others, in blocks, by plain
    multiplication. 1.0 if they have no links.
    """
    usable = "label is not null and vec_id is not null and exists(embedding, v -> v != 0) and forall(embedding, v -> v is not null and abs(v) < double('inf'))"
    rows = embeddings.where(usable).select("vec_id", "embedding", "label")
    asked = store(rows.where(F.col("vec_id") % every == 0), "recall-queries")

    def compare(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"vec_id": pa.array([], pa.int64()), "wanted": pa.array([], pa.int64())})
        near = unit_vectors(left["embedding"].combine_chunks()) @ unit_vectors(right["embedding"].combine_chunks()).T >= min_cosine
        return pa.table({"vec_id": left["vec_id"], "wanted": near.sum(axis=1)})

    blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    left = asked.withColumn("block", blocks).groupBy("label", "block")
    right = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")).groupBy("label", "block")
    wanted = left.cogroup(right).applyInArrow(compare, "vec_id long, wanted long").groupBy("vec_id").agg((F.sum("wanted") - 1).alias("wanted"))
    found, all_links = wanted.join(links, "vec_id").agg(F.sum(F.least("n_links", "wanted")), F.sum("wanted")).first()
    return found / all_links if all_links else 1.0
