"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortly.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014): each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Rounds
    grow with the logarithm of the graph, not with its diameter. Links with a
    null end, links of a node to itself and repeated links change nothing; an
    empty table gives an empty result.
    """
    a, b = F.col("a"), F.col("b")
    edges = store(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        edges = _to_smallest(_to_smallest(both, larger=True), larger=False)
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.union(roots)


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    # The minima are stored, so that both sides of the join come straight from
    # files and a node with very many links is split over tasks.
    smallest = store(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "smallest")
    joined = edges.join(smallest, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.union(smallest.select("a", F.col("low").alias("b")))
    return store(moved.distinct(), "links")
