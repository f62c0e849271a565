"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookdiff.llm.common import cut


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Two steps alternate until nothing changes: every node's larger neighbours are
    linked to its smallest one, then every node's smaller neighbours are. Chains
    halve in length each time, so long chains take few passes. The smallest
    neighbour comes from a partially aggregated minimum and is joined back, so a
    node with very many links is never gathered in one place. Links of a node to
    itself and null nodes are ignored.
    """
    links = cut(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a is not null and b is not null and a > b")
        .distinct()
    )
    before = None
    while (now := _digest(links)) != before:
        before = now
        links = cut(_to_smallest(_to_smallest(links, both_ways=True), both_ways=False))
    # By now every node but the smallest of its component has one link, to that one.
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours (``both_ways``: the larger; else the smaller) to its smallest."""
    pairs = links.union(links.select("b", "a")) if both_ways else links
    smallest = pairs.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = pairs.join(smallest, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(smallest)
    return moved.distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
