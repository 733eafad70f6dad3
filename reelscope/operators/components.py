"""Connected components of a graph of any size, by alternating star operations.

Every node first hands its larger neighbours to its smallest neighbour, then its
smaller ones; the two steps turn each component into a star around its smallest
node in a few rounds.  Steps are joins with one minimum per node, so a node with
very many neighbours is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.workspace import written


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (node, component) per node of ``edges`` (a, b), both of type long.

    ``component`` is the smallest node reachable.  Loops, repeated and reversed
    edges and rows with a null end are harmless; no edges give no rows.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = written(links.distinct(), "links"), None
    while (state := _fingerprint(links)) != before:
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _star(both, F.col("b") > F.col("a"), "large-star")
        links = _star(links, F.lit(True), "small-star")
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _star(links: DataFrame, moved: Column, name: str) -> DataFrame:
    """Link the ``moved`` neighbours of every node, and the node, to its minimum."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    pairs = links.join(least, "a").where(moved).select(F.col("b").alias("a"), F.col("least").alias("b"))
    pairs = pairs.union(least.select("a", F.col("least").alias("b"))).where("a <> b")
    return written(pairs.distinct(), name)


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.sum(mixed % (1 << 31)), F.bit_xor(mixed)).first())
