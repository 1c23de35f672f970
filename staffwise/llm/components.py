"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.frames import written


def _nearest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node next to them.

    ``larger`` looks at both ends of a link and moves the larger neighbours;
    otherwise each node moves itself and its smaller neighbours.
    """
    if larger:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free hashes that change when any link does."""
    link = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(link), F.bit_xor(link), F.sum(link.cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach.

    Rounds alternate between the two moves until the links form stars around
    the smallest nodes; their number grows with the logarithm of the longest
    chain. The minimum is an aggregation, so a node with very many links is
    summed by many tasks. Self-links and nulls are ignored.
    """
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = written(ends.where(F.col("a") != F.col("b")).distinct(), "component_links")
    before, now = None, _fingerprint(edges)
    while now != before:
        edges = written(_nearest(_nearest(edges, True), False), "component_links")
        before, now = now, _fingerprint(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
