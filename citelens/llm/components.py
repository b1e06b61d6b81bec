"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelens.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a long, b long``).

    The component is the smallest node that can be reached.  Rounds of large and small stars move
    links towards the smallest neighbour until each node hangs on its component alone, which takes
    about as many rounds as the logarithm of the longest path.  Each round is written to the
    shared folder; links of a busy node are never gathered, only their minimum is.
    """
    edges = stored(_ordered(links), "links")
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = stored(_small_star(_large_star(edges)), "links")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.unionByName(roots)


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return _ordered(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                                 F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _ordered(moved.unionByName(least.select("a", F.col("least").alias("b"))))
