"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlab.session import materialize

#: Edges for which a task is worth the files it writes; only partitions with fewer are put together.
EDGES_PER_TASK = 10_000


def joined(edges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same components with one edge for each node, to the smallest node of its component."""
    above: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := above.setdefault(x, x)) != x:
            above[x] = above[up]
            x = up
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        above[max(a, b)] = min(a, b)
    return [(x, root(x)) for x in above if root(x) != x]


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """Label each node of the links (a, b) with the smallest node it can reach.

    Returns (node, component), one row per node that has a link to another node.
    Nodes are attached to their smallest neighbour, alternately over larger and smaller
    neighbours, until only stars are left; that takes about as many passes as the
    logarithm of the longest path.  Minima are aggregated before they are shuffled and
    joined back, so a node with very many links is spread over tasks.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    seen = None
    while (now := _fingerprint(edges)) != seen:
        seen = now
        tasks = 1 + now[0] // EDGES_PER_TASK  # passes never add edges
        edges = edges.coalesce(tasks)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        edges = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).coalesce(tasks)
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(least, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("low").alias("b"))).coalesce(tasks)
        edges = materialize(moved.distinct().coalesce(tasks))
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
