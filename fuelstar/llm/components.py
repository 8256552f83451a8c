"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelstar.llm.storage import stored


class Forest:
    """Union-find over any hashable ids; the smallest id of a tree is its root."""

    def __init__(self) -> None:
        self.parent: dict = {}

    def root(self, x):
        parent = self.parent
        top = parent.setdefault(x, x)
        while parent[top] != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    def join(self, a, b) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def edges(self) -> Iterable[tuple]:
        """One edge from each id that isn't a root to its root."""
        return ((x, top) for x in list(self.parent) if (top := self.root(x)) != x)


def _are_stars(links: DataFrame) -> bool:
    """Whether every ``a`` has one edge only, to a ``b`` that has no smaller neighbour itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return nodes.where("up > 1 or up > least").agg(F.count("*")).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node, component`` for every node of the edges ``a, b``; the component is its smallest node.

    Alternates two steps until every node points straight at the smallest one:
    each node hands its larger neighbours, then its smaller ones, to the smallest node it knows.  The
    number of turns grows with the logarithm of the longest path.  Each turn
    is stored in the shared folder; no list of nodes reaches the driver.
    Edges from a node to itself and NULL ends are left out.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(small.unionByName(low.withColumnRenamed("low", "b")).distinct(), "links")
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
