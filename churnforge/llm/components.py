"""Connected components of a graph of document links, by joins that shorten every path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every node of ``links`` (a, b; non-null).

    Each round first ties all larger neighbours of a node to its smallest one, then does the same among the smaller
    neighbours, until every node hangs on its component's smallest node. Links stay about as many as they were, and the
    rounds grow with the logarithm of the longest path. Both steps are an aggregate with partial sums and a
    join that Spark can split, so a node with very many links doesn't fill one task.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        """Each directed edge (a, b) with the smallest of a and its neighbours."""
        least = edges.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
        return edges.join(least, edges["a"] == least["node"]).drop("node")

    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = smallest(large)
        edges = materialize(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .union(small.select("a", F.col("least").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
