"""Connected components of a graph of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.sources.files import cut_lineage

def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it.

    The smallest nodes are written first: a join splits a node with very many
    neighbours over several tasks only if neither side was aggregated for it.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = cut_lineage(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
    return both.filter("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    moved = edges.join(least, "b").filter("a <> least").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return moved.union(least.select(F.col("least").alias("a"), "b")).distinct()


def connected_classes(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it is connected to.

    ``links`` has two columns of nodes, integers or text.  The links turn into stars
    around the smallest nodes in a number of passes that grows with the
    logarithm of the longest chain.  A node without links, or linked only to
    itself, has no row.  Returns ``node`` and ``class``.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = cut_lineage(links.filter(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())
    before = None
    while True:
        edges = cut_lineage(_small_star(_large_star(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("class")).union(
                edges.select(F.col("a").alias("node"), F.col("a").alias("class")).distinct()
            )
        before = now
