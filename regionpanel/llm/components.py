"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``links`` (``a, b``): root is the smallest node it can reach.

    Links are pulled towards the smallest neighbour, first of each node's larger neighbours, then of
    its smaller ones, until every node points at its root. That takes a number of rounds that grows
    with the logarithm of the longest chain. A node with very many links meets only one row (its
    smallest neighbour) in each join, so a join on a hot node can be split. Each round is written to
    the shared folder.
    """

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    edges = stored(edges.distinct(), "links")
    last, now = None, mark(edges)
    while now != last:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # A node that is its own minimum keeps its links; the others hand theirs on.
        larger = larger.where("a > b").distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.where("a > b").unionAll(smallest.select("a", F.col("low").alias("b"))).distinct(), "links")
        last, now = now, mark(edges)
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
