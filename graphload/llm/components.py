"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphload.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (columns a, b), root being its component's smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours to the
    smallest node it knows, then its smaller ones.  Every component ends as a star around its
    root.  Minima are taken by partial aggregation and joins, so a node with very many neighbours
    is never gathered in one row.  Each round is checkpointed; a null node or a loop is ignored.
    """
    checkpoint_root(edges.sparkSession)
    order = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    now, before = order(edges).checkpoint(), None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        before = mark
        both = now.union(now.select("b", "a").toDF("a", "b"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = order(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        now = order(large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))).checkpoint()
