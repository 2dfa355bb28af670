"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import stored


def components(edges: DataFrame, purpose: str) -> DataFrame:
    """Connected components of the links (a, b): columns node and component, its smallest node.

    Alternates two steps until nothing changes: link the larger neighbours of each node, then
    the smaller ones, to its smallest neighbour. Each step is an aggregation and a join on
    links, and their number grows with the logarithm of a component's length. Nodes without a
    link to another one don't appear.
    """
    down = lambda df: df.where("a > b").distinct()
    e = stored(down(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), purpose)
    state = None
    while True:
        both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = down(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.inline(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
        e = stored(down(small), purpose)
        now = e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(e.select(F.col("b").alias("node"), "b").distinct())
