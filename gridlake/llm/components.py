"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has the columns a and b; direction and repeats don't matter, and null ends are left out.
    Large-star and small-star steps alternate: each node's larger neighbours, then its smaller ones, are
    linked to the smallest of them, until every node hangs on its component's smallest node. That takes
    about log(n) rounds even for long chains. Each round is stored; a hub's links are joined, never collected.
    """
    def spread(edges: DataFrame, low: DataFrame) -> DataFrame:
        return edges.join(low, "node")

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    state = None
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        low = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
        large = (spread(both, low).where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        low = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = spread(large.select(F.col("a").alias("node"), F.col("b").alias("other")), low)
        edges = stored(small.select(F.col("other").alias("a"), F.col("low").alias("b"))
                       .union(low.select("node", "low")).where("a <> b").distinct(), "links")
        # The rounds end when the set of links stays the same; a count and a sum of hashes stand for it.
        previous, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == previous:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct())
