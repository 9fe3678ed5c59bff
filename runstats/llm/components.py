"""Connected components of links between rows, for links that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from runstats.session import cut_lineage


def _to_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest node among them and itself.

    With ``smaller_only``, to a node's smaller neighbours, and the node too;
    else to its larger ones.
    """
    near = links if smaller_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = near.join(least, "a").select("a", F.col("b").alias("v"), "m")
    if smaller_only:
        moved = tied.select("v", "m").unionByName(least.select(F.col("a").alias("v"), "m"))
    else:
        moved = tied.filter("v > a").select("v", "m")
    return moved.filter("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of a link; a component is named by its smallest node.

    Links are tied to ever smaller nodes until each node hangs directly on
    the smallest one it can reach, which takes few rounds even for long
    chains. Links with a null end or to the node itself are left out.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna().filter("a <> b")
    current = cut_lineage(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        current = cut_lineage(_to_smallest(_to_smallest(current, False), True))
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
