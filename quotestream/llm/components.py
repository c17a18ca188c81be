"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.session import checkpoint_root


def keep(frame: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder, so that losing an executor redoes nothing before it."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node with its lowest neighbour, itself included."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats and loops
    do not matter.  Returns ``node`` and ``component`` for every node linked to
    another one.  Each step hangs every node's neighbours on its
    lowest neighbour (first the higher ones, then the lower ones), so chains
    halve and the number of steps grows with the logarithm of their length.
    A node with very many links is only aggregated and joined, never gathered.
    """
    edges = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                              F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_lowest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = _lowest(large)
        small = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        edges = keep(small)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            ends = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(ends)
        state = now
