"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node that has a link.

    ``links`` has two columns of one orderable type; loops, repeats and null ends are ignored.
    Each round points the larger neighbours of every node at its smallest neighbour, then each
    node's smaller neighbours likewise, until only stars remain. Rounds grow with the logarithm
    of the longest chain; a hub costs one row per neighbour, never a collected list. Every round
    is cut off with ``checkpoint()``, so a lost executor repeats one round at most.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    pairs = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    pairs, before = pairs.distinct().checkpoint(), None
    while (now := fingerprint(pairs)) != before:
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            pairs.select(F.col("low"), F.col("high")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = both.where("other > node").join(smallest, "node").select(
            F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(smallest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        pairs, before = small.union(smallest).distinct().checkpoint(), now
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        pairs.select("low", "low").distinct())


def fingerprint(pairs: DataFrame) -> tuple:
    """Equal for equal sets of pairs."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
