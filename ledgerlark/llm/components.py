"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``: long) with the smallest node
    that it reaches: columns ``node``, ``component``.

    Each round first ties all larger neighbours of a node to its smallest
    neighbour, then the smaller ones. Links never grow in number, a hub's
    neighbours are never gathered in one row, and the rounds needed grow with
    the logarithm of the longest chain. Every round is written to shared
    storage, so a lost executor costs one round at most. Null ends and self
    links are ignored; an empty table gives an empty result.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs, state = stored(pairs, "links"), None
    while True:
        # every node with all its neighbours; each neighbour above the node moves to the smallest one
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # now every node has smaller neighbours only; they and the node move to the smallest one
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        pairs = stored(small.where("u <> v").distinct(), "links")
        now = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select("v", "v").distinct())
        state = now
