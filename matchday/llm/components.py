"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the least of u and all its partners."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    return links.join(least, "u").withColumn("least", F.least("u", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (its least reachable node) of every node that has a link.

    `links` has columns a and b, in any direction, repeated or not. Alternates
    large-star and small-star steps, which hang all nodes of a component on its
    least node in a few rounds; no node's partners are ever gathered in a row,
    and each round is checkpointed.
    """
    stars = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct()
    stars, before = stars.checkpoint(), None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        small = _with_least(large.distinct())
        moved = small.select(F.col("v").alias("u"), F.col("least").alias("v"))
        kept = small.select("u", F.col("least").alias("v"))
        stars = moved.unionByName(kept).filter("u <> v").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = now
