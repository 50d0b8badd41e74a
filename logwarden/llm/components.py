"""Connected components of links by alternating star contraction.

Every round replaces a node's links by links to its smallest neighbour, first
for the larger neighbours, then for the smaller ones, until each component is a
star around its smallest node.  The number of rounds grows with the logarithm
of the longest chain; a node's links are spread over tasks by skew joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.session import materialize


def _star(links: DataFrame) -> DataFrame:
    """Links (node, other) with ``least``, the smallest of the node and its others."""
    least = links.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    return links.join(least, "node")


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots; ``links`` has the long columns ``a`` and ``b``."""
    links = links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    stars, before = materialize(links.distinct(), "links"), None
    while True:
        # How many links there are and where they lead tells whether a round changed any.
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
        if now == before:
            return stars.select("node", F.col("other").alias("root"))
        before = now
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _star(both).filter(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _star(large.filter(F.col("node") != F.col("other")).distinct())
        joined = small.select("node", F.col("least").alias("other")).unionByName(
            small.filter(F.col("other") != F.col("least")).select(F.col("other").alias("node"), F.col("least").alias("other"))
        )
        stars = materialize(joined.distinct(), "links")
