"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiroku.tables import checkpoint_base


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node each linked node can reach.

    ``links`` holds pairs of ids in any order, possibly repeated.  Every round
    points a node's larger neighbours, then its smaller ones, at its smallest
    neighbour; the rounds needed grow with the logarithm of the longest chain.
    Minima are aggregated before they are joined back, so a node with many links
    isn't gathered in one place.  Each round is checkpointed to the shared folder.
    """
    checkpoint_base(links.sparkSession)
    hi, lo = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    edges = links.select(hi, lo).filter("u <> v").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        joined = edges.join(least, "u")
        edges = (
            joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v")))
            .filter("u <> v").distinct().checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = now
