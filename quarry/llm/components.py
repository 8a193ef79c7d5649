"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sinks import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: every node of ``links`` (``a, b``) with the smallest node it is connected to.

    Alternates two rewirings that keep the components: neighbours above a node
    are tied to its smallest neighbour, then those below.  Chains shorten by half
    or better each time until every component is a star.  Links are only grouped
    by partial aggregates and joined, never gathered.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        # an order-free fingerprint tells when nothing moves any more
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(edges.select("v", "v").distinct())
        before = now
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.unionAll(lowest.select("u", F.col("m").alias("v"))).distinct(), "links")
