"""Connected components of a graph by alternating star steps.

Every step links each node's neighbours to the smallest one, so the edges
shrink to stars round the components' smallest members in a logarithmic number
of rounds.  A node of any degree costs one row per edge: minima are combined
before the shuffle and no neighbourhood is gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliocast.sources.sinks import materialize


def _linked_to_least(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest node among u and all its v."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").withColumn("m", F.least("u", "m"))


def _round(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = (_linked_to_least(both).where("v > u")
             .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    small = _linked_to_least(large)
    return (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(small.select("u", F.col("m").alias("v")))
            .where("u > v").distinct())


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of an edge that isn't its component's smallest.

    ``edges`` has two columns of one orderable type.  Loops, repeated edges and
    edges with a null end add nothing; no edges give no rows.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    stars = materialize(edges.where(a != b)
                        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state, stars = now, materialize(_round(stars))
