"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node in ``links`` (``a``, ``b``).

    Alternating star contraction: every node hands its larger neighbours, then
    its smaller ones, to the smallest it knows.  The number of rounds grows with
    the logarithm of the nodes, and the rows never exceed twice the links.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = stored(links.where("a != b").select(larger.alias("a"), smaller.alias("b")).distinct(), "links")
    before = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        joined = edges.join(least, "a")
        edges = stored(joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(least.select("a", "least")).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
