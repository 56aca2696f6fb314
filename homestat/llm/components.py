"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestat.llm.learning import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, its smallest member, for every node of ``links`` (columns a, b).

    Each pass hangs the neighbours of every node under the smallest of them, first the larger ones and
    then the smaller ones, until the links form stars around the smallest nodes.  The number of passes
    grows with the logarithm of the graph's size, links never multiply, and each pass is written to the
    shared work folder.  Links of a node to itself give it a component of its own.
    """
    stars, before = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "components"), None
    while True:
        both = stars.union(stars.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = (both.where("b >= a").join(smallest, "a")
                  .select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct())
        below = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(below, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = saved(smaller.union(below.select("a", "least")).distinct(), "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
