"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from eventide.llm.scratch import stored


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the smallest node among u and its partners."""
    least = links.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (u, v); component is the smallest node reachable.

    Alternates the two star steps of Kiveris et al. (2014): each node hands its
    larger partners, then its smaller ones, on to the smallest node it knows.
    Every step is a grouped minimum and a join, so no component meets in one
    task, and a long chain takes a number of rounds that grows with its
    logarithm. Without links the result is empty.
    """
    links = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        star = _with_least(large)
        small = star.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        seen = Observation()
        links = small.unionByName(star.select("u", F.col("least").alias("v"))).distinct()
        links = stored(links.observe(seen, F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("sum")), "links")
        state = seen.get
        if state == before:
            break
        before = state
    own = links.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(own)
