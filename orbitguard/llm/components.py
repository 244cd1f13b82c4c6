"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitguard.llm.store import saved


def connected(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) of every node of ``links`` (a, b): the smallest node it is connected with.

    Each round points a node's larger neighbours, and then itself and its
    smaller ones, to its smallest neighbour, until every link leads from a node
    to its component.  Rounds grow with the logarithm of a component's size;
    each is written to ``folder``, so a lost executor costs one round at most.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    pairs = saved(pairs, folder, "links")
    step, before = 0, None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        following = saved(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), folder, f"round-{step}")
        now = following.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        pairs, step = following, step + 1
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
