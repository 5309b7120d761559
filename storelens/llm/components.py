"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import saved


def connected(links: DataFrame) -> DataFrame:
    """`id` and `component`, the smallest node that it reaches, of every node that reaches a smaller one.

    `links` has columns a and b.

    Each step hangs a node's larger neighbours, then its smaller ones, under the smallest of them.
    Links only ever shrink to stars, and the steps grow with the logarithm of the longest chain.
    """
    links = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to"))
        larger = both.where("b > a").join(least, "a").select(F.col("to").alias("a"), "b").distinct()
        least = larger.groupBy("b").agg(F.min("a").alias("to"))
        smaller = larger.join(least, "b").select(F.explode(F.array("a", "b")).alias("b"), F.col("to").alias("a"))
        links = saved(smaller.where("a < b").select("a", "b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("component"))
        before = now
