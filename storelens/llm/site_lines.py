"""Removal of boilerplate lines that many sites share.

A HyperLogLog sketch per line estimates on how many distinct sites it stands. Sketches merge while
lines are aggregated, so a line on every page costs no more than a rare one. Where an estimate lies
too near the threshold to be trusted, the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import read_table, saved

#: Sites from which on a line is boilerplate.
MIN_SITES = 8
#: log2 of the sketch's buckets; the estimate's standard error is about 1.6 %.
SKETCH_BITS = 12
#: Relative distance from the threshold within which sites are counted exactly (over six standard errors).
NEAR = 0.1


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """128-bit key of a line without its outer white space; null for a blank line."""
    trimmed = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(trimmed) > 0, F.unhex(F.md5(trimmed)))


def boilerplate_keys(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of lines that stand on at least `min_sites` distinct sites. `lines` has `key` and `site`."""
    spread = lines.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    spread = saved(spread.where(F.col("sites") >= min_sites * (1 - NEAR) - 1), "line-sites")
    sure = F.col("sites") > min_sites * (1 + NEAR) + 1
    near = lines.join(spread.where(~sure).select("key"), "key").select("key", "site").distinct()
    exact = near.groupBy("key").count().where(F.col("count") >= min_sites).select("key")
    return spread.where(sure).select("key").unionByName(exact)


def remove_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Every document without the lines that `min_sites` or more sites share.

    Returns doc_id, text, n_lines and n_removed, a row per input row; rows without an id come too,
    unchanged. A null text stays null. A document without a site counts for none.
    """
    docs = docs.select("doc_id", "text", F.col(site).cast("string").alias("site"))
    placed = docs.select("doc_id", "site", F.posexplode(F.transform(lines_of(F.col("text")), line_key)).alias("place", "key"))
    placed = saved(placed.where("key is not null"), "line-keys")
    shared = boilerplate_keys(placed.where("site is not null").select("key", "site"), min_sites)
    drop = placed.join(shared, "key", "left_semi").groupBy("doc_id").agg(F.collect_set("key").alias("drop"))
    lines = lines_of(F.col("text"))
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains(F.col("drop"), line_key(line)), F.lit(False)))
    return docs.join(drop, "doc_id", "left").select(
        "doc_id",
        F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size(lines).alias("n_lines"),
        F.when(F.col("drop").isNull(), 0).otherwise(F.size(lines) - F.size(kept)).alias("n_removed"),
    )


def document_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The whole document table without cross-site boilerplate; see `remove_shared_lines`."""
    return remove_shared_lines(read_table(spark, folder, "documents"))
