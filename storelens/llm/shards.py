"""Sharding by a hierarchical weighted hash tree.

A document descends from region to rack to shard. At each level every child draws
-ln(u) / weight from a hash of the document and the child, and the smallest draw wins, so a child
is chosen in proportion to its weight. A draw depends on nothing but its own child, so a changed
weight moves documents only into or out of the subtrees whose weights change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.tables import read_table, saved

#: Rows that one task numbers.
ROWS_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


def topology(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """`shards` equal shards in regions of equal size."""
    return [
        Shard(n, f"region {n // (racks_per_region * shards_per_rack)}", f"rack {n // shards_per_rack}")
        for n in range(shards)
    ]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own.

    No older subtree changes its weight, so documents move only into the new shard.
    """
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(number, f"region of {number}", f"rack of {number}", weight)]


def _choose(key: Column, parent: Column, children: dict[str, dict[str, float]]) -> Column:
    """The child of `parent` with the smallest draw."""
    options = F.create_map(
        *[
            x
            for name, below in children.items()
            for x in (F.lit(name), F.array(*[F.struct(F.lit(c).alias("name"), F.lit(w).alias("weight")) for c, w in below.items()]))
        ]
    )

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11)
        return F.struct((-F.log((bits + 0.5) / float(1 << 53)) / child["weight"]).alias("draw"), child["name"].alias("name"))

    return F.array_min(F.transform(F.element_at(options, parent), draw))["name"]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """Number of the shard that a key descends to. A null key is a key like any other."""
    regions: dict[str, float] = {}
    racks: dict[str, dict[str, float]] = {}
    leaves: dict[str, dict[str, float]] = {}
    for s in tree:
        if s.weight <= 0:
            continue
        regions[s.region] = regions.get(s.region, 0.0) + s.weight
        racks.setdefault(s.region, {})[s.rack] = racks.get(s.region, {}).get(s.rack, 0.0) + s.weight
        leaves.setdefault(s.rack, {})[str(s.number)] = s.weight
    key = F.coalesce(key.cast("string"), F.lit(""))
    region = _choose(key, F.lit("all"), {"all": regions})
    return _choose(key, _choose(key, region, racks), leaves).cast("int")


def number_within(rows: DataFrame, group: str, order: list[str], rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add `slot`, which numbers the rows of each group from 0 without gaps.

    Groups are cut into buckets by a hash of the first order column. Each bucket is numbered on its
    own and starts where the buckets before it end, so no task sorts a whole group.
    """
    buckets = max(1, -(-rows.count() // rows_per_bucket))
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.col(order[0])), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_bucket")
        .count()
        .select(group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (
        rows.withColumn("slot", F.row_number().over(within).cast("long") - 1)
        .join(starts, [group, "_bucket"])
        .withColumn("slot", F.col("slot") + F.col("_start"))
        .drop("_bucket", "_start")
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, and its shard once one more is added.

    Returns doc_id, size (UTF-8 bytes plus 1; 1 for a null text), text_crc32 (of an empty text if
    null), law (`key`: id and shard count alone decide), shard, slot and grown_shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    tree = topology(shards)
    placed = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown(tree)).alias("grown_shard"),
    )
    numbered = number_within(saved(placed, "shards"), "shard", ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
