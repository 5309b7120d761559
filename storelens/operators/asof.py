"""As-of lookup: what was already known at the time of each fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_last_known(facts: DataFrame, at: str, updates: DataFrame, known_from: str, update: Column, key: str, slice_hours: int = 24) -> DataFrame:
    """Add `known` to each fact: the greatest `update` of its key with `known_from` not after `at`; else null.

    `update` is a struct of columns of `updates`, ordered by its fields. Time is cut into slices, and each task sorts one key's
    rows of one slice, so a busy key is spread over as many tasks as there are slices. What earlier
    slices knew is one row per key and slice, found from the updates alone.
    """

    def slice_of(time: str) -> Column:
        return F.floor(F.unix_seconds(F.col(time)) / F.lit(slice_hours * 3600))

    known = updates.where(F.col(known_from).isNotNull()).select(
        F.col(key).alias("_key"), F.col(known_from).alias("_at"), slice_of(known_from).alias("_slice"), update.alias("_update")
    )
    by_slice = known.groupBy("_key", "_slice").agg(F.max("_update").alias("_update"))
    last = by_slice.agg(F.max("_slice").alias("_last"))
    in_order = Window.partitionBy("_key").orderBy("_slice")
    so_far = F.max("_update").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    until = F.coalesce(F.lead("_slice").over(in_order), F.col("_last") + 1)
    carried = by_slice.join(F.broadcast(last), on=F.lit(True)).select(  # one row
        F.col("_key").alias("_carried_key"), so_far.alias("_carried"), F.sequence(F.col("_slice") + 1, until).alias("_slices")
    )
    carried = carried.select("_carried_key", "_carried", F.explode("_slices").alias("_carried_slice"))

    empty = F.lit(None).cast(known.schema["_update"].dataType)
    fact = F.struct(*facts.columns)
    rows = known.select("*", F.lit(None).cast(facts.select(fact.alias("f")).schema["f"].dataType).alias("_fact")).unionByName(
        facts.select(F.col(key).alias("_key"), F.col(at).alias("_at"), slice_of(at).alias("_slice"), empty.alias("_update"), fact.alias("_fact"))
    )
    # At one instant updates come first.
    in_slice = Window.partitionBy("_key", "_slice").orderBy("_at", F.isnotnull("_fact")).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("_recent", F.max("_update").over(in_slice)).where("_fact is not null")
    found = found.join(F.broadcast(last), on=F.lit(True), how="left")  # one row
    in_time = F.when(F.col("_slice").isNotNull(), F.least(F.col("_slice"), F.col("_last") + 1))
    same = (F.col("_key") == F.col("_carried_key")) & (in_time == F.col("_carried_slice"))
    return found.join(carried, same, "left").select("_fact.*", F.greatest("_recent", "_carried").alias("known"))


def bills_with_last_traffic(bills: DataFrame, footfall: DataFrame) -> DataFrame:
    """Each bill with the newest hour's door count that had landed when it was rung up.

    Only counts above 0 are known. Of several for one hour the latest landed one counts.
    """
    counted = footfall.where("trade_date is not null and hour between 0 and 23 and footfall > 0")
    hour_start = F.timestamp_seconds(F.unix_date("trade_date").cast("long") * 86400 + F.col("hour") * 3600)
    readings = counted.groupBy("store_id", hour_start.alias("reading_hour"), "received_at").agg(F.min(F.struct("_row_hash", "footfall")).alias("reading"))
    update = F.struct("reading_hour", "received_at", F.col("reading.footfall").alias("footfall"))
    found = with_last_known(bills.select("bill_id", "store_id", "bill_ts"), "bill_ts", readings, "received_at", update, "store_id")
    return found.select("bill_id", "store_id", "bill_ts", "known.reading_hour", "known.footfall")
