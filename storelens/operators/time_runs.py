"""Runs in time: sales bursts, and what was sold while a door counter was out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import money_round, money_sum


def _merged(spans: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Join spans of a key whose gap is at most `gap_seconds`; spans have `start`, `end`, `bills` and `revenue`."""
    in_order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("start") - F.unix_micros(reached) > gap_seconds * 1_000_000, F.lit(True))
    numbered = spans.withColumn("_apart", apart.cast("long"))
    numbered = numbered.withColumn("_run", F.sum("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("bills").alias("bills"), money_sum("revenue").alias("revenue")
    ).drop("_run")


def sales_bursts(bills: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Runs of a store's bills in which each follows the one before by at most `gap_minutes`.

    Bills are first joined within each day, so that no task gets all bills of a busy store. Bursts that
    touch across midnight are joined afterwards. Bills without a time are left out.
    """
    time = F.col("bill_ts")
    single = bills.where(time.isNotNull()).select(
        "store_id", F.to_date(time).alias("_day"), time.alias("start"), time.alias("end"), F.lit(1).cast("long").alias("bills"), F.col("bill_amount").alias("revenue")
    )
    of_day = _merged(single, ["store_id", "_day"], gap_minutes * 60).drop("_day")
    bursts = _merged(of_day, ["store_id"], gap_minutes * 60)
    return bursts.select(
        "store_id", F.col("start").alias("burst_start"), F.col("end").alias("burst_end"), "bills", F.coalesce(money_round("revenue"), F.lit(0.0)).alias("revenue")
    )


def outage_sales(footfall: DataFrame, bills: DataFrame, hours: Sequence[int]) -> DataFrame:
    """Unbroken runs of trading hours without a count above 0, and what the store sold in them.

    Trading hours of all days are numbered on, from the first to the last date of any reading. A run lies
    between two neighbouring good hours, so neither a grid of hours nor an interval join is needed:
    bills are totalled by hour, and each hour finds the good hours around it. A store without readings is dark throughout.
    """
    first, a_day = min(hours), len(hours)
    dates = footfall.agg(F.min("trade_date").alias("from_date"), F.max("trade_date").alias("to_date")).where("from_date is not null")

    def number(date: Column, hour: Column) -> Column:
        return F.datediff(date, F.col("from_date")) * a_day + hour - first

    in_hours = F.col("hour").between(first, max(hours))
    good = footfall.where(in_hours & (F.col("footfall") > 0) & F.col("trade_date").isNotNull())
    sold = bills.select("store_id", F.to_date("bill_ts").alias("trade_date"), F.hour("bill_ts").alias("hour"), "bill_id", "bill_amount")
    sold = sold.groupBy("store_id", "trade_date", "hour").agg(F.count("bill_id").alias("bills"), money_sum("bill_amount").alias("revenue"))
    stores = footfall.select("store_id").unionByName(sold.select("store_id")).distinct()
    nothing = {"bills": F.lit(0).cast("long"), "revenue": F.lit(None).cast("double")}
    marks = good.select("store_id", "trade_date", "hour", F.lit(True).alias("good")).withColumns(nothing)
    marks = marks.unionByName(sold.where(in_hours).withColumn("good", F.lit(False)))
    numbered = marks.join(F.broadcast(dates), F.col("trade_date").between(F.col("from_date"), F.col("to_date")))  # one row
    numbered = numbered.select("store_id", number(F.col("trade_date"), F.col("hour")).alias("n"), "good", "bills", "revenue")
    before_all = stores.select("store_id", F.lit(-1).alias("n"), F.lit(True).alias("good")).withColumns(nothing)
    by_hour = numbered.unionByName(before_all).groupBy("store_id", "n").agg(F.max("good").alias("good"), F.sum("bills").alias("bills"), money_sum("revenue").alias("revenue"))

    in_order = Window.partitionBy("store_id").orderBy("n")
    good_hour = F.when(F.col("good"), F.col("n"))
    around = by_hour.withColumns(
        {
            "before": F.max(good_hour).over(in_order.rowsBetween(Window.unboundedPreceding, 0)),
            "after": F.min(good_hour).over(in_order.rowsBetween(1, Window.unboundedFollowing)),
        }
    ).join(F.broadcast(dates), on=F.lit(True))  # one row
    after = F.coalesce(F.col("after"), number(F.col("to_date"), F.lit(first)) + a_day)
    runs = around.withColumn("after", after).groupBy("store_id", "from_date", "before", "after").agg(
        F.sum(F.when(~F.col("good"), F.col("bills"))).alias("bills"), money_sum(F.when(~F.col("good"), F.col("revenue"))).alias("revenue")
    ).where("after - before > 1")

    def start_of(n: str) -> Column:
        return F.timestamp_seconds(F.expr(f"(unix_date(from_date) + cast(floor(({n}) / {a_day}) as long)) * 86400 + ({first} + pmod({n}, {a_day})) * 3600"))

    return runs.select(
        "store_id", start_of("before + 1").alias("outage_start"), (start_of("after - 1") + F.expr("interval 1 hour")).alias("outage_end"),
        F.expr("cast(after - before - 1 as long)").alias("dark_hours"), F.coalesce("bills", F.lit(0)).alias("bills"),
        F.coalesce(money_round("revenue"), F.lit(0.0)).alias("revenue"),
    )
