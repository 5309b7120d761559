"""What moves a store's sales: how bills follow visitors, and why revenue changed from week to week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.calendar import week_start
from storelens.functions.numeric import money_round, money_sum, round_half_up, rounded_ratio


def traffic_relation(store_hours: DataFrame) -> DataFrame:
    """Least-squares slope and correlation of bills over footfall per store, from usable store-hours.

    Both come from sums of whole numbers, which tasks add up in any order without error. The slope
    is null if footfall never varies, the correlation also if bills never do.
    """
    x, y = F.col("footfall").cast("decimal(10,0)"), F.col("bills").cast("decimal(18,0)")
    sums = store_hours.where("sensor_ok").groupBy("store_id").agg(
        F.count("*").alias("usable_hours"), F.sum(x).alias("x"), F.sum(y).alias("y"),
        F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"), F.sum(y * y).alias("yy"),
    )

    def spread(products: str, a: str, b: str) -> Column:
        """Number of rows times the summed products of deviations from the means."""
        return F.expr(f"cast(usable_hours * cast({products} as decimal(38,0)) - cast({a} as decimal(19,0)) * cast({b} as decimal(19,0)) as double)")

    spreads = sums.withColumns({"sxx": spread("xx", "x", "x"), "sxy": spread("xy", "x", "y"), "syy": spread("yy", "y", "y")})
    return spreads.select(
        "store_id",
        "usable_hours",
        rounded_ratio("y", "x").alias("conversion_rate"),
        rounded_ratio("sxy", "sxx").alias("bills_per_extra_visitor"),
        rounded_ratio(F.col("sxy"), F.sqrt("sxx") * F.sqrt("syy")).alias("correlation"),
    )


def change_drivers(store_hours: DataFrame) -> DataFrame:
    """Each store's revenue change against the week before, split into visitors, conversion and basket.

    Revenue is visitors times bills a visitor times revenue a bill. Each factor's share of the change is the change of its
    logarithm times the logarithmic mean of both revenues, so the shares add up to the whole change. They are
    null if a week has no bills or no revenue above 0. Only usable store-hours count.
    """
    weeks = store_hours.where("sensor_ok").groupBy("store_id", week_start("trade_date").alias("week_start")).agg(
        F.sum("footfall").cast("double").alias("f"), F.sum("bills").cast("double").alias("b"), money_round(money_sum("revenue")).alias("r")
    )
    in_order = Window.partitionBy("store_id").orderBy("week_start")
    before = F.lag(F.struct("week_start", "f", "b", "r")).over(in_order)
    both = weeks.withColumn("p", before).where(F.datediff("week_start", "p.week_start") == 7)
    mean = F.when(F.col("r") == F.col("p.r"), F.col("r")).otherwise((F.col("r") - F.col("p.r")) / (F.ln("r") - F.ln("p.r")))
    split = F.least("b", "r", "p.b", "p.r") > 0

    def effect(now: Column, then: Column) -> Column:
        return F.when(split, round_half_up(mean * F.ln(now / then), 2))

    f, b, r = (F.col(c) for c in "fbr")
    f0, b0, r0 = (F.col(f"p.{c}") for c in "fbr")
    return both.select(
        "store_id", "week_start", r.alias("revenue"), r0.alias("prev_revenue"), round_half_up(r - r0, 2).alias("revenue_change"),
        effect(f, f0).alias("visitors_effect"), effect(F.try_divide(b, f), F.try_divide(b0, f0)).alias("conversion_effect"),
        effect(F.try_divide(r, b), F.try_divide(r0, b0)).alias("basket_effect"),
    )
