"""Questions answered over the gold store-hour table.

Conversion comes in two forms that give different numbers: the mean of hourly
ratios (each usable hour weighs the same) and the pooled ratio of sums (busy
hours weigh more).  Every ranking ends its sort with the row's key so ties
come out in a fixed order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.calendar import day_name, iso_day_of_week, week_start
from storelens.functions.numeric import money_round, money_sum, round_half_up, rounded_ratio

TOP_HOUR_COLUMNS = (
    "store_id",
    "city",
    "format",
    "trade_date",
    "hour",
    "footfall",
    "bills",
    "revenue",
    "conversion_rate",
)


def usable(gold: DataFrame) -> DataFrame:
    """Gold rows whose door count is usable."""
    return gold.where(F.col("sensor_ok"))


def mean_conversion_by(gold: DataFrame, keys: Sequence[str] = ("store_id", "city", "format")) -> DataFrame:
    """Mean of hourly conversion over usable hours, highest first.

    Columns: the keys, ``avg_conversion_rate`` (4 places),
    ``usable_store_hours``, ``total_bills``, ``total_footfall``.
    """
    return (
        usable(gold)
        .groupBy(*keys)
        .agg(
            round_half_up(F.avg("conversion_rate"), 4).alias("avg_conversion_rate"),
            F.count(F.lit(1)).alias("usable_store_hours"),
            F.sum("bills").cast("long").alias("total_bills"),
            F.sum("footfall").cast("long").alias("total_footfall"),
        )
        .orderBy(F.col("avg_conversion_rate").desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys])
    )


def top_stores(ranking: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` rows of a store ranking, in rank order."""
    return ranking.orderBy(
        F.col("avg_conversion_rate").desc_nulls_last(), F.col("store_id").asc_nulls_first()
    ).limit(k)


def pooled_conversion_by(gold: DataFrame, segment: Column, name: str) -> DataFrame:
    """Pooled conversion (sum of bills over sum of footfall) per segment.

    Columns: the segment, ``total_footfall``, ``total_bills``,
    ``conversion_rate`` (4 places, NULL when no footfall), ``total_revenue``
    (2 places).  Only usable hours count, so revenue of unusable hours is
    excluded.
    """
    return (
        usable(gold)
        .groupBy(segment.alias(name))
        .agg(
            F.sum("footfall").cast("long").alias("total_footfall"),
            F.sum("bills").cast("long").alias("total_bills"),
            money_sum("revenue").alias("_revenue"),
        )
        .select(
            name,
            "total_footfall",
            "total_bills",
            rounded_ratio("total_bills", "total_footfall").alias("conversion_rate"),
            money_round("_revenue").alias("total_revenue"),
        )
        .orderBy(name)
    )


def weekday_weekend(gold: DataFrame) -> DataFrame:
    """Pooled conversion of weekdays against weekends ('Weekday' when unknown)."""
    seg = F.when(F.col("is_weekend"), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    return pooled_conversion_by(gold, seg, "day_type")


def top_revenue_hours(gold: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` usable store-hours with the highest revenue.

    ``orderBy`` followed by ``limit`` plans as a per-task top-k and one small
    merge, never a full sort of gold.
    """
    return (
        usable(gold)
        .select(*TOP_HOUR_COLUMNS)
        .orderBy(
            F.col("revenue").desc_nulls_last(),
            F.col("store_id").asc_nulls_first(),
            F.col("trade_date").asc_nulls_first(),
            F.col("hour").asc_nulls_first(),
            F.col("footfall").asc_nulls_first(),
        )
        .limit(k)
    )


def preview_rows(gold: DataFrame, n: int = 30, keys: Sequence[str] = ("store_id", "trade_date", "hour", "footfall")) -> DataFrame:
    """The first ``n`` rows in ascending key order (NULLs first)."""
    return gold.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def store_daily_summary(gold: DataFrame) -> DataFrame:
    """Per store and trading day: hours, usable hours, usable footfall, bills,
    revenue of all hours and pooled conversion of usable hours."""
    ok = F.coalesce(F.col("sensor_ok"), F.lit(False))
    return (
        gold.where(F.col("trade_date").isNotNull())
        .groupBy("store_id", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.count_if(ok).alias("usable_hours"),
            F.coalesce(F.sum(F.when(ok, F.col("footfall"))), F.lit(0)).cast("long").alias("footfall"),
            F.sum("bills").cast("long").alias("bills"),
            F.sum(F.when(ok, F.col("bills"))).alias("_usable_bills"),
            money_sum("revenue").alias("_revenue"),
        )
        .select(
            "store_id",
            "trade_date",
            "hours",
            "usable_hours",
            "footfall",
            "bills",
            money_round("_revenue").alias("revenue"),
            rounded_ratio("_usable_bills", "footfall").alias("conversion_rate"),
        )
    )


def city_format_conversion(gold: DataFrame) -> DataFrame:
    """Pooled conversion per exact city and format text over usable hours."""
    return (
        usable(gold)
        .groupBy("city", "format")
        .agg(
            F.countDistinct("store_id").alias("stores"),
            F.sum("footfall").cast("long").alias("total_footfall"),
            F.sum("bills").cast("long").alias("total_bills"),
            money_sum("revenue").alias("_revenue"),
        )
        .select(
            "city",
            "format",
            "stores",
            "total_footfall",
            "total_bills",
            rounded_ratio("total_bills", "total_footfall").alias("conversion_rate"),
            money_round("_revenue").alias("total_revenue"),
        )
    )


def hour_of_day_profile(gold: DataFrame) -> DataFrame:
    """Per hour of day across stores: usable hours, mean footfall, pooled
    conversion and mean revenue."""
    return (
        usable(gold)
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("store_hours"),
            F.avg("footfall").alias("_avg_footfall"),
            F.sum("bills").cast("long").alias("total_bills"),
            F.sum("footfall").alias("_footfall"),
            money_sum("revenue").alias("_revenue"),
        )
        .select(
            "hour",
            "store_hours",
            round_half_up("_avg_footfall", 2).alias("avg_footfall"),
            "total_bills",
            rounded_ratio("total_bills", "_footfall").alias("conversion_rate"),
            round_half_up(F.col("_revenue") / F.col("store_hours"), 2).alias("avg_revenue"),
        )
    )


def conversion_rollup(gold: DataFrame) -> DataFrame:
    """Pooled conversion for the whole chain, each city and each store in its
    city, from one aggregation with grouping sets."""
    agg = (
        usable(gold)
        .rollup("city", "store_id")
        .agg(
            F.sum("footfall").cast("long").alias("total_footfall"),
            F.sum("bills").cast("long").alias("total_bills"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = F.when(F.col("_gid") == 0, F.lit("store")).when(F.col("_gid") == 1, F.lit("city")).otherwise(F.lit("total"))
    return agg.select(
        level.alias("level"),
        "city",
        "store_id",
        "total_footfall",
        "total_bills",
        rounded_ratio("total_bills", "total_footfall").alias("conversion_rate"),
    )


def weekday_hour_heatmap(gold: DataFrame, hours: Sequence[int] = tuple(range(10, 22))) -> DataFrame:
    """Pooled conversion pivoted into day-of-week rows and hour columns."""
    base = (
        usable(gold)
        .where(F.col("hour").isin(*hours) & F.col("trade_date").isNotNull())
        .select(iso_day_of_week("trade_date").alias("day_of_week"), "hour", "bills", "footfall")
    )
    pivoted = base.groupBy("day_of_week").pivot("hour", list(hours)).agg(
        F.sum("bills").alias("b"), F.sum("footfall").alias("f")
    )
    cells = [rounded_ratio(f"{h}_b", f"{h}_f").alias(f"h{h}") for h in hours]
    return pivoted.select(
        F.col("day_of_week").cast("int").alias("day_of_week"),
        day_name("day_of_week").alias("day_name"),
        *cells,
    )


def weekly_store_trend(gold: DataFrame) -> DataFrame:
    """Weekly bills and revenue per store with the change from the previous
    calendar week (NULL when the store has no row that week)."""
    weekly = (
        gold.where(F.col("trade_date").isNotNull())
        .groupBy("store_id", week_start("trade_date").alias("week_start"))
        .agg(F.sum("bills").cast("long").alias("bills"), money_sum("revenue").alias("_revenue"))
    )
    w = Window.partitionBy("store_id").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_bills = F.lag("bills").over(w)
    prev = F.when(F.date_add(prev_week, 7) == F.col("week_start"), prev_bills)
    return weekly.select(
        "store_id",
        "week_start",
        "bills",
        money_round("_revenue").alias("revenue"),
        prev.alias("prev_week_bills"),
    ).withColumn("bills_change", F.col("bills") - F.col("prev_week_bills"))


def store_rank_in_city(gold: DataFrame) -> DataFrame:
    """Stores ranked within their city by pooled conversion (ties share a rank)."""
    per_store = (
        usable(gold)
        .groupBy("store_id", "city")
        .agg(F.sum("bills").alias("_b"), F.sum("footfall").alias("_f"))
        .select("city", "store_id", rounded_ratio("_b", "_f").alias("conversion_rate"))
    )
    w = Window.partitionBy("city").orderBy(F.col("conversion_rate").desc_nulls_last())
    return per_store.select(
        "city",
        "store_id",
        "conversion_rate",
        F.rank().over(w).cast("int").alias("city_rank"),
        F.count(F.lit(1)).over(Window.partitionBy("city")).alias("stores_in_city"),
    )


def cumulative_store_revenue(gold: DataFrame) -> DataFrame:
    """Daily revenue per store and its running total over the store's dates."""
    daily = (
        gold.where(F.col("trade_date").isNotNull())
        .groupBy("store_id", "trade_date")
        .agg(money_sum("revenue").alias("_rev"))
        .withColumn("_daily", F.round(F.col("_rev"), 2))
    )
    w = Window.partitionBy("store_id").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "store_id",
        "trade_date",
        F.col("_daily").cast("double").alias("daily_revenue"),
        F.round(F.sum("_daily").over(w), 2).cast("double").alias("cumulative_revenue"),
    )


def rolling_conversion(gold: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day pooled conversion per store and date over usable
    hours; every store date present in gold gets a row."""
    ok = F.coalesce(F.col("sensor_ok"), F.lit(False))
    daily = (
        gold.where(F.col("trade_date").isNotNull())
        .groupBy("store_id", "trade_date")
        .agg(
            F.coalesce(F.sum(F.when(ok, F.col("footfall"))), F.lit(0)).cast("long").alias("_f"),
            F.coalesce(F.sum(F.when(ok, F.col("bills"))), F.lit(0)).cast("long").alias("_b"),
        )
        .withColumn("_day", F.unix_date("trade_date"))
    )
    w = Window.partitionBy("store_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "store_id",
        "trade_date",
        F.sum("_f").over(w).cast("long").alias(f"footfall_{days}d"),
        F.sum("_b").over(w).cast("long").alias(f"bills_{days}d"),
    ).withColumn(f"conversion_{days}d", rounded_ratio(f"bills_{days}d", f"footfall_{days}d"))


def revenue_per_visitor(gold: DataFrame) -> DataFrame:
    """Revenue per counted visitor per store over usable hours."""
    return (
        usable(gold)
        .groupBy("store_id")
        .agg(F.sum("footfall").cast("long").alias("total_footfall"), money_sum("revenue").alias("_rev"))
        .select(
            "store_id",
            "total_footfall",
            money_round("_rev").alias("total_revenue"),
            round_half_up(F.try_divide(F.col("_rev").cast("double"), F.col("total_footfall").cast("double")), 4).alias(
                "revenue_per_visitor"
            ),
        )
    )


def peak_hour_per_store(gold: DataFrame) -> DataFrame:
    """Each store's hour of day with the highest mean usable footfall (ties to
    the earliest hour), picked by a max over (mean, -hour) per store."""
    per_hour = usable(gold).groupBy("store_id", "hour").agg(F.avg("footfall").alias("_avg"))
    best = per_hour.groupBy("store_id").agg(
        F.max(F.struct(F.col("_avg"), (-F.col("hour")).alias("_neg_hour"))).alias("_best")
    )
    return best.select(
        "store_id",
        (-F.col("_best._neg_hour")).cast("int").alias("peak_hour"),
        round_half_up("_best._avg", 2).alias("avg_footfall"),
    )


def low_conversion_hours(gold: DataFrame, min_footfall: int = 50, max_rate: float = 0.05) -> DataFrame:
    """Busy usable store-hours where few visitors bought."""
    return (
        usable(gold)
        .where((F.col("footfall") >= min_footfall) & (F.col("conversion_rate") < max_rate))
        .select(*TOP_HOUR_COLUMNS)
    )
