"""Synthetic store traffic for load tests and for exercising the cleaning rules.

The generator of a store chain's feeds is expressed as distributed operators:
a store dimension built from an integer range, a calendar grid generated per
store inside its task, hour-band and weekend weights, repeatable hashed random
draws, bills expanded from hourly counts, and planted faults (offline and ERR
counters, repeated bills, unknown stores, bills outside trading hours).
Sizes follow the real store list, so the synthetic load grows with it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.config import shared_dir
from storelens.functions.seeded import seeded_lognormal, seeded_uniform, sequence_lognormal, sequence_uniform

CALENDAR_START = dt.date(2026, 3, 2)
CALENDAR_DAYS = 90
TRADING_HOURS = tuple(range(10, 22))

# Visitor weights: busy evening hours, the quiet afternoon and weekends.
EVENING_HOURS = (18, 20)
EVENING_FACTOR = Decimal("1.8")
AFTERNOON_HOURS = (14, 16)
AFTERNOON_FACTOR = Decimal("0.6")
WEEKEND_FACTOR = Decimal("1.6")
BASE_VISITORS = 30

# Fault plan of the counter feed, by cell ordinal k.
OFFLINE_PERIOD = 54  # k mod 54 = 0: counter offline, sends 0
ERR_PERIOD = 54  # k mod 54 = 1: counter sends ERR
ERR_SECOND_PERIOD = 216  # k mod 216 = 2: counter sends ERR


def ordinal_index(df: DataFrame, order_by: str, out: str = "index") -> DataFrame:
    """A gap-free 0-based position of each row in ascending ``order_by``.

    Distributed: a range-partitioned sort, a row number inside each sorted
    partition, and per-partition offsets from the partition sizes (one number
    per partition, the only thing that reaches the driver), so no task ever
    holds all rows.
    """
    spark = df.sparkSession
    shared_dir(spark)
    order = F.col(order_by).asc_nulls_first()
    # Sorted once: a second sort may cut its partitions elsewhere.
    sorted_df = df.orderBy(order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = sorted_df.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(order)) - 1)
    sizes = sorted(
        (r["_pid"], r["_n"]) for r in sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, running = [], 0
    for pid, n in sizes:
        offsets.append((pid, running))
        running += n
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_pid INT, _off LONG")
    return (
        local.join(F.broadcast(off_df), "_pid")
        .withColumn(out, (F.col("_off") + F.col("_rn")).cast("long"))
        .drop("_pid", "_rn", "_off")
    )


def range_dimension(spark: SparkSession, n: int, prefix: str = "SYN", width: int = 6, cities: int = 6) -> DataFrame:
    """n synthetic stores: ``store_index`` i, ``store_id`` prefix + (i + 1)
    zero-padded, a cyclic ``city`` and alternating ``format``."""
    ids = spark.range(n)
    return ids.select(
        F.col("id").alias("store_index"),
        F.format_string(f"{prefix}%0{width}d", F.col("id") + 1).alias("store_id"),
        F.format_string("CITY%02d", F.col("id") % cities).alias("city"),
        F.when(F.col("id") % 2 == 0, F.lit("Mall")).otherwise(F.lit("High Street")).alias("format"),
    )


def synth_stores_like(stores: DataFrame) -> DataFrame:
    """A synthetic dimension with as many stores as ``stores`` has rows."""
    n = stores.count()
    return range_dimension(stores.sparkSession, n)


def add_cell_ordinal(
    stores: DataFrame,
    start: dt.date = CALENDAR_START,
    days: int = CALENDAR_DAYS,
    hours: Sequence[int] = TRADING_HOURS,
) -> DataFrame:
    """Every store x day x hour cell with ``cell_ordinal`` = (days*i + d) *
    len(hours) + (hour - first hour): gap-free, computed from coordinates."""
    hours = list(hours)
    per_store = days * len(hours)
    cell = F.explode(F.sequence(F.lit(0), F.lit(per_store - 1))).alias("_c")
    grid = stores.select("store_index", "store_id", cell)
    d = (F.col("_c") / F.lit(len(hours))).cast("int")
    return grid.select(
        "store_index",
        "store_id",
        F.date_add(F.lit(start), d).alias("trade_date"),
        (F.lit(hours[0]) + F.col("_c") % F.lit(len(hours))).cast("int").alias("hour"),
        d.alias("day_index"),
        (F.col("store_index") * F.lit(per_store) + F.col("_c")).cast("long").alias("cell_ordinal"),
    )


def apply_calendar_weights(grid: DataFrame, out: str = "visitors") -> DataFrame:
    """Planned visitors: base x hour-band factor x weekend factor, rounded
    half up to an integer (decimal arithmetic, so 28.5 rounds to 29)."""
    hour_factor = (
        F.when(F.col("hour").between(*EVENING_HOURS), F.lit(EVENING_FACTOR))
        .when(F.col("hour").between(*AFTERNOON_HOURS), F.lit(AFTERNOON_FACTOR))
        .otherwise(F.lit(Decimal("1.0")))
    )
    day_factor = F.when(F.dayofweek("trade_date").isin(1, 7), F.lit(WEEKEND_FACTOR)).otherwise(F.lit(Decimal("1.0")))
    planned = F.lit(Decimal(BASE_VISITORS)) * hour_factor * day_factor
    return grid.withColumn(out, F.round(planned, 0).cast("int"))


def add_seeded_uniform(
    df: DataFrame, keys: Sequence[str], seed: int, lo: float, hi: float, out: str = "u", index: str | None = "cell_ordinal"
) -> DataFrame:
    """Repeatable uniform draw in [lo, hi) per row.

    On a grid with a gap-free ``index`` (the cell ordinal, itself computed
    from the key) the draw is a seeded low-discrepancy sequence, which keeps
    the empirical distribution within a tiny gap of uniform; without one it
    is an independent hash of the seed and the key columns.
    """
    if index and index in df.columns:
        return df.withColumn(out, sequence_uniform(seed, index, lo, hi))
    return df.withColumn(out, seeded_uniform(seed, keys, lo, hi))


def add_seeded_lognormal(
    df: DataFrame,
    keys: Sequence[str],
    seed: int,
    mu: float,
    sigma: float,
    out: str = "amount",
    index: str | None = "cell_ordinal",
) -> DataFrame:
    """Repeatable log-normal amount (2 places, positive) per row, from the
    low-discrepancy sequence on the cell ordinal when there is one."""
    if index and index in df.columns:
        return df.withColumn(out, sequence_lognormal(seed, index, mu, sigma, 2))
    return df.withColumn(out, seeded_lognormal(seed, keys, mu, sigma, 2))


def inject_reading_faults(traffic: DataFrame, ordinal: str = "cell_ordinal", value: str = "visitors") -> DataFrame:
    """A raw counter feed (all text) with periodic OFFLINE and ERR faults."""
    k = F.col(ordinal)
    offline = F.pmod(k, F.lit(OFFLINE_PERIOD)) == 0
    err = (F.pmod(k, F.lit(ERR_PERIOD)) == 1) | (F.pmod(k, F.lit(ERR_SECOND_PERIOD)) == 2)
    return traffic.select(
        "store_id",
        F.date_format("trade_date", "yyyy-MM-dd").alias("trade_date"),
        F.col("hour").cast("string").alias("hour"),
        F.when(offline, F.lit("OFFLINE")).otherwise(F.lit("OK")).alias("counter_status"),
        F.when(offline, F.lit("0")).when(err, F.lit("ERR")).otherwise(F.col(value).cast("string")).alias("footfall"),
    )


def expand_counts(hourly: DataFrame, count: str = "bills") -> DataFrame:
    """One row per bill m = 1..n of each store-hour with n > 0: a composite
    id and a time inside the hour (minute m mod 60).

    Rows with n = 0 produce nothing (``sequence(1, 0)`` would count down, so
    the filter is required).  Expansion is a generator inside each task.
    """
    base = hourly.where(F.col("trade_date").isNotNull() & F.col("hour").isNotNull() & (F.col(count) > 0))
    rows = base.select("store_id", "trade_date", "hour", F.explode(F.sequence(F.lit(1), F.col(count).cast("int"))).alias("m"))
    secs = (
        F.unix_date("trade_date").cast("long") * 86400
        + F.col("hour").cast("long") * 3600
        + (F.col("m") % 60).cast("long") * 60
    )
    return rows.select(
        F.format_string(
            "%s-%s-%02d-%05d", F.col("store_id"), F.date_format("trade_date", "yyyyMMdd"), F.col("hour"), F.col("m")
        ).alias("bill_id"),
        "store_id",
        F.timestamp_seconds(secs).alias("bill_ts"),
        F.col("m").cast("int").alias("m"),
    )


def inject_duplicates(df: DataFrame, predicate) -> DataFrame:
    """Every row once, plus a second identical copy of the selected rows."""
    return df.unionByName(df.where(predicate))


def duplicate_first_noon_bills(bills: DataFrame, stores: DataFrame, start: dt.date = CALENDAR_START) -> DataFrame:
    """Repeat the first bill of hour 12 on store-days k with k mod 8 = 3 and
    k < 1040, where k = 90 x store position + days since ``start``."""
    positions = ordinal_index(stores.select("store_id").distinct(), "store_id", "store_index")
    with_k = bills.join(positions, "store_id", "left").withColumn(
        "_k", F.col("store_index") * F.lit(CALENDAR_DAYS) + F.datediff(F.to_date("bill_ts"), F.lit(start))
    )
    chosen = (F.hour("bill_ts") == 12) & (F.col("m") == 1) & (F.pmod(F.col("_k"), F.lit(8)) == 3) & (F.col("_k") < 1040)
    return inject_duplicates(with_k, chosen).select(*bills.columns)


def planted_invalid_bills(stores: DataFrame, start: dt.date = CALENDAR_START, unknown: int = 75, early: int = 60) -> DataFrame:
    """Bills that must be rejected: ``unknown`` for an unknown store inside
    trading hours, then ``early`` for known stores before opening (all text).

    Planted row j uses store position j mod n of the store list.
    """
    spark = stores.sparkSession
    positions = ordinal_index(stores.select("store_id"), "store_id", "_pos")
    n = F.lit(stores.count())
    total = unknown + early
    j = F.col("id")
    planted = spark.range(total).withColumn("_pos", F.pmod(j, n))
    joined = planted.join(positions.withColumnRenamed("store_id", "_known"), "_pos", "left")
    hour = F.when(j < unknown, F.lit(11) + j % 9).otherwise(F.lit(3) + j % 3)
    day = F.date_add(F.lit(start), (j % 28).cast("int"))
    return joined.select(
        F.format_string("B9%06d", j).alias("bill_id"),
        F.when(j < unknown, F.lit("ST-UNKNOWN")).otherwise(F.col("_known")).alias("store_id"),
        F.format_string("%s %02d:15:00", F.date_format(day, "yyyy-MM-dd"), hour.cast("int")).alias("bill_ts"),
        (F.lit(1) + j % 8).cast("string").alias("items"),
        F.format_string("%.2f", (F.lit(400) + j % 900).cast("double")).alias("bill_amount"),
    )
