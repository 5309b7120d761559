"""Conforming facts to the store-hour grain of the gold table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.calendar import is_weekend
from storelens.functions.numeric import money_round, money_sum, ratio

HOUR_KEYS = ("store_id", "trade_date", "hour")


def add_time_keys(df: DataFrame, ts: str, date_col: str = "trade_date", hour_col: str = "hour") -> DataFrame:
    """Derive the calendar date and hour of day of a timestamp."""
    return df.withColumns({date_col: F.to_date(F.col(ts)), hour_col: F.hour(F.col(ts))})


def aggregate_hourly(
    bills: DataFrame,
    ts: str = "bill_ts",
    bill_id: str = "bill_id",
    amount: str = "bill_amount",
    keys: Sequence[str] = ("store_id",),
) -> DataFrame:
    """Bill count and revenue per store, date and hour of the bill time.

    ``bills`` counts non-null ids; ``revenue`` is the exact sum of non-null
    amounts rounded half up to 2 places (NULL when the group has none).  Bills
    with a NULL time form groups with NULL date and hour.  Each task
    pre-aggregates its rows before the shuffle, so a busy store costs one row
    per task and hour, not one row per bill.
    """
    return (
        bills.select(
            *[F.col(k) for k in keys],
            F.to_date(F.col(ts)).alias("trade_date"),
            F.hour(F.col(ts)).alias("hour"),
            F.col(bill_id),
            F.col(amount),
        )
        .groupBy(*keys, "trade_date", "hour")
        .agg(
            F.count(F.col(bill_id)).alias("bills"),
            money_round(money_sum(amount), 2).alias("revenue"),
        )
    )


def align_to_spine(spine: DataFrame, measures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join measures onto the spine; every spine row survives once per
    match (NULL keys never match)."""
    return spine.join(measures, list(keys), "left")


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs of the given columns by their defaults."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def flag_weekend(df: DataFrame, date: str = "trade_date", out: str = "is_weekend") -> DataFrame:
    """True on Saturday and Sunday."""
    return df.withColumn(out, is_weekend(date))


def guarded_ratio(df: DataFrame, num: str, den: str, guard: Column | str, out: str) -> DataFrame:
    """num / den where ``guard`` holds, else NULL; unrounded and uncapped."""
    g = F.col(guard) if isinstance(guard, str) else guard
    return df.withColumn(out, F.when(g, ratio(num, den)))


def dense_grid(
    entities: DataFrame,
    start: dt.date,
    days: int,
    hours: Sequence[int],
    day_index: str = "day_index",
) -> DataFrame:
    """Every entity row x ``days`` consecutive dates from ``start`` x ``hours``.

    Each entity row expands into its own cells with a generator, so the grid is
    produced in the tasks that hold the entities: no join, no shuffle, and the
    work grows with the number of entities.
    """
    hours = list(hours)
    n_cells = days * len(hours)
    hour_arr = F.array(*[F.lit(int(h)) for h in hours])
    cell = F.explode(F.sequence(F.lit(0), F.lit(n_cells - 1))).alias("_cell")
    grid = entities.select("*", cell)
    d = (F.col("_cell") / F.lit(len(hours))).cast("int")
    return grid.select(
        *[F.col(c) for c in entities.columns],
        F.date_add(F.lit(start), d).alias("trade_date"),
        F.element_at(hour_arr, (F.col("_cell") % F.lit(len(hours)) + 1).cast("int")).alias("hour"),
        d.alias(day_index),
    )
