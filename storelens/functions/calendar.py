"""Calendar helpers over dates and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO day-of-week numbers and their English names, Monday first.
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_weekend(date: Column | str) -> Column:
    """True on Saturday and Sunday; NULL for a NULL date."""
    return F.dayofweek(_col(date)).isin(1, 7)


def iso_day_of_week(date: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(_col(date)) + 5) % 7 + 1).cast("int")


def day_name(iso_dow: Column | str) -> Column:
    """English day name of an ISO day-of-week number."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), _col(iso_dow).cast("int"))


def week_start(date: Column | str) -> Column:
    """The Monday on or before ``date``."""
    return F.date_trunc("week", _col(date)).cast("date")


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its hour."""
    return F.date_trunc("hour", _col(ts))
