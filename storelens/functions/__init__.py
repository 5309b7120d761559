"""Column expressions shared by the operators (all JVM-side built-ins)."""

from storelens.functions.calendar import day_name, hour_start, is_weekend, iso_day_of_week, week_start
from storelens.functions.hashing import row_hash
from storelens.functions.numeric import (
    as_money,
    money_round,
    money_sum,
    ratio,
    round_half_up,
    rounded_ratio,
)
from storelens.functions.parse import parse_as, parse_date, parse_double, parse_int, parse_timestamp
from storelens.functions.seeded import seeded_lognormal, seeded_normal, seeded_uniform

__all__ = [
    "as_money",
    "day_name",
    "hour_start",
    "is_weekend",
    "iso_day_of_week",
    "money_round",
    "money_sum",
    "parse_as",
    "parse_date",
    "parse_double",
    "parse_int",
    "parse_timestamp",
    "ratio",
    "round_half_up",
    "rounded_ratio",
    "row_hash",
    "seeded_lognormal",
    "seeded_normal",
    "seeded_uniform",
    "week_start",
]
