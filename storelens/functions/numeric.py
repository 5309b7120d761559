"""Exact money sums and reproducible rounding.

Doubles are summed in whatever order the shuffle delivers them, so a double
sum can differ in its last bits between runs and engines, and rounding such a
sum to 2 places can flip at a half.  Money is therefore summed as a decimal
(exact and order-independent) and published as a double; ratios are first
rounded to 12 places to drop floating noise and then rounded half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal used to carry money into sums; a sum has 10 more integer digits.
MONEY = DecimalType(28, 10)
# Decimal used to settle floating noise of ratios before their final rounding.
SETTLE = DecimalType(38, 12)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(c: Column | str) -> Column:
    """A double amount as an exact decimal (its shortest decimal text); NULL from 10**18 on."""
    return _col(c).try_cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Sum of a double amount column, as a double; NULL if all NULL.

    The sum is exact, but for groups that hold an amount too large for a decimal. Those are summed as doubles.
    """
    too_large = _col(c).isNotNull() & as_money(c).isNull()
    return F.when(F.count_if(too_large) > 0, F.sum(_col(c).cast("double"))).otherwise(F.sum(as_money(c)).cast("double"))


def round_half_up(c: Column | str, places: int) -> Column:
    """Round a number half up after settling it at 12 places; returns double."""
    settled = _col(c).try_cast(SETTLE)
    return F.round(settled, places).cast("double")


def money_round(c: Column | str, places: int = 2) -> Column:
    """Round a sum of money half up and publish it as a double."""
    return F.round(_col(c), places).cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def rounded_ratio(num: Column | str, den: Column | str, places: int = 4) -> Column:
    """num / den rounded half up (after 12 places); NULL when den is 0."""
    return round_half_up(ratio(num, den), places)
