"""One row per store-hour from readings and bills, and the changes between two states of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.calendar import is_weekend
from storelens.functions.numeric import money_round, money_sum, ratio
from storelens.operators.dedup import pick_per_key
from storelens.operators.joins import lookup_join
from storelens.operators.quality import find_duplicate_keys

STORE_HOUR = ("store_id", "trade_date", "hour")
RECONCILED_COLUMNS = (
    *STORE_HOUR, "city", "format", "is_weekend", "has_reading", "footfall", "bills", "revenue", "conversion_rate", "sensor_ok",
)


def without_store_hour(footfall: DataFrame) -> DataFrame:
    """Readings that name no date or no hour, and so belong to no store-hour."""
    return footfall.where("trade_date is null or hour is null")


def reconcile_store_hours(footfall: DataFrame, bills: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per store, date and hour with a reading or a clean bill.

    Of several readings the newest landed one counts, whatever its status. Bills without a time form one row
    per store, without a date or hour. Readings and bills are stacked and grouped, not joined, so
    nulls match and each bill is in exactly one row. `stores` gives conformed names.
    """
    readings = footfall.where("trade_date is not null and hour is not null").select(*STORE_HOUR, "footfall", "received_at", "_row_hash")
    readings = pick_per_key(readings, STORE_HOUR, "received_at").select(
        *STORE_HOUR, "footfall", F.lit(1).alias("readings"), F.lit(None).cast("string").alias("bill_id"), F.lit(None).cast("double").alias("bill_amount")
    )
    sales = bills.select(
        "store_id", F.to_date("bill_ts").alias("trade_date"), F.hour("bill_ts").alias("hour"), F.lit(None).cast("int").alias("footfall"),
        F.lit(0).alias("readings"), "bill_id", "bill_amount",
    )
    rows = readings.unionByName(sales).groupBy(*STORE_HOUR).agg(
        (F.max("readings") > 0).alias("has_reading"),
        F.max("footfall").alias("footfall"),
        F.count("bill_id").alias("bills"),
        F.coalesce(money_round(money_sum("bill_amount")), F.lit(0.0)).alias("revenue"),
    )
    sensor_ok = F.coalesce(F.col("footfall") > 0, F.lit(False))
    named = lookup_join(rows, stores.select("store_id", "city", "format"), ["store_id"])
    return named.withColumns(
        {"is_weekend": is_weekend("trade_date"), "conversion_rate": F.when(sensor_ok, ratio("bills", "footfall")), "sensor_ok": sensor_ok}
    ).select(*RECONCILED_COLUMNS)


def reconciliation_checks(bills: DataFrame, table: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Whether store-hours are unique and hold every clean bill once: check, expected, actual, passed."""
    wanted = bills.agg(F.count("bill_id").alias("bills"), F.coalesce(money_sum("bill_amount"), F.lit(0.0)).alias("revenue"))
    found = table.agg(F.coalesce(F.sum("bills"), F.lit(0)).alias("t_bills"), F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("t_revenue"))
    repeated = find_duplicate_keys(table, STORE_HOUR).agg(F.count("*").alias("repeated"))
    one_row = wanted.join(found, on=F.lit(True)).join(repeated, on=F.lit(True))

    def row(check: str, expected: Column, actual: Column, passed: Column) -> Column:
        values = {"check": F.lit(check), "expected": expected.cast("double"), "actual": actual.cast("double"), "passed": passed}
        return F.struct(*[value.alias(name) for name, value in values.items()])

    revenue, found_revenue = F.col("revenue"), F.col("t_revenue")
    checks = F.array(
        row("duplicate_keys", F.lit(0), F.col("repeated"), F.col("repeated") == 0),
        row("bills", F.col("bills"), F.col("t_bills"), F.col("bills") == F.col("t_bills")),
        row("revenue", money_round(revenue), money_round(found_revenue), F.abs(revenue - found_revenue) <= tolerance),
    )
    return one_row.select(F.inline(checks))


def table_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows that `after` inserts, updates or deletes, with `change` first.

    Both tables have the same columns and one row per key; null keys match. A deleted row is shown as it was.
    """
    others = [c for c in after.columns if c not in keys]
    state = F.struct(*others)

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*keys, *[F.when(F.lit(s == name), state).alias(s) for s in ("before", "after")])

    both = side(before, "before").unionByName(side(after, "after"))
    both = both.groupBy(*keys).agg(F.first("before", True).alias("before"), F.first("after", True).alias("after"))
    change = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").otherwise("update")
    changed = both.where(~F.col("before").eqNullSafe(F.col("after"))).select(change.alias("change"), *keys, F.coalesce("after", "before").alias("row"))
    return changed.select("change", *[c if c in keys else F.col(f"row.{c}").alias(c) for c in after.columns])


def apply_changes(table: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`table` after the changes. Applying them once more alters nothing."""
    others = [c for c in table.columns if c not in keys]
    old = table.select(*keys, F.struct(F.lit(0).alias("age"), F.lit("").alias("change"), *others).alias("row"))
    new = changes.select(*keys, F.struct(F.lit(1).alias("age"), "change", *others).alias("row"))
    latest = old.unionByName(new).groupBy(*keys).agg(F.max("row").alias("row")).where("row.change <> 'delete'")
    return latest.select(*[c if c in keys else F.col(f"row.{c}").alias(c) for c in table.columns])
