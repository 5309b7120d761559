"""Data-quality checks that return storable tables instead of asserting.

Each check is one small aggregate per table; ``assert_checks_passed`` is the
single gate that raises.  Scalars are combined with one-row DataFrames, never
pulled through Python, so the checks run in the same distributed plans as the
data they judge.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from storelens.config import GOLD_COLUMNS
from storelens.functions.numeric import money_round, money_sum


class CheckFailed(RuntimeError):
    """Raised by the publishing gate when a check table has a failing row."""


def count_where(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row: ``rows`` plus one count per named condition (NULL is false)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in predicates.items()],
    )


def grand_totals(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row of ungrouped sums."""
    return df.agg(*[F.sum(c).alias(c) for c in measures])


def count_by_reason(rejects: DataFrame, reason: str = "reject_reason", out: str = "rejected") -> DataFrame:
    """Rejected rows per reason, sorted by reason."""
    return rejects.groupBy(reason).agg(F.count(F.lit(1)).alias(out)).orderBy(reason)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], out: str = "rows") -> DataFrame:
    """Keys occurring more than once (NULLs form groups), with their counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)


def gold_row_counts(gold: DataFrame) -> DataFrame:
    """Rows in total, usable and unusable."""
    return count_where(
        gold,
        {"usable_rows": F.col("sensor_ok"), "unusable_rows": ~F.col("sensor_ok")},
    )


def footfall_status_counts(silver_footfall: DataFrame, bronze_footfall: DataFrame | None = None) -> DataFrame:
    """Door-count rows by condition: ERR, OFFLINE, usable and unusable.

    The raw count text is needed for ``ERR``; silver keeps only the masked
    integer, so the raw text is read from ``footfall_raw`` when present.
    """
    raw = F.col("footfall_raw") if "footfall_raw" in silver_footfall.columns else F.lit(None)
    usable = F.col("footfall").isNotNull() & (F.col("footfall") > 0)
    return silver_footfall.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(raw == F.lit("ERR"), F.lit(False))).alias("err_rows"),
        F.count_if(F.coalesce(F.col("counter_status") == F.lit("OFFLINE"), F.lit(False))).alias("offline_rows"),
        F.count_if(usable).alias("usable_rows"),
        F.count_if(~usable).alias("unusable_rows"),
    )


def reconcile_counts(silver_bills: DataFrame, gold: DataFrame) -> DataFrame:
    """Sum of gold bills against the number of silver bills."""
    silver = silver_bills.agg(F.count(F.lit(1)).cast("long").alias("silver_bills"))
    golds = gold.agg(F.coalesce(F.sum("bills"), F.lit(0)).cast("long").alias("gold_bills"))
    both = silver.join(golds, how="inner", on=F.lit(True))
    return both.select(
        "silver_bills",
        "gold_bills",
        (F.col("gold_bills") - F.col("silver_bills")).alias("difference"),
        (F.col("gold_bills") == F.col("silver_bills")).alias("passed"),
    )


def reconcile_amounts(silver_bills: DataFrame, gold: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Exact revenue of silver bills against gold, within ``tolerance``."""
    silver = silver_bills.agg(F.coalesce(money_sum("bill_amount"), F.lit(0)).alias("_s"))
    golds = gold.agg(F.coalesce(money_sum("revenue"), F.lit(0)).alias("_g"))
    both = silver.join(golds, how="inner", on=F.lit(True))
    s = money_round("_s")
    g = money_round("_g")
    diff = F.round(F.col("_g"), 2) - F.round(F.col("_s"), 2)
    return both.select(
        s.alias("silver_revenue"),
        g.alias("gold_revenue"),
        diff.cast("double").alias("difference"),
        (F.abs(diff) <= F.lit(tolerance)).alias("passed"),
    )


def check_columns(df: DataFrame, expected: Sequence[str] = GOLD_COLUMNS) -> DataFrame:
    """Column names against the contract, position by position (no scan)."""
    actual = list(df.columns)
    rows = []
    for i in range(max(len(actual), len(expected))):
        e = expected[i] if i < len(expected) else None
        a = actual[i] if i < len(actual) else None
        rows.append((i + 1, e, a, e is not None and e == a))
    schema = StructType(
        [
            StructField("position", IntegerType(), False),
            StructField("expected", StringType(), True),
            StructField("actual", StringType(), True),
            StructField("passed", BooleanType(), False),
        ]
    )
    return df.sparkSession.createDataFrame(rows, schema)


def store_hour_checks(
    silver_footfall: DataFrame,
    silver_bills: DataFrame,
    gold: DataFrame,
    expected_columns: Sequence[str] = GOLD_COLUMNS,
    tolerance: float = 1.0,
) -> DataFrame:
    """The publishing gate of gold as one row per check, in a fixed order.

    Checks: ``rows``, ``usable_rows``, ``duplicate_keys``, ``bills``,
    ``revenue`` (within ``tolerance``) and ``columns``.  Expected and actual
    values are plain decimal text.  Each side is one aggregate per table.
    """
    exp_f = silver_footfall.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(F.col("footfall") > 0, F.lit(False))).alias("usable_rows"),
    )
    act_g = gold.agg(
        F.count(F.lit(1)).alias("g_rows"),
        F.count_if(F.coalesce(F.col("sensor_ok"), F.lit(False))).alias("g_usable"),
        F.coalesce(F.sum("bills"), F.lit(0)).cast("long").alias("g_bills"),
        F.coalesce(money_sum("revenue"), F.lit(0)).alias("g_rev"),
    )
    exp_b = silver_bills.agg(
        F.count(F.lit(1)).alias("s_bills"),
        F.coalesce(money_sum("bill_amount"), F.lit(0)).alias("s_rev"),
    )
    dups = find_duplicate_keys(gold, ["store_id", "trade_date", "hour"]).agg(F.count(F.lit(1)).alias("dup_keys"))
    one = exp_f.join(act_g, on=F.lit(True)).join(exp_b, on=F.lit(True)).join(dups, on=F.lit(True))

    s_rev = F.round(F.col("s_rev"), 2)
    g_rev = F.round(F.col("g_rev"), 2)
    exp_cols = ",".join(expected_columns)
    act_cols = ",".join(gold.columns)

    def row(name: str, expected: Column, actual: Column, passed: Column) -> Column:
        return F.struct(
            F.lit(name).alias("check"),
            expected.cast("string").alias("expected"),
            actual.cast("string").alias("actual"),
            passed.alias("passed"),
        )

    checks = F.array(
        row("rows", F.col("rows"), F.col("g_rows"), F.col("rows") == F.col("g_rows")),
        row("usable_rows", F.col("usable_rows"), F.col("g_usable"), F.col("usable_rows") == F.col("g_usable")),
        row("duplicate_keys", F.lit(0).cast("long"), F.col("dup_keys"), F.col("dup_keys") == 0),
        row("bills", F.col("s_bills"), F.col("g_bills"), F.col("s_bills") == F.col("g_bills")),
        row("revenue", s_rev, g_rev, F.abs(g_rev - s_rev) <= F.lit(tolerance)),
        row("columns", F.lit(exp_cols), F.lit(act_cols), F.lit(exp_cols == act_cols)),
    )
    return one.select(F.inline(checks))


def failed_checks(checks: DataFrame) -> list[str]:
    """Names of failing checks (a small table: one row per check)."""
    return [r["check"] for r in checks.where(~F.coalesce(F.col("passed"), F.lit(False))).select("check").collect()]


def assert_checks_passed(checks: DataFrame) -> None:
    """The publishing gate: raise ``CheckFailed`` naming the failing checks."""
    failed = failed_checks(checks)
    if failed:
        raise CheckFailed("checks failed: " + ", ".join(failed))


def cleaning_audit(
    bronze_footfall: DataFrame,
    silver_footfall: DataFrame,
    bronze_bills: DataFrame,
    silver_bills: DataFrame,
    bill_rejects: DataFrame,
) -> DataFrame:
    """Row accounting through cleaning as ``(dataset, metric, value)`` rows.

    Footfall: rows in, ERR, OFFLINE, rows out.  Bills: rows in, after dedup
    (distinct ids, NULLs one), duplicates removed, rejects per reason, rows
    out.  One aggregate per table, unpivoted into long form.
    """
    ff_in = bronze_footfall.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.coalesce(F.col("footfall") == F.lit("ERR"), F.lit(False))).alias("err_rows"),
        F.count_if(F.coalesce(F.col("counter_status") == F.lit("OFFLINE"), F.lit(False))).alias("offline_rows"),
    )
    ff_out = silver_footfall.agg(F.count(F.lit(1)).alias("rows_out"))
    footfall = ff_in.join(ff_out, on=F.lit(True))

    b_in = bronze_bills.agg(
        F.count(F.lit(1)).alias("rows_in"),
        (F.countDistinct("bill_id") + F.max(F.when(F.col("bill_id").isNull(), 1).otherwise(0))).alias("after_dedup"),
    )
    rej = bill_rejects.agg(
        F.count_if(F.col("reject_reason") == F.lit("unknown_store")).alias("unknown_store"),
        F.count_if(F.col("reject_reason") == F.lit("outside_trading_hours")).alias("outside_trading_hours"),
    )
    b_out = silver_bills.agg(F.count(F.lit(1)).alias("rows_out"))
    bills = (
        b_in.join(rej, on=F.lit(True))
        .join(b_out, on=F.lit(True))
        .withColumn("duplicates_removed", F.col("rows_in") - F.col("after_dedup"))
    )

    def long_form(df: DataFrame, dataset: str, metrics: Sequence[str]) -> DataFrame:
        return df.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(dataset).alias("dataset"),
                            F.lit(m).alias("metric"),
                            F.coalesce(F.col(m), F.lit(0)).cast("long").alias("value"),
                        )
                        for m in metrics
                    ]
                )
            )
        )

    return long_form(footfall, "footfall", ["rows_in", "err_rows", "offline_rows", "rows_out"]).unionByName(
        long_form(
            bills,
            "bills",
            ["rows_in", "after_dedup", "duplicates_removed", "unknown_store", "outside_trading_hours", "rows_out"],
        )
    )
