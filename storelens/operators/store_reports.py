"""Reports on stores: refunds, skew between stores, late door counts and conformed names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import money_round, money_sum, ratio
from storelens.functions.parse import parse_date, parse_int

#: Every character that Unicode counts as white space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def conformed_text(text: Column) -> Column:
    """One spelling for names that differ in outer white space, case or composed characters only.

    Spark has no full case folding, so this is an Arrow-batched UDF. It is meant for dimensions.
    """
    white_space = WHITE_SPACE

    @F.pandas_udf("string")
    def conform(texts: pd.Series) -> pd.Series:
        from unicodedata import normalize

        def of(value: str | None) -> str | None:
            return None if value is None else normalize("NFC", normalize("NFD", value.strip(white_space)).casefold())

        return texts.map(of)

    return conform(text)


def conform_stores(stores: DataFrame) -> DataFrame:
    """Stores with conformed `city` and `format`, beside the values as sent; a row per input row."""
    return stores.select(
        "store_id",
        conformed_text(F.col("city")).alias("city"),
        conformed_text(F.col("format")).alias("format"),
        F.col("city").alias("city_sent"),
        F.col("format").alias("format_sent"),
    )


def store_totals(bills: DataFrame, footfall: DataFrame) -> DataFrame:
    """Clean bills, their revenue and the visitors counted, per store found in either table."""
    sales = bills.select("store_id", F.lit(1).alias("bill"), "bill_amount", F.lit(None).cast("long").alias("visitors"))
    counts = footfall.select(
        "store_id", F.lit(0).alias("bill"), F.lit(None).cast("double").alias("bill_amount"), F.col("footfall").cast("long").alias("visitors")
    )
    return sales.unionByName(counts).groupBy("store_id").agg(
        F.sum("bill").cast("long").alias("bills"),
        F.coalesce(money_round(money_sum("bill_amount")), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("visitors") > 0, F.col("visitors"))), F.lit(0)).alias("footfall"),
    )


def with_shares(totals: DataFrame, measures: tuple[str, ...] = ("bills", "revenue", "footfall")) -> DataFrame:
    """Add each measure's share of its sum over all rows; null when that sum is 0.

    `totals` is read twice, so it should be a stored table.
    """
    sums = totals.agg(*[money_sum(F.col(m).cast("double")).alias(f"_{m}") for m in measures])
    both = totals.crossJoin(F.broadcast(sums))  # one row
    return both.select(*totals.columns, *[ratio(m, f"_{m}").alias(f"{m}_share") for m in measures])


def late_footfall(raw_footfall: DataFrame) -> DataFrame:
    """How late door counts land after their hour ends, per store text.

    Late means over 1 hour, very late over 24 hours. Readings without a readable date or an hour
    from 0 to 23 are left out; repeated ones each count.
    """
    day = F.datediff(parse_date("trade_date"), F.lit("1970-01-01").cast("date")).cast("long")
    hour = parse_int("hour")
    hour_end = (day * 24 + hour + 1) * 3_600_000_000
    delay = (F.unix_micros("received_at") - hour_end).cast("double") / F.lit(3.6e9)
    timed = raw_footfall.where(hour.between(0, 23)).select("store_id", delay.alias("_delay")).where("_delay is not null")
    return timed.groupBy("store_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("_delay") > 1).alias("late_rows"),
        F.count_if(F.col("_delay") > 24).alias("very_late_rows"),
        F.max("_delay").alias("max_delay_hours"),
    )


def match_refunds(bills: DataFrame) -> DataFrame:
    """Add `matched`: whether an unused earlier sale of the store has a refund's opposite amount.

    Refunds use up sales in time order. With +1 for a sale and -1 for a refund, a refund finds no
    sale exactly when it takes the running sum below 0 and below everything before it. A bill that
    is neither is dealt by its id, so such bills never meet in one task.
    """
    amount, timed = F.col("bill_amount"), F.col("bill_ts").isNotNull()
    step = F.when(timed & (amount > 0), 1).when(timed & (amount < 0), -1).otherwise(0)
    size = F.when(step != 0, F.abs(amount)).otherwise(-1.0 - F.pmod(F.xxhash64("bill_id"), F.lit(1 << 20)))
    in_time = Window.partitionBy("store_id", "_size").orderBy("bill_ts", "_step")  # at one instant refunds come first
    stepped = bills.withColumns({"_step": step, "_size": size})
    summed = stepped.withColumn("_sum", F.sum("_step").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    least = F.coalesce(F.min("_sum").over(in_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    marked = summed.withColumn("_least", F.least(least, F.lit(0)))
    return marked.withColumn("matched", (F.col("_step") < 0) & (F.col("_sum") >= F.col("_least"))).select(*bills.columns, "matched")


def refunds_by_day(bills: DataFrame) -> DataFrame:
    """Refunds of clean bills per store and day: number, value, share of sales, and those with a matching sale."""
    amount = F.col("bill_amount")

    def value_of(chosen: Column) -> Column:
        return F.coalesce(money_sum(F.when(chosen, F.abs(amount))), F.lit(0.0))

    matched = match_refunds(bills.select("bill_id", "store_id", "bill_ts", "bill_amount"))
    totals = matched.groupBy("store_id", F.to_date("bill_ts").alias("trade_date")).agg(
        F.count_if(amount < 0).alias("refunds"),
        value_of(amount < 0).alias("_refunded"),
        value_of(amount > 0).alias("_sold"),
        F.count_if("matched").alias("matched_refunds"),
        value_of(F.col("matched")).alias("_matched"),
    )
    return totals.select(
        "store_id",
        "trade_date",
        "refunds",
        money_round("_refunded").alias("refund_value"),
        ratio("_refunded", "_sold").alias("refund_share"),
        "matched_refunds",
        money_round("_matched").alias("matched_value"),
    )
