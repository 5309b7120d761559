"""Bills worth a second look: rejects with a misspelt store id, and implausible amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.numeric import ratio
from storelens.operators.store_reports import conformed_text

RECOVERED_COLUMNS = ("bill_id", "store_id_sent", "store_id", "bill_ts", "items", "bill_amount", "received_at", "outcome")


def recover_bills(rejects: DataFrame, stores: DataFrame, open_hour: int = 10, close_hour: int = 21) -> DataFrame:
    """Each rejected bill with the store it belongs to and its `outcome`.

    The store is the one with the id as sent, else the only one whose id differs in outer white space, case or
    Unicode form alone. Outcomes, of which the first that applies counts: `unknown_store`, `outside_trading_hours`, `needs_city`
    (the store lacks one) and `recovered`. Only ids that no store has are conformed, once each.
    """
    known = stores.where("store_id is not null").groupBy("store_id").agg(F.min("city").alias("city"))
    unmatched = rejects.select(F.col("store_id").alias("store_id_sent")).where("store_id_sent is not null").distinct()
    unmatched = unmatched.join(known, F.col("store_id_sent") == F.col("store_id"), "left_anti")
    by_form = known.groupBy(conformed_text(F.col("store_id")).alias("form")).agg(
        F.count("*").alias("stores"), F.min("store_id").alias("store_id"), F.min("city").alias("city")
    ).where("stores = 1")
    respelt = unmatched.withColumn("form", conformed_text(F.col("store_id_sent"))).join(by_form, "form").select("store_id_sent", "store_id", "city")
    found = known.select(F.col("store_id").alias("store_id_sent"), "store_id", "city").unionByName(respelt)

    sent = rejects.select("bill_id", F.col("store_id").alias("store_id_sent"), "bill_ts", "items", "bill_amount", "received_at")
    outcome = (
        F.when(F.col("store_id").isNull(), "unknown_store")
        .when(~F.hour("bill_ts").between(open_hour, close_hour), "outside_trading_hours")
        .when(F.col("city").isNull(), "needs_city")
        .otherwise("recovered")
    )
    return sent.join(found, "store_id_sent", "left").withColumn("outcome", outcome).select(*RECOVERED_COLUMNS)


def suspect_amounts(bills: DataFrame, fence: float = 3.0, least_bills: int = 200) -> DataFrame:
    """Bills whose amount is far from what their store usually takes for as many items.

    Amounts are compared by their logarithm, refunds by size. A bill is suspect if it lies more than `fence` times the distance
    between the quartiles beyond them. Quartiles are those of the store's bills with about as many items, or
    of all stores' if it has fewer than `least_bills` of these. They come from mergeable sketches, so a busy
    store costs no task more than that. Bills without an amount, or with an amount of 0, are left out.

    `typical_amount` is the median compared with, `times_typical` the amount's size relative to it, and `share_of_store` the
    amount's share of all that the store's bills add up to by size.
    """
    size = F.abs("bill_amount")
    # Steps of about 40 %; a missing or impossible number of items is a class of its own.
    items = F.when(F.col("items") > 0, F.round(2 * F.log2(F.col("items").cast("double"))).cast("int")).otherwise(-1)
    priced = bills.where(size > 0).select("bill_id", "store_id", "bill_ts", "items", "bill_amount", size.alias("_size"), items.alias("_items"))
    quartiles = F.percentile_approx(F.ln("_size"), [0.25, 0.5, 0.75], 1000)
    own = priced.groupBy("store_id", "_items").agg(F.count("*").alias("_n"), quartiles.alias("_own"))
    usual = priced.groupBy("_items").agg(quartiles.alias("_usual"))
    totals = priced.groupBy("store_id").agg(F.sum("_size").alias("_total"))
    compared = priced.join(own, ["store_id", "_items"], "left").join(usual, "_items").join(totals, "store_id", "left")
    compared = compared.withColumn("_q", F.when(F.col("_n") >= least_bills, F.col("_own")).otherwise(F.col("_usual")))
    low, middle, high = (F.col("_q")[k] for k in range(3))
    reach = fence * (high - low)
    suspect = (F.ln("_size") > high + reach) | (F.ln("_size") < low - reach)
    typical = F.exp(middle)
    return compared.where(suspect).select(
        "bill_id", "store_id", "bill_ts", "items", "bill_amount", F.round(typical, 2).alias("typical_amount"),
        F.round(F.col("_size") / typical, 4).alias("times_typical"), F.round(ratio("_size", "_total"), 4).alias("share_of_store"),
    )
