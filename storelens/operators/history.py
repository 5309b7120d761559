"""Every past state of each store-hour, from the days on which rows landed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.calendar import is_weekend
from storelens.functions.numeric import as_money, money_round, ratio
from storelens.operators.dedup import pick_per_key
from storelens.operators.joins import lookup_join
from storelens.operators.reconcile import RECONCILED_COLUMNS, STORE_HOUR

HISTORY_COLUMNS = (*STORE_HOUR, "valid_from", "valid_to", *[c for c in RECONCILED_COLUMNS if c not in STORE_HOUR])


def _replaced_on(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `replaced_on`, the day on which the key's next version landed, null for the last one."""
    return rows.withColumn("replaced_on", F.lead("landed_on").over(Window.partitionBy(*keys).orderBy("landed_on")))


def store_hour_history(footfall: DataFrame, bill_versions: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per store-hour and longest run of days on which its reconciled row stayed the same.

    `footfall` is clean footfall. `bill_versions` holds the newest copy of each bill and landing day, with its
    `landed_on` and `reject_reason`. `stores` gives conformed names, the same for all days. `valid_to` is null
    for the current state.

    No day's table is rebuilt. A bill adds to its store-hour on the day it lands, and takes the same away on the day a newer copy
    replaces it. Running totals of these few changes per store-hour give every state.
    """
    exact = as_money("bill_amount").cast("decimal(38,10)")
    large = F.when(exact.isNull(), F.col("bill_amount"))
    versions = _replaced_on(bill_versions, ["bill_id"]).where("reject_reason is null")
    steps = F.array(F.struct(F.col("landed_on").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("replaced_on").alias("day"), F.lit(-1).alias("sign")))
    sales = versions.select(
        "store_id", F.to_date("bill_ts").alias("trade_date"), F.hour("bill_ts").alias("hour"), F.col("bill_id").isNotNull().cast("long").alias("named"),
        exact.alias("exact"), large.alias("large"), F.inline(steps),
    ).where("day is not null")
    sales = sales.groupBy(*STORE_HOUR, "day").agg(
        F.sum("sign").alias("rows"),
        F.sum(F.col("sign") * F.col("named")).alias("bills"),
        F.sum(F.when(F.col("sign") > 0, F.col("exact")).otherwise(-F.col("exact"))).alias("exact"),
        F.sum(F.col("sign") * F.col("large")).alias("large"),
        F.sum(F.when(F.col("large").isNotNull(), F.col("sign"))).alias("larges"),
    )
    readings = footfall.where("trade_date is not null and hour is not null").select(
        *STORE_HOUR, F.to_date("received_at").alias("day"), "footfall", "received_at", "_row_hash"
    )
    readings = pick_per_key(readings, [*STORE_HOUR, "day"], "received_at").select(*STORE_HOUR, "day", F.struct("footfall").alias("reading"))
    changes = sales.unionByName(readings, allowMissingColumns=True).groupBy(*STORE_HOUR, "day").agg(
        *[F.sum(c).alias(c) for c in ("rows", "bills", "exact", "large", "larges")], F.first("reading", ignorenulls=True).alias("reading")
    )

    in_order = Window.partitionBy(*STORE_HOUR).orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    totals = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("rows", "bills", "exact", "large", "larges")}
    totals["reading"] = F.last("reading", ignorenulls=True).over(so_far)
    revenue = F.col("exact").cast("double") + F.when(F.col("larges") > 0, F.col("large")).otherwise(0.0)
    state = F.struct(
        F.col("reading").isNotNull().alias("has_reading"), F.col("reading.footfall").alias("footfall"), F.col("bills").cast("long").alias("bills"),
        money_round(revenue).alias("revenue"),
    )
    states = changes.withColumns(totals).select(*STORE_HOUR, "day", F.when(F.expr("rows > 0 or reading is not null"), state).alias("state"))
    changed = states.withColumn("_before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("_before")))
    runs = changed.withColumn("valid_to", F.date_sub(F.lead("day").over(in_order), 1)).where("state is not null")
    runs = runs.select(*STORE_HOUR, F.col("day").alias("valid_from"), "valid_to", "state.*")

    sensor_ok = F.coalesce(F.col("footfall") > 0, F.lit(False))
    named = lookup_join(runs, stores.select("store_id", "city", "format"), ["store_id"])
    return named.withColumns(
        {"is_weekend": is_weekend("trade_date"), "conversion_rate": F.when(sensor_ok, ratio("bills", "footfall")), "sensor_ok": sensor_ok}
    ).select(*HISTORY_COLUMNS)
