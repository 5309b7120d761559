"""Estimates built on the gold table: shrunk rankings, traffic profiles,
filled-in footfall, short-term forecasts and implausible readings.

All of them are aggregations over store, calendar and hour keys, so every
statistic is computed where the data lives; only scalars (a prior strength, a
date bound) ever reach the driver, and the one fitted model (k-means over a
few features per store) runs on Spark's own distributed implementation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.config import shared_dir
from storelens.functions.calendar import iso_day_of_week
from storelens.functions.numeric import money_round, money_sum, round_half_up
from storelens.functions.parse import parse_date, parse_int
from storelens.operators.conform import dense_grid
from storelens.operators.synth import ordinal_index

# Modified z-score cut-off of Iglewicz and Hoaglin, and the factor that makes
# the median absolute deviation estimate a standard deviation.
ROBUST_Z_LIMIT = 3.5
MAD_TO_SIGMA = 1.4826


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, for statistics that read it repeatedly."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


# ------------------------------------------------------------ shrinkage


def conversion_shrinkage(gold: DataFrame, min_prior: float = 1.0, max_prior: float = 1e7) -> DataFrame:
    """Stores ranked by conversion shrunk toward the chain-wide rate.

    Each store's pooled rate bills/footfall is replaced by
    (bills + k * p) / (footfall + k), where p is the chain rate and the prior
    strength k (in visitors) is estimated by the method of moments: the
    spread of store rates beyond what binomial noise explains.  Stores with
    few usable visitors move most toward p, so they are not over-ranked.
    """
    per_store = checkpointed(
        gold.where(F.col("sensor_ok"))
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("usable_hours"),
            F.sum("footfall").cast("long").alias("total_footfall"),
            F.sum("bills").cast("long").alias("total_bills"),
        )
        .where(F.col("total_footfall") > 0)
    )
    rate = F.col("total_bills") / F.col("total_footfall")
    stats = per_store.agg(
        (F.sum("total_bills") / F.sum("total_footfall")).alias("p"),
        F.sum(F.col("total_footfall") * rate).alias("_sw"),
        F.sum(F.col("total_footfall") * rate * rate).alias("_sw2"),
        F.sum("total_footfall").alias("_w"),
        F.avg(1.0 / F.col("total_footfall")).alias("_inv"),
        F.count(F.lit(1)).alias("_n"),
    ).first()
    if stats is None or stats["_n"] == 0:
        return per_store.select(
            "store_id",
            "usable_hours",
            "total_footfall",
            "total_bills",
            F.lit(None).cast("double").alias("raw_rate"),
            F.lit(None).cast("double").alias("shrunk_rate"),
            F.lit(None).cast("double").alias("prior_visitors"),
            F.lit(None).cast("int").alias("rank"),
        )
    p = float(stats["p"])
    mean = stats["_sw"] / stats["_w"]
    observed_var = max(stats["_sw2"] / stats["_w"] - mean * mean, 0.0)
    noise_var = p * (1 - p) * float(stats["_inv"])
    between = observed_var - noise_var
    k = max_prior if between <= 0 else min(max(p * (1 - p) / between - 1.0, min_prior), max_prior)
    shrunk = (F.col("total_bills") + F.lit(k * p)) / (F.col("total_footfall") + F.lit(k))
    ranked = per_store.select(
        "store_id",
        "usable_hours",
        "total_footfall",
        "total_bills",
        round_half_up(rate, 4).alias("raw_rate"),
        round_half_up(shrunk, 4).alias("shrunk_rate"),
        F.lit(round(k, 2)).alias("prior_visitors"),
        F.struct((-shrunk).alias("a"), F.col("store_id").alias("b")).alias("_order"),
    )
    positioned = ordinal_index(ranked, "_order", "_pos")
    return positioned.withColumn("rank", (F.col("_pos") + 1).cast("int")).drop("_order", "_pos")


# ------------------------------------------------------------ traffic profiles


def store_profiles(gold: DataFrame, hours: Sequence[int]) -> DataFrame:
    """Per store: share of usable footfall in each trading hour and each ISO
    weekday, weekend share and pooled conversion (one row per store)."""
    usable = gold.where(F.col("sensor_ok") & F.col("trade_date").isNotNull())
    prof = usable.withColumn("_dow", iso_day_of_week("trade_date")).groupBy("store_id").agg(
        F.sum("footfall").alias("_f"),
        F.sum("bills").alias("_b"),
        *[F.sum(F.when(F.col("hour") == h, F.col("footfall"))).alias(str(h)) for h in hours],
        *[F.sum(F.when(F.col("_dow") == d, F.col("footfall"))).alias(f"d{d}") for d in range(1, 8)],
    )

    def share(c: str):
        return F.coalesce(F.col(c) / F.col("_f"), F.lit(0.0))

    return prof.select(
        "store_id",
        *[share(str(h)).alias(f"h{h}_share") for h in hours],
        *[share(f"d{d}").alias(f"dow{d}_share") for d in range(1, 8)],
        (share("d6") + share("d7")).alias("weekend_share"),
        (F.col("_b") / F.col("_f")).alias("conversion_rate"),
        F.col("_f").cast("long").alias("usable_footfall"),
    )


def traffic_clusters(gold: DataFrame, hours: Sequence[int], k: int = 4, seed: int = 7) -> DataFrame:
    """Group stores by hourly and weekly traffic shape and conversion.

    Features are standardised footfall shares by hour and weekday plus the
    pooled conversion rate; clusters come from Spark ML's distributed
    k-means (k is capped by the number of stores).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    prof = checkpointed(store_profiles(gold, hours))
    features = [f"h{h}_share" for h in hours] + [f"dow{d}_share" for d in range(1, 8)] + ["conversion_rate"]
    n = prof.count()
    if n == 0:
        return prof.select("store_id", F.lit(None).cast("int").alias("cluster"), *features)
    assembled = VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep").transform(
        prof.fillna(0.0, subset=features)
    )
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    clusters = max(1, min(k, n))
    if clusters == 1:
        labelled = scaled.withColumn("_c", F.lit(0))
    else:
        model = KMeans(k=clusters, seed=seed, featuresCol="_features", predictionCol="_c").fit(scaled)
        labelled = model.transform(scaled)
    peak = F.element_at(
        F.array(*[F.lit(h) for h in hours]),
        F.array_position(F.array(*[F.col(f"h{h}_share") for h in hours]), F.greatest(*[F.col(f"h{h}_share") for h in hours])).cast("int"),
    )
    return labelled.select(
        "store_id",
        F.col("_c").cast("int").alias("cluster"),
        peak.cast("int").alias("peak_hour"),
        F.round("weekend_share", 4).alias("weekend_share"),
        F.round("conversion_rate", 4).alias("conversion_rate"),
        "usable_footfall",
    )


# ------------------------------------------------------------ imputation


def footfall_imputation(gold: DataFrame, stores: DataFrame, hours: Sequence[int]) -> DataFrame:
    """A complete store-hour series with visitors filled in where the counter
    gave no usable reading (offline, ERR, junk, or no row at all).

    One row per store x date x trading hour between the first and last gold
    date, for every store.  The estimate is the median usable footfall of the
    same store, ISO weekday and hour; failing that, of the same store and
    hour; failing that, of the hour across the chain.  Repeated readings of a
    store-hour are collapsed to the largest usable count.
    """
    keys = ["store_id", "trade_date", "hour"]
    known = gold.where(F.col("trade_date").isNotNull() & F.col("hour").isin(*hours))
    per_key = checkpointed(
        known.groupBy(*keys).agg(
            F.max(F.when(F.col("sensor_ok"), F.col("footfall"))).alias("observed"),
            F.max("bills").alias("bills"),
        )
    )
    bounds = per_key.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return per_key.select(*keys).limit(0)
    lo, hi = bounds["lo"], bounds["hi"]
    store_ids = stores.select("store_id").union(per_key.select("store_id")).distinct()
    grid = dense_grid(store_ids, lo, (hi - lo).days + 1, hours).select(*keys)
    cells = grid.join(per_key, keys, "left").withColumn("_dow", iso_day_of_week("trade_date"))

    # Every usable reading is a cell of the grid. Taken from the grid, Spark would broadcast that whole.
    obs = per_key.where(F.col("observed").isNotNull() & F.col("store_id").isNotNull()).withColumn("_dow", iso_day_of_week("trade_date"))
    by_dow = obs.groupBy("store_id", "_dow", "hour").agg(F.percentile_approx("observed", 0.5, 10000).alias("_m1"))
    by_hour = obs.groupBy("store_id", "hour").agg(F.percentile_approx("observed", 0.5, 10000).alias("_m2"))
    by_chain = obs.groupBy("hour").agg(F.percentile_approx("observed", 0.5, 10000).alias("_m3"))
    filled = (
        cells.join(by_dow, ["store_id", "_dow", "hour"], "left")
        .join(by_hour, ["store_id", "hour"], "left")
        .join(F.broadcast(by_chain), ["hour"], "left")
    )
    estimate = F.coalesce(F.col("_m1"), F.col("_m2"), F.col("_m3"))
    method = (
        F.when(F.col("observed").isNotNull(), F.lit("observed"))
        .when(F.col("_m1").isNotNull(), F.lit("store_weekday_hour"))
        .when(F.col("_m2").isNotNull(), F.lit("store_hour"))
        .when(F.col("_m3").isNotNull(), F.lit("chain_hour"))
        .otherwise(F.lit("none"))
    )
    visitors = F.coalesce(F.col("observed"), estimate).cast("int")
    bills = F.coalesce(F.col("bills"), F.lit(0)).cast("long")
    return filled.select(
        "store_id",
        "trade_date",
        "hour",
        F.col("observed").alias("footfall"),
        visitors.alias("footfall_filled"),
        method.alias("method"),
        bills.alias("bills"),
        F.when(visitors > 0, bills / visitors).alias("conversion_rate_filled"),
    )


# ------------------------------------------------------------ forecast


def daily_bills_forecast(silver_bills: DataFrame, horizon: int = 14, half_life_weeks: float = 4.0) -> DataFrame:
    """Each store's daily bills and revenue for the ``horizon`` days after the
    last bill date, from its whole history.

    A day is forecast as the mean of the same ISO weekday since the store's
    first bill. Days without bills count as 0, and a week weighs half as much
    as the one ``half_life_weeks`` later. A store's other weekdays stand in for
    one that it hasn't seen yet. A bill can't be from after it landed, so
    later dates are taken for typing errors and left out.
    """
    landed = F.to_date("received_at") if "received_at" in silver_bills.columns else F.lit(None).cast("date")
    day = F.to_date("bill_ts")
    dated = silver_bills.where(day.isNotNull() & F.coalesce(day <= landed, F.lit(True)))
    daily = checkpointed(
        dated.groupBy("store_id", day.alias("day")).agg(
            F.count("bill_id").alias("bills"), money_sum("bill_amount").alias("revenue")
        )
    )
    last = daily.agg(F.max("day")).first()[0] or dt.date.min
    decay = 0.5 ** (1 / half_life_weeks)
    weight = F.pow(F.lit(decay), F.floor(F.datediff(F.lit(last), "day") / 7))
    sums = daily.groupBy("store_id", iso_day_of_week("day").alias("_dow")).agg(
        F.sum(weight * F.col("bills")).alias("_b"), F.sum(weight * F.coalesce("revenue", F.lit(0.0))).alias("_r")
    )
    stores = daily.groupBy("store_id").agg(F.min("day").alias("_first"))
    future = (
        dense_grid(stores.select("store_id"), last + dt.timedelta(days=1), horizon, [0], "_i")
        .select("store_id", F.col("trade_date").alias("forecast_date"))
        .withColumn("_dow", iso_day_of_week("forecast_date"))
        .join(stores, "store_id")
        .join(sums, ["store_id", "_dow"], "left")
    )
    # The weekday occurred in every week back to the first bill; the weights of those weeks add up to this.
    latest = F.date_sub(F.lit(last), F.pmod(F.datediff(F.lit(last), "forecast_date"), F.lit(7)).cast("int"))
    weeks = F.floor(F.datediff(latest, "_first") / 7) + 1
    total = F.when(weeks > 0, (1 - F.pow(F.lit(decay), weeks)) / (1 - decay))
    own_bills = F.coalesce("_b", F.lit(0.0)) / total
    own_revenue = F.coalesce("_r", F.lit(0.0)) / total
    store = Window.partitionBy("store_id")
    return future.select(
        "store_id",
        "forecast_date",
        F.col("_dow").alias("day_of_week"),
        round_half_up(F.coalesce(own_bills, F.avg(own_bills).over(store)), 2).alias("bills_forecast"),
        money_round(F.coalesce(own_revenue, F.avg(own_revenue).over(store))).alias("revenue_forecast"),
    )


# ------------------------------------------------------------ anomalies


def anomalous_readings(raw_footfall: DataFrame, offline: str = "OFFLINE", fault_tokens: Sequence[str] = ("ERR",)) -> DataFrame:
    """Door-count readings that are implausible beyond the ERR and OFFLINE
    markers.

    Reasons: ``negative_count``; ``unreadable_count`` (text that is not an
    integer and not a fault token); ``outlier_high`` / ``outlier_low`` (a
    robust z-score beyond 3.5 against the median and median absolute
    deviation of usable readings of the same store, ISO weekday and hour,
    needing at least 5 such readings).  Offline readings are not judged.
    """
    typed = raw_footfall.select(
        "store_id",
        "trade_date",
        "hour",
        "counter_status",
        F.col("footfall").alias("footfall_raw"),
        "received_at",
        parse_date("trade_date").alias("_date"),
        parse_int("hour").alias("_hour"),
        parse_int("footfall").alias("_count"),
    ).withColumn("_dow", iso_day_of_week("_date"))
    judged = typed.where(~F.coalesce(F.col("counter_status") == F.lit(offline), F.lit(False)))
    good = judged.where((F.col("_count") > 0) & F.col("_date").isNotNull() & F.col("_hour").isNotNull())
    grp = ["store_id", "_dow", "_hour"]
    med = good.groupBy(*grp).agg(
        F.percentile_approx("_count", 0.5, 10000).alias("_median"), F.count(F.lit(1)).alias("_n")
    )
    dev = good.join(med, grp).withColumn("_absdev", F.abs(F.col("_count") - F.col("_median")))
    mad = dev.groupBy(*grp).agg(F.percentile_approx("_absdev", 0.5, 10000).alias("_mad"))
    stats = med.join(mad, grp)
    scored = judged.join(stats, grp, "left")
    z = F.try_divide(F.col("_count") - F.col("_median"), F.lit(MAD_TO_SIGMA) * F.col("_mad"))
    enough = (F.col("_n") >= 5) & (F.col("_mad") > 0)
    raw = F.col("footfall_raw")
    reason = (
        F.when(F.col("_count") < 0, F.lit("negative_count"))
        .when(raw.isNotNull() & ~raw.isin(*fault_tokens) & F.col("_count").isNull(), F.lit("unreadable_count"))
        .when(enough & (F.col("_count") > 0) & (z > ROBUST_Z_LIMIT), F.lit("outlier_high"))
        .when(enough & (F.col("_count") > 0) & (z < -ROBUST_Z_LIMIT), F.lit("outlier_low"))
    )
    return scored.where(reason.isNotNull()).select(
        "store_id",
        "trade_date",
        "hour",
        "counter_status",
        "footfall_raw",
        "received_at",
        F.col("_median").cast("double").alias("expected"),
        round_half_up(z, 2).alias("robust_z"),
        reason.alias("reason"),
    )
