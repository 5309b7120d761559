"""Estimates: held-out accuracy, brute-force checks and simple laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storelens.operators import modeling
from storelens.plans.pipeline import FeedPipeline
from storelens.sources.feeds import feed_schema
from tests.conftest import data_root

HOURS = list(range(10, 22))


def _gold(spark):
    return FeedPipeline(spark, f"{data_root()}/sf0.01").gold


def test_imputation_beats_the_chain_mean_on_held_out_hours(spark):
    gold = _gold(spark)
    usable = gold.where("sensor_ok")
    # hide about a tenth of usable store-hours, chosen by a hash of the key
    hidden_key = F.pmod(F.xxhash64("store_id", "trade_date", "hour"), F.lit(10)) == 0
    masked = gold.withColumn("footfall", F.when(hidden_key, F.lit(None)).otherwise(F.col("footfall"))).withColumn(
        "sensor_ok", F.when(hidden_key, F.lit(False)).otherwise(F.col("sensor_ok"))
    )
    stores = gold.select("store_id").distinct()
    filled = modeling.footfall_imputation(masked, stores, HOURS)
    truth = usable.where(hidden_key).groupBy("store_id", "trade_date", "hour").agg(F.max("footfall").alias("truth"))
    joined = filled.join(truth, ["store_id", "trade_date", "hour"])
    chain_mean = usable.where(~hidden_key).agg(F.avg("footfall")).first()[0]
    row = joined.agg(
        F.avg(F.abs(F.col("footfall_filled") - F.col("truth"))).alias("mae"),
        F.avg(F.abs(F.lit(chain_mean) - F.col("truth"))).alias("naive"),
        F.count_if(F.col("method") == "observed").alias("leaked"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert row["n"] > 100 and row["leaked"] == 0
    assert row["mae"] < 0.8 * row["naive"]
    # every store x date x trading hour in the span appears exactly once
    span = filled.agg(F.countDistinct("trade_date")).first()[0]
    assert filled.count() == stores.count() * span * len(HOURS)
    assert filled.groupBy("store_id", "trade_date", "hour").count().where("count > 1").count() == 0


def test_forecast_on_held_out_fortnight(spark):
    bills = FeedPipeline(spark, f"{data_root()}/sf0.01").silver_bills
    last = bills.agg(F.max(F.to_date("bill_ts"))).first()[0]
    cut = last - dt.timedelta(days=14)
    history = bills.where(F.to_date("bill_ts") <= F.lit(cut))
    forecast = modeling.daily_bills_forecast(history, 14)
    actual = (
        bills.where(F.to_date("bill_ts") > F.lit(cut))
        .groupBy("store_id", F.to_date("bill_ts").alias("forecast_date"))
        .agg(F.count("bill_id").alias("actual"))
    )
    joined = forecast.join(actual, ["store_id", "forecast_date"], "left").fillna({"actual": 0})
    row = joined.agg(
        F.avg(F.abs(F.col("bills_forecast") - F.col("actual"))).alias("mae"),
        F.avg("actual").alias("mean_actual"),
        F.avg("bills_forecast").alias("mean_forecast"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert row["n"] == forecast.select("store_id").distinct().count() * 14
    assert row["mae"] < row["mean_actual"]
    assert abs(row["mean_forecast"] - row["mean_actual"]) < 0.35 * row["mean_actual"]


def test_shrinkage_moves_rates_toward_the_chain(spark):
    gold = _gold(spark)
    out = modeling.conversion_shrinkage(gold).collect()
    chain = gold.where("sensor_ok").agg(F.sum("bills") / F.sum("footfall")).first()[0]
    assert sorted(r["rank"] for r in out) == list(range(1, len(out) + 1))
    for r in out:
        lo, hi = sorted([r["raw_rate"], chain])
        assert lo - 1e-4 <= r["shrunk_rate"] <= hi + 1e-4
    by_rank = sorted(out, key=lambda r: r["rank"])
    assert all(a["shrunk_rate"] >= b["shrunk_rate"] for a, b in zip(by_rank, by_rank[1:]))


def test_anomalies_against_hand_built_readings(spark):
    # made-up readings: one store, Mondays at 12:00, steady around 20 visitors
    base = dt.date(2026, 3, 2)
    rows = []
    for week in range(10):
        day = (base + dt.timedelta(days=7 * week)).isoformat()
        rows.append(("ST0000001", day, "12", "OK", str(18 + week % 5), dt.datetime(2026, 3, 2)))
    day = (base + dt.timedelta(days=70)).isoformat()
    rows += [
        ("ST0000001", day, "12", "OK", "500", dt.datetime(2026, 5, 11)),
        ("ST0000001", day, "13", "OK", "-3", dt.datetime(2026, 5, 11)),
        ("ST0000001", day, "14", "OK", "n/a", dt.datetime(2026, 5, 11)),
        ("ST0000001", day, "15", "OK", "ERR", dt.datetime(2026, 5, 11)),
        ("ST0000001", day, "16", "OFFLINE", "999", dt.datetime(2026, 5, 11)),
    ]
    df = spark.createDataFrame(rows, feed_schema("footfall"))
    got = {(r["hour"], r["reason"]) for r in modeling.anomalous_readings(df).collect()}
    assert got == {("12", "outlier_high"), ("13", "negative_count"), ("14", "unreadable_count")}


def test_clusters_separate_different_traffic_shapes(spark):
    # made-up gold rows: morning stores and evening stores
    rows = []
    for s in range(6):
        morning = s < 3
        for d in range(14):
            day = dt.date(2026, 3, 2) + dt.timedelta(days=d)
            for h in HOURS:
                busy = (h < 13) if morning else (h > 18)
                f = 80 if busy else 10
                rows.append((f"ST{s:07d}", "C", "Mall", day, h, False, f, f // 10, 1.0, 0.1, True))
    gold = spark.createDataFrame(
        rows,
        "store_id string, city string, format string, trade_date date, hour int, is_weekend boolean, "
        "footfall int, bills bigint, revenue double, conversion_rate double, sensor_ok boolean",
    )
    out = {r["store_id"]: r["cluster"] for r in modeling.traffic_clusters(gold, HOURS, k=2).collect()}
    assert len({out[f"ST{s:07d}"] for s in range(3)}) == 1
    assert len({out[f"ST{s:07d}"] for s in range(3, 6)}) == 1
    assert out["ST0000000"] != out["ST0000005"]
