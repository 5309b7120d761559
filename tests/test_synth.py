"""Synthetic load operators: repeatable draws, grids, planted faults."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from storelens.operators import synth
from storelens.operators.conform import dense_grid
from storelens.plans import stages


def _grid(spark, n=12):
    return synth.add_cell_ordinal(synth.range_dimension(spark, n))


def test_cell_ordinals_are_gap_free(spark):
    g = _grid(spark, 7)
    row = g.agg(F.min("cell_ordinal"), F.max("cell_ordinal"), F.countDistinct("cell_ordinal"), F.count(F.lit(1))).first()
    assert tuple(row) == (0, 7 * 1080 - 1, 7 * 1080, 7 * 1080)


def test_uniform_draws_repeat_across_partitionings_and_fit_uniform(spark):
    keys = ["store_id", "trade_date", "hour"]
    g = _grid(spark, 12)
    a = synth.add_seeded_uniform(g.repartition(1), keys, 7, 0.7, 1.3).select(*keys, "u")
    b = synth.add_seeded_uniform(g.repartition(9, "hour"), keys, 7, 0.7, 1.3).select(*keys, "u")
    assert a.exceptAll(b).count() == 0
    other = synth.add_seeded_uniform(g, keys, 8, 0.7, 1.3).select(*keys, F.col("u").alias("v"))
    assert a.join(other, keys).where("u = v").count() < 5
    values = sorted(r["u"] for r in a.collect())
    n = len(values)
    assert n >= 10_000 and min(values) >= 0.7 and max(values) < 1.3
    ks = max(abs((i + 1) / n - (v - 0.7) / 0.6) for i, v in enumerate(values))
    assert ks < 0.01


def test_hashed_draws_without_an_index_repeat(spark):
    keys = ["id"]
    df = spark.range(2000)
    a = synth.add_seeded_uniform(df.repartition(3), keys, 5, 0.0, 1.0, index=None)
    b = synth.add_seeded_uniform(df.repartition(1), keys, 5, 0.0, 1.0, index=None)
    assert a.exceptAll(b).count() == 0
    assert a.agg(F.min("u") >= 0, F.max("u") < 1).first() == (True, True)


def test_lognormal_amounts_have_the_asked_moments(spark):
    keys = ["store_id", "trade_date", "hour"]
    amounts = synth.add_seeded_lognormal(_grid(spark, 12), keys, 3, 6.0, 0.7).select("amount")
    logs = [math.log(r["amount"]) for r in amounts.collect()]
    n = len(logs)
    mean = sum(logs) / n
    sd = math.sqrt(sum((x - mean) ** 2 for x in logs) / (n - 1))
    assert abs(mean - 6.0) < 0.02 and abs(sd - 0.7) < 0.02
    ordered = sorted(logs)
    def normal_cdf(x):
        return 0.5 * (1 + math.erf((x - 6.0) / (0.7 * math.sqrt(2))))

    assert max(abs((i + 1) / n - normal_cdf(v)) for i, v in enumerate(ordered)) < 0.01


def test_calendar_weights_round_half_up(spark):
    g = synth.apply_calendar_weights(_grid(spark, 1))
    got = {(r["hour"], r["trade_date"].isoweekday() >= 6): r["visitors"] for r in g.collect()}
    assert got[(18, True)] == 86 and got[(14, True)] == 29 and got[(10, True)] == 48
    assert got[(19, False)] == 54 and got[(15, False)] == 18 and got[(11, False)] == 30


def test_ordinal_index_matches_a_sort(spark):
    df = spark.range(5000).select(F.format_string("K%05d", (F.col("id") * 7919) % 5000).alias("k")).repartition(7)
    got = {r["k"]: r["index"] for r in synth.ordinal_index(df, "k").collect()}
    assert got == {k: i for i, k in enumerate(sorted(got))}


def test_planted_bills_are_rejected_by_cleaning(spark):
    stores = spark.createDataFrame([(f"ST{i:07d}", "Town", "Mall") for i in range(12)], "store_id string, city string, format string")
    planted = synth.planted_invalid_bills(stores).withColumn("received_at", F.current_timestamp())
    bronze = stages.ingest_bronze(planted, "bills")
    reasons = {r["reject_reason"]: r["count"] for r in stages.classify_bills(bronze, stores).groupBy("reject_reason").count().collect()}
    assert reasons == {"unknown_store": 75, "outside_trading_hours": 60}


def test_dense_grid_has_every_cell(spark):
    grid = dense_grid(spark.range(3).select(F.col("id").cast("string").alias("store_id")), synth.CALENDAR_START, 90, list(range(10, 22)))
    assert grid.count() == 3 * 90 * 12
    assert grid.select("store_id", "trade_date", "hour").distinct().count() == 3 * 90 * 12
