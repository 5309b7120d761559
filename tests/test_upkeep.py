"""Incremental upkeep through late landings and stops, and values that no clean feed would hold.

All feeds here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.functions.numeric import money_sum
from storelens.operators import modeling
from storelens.operators.synth import ordinal_index
from storelens.plans.incremental import StoreHourUpkeep
from storelens.plans.pipeline import FeedPipeline
from storelens.sources.feeds import feed_schema

DAY1, DAY2, DAY3 = (dt.datetime(2026, 3, d, 15, 5) for d in (2, 3, 4))
READINGS = [
    [("ST0000001", "2026-03-02", "12", "OK", "20", DAY1), ("ST0000002", "2026-03-02", "12", "OK", "9", DAY1)],
    [("ST0000001", "2026-03-03", "13", "OK", "30", DAY2)],
    [("ST0000001", "2026-03-02", "12", "OK", "25", DAY3)],
]
# A bill without an id replaces an older one on another day, and a bill is corrected.
BILLS = [
    [(None, "ST0000001", "2026-03-02 12:10:00", "1", "42.47", DAY1), ("B1", "ST0000001", "2026-03-02 12:20:00", "2", "10.00", DAY1)],
    [(None, "ST0000001", "2026-03-03 13:30:00", "3", "5.00", DAY2)],
    [("B1", "ST0000001", "2026-03-02 12:20:00", "2", "11.00", DAY3), ("B2", "ST0000002", "2026-03-02 12:59:00", "1", "1e30", DAY3)],
]


def land(spark, feeds, day, bills=True):
    spark.createDataFrame(READINGS[day], feed_schema("footfall")).write.mode("append").parquet(f"{feeds}/footfall.parquet")
    rows = BILLS[day] if bills else []
    spark.createDataFrame(rows, feed_schema("bills")).write.mode("append").parquet(f"{feeds}/bills.parquet")


@pytest.fixture()
def feeds(spark, scratch):
    stores = [("ST0000001", "Arlen", "Mall"), ("ST0000002", "Arlen", "Outlet")]
    spark.createDataFrame(stores, feed_schema("stores")).write.parquet(f"{scratch}/feeds/stores.parquet")
    return f"{scratch}/feeds"


def rows(df):
    return sorted(map(repr, df.collect()))


def test_each_landing_is_taken_in_once(spark, feeds, scratch):
    for day in range(3):
        land(spark, feeds, day)
        upkeep = StoreHourUpkeep(spark, feeds, f"{scratch}/lake")
        assert upkeep.apply_new_landings()
        assert rows(upkeep.gold()) == rows(FeedPipeline(spark, feeds).gold)
        assert not upkeep.apply_new_landings()
    touched = spark.read.parquet(f"{scratch}/lake/upkeep/store_hour/run=1")
    assert {(r.store_id, r.hour) for r in touched.collect()} == {("ST0000001", 12), ("ST0000001", 13)}


def test_rows_with_equal_or_earlier_landing_times_are_not_missed(spark, feeds, scratch):
    land(spark, feeds, 1)
    assert StoreHourUpkeep(spark, feeds, f"{scratch}/lake").apply_new_landings()
    late = [("B7", "ST0000001", "2026-03-03 13:10:00", "1", "7.00", DAY2), ("B8", "ST0000001", "2026-03-03 13:20:00", "1", "8.00", DAY1)]
    spark.createDataFrame(late, feed_schema("bills")).write.mode("append").parquet(f"{feeds}/bills.parquet")
    land(spark, feeds, 0)
    upkeep = StoreHourUpkeep(spark, feeds, f"{scratch}/lake")
    assert upkeep.apply_new_landings()
    batch = FeedPipeline(spark, feeds)
    assert rows(upkeep.gold()) == rows(batch.gold)
    assert rows(upkeep.silver_bills().select("bill_id", "bill_amount")) == rows(batch.silver_bills.select("bill_id", "bill_amount"))


@pytest.mark.parametrize("table", ["bill_versions", "footfall", "store_hour"])
def test_a_run_stopped_after_any_write_is_repeated(spark, feeds, scratch, monkeypatch, table):
    land(spark, feeds, 0)
    StoreHourUpkeep(spark, feeds, f"{scratch}/lake").apply_new_landings()
    before = rows(StoreHourUpkeep(spark, feeds, f"{scratch}/lake").gold())
    land(spark, feeds, 1)
    write = StoreHourUpkeep._write

    def stop_after(self, df, name, run):
        write(self, df, name, run)
        if name == table:
            raise KeyboardInterrupt

    monkeypatch.setattr(StoreHourUpkeep, "_write", stop_after)
    with pytest.raises(KeyboardInterrupt):
        StoreHourUpkeep(spark, feeds, f"{scratch}/lake").apply_new_landings()
    monkeypatch.undo()
    upkeep = StoreHourUpkeep(spark, feeds, f"{scratch}/lake")
    assert rows(upkeep.gold()) == before
    land(spark, feeds, 2)
    upkeep = StoreHourUpkeep(spark, feeds, f"{scratch}/lake")
    upkeep.apply_new_landings()
    assert rows(upkeep.gold()) == rows(FeedPipeline(spark, feeds).gold)


def test_readings_may_land_before_any_bill(spark, feeds, scratch):
    land(spark, feeds, 0, bills=False)
    upkeep = StoreHourUpkeep(spark, feeds, f"{scratch}/lake")
    upkeep.apply_new_landings()
    assert upkeep.gold().agg(F.sum("bills"), F.count("*")).first() == (0, 2)


def test_a_huge_amount_only_costs_its_own_group_exactness(spark):
    amounts = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", 1e30), ("b", 5.0), ("c", None)], "k string, v double")
    assert dict(amounts.groupBy("k").agg(money_sum("v")).collect()) == {"a": 0.3, "b": 1e30, "c": None}


def test_forecast_ignores_a_bill_dated_after_it_landed(spark):
    bills = [(f"B{k}", "ST1", dt.datetime(2026, 3, 2 + k, 12), 10.0, dt.datetime(2026, 3, 20)) for k in range(14)]
    bills.append(("B99", "ST1", dt.datetime(2062, 3, 2, 12), 10.0, dt.datetime(2026, 3, 20)))
    history = spark.createDataFrame(bills, "bill_id string, store_id string, bill_ts timestamp, bill_amount double, received_at timestamp")
    found = modeling.daily_bills_forecast(history, 14).collect()
    assert {r.forecast_date for r in found} == {dt.date(2026, 3, 16) + dt.timedelta(days=k) for k in range(14)}
    assert all((r.bills_forecast, r.revenue_forecast) == (1.0, 10.0) for r in found)


def test_reading_without_any_deviation_is_no_error(spark):
    rows = [("ST1", f"2026-03-{2 + 7 * w:02d}", "12", "OK", "-3" if w == 3 else "20", DAY1) for w in range(4)]
    found = modeling.anomalous_readings(spark.createDataFrame(rows, feed_schema("footfall"))).collect()
    assert [(r.reason, r.robust_z) for r in found] == [("negative_count", None)]


def test_every_position_comes_once_among_a_million_keys(spark):
    keys = spark.range(1_000_003).select(F.format_string("K%07d", F.pmod(F.col("id") * 7919, F.lit(1_000_003))).alias("k"))
    positioned = ordinal_index(keys, "k", "at")
    assert positioned.where(F.expr("at <> cast(substring(k, 2) as long)")).count() == 0


def test_bills_of_a_single_run_are_not_searched_for_repeats_again(spark, sf_small, scratch):
    upkeep = StoreHourUpkeep(spark, sf_small, scratch, with_gold=False)
    upkeep.apply_new_landings()
    bills = upkeep.silver_bills()
    assert "Exchange" not in bills._jdf.queryExecution().executedPlan().toString()
    assert bills.select("bill_id").distinct().count() == bills.count()
