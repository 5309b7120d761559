"""Cleaning and gold rules on small hand-built rows.

All rows here are made up for the tests; ids follow the feed's shapes.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.functions.parse import parse_date, parse_double, parse_int, parse_timestamp
from storelens.operators import analytics, quality
from storelens.plans import stages
from storelens.sources.feeds import feed_schema

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def footfall_df(spark, rows):
    full = [(s, d, h, st, f, T0) for (s, d, h, st, f) in rows]
    return stages.ingest_bronze(spark.createDataFrame(full, feed_schema("footfall")), "footfall", T0)


def bills_df(spark, rows):
    return stages.ingest_bronze(spark.createDataFrame(rows, feed_schema("bills")), "bills", T0)


def stores_df(spark, rows):
    return stages.ingest_bronze(spark.createDataFrame(rows, feed_schema("stores")), "stores", T0)


@pytest.mark.parametrize(
    "status, raw, value, silver_ok, quarantined",
    [
        ("OK", "25", 25, True, False),
        ("OK", "0", 0, False, False),
        ("OK", "-3", -3, False, False),
        ("OK", "ERR", None, False, True),
        ("OK", "n/a", None, False, False),
        ("OK", "12.5", None, False, False),
        ("OK", None, None, False, False),
        ("OK", " 17", 17, True, False),
        ("OK", "1e2", None, False, False),
        ("OFFLINE", "0", None, False, False),
        ("OFFLINE", "17", None, False, False),
        ("OFFLINE", "ERR", None, False, True),
        ("offline", "25", 25, True, False),
        ("OFFLINE ", "25", 25, True, False),
        (None, "25", 25, None, False),
    ],
)
def test_footfall_masking_and_flags(spark, status, raw, value, silver_ok, quarantined):
    bronze = footfall_df(spark, [("ST0000001", "2026-03-02", "12", status, raw)])
    silver = stages.clean_footfall(bronze).collect()[0]
    assert silver["footfall"] == value
    assert silver["sensor_ok"] == silver_ok
    assert stages.footfall_quarantine(bronze).count() == (1 if quarantined else 0)
    stores = stores_df(spark, [("ST0000001", "Town", "Mall")])
    gold = stages.build_store_hour(stages.clean_footfall(bronze), stages.clean_bills(bills_df(spark, []), stores), stores)
    row = gold.collect()[0]
    assert row["sensor_ok"] == (value is not None and value > 0)


def test_footfall_keeps_every_row_and_parses_dates(spark):
    rows = [
        ("ST0000001", "2026-03-02", "10", "OK", "5"),
        ("ST0000001", "2026-03-02", "10", "OK", "5"),
        ("ST0000001", "02/03/2026", "22", "OK", "5"),
        ("ST0000001", "2026/03/02", "9", "OK", "5"),
        ("ST0000001", "2026-02-30", "10", "OK", "5"),
    ]
    silver = stages.clean_footfall(footfall_df(spark, rows)).orderBy("hour").collect()
    assert len(silver) == 5
    dates = sorted(str(r["trade_date"]) for r in silver)
    assert dates == ["2026-03-02", "2026-03-02", "None", "None", "None"]


def _classify(spark, bills, stores):
    return {r["bill_id"]: r for r in stages.classify_bills(bills_df(spark, bills), stores_df(spark, stores)).collect()}


def test_bill_trading_hours_and_unknown_stores(spark):
    stores = [("ST0000001", "Town", "Mall"), ("ST0000002", None, "Mall")]
    t = dt.datetime(2026, 3, 3)
    bills = [
        ("B1", "ST0000001", "2026-03-02 10:00:00", "1", "5.00", t),
        ("B2", "ST0000001", "2026-03-02 21:59:59", "1", "5.00", t),
        ("B3", "ST0000001", "2026-03-02 09:59:59", "1", "5.00", t),
        ("B4", "ST0000001", "2026-03-02 22:00:00", "1", "5.00", t),
        ("B5", "ST-UNKNOWN", "2026-03-02 03:15:00", "1", "5.00", t),
        ("B6", None, "2026-03-02 12:00:00", "1", "5.00", t),
        ("B7", "ST0000002", "2026-03-02 12:00:00", "1", "5.00", t),
        ("B8", "ST0000001", "N/A", "1", "5.00", t),
        ("B9", "ST0000001", "2026-03-02T11:00:00", "1", "5.00", t),
        ("B10", "st0000001", "2026-03-02 12:00:00", "1", "5.00", t),
    ]
    got = _classify(spark, bills, stores)
    reason = {k: v["reject_reason"] for k, v in got.items()}
    assert reason == {
        "B1": None,
        "B2": None,
        "B3": "outside_trading_hours",
        "B4": "outside_trading_hours",
        "B5": "unknown_store",
        "B6": "unknown_store",
        "B7": "unknown_store",
        "B8": None,
        "B9": None,
        "B10": "unknown_store",
    }


def test_dedup_newest_wins_even_when_rejected(spark):
    stores = [("ST0000001", "Town", "Mall")]
    bills = [
        ("B1", "ST0000001", "2026-03-02 12:00:00", "1", "5.00", dt.datetime(2026, 3, 2, 13)),
        ("B1", "ST0000001", "2026-03-02 23:00:00", "1", "5.00", dt.datetime(2026, 3, 3, 13)),
        ("B2", "ST0000001", "2026-03-02 12:00:00", "1", "7.00", dt.datetime(2026, 3, 2, 13)),
        ("B2", "ST0000001", "2026-03-02 12:00:00", "1", "6.00", dt.datetime(2026, 3, 2, 13)),
        (None, "ST0000001", "2026-03-02 12:00:00", "1", "1.00", dt.datetime(2026, 3, 2, 13)),
        (None, "ST0000001", "2026-03-02 12:00:00", "1", "2.00", dt.datetime(2026, 3, 2, 14)),
    ]
    classified = stages.classify_bills(bills_df(spark, bills), stores_df(spark, stores))
    rows = {r["bill_id"]: r for r in classified.collect()}
    assert len(rows) == 3
    assert rows["B1"]["reject_reason"] == "outside_trading_hours"
    # equal landing time: the smaller fingerprint wins
    h6 = bills_df(spark, [bills[3]]).collect()[0]["_row_hash"]
    h7 = bills_df(spark, [bills[2]]).collect()[0]["_row_hash"]
    assert rows["B2"]["bill_amount"] == (6.0 if h6 < h7 else 7.0)
    assert rows[None]["bill_amount"] == 2.0


def test_gold_joins_fills_and_rates(spark):
    stores = stores_df(spark, [("ST0000001", "Town", "Mall")])
    t = dt.datetime(2026, 3, 10)
    footfall = footfall_df(
        spark,
        [
            ("ST0000001", "2026-03-07", "10", "OK", "2"),  # Saturday, 3 bills -> rate 1.5
            ("ST0000001", "2026-03-09", "11", "OK", "10"),  # usable, no bills
            ("ST0000001", "2026-03-09", "12", "OFFLINE", "4"),  # unusable with bills
            ("ST0000009", "2026-03-09", "12", "OK", "4"),  # store not in the list
        ],
    )
    bills = bills_df(
        spark,
        [
            ("B1", "ST0000001", "2026-03-07 10:01:00", "1", "1.10", t),
            ("B2", "ST0000001", "2026-03-07 10:02:00", "1", "-0.10", t),
            ("B3", "ST0000001", "2026-03-07 10:03:00", "1", "abc", t),
            ("B4", "ST0000001", "2026-03-09 12:00:00", "1", "9.99", t),
            ("B5", "ST0000001", "2026-03-09 15:00:00", "1", "3.00", t),  # no footfall row
        ],
    )
    silver_bills = stages.clean_bills(bills, stores)
    gold = stages.build_store_hour(stages.clean_footfall(footfall), silver_bills, stores)
    rows = {(r["store_id"], str(r["trade_date"]), r["hour"]): r for r in gold.collect()}
    sat = rows[("ST0000001", "2026-03-07", 10)]
    assert (sat["bills"], sat["revenue"], sat["conversion_rate"], sat["is_weekend"]) == (3, 1.0, 1.5, True)
    quiet = rows[("ST0000001", "2026-03-09", 11)]
    assert (quiet["bills"], quiet["revenue"], quiet["conversion_rate"]) == (0, 0.0, 0.0)
    off = rows[("ST0000001", "2026-03-09", 12)]
    assert (off["bills"], off["conversion_rate"], off["sensor_ok"]) == (1, None, False)
    lost = rows[("ST0000009", "2026-03-09", 12)]
    assert (lost["city"], lost["format"]) == (None, None)
    recon = quality.reconcile_counts(silver_bills, gold).collect()[0]
    assert (recon["silver_bills"], recon["gold_bills"], recon["passed"]) == (5, 4, False)


def test_mean_and_pooled_conversion_differ(spark):
    stores = stores_df(spark, [("ST0000001", "Town", "Mall")])
    t = dt.datetime(2026, 3, 10)
    footfall = footfall_df(spark, [("ST0000001", "2026-03-02", "10", "OK", "2"), ("ST0000001", "2026-03-02", "11", "OK", "10")])
    bills = bills_df(
        spark,
        [("B1", "ST0000001", "2026-03-02 10:00:00", "1", "1", t), ("B2", "ST0000001", "2026-03-02 11:00:00", "1", "1", t)],
    )
    gold = stages.build_store_hour(stages.clean_footfall(footfall), stages.clean_bills(bills, stores), stores)
    assert analytics.mean_conversion_by(gold).collect()[0]["avg_conversion_rate"] == 0.3
    assert analytics.weekday_weekend(gold).collect()[0]["conversion_rate"] == 0.1667


def test_checks_pass_on_clean_data_and_fail_on_repeats(spark):
    stores = stores_df(spark, [("ST0000001", "Town", "Mall")])
    t = dt.datetime(2026, 3, 10)
    ff_rows = [("ST0000001", "2026-03-02", "10", "OK", "4")]
    bills = bills_df(spark, [("B1", "ST0000001", "2026-03-02 10:00:00", "1", "2.50", t)])
    good_ff = stages.clean_footfall(footfall_df(spark, ff_rows))
    silver_b = stages.clean_bills(bills, stores)
    gold = stages.build_store_hour(good_ff, silver_b, stores)
    checks = quality.store_hour_checks(good_ff, silver_b, gold)
    assert [r["check"] for r in checks.collect()] == ["rows", "usable_rows", "duplicate_keys", "bills", "revenue", "columns"]
    assert quality.failed_checks(checks) == []
    quality.assert_checks_passed(checks)

    bad_ff = stages.clean_footfall(footfall_df(spark, ff_rows * 2))
    bad_gold = stages.build_store_hour(bad_ff, silver_b, stores)
    failed = quality.failed_checks(quality.store_hour_checks(bad_ff, silver_b, bad_gold))
    assert failed == ["duplicate_keys", "bills", "revenue"]
    with pytest.raises(quality.CheckFailed):
        quality.assert_checks_passed(quality.store_hour_checks(bad_ff, silver_b, bad_gold))
    cols = quality.check_columns(bad_gold.select("city", "store_id")).collect()
    assert [r["passed"] for r in cols][:2] == [False, False] and len(cols) == 11


def test_revenue_check_within_tolerance(spark):
    stores = stores_df(spark, [("ST0000001", "Town", "Mall")])
    t = dt.datetime(2026, 3, 10)
    bills = stages.clean_bills(bills_df(spark, [("B1", "ST0000001", "2026-03-02 10:00:00", "1", "2.50", t)]), stores)
    empty_gold = stages.build_store_hour(stages.clean_footfall(footfall_df(spark, [])), bills, stores)
    row = quality.reconcile_amounts(bills, empty_gold, 1.0).collect()[0]
    assert (row["silver_revenue"], row["gold_revenue"], row["passed"]) == (2.5, 0.0, False)
    row = quality.reconcile_amounts(bills.limit(0), empty_gold, 1.0).collect()[0]
    assert (row["silver_revenue"], row["gold_revenue"], row["passed"]) == (0.0, 0.0, True)


@pytest.mark.parametrize(
    "text, expected",
    [(" 42 ", 42), ("+7", 7), ("-3", -3), ("12.5", None), ("1e2", None), ("", None), ("x", None), ("99999999999", None)],
)
def test_parse_int(spark, text, expected):
    assert spark.range(1).select(parse_int(F.lit(text)).alias("v")).first()["v"] == expected


@pytest.mark.parametrize(
    "text, expected",
    [("1e3", 1000.0), (" 45.10", 45.1), ("-5.00", -5.0), ("1,299.00", None), ("abc", None), ("NaN", None), (".5", 0.5)],
)
def test_parse_double(spark, text, expected):
    assert spark.range(1).select(parse_double(F.lit(text)).alias("v")).first()["v"] == expected


def test_parse_dates_and_times(spark):
    row = spark.range(1).select(
        parse_date(F.lit("2025")).alias("a"),
        parse_date(F.lit("2026-02-30")).alias("b"),
        parse_date(F.lit(" 2026-03-02 ")).alias("c"),
        parse_timestamp(F.lit("2026-03-02T10:00:00")).alias("d"),
        parse_timestamp(F.lit("31/03/2026 14:05")).alias("e"),
        parse_timestamp(F.lit("2026-02-30 12:00:00")).alias("f"),
    ).first()
    assert row["a"] is None and row["b"] is None and row["c"] == dt.date(2026, 3, 2)
    assert row["d"] == dt.datetime(2026, 3, 2, 10) and row["e"] is None and row["f"] is None
