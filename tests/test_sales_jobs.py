"""Jobs over reconciled store-hours and single bills: reference SQL, laws and hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from storelens.operators import asof, bill_repair, history, reconcile, sales_drivers, time_runs
from storelens.plans.sales_sql import SALES_SQL

BILLS = "bill_id string, store_id string, bill_ts timestamp, bill_amount double"
READINGS = "store_id string, trade_date date, hour int, footfall int, received_at timestamp, _row_hash string"


def at(day: int, hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, second)


def test_changes_lead_from_one_state_to_the_other(spark):
    columns = "k int, part string, a int, b string"
    before = spark.createDataFrame([(1, "x", 1, "a"), (2, None, 2, None), (None, "x", 3, "c"), (4, "x", 4, "d"), (5, "x", None, None)], columns)
    after = spark.createDataFrame([(1, "x", 1, "a"), (2, None, 2, "new"), (None, "x", 3, "c"), (5, "x", None, None), (6, None, None, None)], columns)
    changes = reconcile.table_changes(before, after, ["k", "part"])
    assert sorted(tuple(r)[:3] for r in changes.collect()) == [("delete", 4, "x"), ("insert", 6, None), ("update", 2, None)]
    once = reconcile.apply_changes(before, changes, ["k", "part"])
    for table in (once, reconcile.apply_changes(once, changes, ["k", "part"])):
        assert sorted(table.collect(), key=str) == sorted(after.collect(), key=str)


def test_drivers_add_up_and_constants_have_no_slope(spark):
    hours = "store_id string, trade_date date, hour int, footfall int, bills long, revenue double, sensor_ok boolean"
    draw = random.Random(1)
    rows = [("A", dt.date(2026, 3, 2 + d), h, draw.randrange(5, 90), draw.randrange(1, 30), round(draw.uniform(10, 900), 2), True) for d in range(28) for h in (10, 11)]
    rows += [("flat", dt.date(2026, 3, d), 10, 7, d, 1.0, True) for d in (2, 3, 9)] + [("even", dt.date(2026, 3, d), 10, d, 4, 0.0, True) for d in (2, 9)]
    table = spark.createDataFrame(rows, hours)
    drivers = sales_drivers.change_drivers(table).collect()
    assert [r.store_id for r in drivers].count("A") == 3
    for r in drivers:
        effects = [r.visitors_effect, r.conversion_effect, r.basket_effect]
        if r.store_id == "even":
            assert effects == [None] * 3
        else:
            assert abs(sum(effects) - r.revenue_change) <= 0.02
    relation = {r.store_id: r for r in sales_drivers.traffic_relation(table).collect()}
    assert (relation["flat"].bills_per_extra_visitor, relation["flat"].correlation) == (None, None)
    assert (relation["even"].bills_per_extra_visitor, relation["even"].correlation) == (0.0, None)


def test_last_known_traffic_equals_a_plain_loop(spark):
    draw = random.Random(2)
    readings = []
    for k in range(150):
        day, hour = draw.randrange(1, 9), draw.randrange(10, 22)
        landed = at(day, hour) + dt.timedelta(minutes=draw.choice([60, 70, 200, 3000, 6000]))
        readings.append((draw.choice("AB"), at(day, 0).date(), hour, draw.choice([0, 5, None, 9, 12]), landed, f"h{k % 7}{k}"))
    bills = [(f"{k}", draw.choice("ABC"), at(draw.randrange(1, 20), draw.randrange(24), draw.randrange(60)), 1.0) for k in range(300)] + [("no time", "A", None, 1.0)]
    got = {r.bill_id: (r.reading_hour, r.footfall) for r in asof.bills_with_last_traffic(
        spark.createDataFrame(bills, BILLS).repartition(3), spark.createDataFrame(readings, READINGS).repartition(3)).collect()}
    expected = {}
    for bill_id, store, when, _ in bills:
        known = [r for r in readings if when and r[0] == store and r[3] and r[4] <= when]
        best = min(known, key=lambda r: (-r[1].toordinal(), -r[2], -r[4].timestamp(), r[5]), default=None)
        expected[bill_id] = (dt.datetime.combine(best[1], dt.time(best[2])), best[3]) if best else (None, None)
    assert got == expected


def test_bursts_end_after_the_gap_and_a_late_bill_joins_two(spark):
    times = [at(2, 10, 0), at(2, 10, 10), at(2, 10, 20, 1), at(2, 23, 55), at(3, 0, 5), at(3, 0, 15, 1)]
    rows = [(str(k), "A", t, 1.0) for k, t in enumerate(times)] + [("n", "A", None, 5.0), ("b", "B", times[0], None)]

    def bursts(rows):
        found = time_runs.sales_bursts(spark.createDataFrame(rows, BILLS)).collect()
        return sorted((r.store_id, r.burst_start, r.burst_end, r.bills, r.revenue) for r in found)

    apart = bursts(rows)
    assert apart == [
        ("A", times[0], times[1], 2, 2.0), ("A", times[2], times[2], 1, 1.0), ("A", times[3], times[4], 2, 2.0), ("A", times[5], times[5], 1, 1.0),
        ("B", times[0], times[0], 1, 0.0),
    ]
    assert bursts([*rows, ("late", "A", at(2, 10, 15), 1.0)])[0] == ("A", times[0], times[2], 4, 4.0)


def test_outages_without_any_reading_or_sale(spark):
    readings = spark.createDataFrame([("A", at(2, 0).date(), 10, 5, at(2, 11), "h"), ("A", at(3, 0).date(), 21, 5, at(3, 22), "h")], READINGS)
    bills = spark.createDataFrame([("1", "B", at(3, 10), 2.0), ("2", "B", at(9, 10), 2.0)], BILLS)
    hours = list(range(10, 22))
    got = sorted(tuple(r) for r in time_runs.outage_sales(readings, bills, hours).collect())
    assert got == [("A", at(2, 11), at(3, 21), 22, 0, 0.0), ("B", at(2, 10), at(3, 22), 24, 1, 2.0)]
    assert time_runs.outage_sales(readings.where("hour = 0"), bills, hours).collect() == []


def test_a_store_hour_can_leave_the_history_and_return(spark):
    versions = [("1", "A", at(2, 10), 5.0, at(2, 0).date(), None), ("1", "A", at(2, 9), 5.0, at(4, 0).date(), "outside_trading_hours"), ("1", "A", at(2, 10), 5.0, at(7, 0).date(), None)]
    versions = spark.createDataFrame(versions, f"{BILLS}, landed_on date, reject_reason string")
    stores = spark.createDataFrame([("A", "x", "mall")], "store_id string, city string, format string")
    rows = history.store_hour_history(spark.createDataFrame([], READINGS), versions, stores).orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.bills, r.revenue) for r in rows] == [(2, 3, 1, 5.0), (7, None, 1, 5.0)]


def test_rejects_find_their_store_only_if_one_id_fits(spark):
    stores = spark.createDataFrame([("ST1", "x"), ("ST2", None), ("ab", "x"), ("AB", "x"), ("É1", "x")], "store_id string, city string")
    sent = ["st1 ", "st2", "Ab", "AB", None, "zz", "é1", "ST2"]
    rejects = [(str(k), s, at(2, 12), 1, 1.0, at(2, 13)) for k, s in enumerate(sent)] + [("late", "st1", at(2, 23), 1, 1.0, at(3, 1)), ("timeless", "st1", None, 1, 1.0, at(3, 1))]
    rejects = spark.createDataFrame(rejects, "bill_id string, store_id string, bill_ts timestamp, items int, bill_amount double, received_at timestamp")
    found = {r.bill_id: (r.store_id, r.outcome) for r in bill_repair.recover_bills(rejects, stores).collect()}
    assert found == {
        "0": ("ST1", "recovered"), "1": ("ST2", "needs_city"), "2": (None, "unknown_store"), "3": ("AB", "recovered"), "4": (None, "unknown_store"),
        "5": (None, "unknown_store"), "6": ("É1", "recovered"), "7": ("ST2", "needs_city"), "late": ("ST1", "outside_trading_hours"), "timeless": ("ST1", "recovered"),
    }


def test_mistyped_amounts_stand_out(spark):
    """The amounts are made up: log-normal per item, with a few typed without their decimal point."""
    draw = random.Random(3)
    bills = []
    for k in range(4000):
        items = draw.randrange(1, 9)
        amount = round(items * draw.lognormvariate(3, 0.3), 2)
        bills.append((str(k), "A" if k % 4 else "B", at(2, 12), items, amount * 100 if k % 500 == 7 else -amount if k % 50 == 3 else amount))
    bills += [("none", "A", None, None, None), ("zero", None, None, 0, 0.0)]
    found = bill_repair.suspect_amounts(spark.createDataFrame(bills, "bill_id string, store_id string, bill_ts timestamp, items int, bill_amount double")).collect()
    assert {r.bill_id for r in found} == {str(k) for k in range(7, 4000, 500)}
    assert all(50 < r.times_typical < 250 for r in found)
