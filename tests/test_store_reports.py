"""Store reports, named layer tables and header-driven landing on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

import pytest

from storelens.operators import store_reports
from storelens.operators.profiling import exact_median_by
from storelens.plans.catalog import describe_layers, register_layers
from storelens.plans.publish import GOLD_SCHEMA, backfill_dates, publish_by_date, read_by_date
from storelens.sources.header_csv import bronze_by_header
from storelens.sources.layers import Lake, write_csv, write_layer

BILLS = "bill_id string, store_id string, bill_ts timestamp, bill_amount double"


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute)


def test_refunds_use_up_earlier_sales_of_the_same_amount(spark):
    rows = [
        ("1", "A", at(2, 10), 5.0),
        ("2", "A", at(2, 11), -5.0),  # uses the sale above
        ("3", "A", at(3, 10), -5.0),  # none left
        ("4", "A", at(3, 11), 5.0),
        ("5", "A", at(3, 11), -5.0),  # not strictly earlier
        ("6", "A", at(4, 10), -5.0),  # uses the sale of the day before
        ("7", "A", None, -5.0),
        ("8", "A", at(4, 10), None),
        ("9", "B", at(4, 10), 0.0),
    ]
    found = {(r[0], r[1] and r[1].day): tuple(r)[2:] for r in store_reports.refunds_by_day(spark.createDataFrame(rows, BILLS)).collect()}
    assert found == {
        ("A", 2): (1, 5.0, 1.0, 1, 5.0),
        ("A", 3): (2, 10.0, 2.0, 0, 0.0),
        ("A", 4): (1, 5.0, None, 1, 5.0),
        ("A", None): (1, 5.0, None, 0, 0.0),
        ("B", 4): (0, 0.0, None, 0, 0.0),
    }


def test_refund_matching_equals_a_plain_loop(spark):
    draw = random.Random(3)
    rows = [(str(i), draw.choice("AB"), at(2, 10, draw.randrange(40)), draw.choice([1.0, -1.0, 2.0, -2.0])) for i in range(400)]
    free: dict[tuple, int] = {}
    expected = 0
    for when in sorted({r[2] for r in rows}):
        now = [r for r in rows if r[2] == when]
        for _, store, _, amount in [r for r in now if r[3] < 0]:
            if free.get((store, -amount), 0):
                free[store, -amount] -= 1
                expected += 1
        for _, store, _, amount in [r for r in now if r[3] > 0]:
            free[store, amount] = free.get((store, amount), 0) + 1
    assert store_reports.match_refunds(spark.createDataFrame(rows, BILLS)).where("matched").count() == expected


def test_spellings_of_one_name_meet(spark):
    sent = ["Kaló", " KALÓ　", "kalo", "Groß", "GROSS", " ", "", None]
    stores = spark.createDataFrame([(str(i), c, c) for i, c in enumerate(sent)], "store_id string, city string, format string")
    conformed = store_reports.conform_stores(stores)
    rows = conformed.orderBy("store_id").collect()
    assert [r.city for r in rows] == ["kaló", "kaló", "kalo", "gross", "gross", "", "", None]
    assert [r.city_sent for r in rows] == sent
    again = store_reports.conform_stores(conformed.select("store_id", "city", "format")).orderBy("store_id").collect()
    assert [r.city for r in again] == [r.city for r in rows]


def test_shares_add_up(spark):
    bills = spark.createDataFrame([("A", 3.0), ("A", -1.0), ("B", None)], "store_id string, bill_amount double")
    footfall = spark.createDataFrame([("B", 0), ("C", -4), ("C", None)], "store_id string, footfall int")
    rows = store_reports.with_shares(store_reports.store_totals(bills, footfall)).orderBy("store_id").collect()
    assert [tuple(r) for r in rows] == [
        ("A", 2, 2.0, 0, pytest.approx(2 / 3), 1.0, None),
        ("B", 1, 0.0, 0, pytest.approx(1 / 3), 0.0, None),
        ("C", 0, 0.0, 0, 0.0, 0.0, None),
    ]


def test_delays_of_door_counts(spark):
    rows = [("A", "2026-03-02", "10", at(2, 11, 30)), ("A", "2026-03-02", "10", at(3, 12)), ("A", "2026-03-02", "24", at(9, 1)), ("B", "x", "10", at(2, 11))]
    found = store_reports.late_footfall(spark.createDataFrame(rows, "store_id string, trade_date string, hour string, received_at timestamp"))
    assert [tuple(r) for r in found.collect()] == [("A", 2, 1, 1, 25.0)]


def test_columns_come_from_the_headers(spark, scratch):
    write_csv(spark.createDataFrame([("1", " a,b"), ("2", None)], "id string, name string"), f"{scratch}/in/1")
    write_csv(spark.createDataFrame([("new", "3", "")], "extra string, id string, name string"), f"{scratch}/in/2")
    bronze = bronze_by_header(spark, f"{scratch}/in")
    assert bronze.columns == ["id", "name", "extra", "_source_file", "_ingested_at", "_row_hash"]
    rows = bronze.orderBy("id").collect()
    assert [tuple(r)[:3] for r in rows] == [("1", " a,b", None), ("2", None, None), ("3", "", "new")]
    assert len({r._row_hash for r in rows}) == 3 and "/in/2/" in rows[2]._source_file


def test_named_tables_follow_the_lake(spark, scratch):
    lake, tables = Lake(scratch), (("bronze", "a"), ("gold", "b"))
    for n in (2, 3):
        for layer, name in tables:
            write_layer(spark.range(n if layer == "gold" else 0), lake, layer, name)
        register_layers(spark, lake, "named_tables_test", tables)
        rows = sorted(map(tuple, describe_layers(spark, "named_tables_test", tables).collect()))
        assert rows == [("bronze", "a", "id", 0), ("gold", "b", "id", n)]


def test_backfill_empties_a_date_without_rows(spark, scratch):
    days = [dt.date(2026, 3, 2), dt.date(2026, 3, 3)]
    gold = spark.createDataFrame([("A", "c", "f", d, 10, False, 1, 0, 0.0, 0.0, True) for d in days], GOLD_SCHEMA)
    publish_by_date(gold, f"{scratch}/gold")
    footfall = spark.createDataFrame([], "store_id string, trade_date date, hour int, footfall int")
    bills = spark.createDataFrame([], BILLS + ", items int")
    stores = spark.createDataFrame([("A", "c", "f")], "store_id string, city string, format string")
    backfill_dates(spark, footfall, bills, stores, f"{scratch}/gold", days[0], days[0])
    assert [r.trade_date for r in read_by_date(spark, f"{scratch}/gold").collect()] == days[1:]


def test_exact_median_equals_sorted_middle(spark):
    """Medians within one unit, between two distant ones, of refunds, and of a key that is null."""
    amounts = {"a": [1.25, 1.5, 1.75, 900.0], "b": [1.0, 99.5], "c": [-3.5, -3.25, -3.0], "d": [7.0] * 5 + [8.5], None: [2.0, 2.5], "e": []}
    rows = [(k, x) for k, values in amounts.items() for x in [*values, None]]
    found = exact_median_by(spark.createDataFrame(rows, "store string, amount double").repartition(3), "store", "amount")
    assert {r.store: (r.amounts, r.median_amount) for r in found.collect()} == {k: (len(v), median(v)) for k, v in amounts.items() if v}
