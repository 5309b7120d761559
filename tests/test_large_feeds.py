"""Work that must not grow faster than the feeds: rows without copies, single-file exports, the store-hour grid.

All rows are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from storelens.operators import modeling, profiling
from storelens.operators.dedup import pick_per_key, split_by_repeats
from storelens.sources.layers import CSV_READ_OPTIONS, export_sorted_csv, write_csv


def test_only_rows_that_may_have_copies_are_shuffled(spark):
    rows = spark.range(2000).select(F.when(F.col("id") > 3, F.col("id") % 1900).alias("a"), F.lit(None).cast("string").alias("b"), "id")
    single, others = (set(r.id for r in part.collect()) for part in split_by_repeats(rows, ["a", "b"]))
    repeated = {0, 1, 2, 3, *range(1900, 2000), *range(4, 100)} - {1900, 1901, 1902, 1903}
    assert single | others == set(range(2000)) and not single & others
    assert repeated <= others and len(others) < len(repeated) + 20


def test_many_copies_leave_other_rows_unshuffled(spark):
    rows = spark.range(1_800_000).select(F.when(F.col("id") < 800_000, F.col("id") % 400_000).otherwise(F.col("id")).alias("k"))
    single, others = split_by_repeats(rows, ["k"])
    assert others.where("k < 400000").count() == 800_000
    assert others.where("k >= 800000").count() < 1000
    assert single.where("k < 400000").count() == 0


def test_one_row_per_key_with_copies_and_without(spark):
    at = [dt.datetime(2026, 3, 2, hour) for hour in range(4)]
    rows = [("x", 1, at[0], "h1"), ("x", 2, at[2], "h2"), ("y", 3, at[1], "h3"), (None, 4, at[1], "h5"), (None, 5, at[1], "h4"), ("z", 6, None, "h6")]
    df = spark.createDataFrame(rows, "k string, v int, received_at timestamp, _row_hash string")
    found = pick_per_key(df, ["k"], "received_at", copies="n")
    assert found.columns == [*df.columns, "n"]
    assert {(r.k, r.v, r.n) for r in found.collect()} == {("x", 2, 2), ("y", 3, 1), (None, 5, 2), ("z", 6, 1)}


def test_single_file_is_written_from_ranges_that_all_tasks_sort(spark, scratch):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("n"), F.lit("a,b").alias("t")).repartition(7)
    df = df.unionByName(spark.createDataFrame([(None, "none")], "n long, t string"))
    usual = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        export_sorted_csv(df, ["n"], f"{scratch}/out")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", usual)
    (file,) = glob.glob(f"{scratch}/out/*.csv")
    with open(file, newline="") as lines:
        assert list(csv.reader(lines)) == [["n", "t"], ["", "none"], *[[str(n), "a,b"] for n in range(5000)]]
    assert os.listdir(scratch) == ["out"]


def test_csv_part_files_are_bounded(spark, scratch, monkeypatch):
    monkeypatch.setattr("storelens.sources.layers.CSV_FILE_ROWS", 100)
    write_csv(spark.range(1000).coalesce(1), f"{scratch}/out")
    assert len(glob.glob(f"{scratch}/out/*.csv")) == 10
    assert spark.read.options(**CSV_READ_OPTIONS).csv(f"{scratch}/out").distinct().count() == 1000


def test_imputation_broadcasts_no_grid(spark):
    day = F.date_add(F.lit(dt.date(2026, 3, 2)), (F.col("id") % 20).cast("int"))
    gold = spark.range(400).select(
        F.concat(F.lit("s"), F.floor(F.col("id") / 20)).alias("store_id"), day.alias("trade_date"), F.lit(10).alias("hour"),
        F.lit(50).alias("footfall"), F.lit(3).cast("long").alias("bills"), (F.col("id") % 9 > 0).alias("sensor_ok"),
    )
    filled = modeling.footfall_imputation(gold, gold.select("store_id").distinct(), [10, 11])
    assert filled.count() == 20 * 20 * 2
    plan = filled._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1


def test_distinct_estimates_grow_with_the_ids_of_a_group(spark):
    """Most store-days hold few bills, so they must not each reserve a full sketch. The bills are made up."""
    bills = spark.range(40_000).selectExpr(
        "CASE WHEN id = 0 THEN '' ELSE concat('b', id div 2) END AS bill_id",
        "CASE WHEN id < 2 THEN 'few' WHEN id < 100 THEN NULL ELSE 'many' END AS store_id", "'2026-03-02 10:00:00' AS bill_ts",
    )
    found = profiling.approx_distinct_ids(bills)
    assert "approx_count_distinct" not in found._jdf.queryExecution().analyzed().toString()
    rows = {r.store_id: (r.rows, r.distinct_bills_estimate) for r in found.collect()}
    assert {store: count for store, (count, _) in rows.items()} == {"few": 2, None: 98, "many": 39_900}
    for store, exact in (("few", 2), (None, 49), ("many", 19_950)):
        assert abs(rows[store][1] - exact) <= 0.05 * exact
