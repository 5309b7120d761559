"""Layer tables, CSV files, the sorted export, reruns and gating."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from storelens.plans import stages
from storelens.plans.pipeline import FeedPipeline
from storelens.plans.publish import (
    GOLD_SCHEMA,
    StoreHourLake,
    backfill_dates,
    publish_by_date,
    read_by_date,
)
from storelens.sources.layers import Lake, export_sorted_csv, read_layer, scan_csv_strings, write_csv, write_layer

RUN_AT = dt.datetime(2026, 6, 1, 3, 0, 0)


def test_csv_round_trip_keeps_every_byte(spark, scratch):
    # made-up rows with the characters a CSV writer tends to damage
    rows = [
        ("", None, " padded ", 'a "quote", and comma', "two\nlines", "Braâaqui", "back\\slash"),
        (None, "", "\t", "'", "x,y", "Mitñ", "/ slash"),
        ("", None, " padded ", 'a "quote", and comma', "two\nlines", "Braâaqui", "back\\slash"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"c{i} STRING" for i in range(7)))
    path = f"{scratch}/csv"
    write_csv(df, path)
    back = scan_csv_strings(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_export_is_one_sorted_file_equal_to_gold(spark, sf_small, scratch):
    gold = FeedPipeline(spark, sf_small).gold
    path = f"{scratch}/export"
    export_sorted_csv(gold, ["store_id", "trade_date", "hour"], path)
    files = [f for f in glob.glob(f"{path}/*.csv")]
    assert len(files) == 1
    back = scan_csv_strings(spark, path, GOLD_SCHEMA)
    assert back.exceptAll(gold).count() == 0 and gold.exceptAll(back).count() == 0
    with open(files[0], encoding="utf-8") as fh:
        header = fh.readline().strip().split(",")
    assert header == list(GOLD_SCHEMA.fieldNames())
    keys = [(r["store_id"] or "", r["trade_date"] or dt.date.min, -1 if r["hour"] is None else r["hour"]) for r in back.collect()]
    assert keys == sorted(keys)


def test_overwrite_never_accumulates(spark, sf_small, scratch):
    lake = Lake(scratch)
    raw = FeedPipeline(spark, sf_small).raw("footfall")
    for _ in range(3):
        write_layer(raw, lake, "raw", "footfall")
    assert read_layer(spark, lake, "raw", "footfall").count() == raw.count()


def _tables(spark, root):
    out = {}
    for layer, name in [
        ("bronze", "stores"),
        ("bronze", "footfall"),
        ("bronze", "bills"),
        ("silver", "footfall"),
        ("silver", "data_quality_footfall"),
        ("silver", "bills"),
        ("silver", "bill_rejects"),
        ("gold", "store_hour"),
    ]:
        df = spark.read.parquet(f"{root}/{layer}/{name}").drop("_source_file")
        out[(layer, name)] = sorted(map(repr, df.collect()))
    return out


def test_refresh_resumes_after_a_stop_with_identical_tables(spark, sf_small, scratch):
    full = StoreHourLake(spark, sf_small, f"{scratch}/full", run_at=RUN_AT)
    full.refresh(publish_on_failure=True)
    # stop after the silver stages: run them by hand, record progress, then resume
    part = StoreHourLake(spark, sf_small, f"{scratch}/part", run_at=RUN_AT)
    part._write_progress([])
    part.land_bronze()
    part.clean_footfall()
    part._write_progress(["bronze", "silver_footfall"])
    resumed = StoreHourLake(spark, sf_small, f"{scratch}/part")
    resumed.refresh(publish_on_failure=True)
    assert resumed.run_at == RUN_AT
    assert _tables(spark, f"{scratch}/full") == _tables(spark, f"{scratch}/part")
    # a second full rerun replaces every table without accumulating rows
    again = StoreHourLake(spark, sf_small, f"{scratch}/full", run_at=RUN_AT)
    again.refresh(publish_on_failure=True)
    assert _tables(spark, f"{scratch}/full") == _tables(spark, f"{scratch}/part")
    export = glob.glob(f"{scratch}/full/export/store_hour_csv/*.csv")
    assert len(export) == 1


def test_gate_keeps_failing_gold_unpublished(spark, sf_small, scratch):
    lake = StoreHourLake(spark, sf_small, f"{scratch}/lake", run_at=RUN_AT)
    lake.land_bronze()
    lake.clean_footfall()
    lake.clean_bills()
    outcome = lake.build_gold(publish_on_failure=False)
    # the small tables repeat door-count keys and have bills in hours without
    # a reading, so the gate must hold gold back
    assert not outcome.published
    assert "duplicate_keys" in outcome.failed
    assert not os.path.exists(f"{scratch}/lake/gold/store_hour")
    assert spark.read.parquet(outcome.candidate_path).count() == lake.table("silver", "footfall").count()


def test_date_partitions_prune_and_backfill_is_idempotent(spark, sf_small, scratch):
    p = FeedPipeline(spark, sf_small)
    path = f"{scratch}/by_date"
    publish_by_date(p.gold, path)
    back = read_by_date(spark, path)
    assert back.exceptAll(p.gold).count() == 0 and p.gold.exceptAll(back).count() == 0
    one_day = back.where(F.col("trade_date") == F.lit(dt.date(2026, 3, 3)))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "PartitionFilters: [isnotnull(trade_date" in scan and "= 2026-03-03" in scan
    assert one_day.count() == p.gold.where(F.col("trade_date") == F.lit(dt.date(2026, 3, 3))).count()

    before_other = sorted(map(repr, back.where(F.col("trade_date") != F.lit(dt.date(2026, 3, 9))).collect()))
    for _ in range(2):
        backfill_dates(spark, p.silver_footfall, p.silver_bills, p.stores, path, dt.date(2026, 3, 9), dt.date(2026, 3, 15))
    after = read_by_date(spark, path)
    assert after.exceptAll(p.gold).count() == 0 and p.gold.exceptAll(after).count() == 0
    assert sorted(map(repr, after.where(F.col("trade_date") != F.lit(dt.date(2026, 3, 9))).collect())) == before_other


def test_bronze_keeps_rows_and_fingerprints(spark, sf_small):
    p = FeedPipeline(spark, sf_small, ingested_at=RUN_AT)
    raw = p.raw("bills")
    bronze = p.bronze("bills")
    assert bronze.count() == raw.count()
    assert bronze.select("_ingested_at").distinct().collect()[0][0] == RUN_AT
    assert bronze.where(F.col("_source_file").endswith("bills.parquet")).count() == raw.count()
    same = bronze.groupBy("bill_id", "store_id", "bill_ts", "items", "bill_amount").agg(
        F.countDistinct("_row_hash").alias("n")
    )
    assert same.where("n > 1").count() == 0
    assert stages.ingest_bronze(raw, "bills", RUN_AT).columns == bronze.columns


def test_cleaning_keeps_no_bills_beside_the_tables(spark, sf_small, scratch, monkeypatch):
    frame, kept = type(spark.range(1)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    lake = StoreHourLake(spark, sf_small, f"{scratch}/lake", run_at=RUN_AT)
    lake.land_bronze(("stores", "bills"))
    lake.clean_bills()
    assert not [columns for columns in kept if "bill_id" in columns or "bill_amount" in columns]
    counts, bronze = lake.counts, lake.table("bronze", "bills")
    assert counts["bills_before_dedup"] == bronze.count()
    assert counts["bills_after_dedup"] == bronze.select("bill_id").distinct().count()
    rejected = counts["bills_rejected_unknown_store"] + counts["bills_rejected_outside_hours"]
    assert rejected == lake.table("silver", "bill_rejects").count() and counts["bills_out"] + rejected == counts["bills_after_dedup"]
