"""Named jobs over a folder of raw feeds.

Every job takes ``(spark, feeds_dir)``, reads the whole ``stores``,
``footfall`` and ``bills`` tables found there and returns a DataFrame.  Jobs
that only read compute their answer from the lazily built pipeline; jobs that
publish tables live in ``plans.publish`` and ``streaming``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.config import job_root, new_run_id
from storelens.operators import analytics, modeling, profiling, quality, store_reports, synth
from storelens.plans.catalog import describe_layers, register_layers
from storelens.plans.incremental import StoreHourUpkeep
from storelens.plans.pipeline import FeedPipeline
from storelens.plans.publish import GOLD_SCHEMA, StoreHourLake, backfill_dates, publish_by_date, read_by_date
from storelens.plans.stages import build_store_hour as build_gold_frame
from storelens.sources.layers import Lake, export_sorted_csv, read_layer, scan_csv_strings, write_csv, write_layer


def _pipe(spark: SparkSession, feeds_dir: str) -> FeedPipeline:
    return FeedPipeline(spark, feeds_dir)


# ------------------------------------------------------------ gold analytics


def store_hour_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The gold store-hour table computed from the raw feeds (not published)."""
    return _pipe(spark, feeds_dir).gold


def store_conversion_ranking(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stores ranked by mean hourly conversion over usable store-hours."""
    return analytics.mean_conversion_by(_pipe(spark, feeds_dir).gold)


def top_conversion_stores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The five stores leading the mean hourly conversion ranking."""
    return analytics.top_stores(store_conversion_ranking(spark, feeds_dir), 5)


def weekday_weekend_conversion(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pooled conversion, footfall, bills and revenue: weekdays against weekends."""
    return analytics.weekday_weekend(_pipe(spark, feeds_dir).gold)


def top_revenue_hours(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The 20 usable store-hours with the highest revenue."""
    return analytics.top_revenue_hours(_pipe(spark, feeds_dir).gold, 20)


def store_hour_preview(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The first 30 gold rows in key order."""
    return analytics.preview_rows(_pipe(spark, feeds_dir).gold, 30)


def store_daily_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each store's trading day: hours, usable hours, footfall, bills, revenue."""
    return analytics.store_daily_summary(_pipe(spark, feeds_dir).gold)


def city_format_conversion(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pooled conversion per city and store format."""
    return analytics.city_format_conversion(_pipe(spark, feeds_dir).gold)


def hour_of_day_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each hour of the day across all stores."""
    return analytics.hour_of_day_profile(_pipe(spark, feeds_dir).gold)


def conversion_rollup(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pooled conversion for the chain, each city and each store."""
    return analytics.conversion_rollup(_pipe(spark, feeds_dir).gold)


def weekday_hour_heatmap(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pooled conversion as a day-of-week by trading-hour grid."""
    return analytics.weekday_hour_heatmap(_pipe(spark, feeds_dir).gold)


def weekly_store_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Weekly bills and revenue per store with week-over-week change."""
    return analytics.weekly_store_trend(_pipe(spark, feeds_dir).gold)


def store_rank_in_city(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stores ranked within their city by pooled conversion."""
    return analytics.store_rank_in_city(_pipe(spark, feeds_dir).gold)


def cumulative_store_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Running revenue per store over trading days."""
    return analytics.cumulative_store_revenue(_pipe(spark, feeds_dir).gold)


def rolling_7day_conversion(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Trailing seven-day pooled conversion per store and date."""
    return analytics.rolling_conversion(_pipe(spark, feeds_dir).gold, 7)


def revenue_per_visitor(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue per counted visitor per store."""
    return analytics.revenue_per_visitor(_pipe(spark, feeds_dir).gold)


def peak_hour_per_store(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each store's busiest hour of day by mean usable footfall."""
    return analytics.peak_hour_per_store(_pipe(spark, feeds_dir).gold)


def low_conversion_hours(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Busy store-hours (footfall >= 50) converting below 5%."""
    return analytics.low_conversion_hours(_pipe(spark, feeds_dir).gold, 50, 0.05)


def approx_footfall_percentiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of usable footfall per hour."""
    return profiling.approx_percentiles_by(
        analytics.usable(_pipe(spark, feeds_dir).gold),
        ["hour"],
        "footfall",
        {"p50": 0.5, "p95": 0.95},
        count_name="store_hours",
    )


# ------------------------------------------------------------ gold checks


def gold_row_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Gold rows in total, usable and unusable."""
    return quality.gold_row_counts(_pipe(spark, feeds_dir).gold)


def reconcile_bill_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every clean bill counted exactly once in gold."""
    p = _pipe(spark, feeds_dir)
    return quality.reconcile_counts(p.silver_bills, p.gold)


def reconcile_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Gold revenue against clean bill revenue, within 1.00."""
    p = _pipe(spark, feeds_dir)
    return quality.reconcile_amounts(p.silver_bills, p.gold, p.cfg.revenue_tolerance)


def store_hour_columns_check(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Gold column names and order against the contract (no rows read)."""
    return quality.check_columns(_pipe(spark, feeds_dir).gold)


def store_hour_checks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The publishing gate of gold, one row per check."""
    p = _pipe(spark, feeds_dir)
    return quality.store_hour_checks(p.silver_footfall, p.silver_bills, p.gold, tolerance=p.cfg.revenue_tolerance)


def duplicate_store_hour_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store, date and hour keys occurring more than once in gold."""
    return quality.find_duplicate_keys(_pipe(spark, feeds_dir).gold, ["store_id", "trade_date", "hour"])


def footfall_status_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Door-count rows in total and by condition."""
    p = _pipe(spark, feeds_dir)
    from storelens.plans.stages import type_footfall

    typed = type_footfall(p.bronze("footfall"))
    masked = typed.withColumn(
        "footfall", F.when(F.col("counter_status") == F.lit(p.cfg.offline_status), F.lit(None)).otherwise(F.col("footfall"))
    )
    return quality.footfall_status_counts(masked)


def reject_reason_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rejected bills per reason, sorted by reason."""
    return quality.count_by_reason(_pipe(spark, feeds_dir).bill_rejects)


def cleaning_audit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Row accounting through cleaning, per feed."""
    p = _pipe(spark, feeds_dir)
    return quality.cleaning_audit(
        p.raw("footfall"), p.silver_footfall, p.raw("bills"), p.silver_bills, p.bill_rejects
    )


# ------------------------------------------------------------ published layers


def _lake(spark: SparkSession, feeds_dir: str, job: str) -> StoreHourLake:
    return StoreHourLake(spark, feeds_dir, job_root(spark, job, feeds_dir))


def ingest_bronze_stores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Land the store list with lineage as bronze stores (replacing it)."""
    lake = _lake(spark, feeds_dir, "ingest_bronze_stores")
    lake.land_bronze(("stores",))
    return lake.table("bronze", "stores")


def ingest_bronze_footfall(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Land the door-count feed with lineage as bronze footfall."""
    lake = _lake(spark, feeds_dir, "ingest_bronze_footfall")
    lake.land_bronze(("footfall",))
    return lake.table("bronze", "footfall")


def ingest_bronze_bills(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Land the till-bill feed with lineage as bronze bills."""
    lake = _lake(spark, feeds_dir, "ingest_bronze_bills")
    lake.land_bronze(("bills",))
    return lake.table("bronze", "bills")


def clean_footfall(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Publish silver footfall and its quarantine; return silver footfall."""
    lake = _lake(spark, feeds_dir, "clean_footfall")
    lake.land_bronze(("footfall",))
    lake.clean_footfall()
    return lake.table("silver", "footfall")


def footfall_quarantine(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Publish the quarantine of ERR door-count readings and return it."""
    lake = _lake(spark, feeds_dir, "footfall_quarantine")
    lake.land_bronze(("footfall",))
    lake.clean_footfall()
    return lake.table("silver", "data_quality_footfall")


def clean_bills(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Publish silver bills and their rejects; return silver bills."""
    lake = _lake(spark, feeds_dir, "clean_bills")
    lake.land_bronze(("stores", "bills"))
    lake.clean_bills()
    return lake.table("silver", "bills")


def bill_rejects(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Publish silver bills and their rejects; return the rejects."""
    lake = _lake(spark, feeds_dir, "bill_rejects")
    lake.land_bronze(("stores", "bills"))
    lake.clean_bills()
    return lake.table("silver", "bill_rejects")


def build_store_hour(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Build gold through the lake and publish it only if every check passes.

    Returns the published table when the checks pass, else the candidate
    (the earlier published gold, if any, stays in place).
    """
    lake = _lake(spark, feeds_dir, "build_store_hour")
    lake.land_bronze()
    lake.clean_footfall()
    lake.clean_bills()
    outcome = lake.build_gold(publish_on_failure=False)
    path = outcome.published_path if outcome.published else outcome.candidate_path
    return spark.read.format(lake.lake.table_format).load(path)


def refresh_store_hour(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Run every stage from raw feeds to gold and the CSV export, resuming an
    interrupted run; return gold as published by the run.

    Door counts that were sent twice fail the key check, so gold is published
    whatever the checks say. They are stored beside it."""
    lake = _lake(spark, feeds_dir, "refresh_store_hour")
    lake.refresh(publish_on_failure=True)
    return lake.table("gold", "store_hour")


def export_store_hour_csv(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Export all of gold as one sorted headered CSV file; return it read back."""
    path = f"{job_root(spark, 'export_store_hour_csv', feeds_dir)}/export/store_hour_csv"
    export_sorted_csv(_pipe(spark, feeds_dir).gold, ["store_id", "trade_date", "hour"], path, files=1)
    return scan_csv_strings(spark, path, GOLD_SCHEMA)


def store_hour_by_date_partitions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Publish gold with one folder per trade date and read it all back."""
    path = f"{job_root(spark, 'store_hour_by_date_partitions', feeds_dir)}/gold/store_hour_by_date"
    publish_by_date(_pipe(spark, feeds_dir).gold, path)
    return read_by_date(spark, path)


BACKFILL_FROM = dt.date(2026, 3, 9)
BACKFILL_TO = dt.date(2026, 3, 15)


def backfill_store_hour_dates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Publish gold by date, then rebuild only 2026-03-09..2026-03-15 from
    silver; return the published table afterwards."""
    lake = _lake(spark, feeds_dir, "backfill_store_hour_dates")
    lake.land_bronze()
    lake.clean_footfall()
    lake.clean_bills()
    silver_ff = lake.table("silver", "footfall")
    silver_b = lake.table("silver", "bills")
    stores = lake.table("bronze", "stores")
    path = lake.lake.path("gold", "store_hour_by_date")
    publish_by_date(build_gold_frame(silver_ff, silver_b, stores, lake.cfg), path)
    backfill_dates(spark, silver_ff, silver_b, stores, path, BACKFILL_FROM, BACKFILL_TO, lake.cfg)
    return read_by_date(spark, path)


def overwrite_layer_rerun(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write the door-count feed as a layer table twice by replacement and
    read it back: reruns never accumulate rows."""
    lake = Lake(job_root(spark, "overwrite_layer_rerun", feeds_dir))
    raw = _pipe(spark, feeds_dir).raw("footfall")
    for _ in range(2):
        write_layer(raw, lake, "raw", "footfall")
    return read_layer(spark, lake, "raw", "footfall")


def feed_csv_roundtrip(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write the bill feed as headered CSV files and read them back as text."""
    path = f"{job_root(spark, 'feed_csv_roundtrip', feeds_dir)}/raw/bills_csv"
    raw = _pipe(spark, feeds_dir).raw("bills")
    as_text = raw.withColumn("received_at", F.date_format("received_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
    write_csv(as_text, path)
    schema = ", ".join(f"{c} STRING" for c in as_text.columns)
    return scan_csv_strings(spark, path, StructType.fromDDL(schema)).select(*as_text.columns)


def hourly_bill_totals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clean bills totalled per store, date and hour."""
    from storelens.operators.conform import aggregate_hourly

    return aggregate_hourly(_pipe(spark, feeds_dir).silver_bills)


def basket_metrics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per store basket measures from clean bills."""
    return profiling.basket_metrics(_pipe(spark, feeds_dir).silver_bills)


def median_bill_amount_by_store(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Exact median bill amount per store."""
    return profiling.exact_median_by(_pipe(spark, feeds_dir).silver_bills, "store_id", "bill_amount")


def approx_bill_amount_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile bill amounts per store."""
    bills = _pipe(spark, feeds_dir).silver_bills.where(F.col("bill_amount").isNotNull())
    return profiling.approx_percentiles_by(
        bills, ["store_id"], "bill_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, count_name="amounts"
    )


# ------------------------------------------------------------ raw-feed diagnostics


def latest_footfall_readings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Newest landed door-count reading per store, date and hour text."""
    p = _pipe(spark, feeds_dir)
    return profiling.latest_versions(p.raw("footfall"), "footfall", ["store_id", "trade_date", "hour"])


def latest_bill_versions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Newest landed copy of each bill id."""
    p = _pipe(spark, feeds_dir)
    return profiling.latest_versions(p.raw("bills"), "bills", ["bill_id"])


def duplicate_bill_ids(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bill ids occurring more than once in the raw feed."""
    return profiling.duplicate_ids(_pipe(spark, feeds_dir).raw("bills"), "bill_id")


def conflicting_bill_copies(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bill ids whose copies disagree in content."""
    return profiling.conflicting_copies(
        _pipe(spark, feeds_dir).raw("bills"),
        ["bill_id"],
        ["store_id", "bill_ts", "items", "bill_amount"],
        "copies",
        keep_null_keys=False,
    ).select("bill_id", "copies", "versions", "first_received", "last_received")


def footfall_conflicting_readings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store-hours whose counter sent disagreeing readings."""
    return profiling.conflicting_copies(
        _pipe(spark, feeds_dir).raw("footfall"),
        ["store_id", "trade_date", "hour"],
        ["counter_status", "footfall"],
        "readings",
    )


def row_hash_collisions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fingerprints shared by bill rows with different text."""
    return profiling.row_hash_collisions(_pipe(spark, feeds_dir).raw("bills"))


def unparseable_value_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per feed column: values failing to parse to the declared type."""
    p = _pipe(spark, feeds_dir)
    return profiling.unparseable_values(p.raw("footfall"), "footfall").unionByName(
        profiling.unparseable_values(p.raw("bills"), "bills")
    )


def store_reference_issues(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store ids used by the feeds with no usable store record."""
    p = _pipe(spark, feeds_dir)
    return profiling.store_reference_issues(p.raw("stores"), p.raw("footfall"), p.raw("bills"))


def late_bill_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How late bills land after their hour, per store."""
    return profiling.late_bill_report(_pipe(spark, feeds_dir).raw("bills"))


def approx_distinct_bills(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated distinct bill ids per store and bill date."""
    return profiling.approx_distinct_ids(_pipe(spark, feeds_dir).raw("bills"))


def sensor_health_by_store(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Door-counter health per store."""
    from storelens.plans.stages import type_footfall

    p = _pipe(spark, feeds_dir)
    typed = type_footfall(p.raw("footfall"))
    masked = typed.withColumn(
        "footfall", F.when(F.col("counter_status") == F.lit(p.cfg.offline_status), F.lit(None)).otherwise(F.col("footfall"))
    )
    return profiling.sensor_health(masked, p.cfg.offline_status, p.cfg.fault_tokens[0])


def sensor_outage_runs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Runs of three or more dark trading hours per store and date."""
    p = _pipe(spark, feeds_dir)
    return profiling.outage_runs(p.silver_footfall, p.cfg.trading_hours, 3)


def missing_footfall_hours(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store trading hours with no door-count reading at all."""
    p = _pipe(spark, feeds_dir)
    return profiling.missing_hours(p.raw("stores"), p.silver_footfall, p.cfg.trading_hours)


def orphan_bill_hours(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clean bill hours that vanish from gold for lack of a door-count row."""
    from storelens.operators.conform import aggregate_hourly

    p = _pipe(spark, feeds_dir)
    return profiling.orphan_bill_hours(aggregate_hourly(p.silver_bills), p.silver_footfall)


# ------------------------------------------------------------ synthetic load

SYNTH_SEED = 7


def _synth_grid(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return synth.add_cell_ordinal(synth.synth_stores_like(_pipe(spark, feeds_dir).raw("stores")))


def synth_store_dimension(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A synthetic store dimension as large as the store list."""
    return synth.synth_stores_like(_pipe(spark, feeds_dir).raw("stores")).select("store_id", "city", "format")


def cell_ordinal(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every synthetic store, day and trading hour with its gap-free ordinal."""
    return _synth_grid(spark, feeds_dir).select("store_id", "trade_date", "hour", "cell_ordinal")


def calendar_weighted_traffic(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Planned visitors of every synthetic store-hour."""
    return synth.apply_calendar_weights(_synth_grid(spark, feeds_dir)).select("store_id", "trade_date", "hour", "visitors")


def seeded_uniform_draws(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A repeatable uniform draw in [0.7, 1.3) per synthetic store-hour."""
    keys = ["store_id", "trade_date", "hour"]
    return synth.add_seeded_uniform(_synth_grid(spark, feeds_dir), keys, SYNTH_SEED, 0.7, 1.3).select(*keys, "u")


def seeded_lognormal_amounts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A repeatable log-normal amount (mu 6.0, sigma 0.7) per synthetic store-hour."""
    keys = ["store_id", "trade_date", "hour"]
    return synth.add_seeded_lognormal(_synth_grid(spark, feeds_dir), keys, SYNTH_SEED, 6.0, 0.7).select(*keys, "amount")


def inject_counter_faults(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The synthetic traffic grid as a raw counter feed with planted faults."""
    return synth.inject_reading_faults(synth.apply_calendar_weights(_synth_grid(spark, feeds_dir)))


def expand_bill_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One synthetic bill row per bill counted in each clean store-hour."""
    from storelens.operators.conform import aggregate_hourly

    return synth.expand_counts(aggregate_hourly(_pipe(spark, feeds_dir).silver_bills))


def inject_duplicate_bills(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Expanded bills plus a second copy of the chosen noon bills."""
    p = _pipe(spark, feeds_dir)
    return synth.duplicate_first_noon_bills(expand_bill_counts(spark, feeds_dir), p.raw("stores"))


def inject_invalid_bills(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The bill feed (text columns) plus 135 planted invalid bills."""
    p = _pipe(spark, feeds_dir)
    bills = p.raw("bills").select("bill_id", "store_id", "bill_ts", "items", "bill_amount")
    return bills.unionByName(synth.planted_invalid_bills(p.raw("stores")))


def store_hour_grid(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every store x trading day x trading hour of the calendar."""
    from storelens.operators.conform import dense_grid

    p = _pipe(spark, feeds_dir)
    cfg = p.cfg
    return dense_grid(p.raw("stores").select("store_id"), cfg.calendar_start, cfg.calendar_days, cfg.trading_hours)


# ------------------------------------------------------------ estimates


def conversion_shrinkage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stores ranked by conversion shrunk toward the chain-wide rate."""
    return modeling.conversion_shrinkage(_pipe(spark, feeds_dir).gold)


def store_traffic_clusters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stores grouped by hourly and weekly traffic shape and conversion."""
    p = _pipe(spark, feeds_dir)
    return modeling.traffic_clusters(p.gold, p.cfg.trading_hours)


def footfall_imputation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A complete store-hour series with unusable or missing footfall filled in."""
    p = _pipe(spark, feeds_dir)
    return modeling.footfall_imputation(p.gold, p.raw("stores"), p.cfg.trading_hours)


def daily_bills_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each store's daily bills and revenue for the next 14 days."""
    return modeling.daily_bills_forecast(_pipe(spark, feeds_dir).silver_bills, 14)


def anomalous_footfall_readings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Door-count readings implausible for their store, weekday and hour."""
    p = _pipe(spark, feeds_dir)
    return modeling.anomalous_readings(p.raw("footfall"), p.cfg.offline_status, p.cfg.fault_tokens)


# ------------------------------------------------------------ incremental upkeep


def _upkeep(spark: SparkSession, feeds_dir: str, job: str, with_gold: bool) -> StoreHourUpkeep:
    upkeep = StoreHourUpkeep(spark, feeds_dir, job_root(spark, job, feeds_dir), with_gold)
    upkeep.apply_new_landings()
    return upkeep


def upsert_silver_bills(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Silver bills after merging what landed since the last run on bill_id, newest copy winning."""
    return _upkeep(spark, feeds_dir, "upsert_silver_bills", with_gold=False).silver_bills()


def store_hour_incremental(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Gold after recomputing the store-hours touched by what landed since the last run."""
    return _upkeep(spark, feeds_dir, "store_hour_incremental", with_gold=True).gold()


# ------------------------------------------------------------ store reports


def refund_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Refunds per store and day, and how many match an earlier sale."""
    return store_reports.refunds_by_day(_pipe(spark, feeds_dir).silver_bills)


def late_footfall_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How late door counts land after their hour, per store."""
    return store_reports.late_footfall(_pipe(spark, feeds_dir).raw("footfall"))


def hot_store_share(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each store's share of bills, revenue and footfall, largest sources of skew included."""
    p = _pipe(spark, feeds_dir)
    lake = Lake(job_root(spark, "hot_store_share", feeds_dir))
    write_layer(store_reports.store_totals(p.silver_bills, p.silver_footfall), lake, "gold", "store_totals")
    return store_reports.with_shares(read_layer(spark, lake, "gold", "store_totals"))


def conformed_store_dimension(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write the store list with one spelling per city and format; return it as stored."""
    lake = Lake(job_root(spark, "conformed_store_dimension", feeds_dir))
    write_layer(store_reports.conform_stores(_pipe(spark, feeds_dir).raw("stores")), lake, "silver", "stores")
    return read_layer(spark, lake, "silver", "stores")


def catalog_layer_tables(spark: SparkSession, feeds_dir: str, schema: str = "storelens") -> DataFrame:
    """Build all layers, name their tables in a catalog schema and describe them as read by name."""
    lake = _lake(spark, feeds_dir, "catalog_layer_tables")
    lake.land_bronze()
    lake.clean_footfall()
    lake.clean_bills()
    lake.build_gold(publish_on_failure=True)
    register_layers(spark, lake.lake, schema)
    return describe_layers(spark, schema)
