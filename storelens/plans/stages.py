"""The bronze, silver and gold stages as pure DataFrame -> DataFrame plans.

Nothing here reads or writes storage; ``plans.refresh`` runs the same stages
against a lake.  Each stage passes through whichever lineage columns its input
carries.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.config import DEFAULT_CONFIG, GOLD_COLUMNS, LINEAGE_COLUMNS, PipelineConfig
from storelens.functions.calendar import is_weekend
from storelens.functions.parse import parse_date, parse_double, parse_int, parse_timestamp
from storelens.operators.conform import HOUR_KEYS, aggregate_hourly
from storelens.operators.cleanse import classify_rejects, usable_flag
from storelens.operators.dedup import dedupe_latest
from storelens.operators.joins import lookup_join
from storelens.operators.lineage import add_lineage
from storelens.sources.feeds import FEED_TEXT_COLUMNS


def _lineage(df: DataFrame) -> list[str]:
    return [c for c in LINEAGE_COLUMNS if c in df.columns]


# ---------------------------------------------------------------- bronze


def ingest_bronze(raw: DataFrame, feed: str, at: dt.datetime | None = None) -> DataFrame:
    """Land a raw feed untyped with lineage; no row is dropped or changed.

    ``raw`` is the feed as scanned; its ``_source_file`` column (or the scan's
    file metadata) names each row's file.
    """
    return add_lineage(raw, FEED_TEXT_COLUMNS[feed], at=at)


# ---------------------------------------------------------------- silver: footfall


def type_footfall(bronze: DataFrame) -> DataFrame:
    """Parse the reading: date, hour and count; raw count kept as ``footfall_raw``."""
    return bronze.withColumns(
        {
            "footfall_raw": F.col("footfall"),
            "trade_date": parse_date("trade_date"),
            "hour": parse_int("hour"),
            "footfall": parse_int("footfall"),
        }
    )


def clean_footfall(bronze: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Silver door counts: typed, masked and flagged, one row per input row.

    An ``OFFLINE`` counter's count means unknown whatever was sent, so it is
    masked to NULL (exact, case-sensitive match; a NULL status does not mask).
    ``sensor_ok`` requires a good status and a count above zero, in
    three-valued logic.  No deduplication and no store check happen here.
    """
    typed = type_footfall(bronze)
    masked = F.when(F.col("counter_status") == F.lit(cfg.offline_status), F.lit(None).cast("int")).otherwise(
        F.col("footfall")
    )
    cols = [
        F.col("store_id"),
        F.col("trade_date"),
        F.col("hour"),
        F.col("counter_status"),
        masked.alias("footfall"),
    ]
    if "received_at" in bronze.columns:
        cols.append(F.col("received_at"))
    cols += [F.col(c) for c in _lineage(bronze)]
    out = typed.select(*cols)
    return out.withColumn("sensor_ok", usable_flag("footfall", "counter_status", (cfg.offline_status,)))


def footfall_quarantine(bronze: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readings whose raw count is a fault token, with raw text and reason.

    Quarantined rows also stay in silver footfall (with a NULL count).
    """
    typed = type_footfall(bronze)
    cols = [
        F.col("store_id"),
        F.col("trade_date"),
        F.col("hour"),
        F.col("counter_status"),
        F.col("footfall_raw").alias("footfall"),
    ]
    if "received_at" in bronze.columns:
        cols.append(F.col("received_at"))
    cols += [F.col(c) for c in _lineage(bronze)]
    return (
        typed.where(F.col("footfall_raw").isin(*cfg.fault_tokens))
        .select(*cols)
        .withColumn("reason", F.lit(cfg.quarantine_reason))
    )


# ---------------------------------------------------------------- silver: bills

BILL_OUT = ("bill_id", "store_id", "bill_ts", "items", "bill_amount")


def type_bills(bronze: DataFrame) -> DataFrame:
    """Parse bill time, items and amount; junk becomes NULL."""
    return bronze.withColumns(
        {
            "bill_ts": parse_timestamp("bill_ts"),
            "items": parse_int("items"),
            "bill_amount": parse_double("bill_amount"),
        }
    )


def classify_bills(
    bronze_bills: DataFrame,
    stores: DataFrame,
    cfg: PipelineConfig = DEFAULT_CONFIG,
    by_landing_day: bool = False,
    marks: DataFrame | None = None,
) -> DataFrame:
    """Typed, deduplicated bills with their store lookup and reject reason.

    Deduplication precedes validation: per ``bill_id`` (all NULL ids one
    group) the newest landed copy wins, ties to the smallest fingerprint, even
    when it is the one that gets rejected.  A store is known when its id
    matches exactly and its city is not NULL.  A NULL bill time passes the
    trading-hours rule.  ``by_landing_day`` keeps the newest copy of each UTC
    landing day instead, with that day as ``landed_on``.  ``marks`` are the
    ``mark_repeats`` of the bill ids, if they are known.
    """
    typed = type_bills(bronze_bills)
    keep = [c for c in typed.columns if c in BILL_OUT or c == "received_at" or c in LINEAGE_COLUMNS]
    typed, keys = typed.select(*keep), ["bill_id"]
    if by_landing_day:
        typed, keys = typed.withColumn("landed_on", F.to_date("received_at")), ["bill_id", "landed_on"]
    deduped = dedupe_latest(typed, keys, "received_at", ("_row_hash",), marks)
    with_hour = deduped.withColumn("bill_hour", F.hour("bill_ts"))
    looked_up = lookup_join(
        with_hour,
        stores.select("store_id", "city", "format"),
        ["store_id"],
        "left",
    )
    rules = [
        (cfg.reject_unknown_store, F.col("city").isNull()),
        (
            cfg.reject_outside_hours,
            (F.col("bill_hour") < cfg.open_hour) | (F.col("bill_hour") > cfg.close_hour),
        ),
    ]
    return classify_rejects(looked_up, rules)


def _bill_columns(df: DataFrame) -> list[str]:
    cols = list(BILL_OUT)
    if "received_at" in df.columns:
        cols.append("received_at")
    return cols + _lineage(df)


def accepted_bills(classified: DataFrame) -> DataFrame:
    """Silver bills: the deduplicated bills with no reject reason."""
    return classified.where(F.col("reject_reason").isNull()).select(*_bill_columns(classified))


def rejected_bills(classified: DataFrame) -> DataFrame:
    """The deduplicated bills with a reject reason and their lookup columns."""
    cols = _bill_columns(classified) + ["bill_hour", "city", "format", "reject_reason"]
    return classified.where(F.col("reject_reason").isNotNull()).select(*cols)


def clean_bills(bronze_bills: DataFrame, stores: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Silver bills (see ``classify_bills``)."""
    return accepted_bills(classify_bills(bronze_bills, stores, cfg))


def bill_rejects(bronze_bills: DataFrame, stores: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rejected bills (see ``classify_bills``)."""
    return rejected_bills(classify_bills(bronze_bills, stores, cfg))


# ---------------------------------------------------------------- gold


@dataclass(frozen=True)
class SilverTables:
    footfall: DataFrame
    bills: DataFrame
    stores: DataFrame


def build_store_hour(
    footfall: DataFrame,
    bills: DataFrame,
    stores: DataFrame,
    cfg: PipelineConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Gold store-hour: one row per silver footfall row, repeats included.

    Bills are totalled per store, date and hour before the join (so the join
    sees one row per store-hour, not one per bill) and left-joined onto the
    footfall spine: bills in hours with no footfall row are absent, bills in
    unusable hours are kept.  Store attributes come from an exact id match.
    ``sensor_ok`` here ignores the status; ``conversion_rate`` is bills over
    footfall for usable hours, unrounded and uncapped.
    """
    spine = footfall.select(
        F.col("store_id"),
        F.col("trade_date").cast("date").alias("trade_date"),
        F.col("hour").cast("int").alias("hour"),
        F.col("footfall").cast("int").alias("footfall"),
    )
    hourly = aggregate_hourly(bills)
    joined = spine.join(hourly, list(HOUR_KEYS), "left")
    enriched = lookup_join(
        joined,
        stores.select("store_id", "city", "format"),
        ["store_id"],
        "left",
    )
    sensor_ok = F.col("footfall").isNotNull() & (F.col("footfall") > 0)
    bills_col = F.coalesce(F.col("bills"), F.lit(0)).cast("long")
    return enriched.select(
        F.col("store_id"),
        F.col("city"),
        F.col("format"),
        F.col("trade_date"),
        F.col("hour"),
        is_weekend("trade_date").alias("is_weekend"),
        F.col("footfall"),
        bills_col.alias("bills"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        F.when(sensor_ok, F.try_divide(bills_col.cast("double"), F.col("footfall").cast("double"))).alias(
            "conversion_rate"
        ),
        sensor_ok.alias("sensor_ok"),
    ).select(*GOLD_COLUMNS)
