"""The medallion pipeline over one set of raw feeds, built lazily.

``FeedPipeline`` wires the pure stages together without touching storage, so
a job that needs gold (or silver, or bronze) asks for it and Spark plans the
whole chain at once -- pruning, pushdown and shuffles included.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.config import DEFAULT_CONFIG, PipelineConfig, prepare_session
from storelens.operators.reconcile import reconcile_store_hours
from storelens.operators.store_reports import conform_stores
from storelens.plans import stages
from storelens.sources.feeds import read_feed


class FeedPipeline:
    """Bronze, silver and gold DataFrames derived from raw feeds in a folder."""

    def __init__(
        self,
        spark: SparkSession,
        feeds_dir: str,
        cfg: PipelineConfig = DEFAULT_CONFIG,
        ingested_at: dt.datetime | None = None,
        landed_before: dt.datetime | None = None,
    ):
        self.spark = prepare_session(spark)
        self.feeds_dir = feeds_dir
        self.cfg = cfg
        self.ingested_at = ingested_at
        self.landed_before = landed_before

    def raw(self, feed: str, with_source_file: bool = False) -> DataFrame:
        """A feed as landed; of door counts and bills only what landed before a given time, if there is one."""
        rows = read_feed(self.spark, self.feeds_dir, feed, with_source_file)
        return rows if self.landed_before is None or feed == "stores" else rows.where(F.col("received_at") < F.lit(self.landed_before))

    def bronze(self, feed: str) -> DataFrame:
        return stages.ingest_bronze(self.raw(feed, with_source_file=True), feed, self.ingested_at)

    @cached_property
    def stores(self) -> DataFrame:
        """Bronze stores: the store dimension is used as landed."""
        return self.bronze("stores")

    @cached_property
    def silver_footfall(self) -> DataFrame:
        return stages.clean_footfall(self.bronze("footfall"), self.cfg)

    @cached_property
    def footfall_quarantine(self) -> DataFrame:
        return stages.footfall_quarantine(self.bronze("footfall"), self.cfg)

    @cached_property
    def classified_bills(self) -> DataFrame:
        """Bills without file and landing stamp, so that deduplication doesn't shuffle them."""
        bills = self.bronze("bills").drop("_source_file", "_ingested_at")
        return stages.classify_bills(bills, self.stores, self.cfg)

    @cached_property
    def silver_bills(self) -> DataFrame:
        return stages.accepted_bills(self.classified_bills)

    @cached_property
    def bill_rejects(self) -> DataFrame:
        return stages.rejected_bills(self.classified_bills)

    @cached_property
    def gold(self) -> DataFrame:
        return stages.build_store_hour(self.silver_footfall, self.silver_bills, self.stores, self.cfg)

    @cached_property
    def conformed_stores(self) -> DataFrame:
        return conform_stores(self.raw("stores"))

    @cached_property
    def reconciled(self) -> DataFrame:
        """One row per store-hour with a reading or a clean bill."""
        return reconcile_store_hours(self.silver_footfall, self.silver_bills, self.conformed_stores)
