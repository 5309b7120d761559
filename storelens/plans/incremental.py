"""Keeping silver bills and gold current as feeds land.

Each run takes in the files that no finished run took, in one pass, and adds one folder to each
table. What counts is the file, not the landing time of its rows, so rows that come late or out of order are
not missed. A landed file must never change. No folder is changed afterwards:

* `bill_versions` gets the newest new copy of each bill id, accepted or rejected. Silver bills are
  the newest version of each id over all runs.
* `footfall` gets the new readings.
* `store_hour` gets gold rows of the store-hours that new rows touch, or that a replaced bill version
  was in. A store-hour's current rows are those of its latest run.

A run counts once the progress table lists its files. A stopped run is therefore invisible, and the
next one writes the same folders again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from storelens.config import DEFAULT_CONFIG, GOLD_COLUMNS, PipelineConfig, prepare_session
from storelens.operators.dedup import pick_per_key
from storelens.plans import stages
from storelens.plans.publish import GOLD_SCHEMA
from storelens.sources.feeds import landed_files, read_feed
from storelens.sources.layers import TABLE_OPTIONS, Lake, path_exists

log = logging.getLogger(__name__)

SILVER_BILL_COLUMNS = list(stages.BILL_OUT) + ["received_at", "_source_file", "_ingested_at", "_row_hash"]
STORE_HOUR = ["store_id", "trade_date", "hour"]
PROGRESS = "run INT, feed STRING, file STRING"


def _matching(rows: DataFrame, keys: DataFrame, names: list[str]) -> DataFrame:
    """Rows whose `names` equal a row of `keys`, NULL matching NULL."""
    renamed = keys.select(*[F.col(n).alias(f"_{n}") for n in names]).distinct()
    same = F.lit(True)
    for n in names:
        same = same & F.col(n).eqNullSafe(F.col(f"_{n}"))
    return rows.join(renamed, same, "left_semi")


class StoreHourUpkeep:
    """Silver bills and, with `with_gold`, gold of one folder of feeds, kept under `root`."""

    def __init__(
        self, spark: SparkSession, feeds_dir: str, root: str, with_gold: bool = True, cfg: PipelineConfig = DEFAULT_CONFIG
    ):
        self.spark = prepare_session(spark)
        self.feeds_dir = feeds_dir
        self.with_gold = with_gold
        self.cfg = cfg
        self.lake = Lake(root, cfg.table_format)
        self.stores = stages.ingest_bronze(read_feed(spark, feeds_dir, "stores", True), "stores")
        self.version_schema = self._versions_of(self._bronze("bills")).schema
        self.footfall_schema = stages.clean_footfall(self._bronze("footfall"), cfg).schema

    def _bronze(self, feed: str, files: list[str] | None = None) -> DataFrame:
        return stages.ingest_bronze(read_feed(self.spark, self.feeds_dir, feed, True, files), feed)

    def _versions_of(self, bronze_bills: DataFrame) -> DataFrame:
        return stages.classify_bills(bronze_bills, self.stores, self.cfg).select(*SILVER_BILL_COLUMNS, "reject_reason")

    def _path(self, table: str) -> str:
        return self.lake.path("upkeep", table)

    def _write(self, df: DataFrame, table: str, run: int) -> None:
        df.write.mode("overwrite").format(self.lake.table_format).options(**TABLE_OPTIONS).save(f"{self._path(table)}/run={run}")

    def _read(self, table: str, schema: StructType, run: int) -> DataFrame:
        """Rows of a table as of a run, with the run that wrote them."""
        columns = StructType([*schema.fields, StructField("run", IntegerType())])
        if not path_exists(self.spark, self._path(table)):
            return self.spark.createDataFrame([], columns)
        stored = self.spark.read.format(self.lake.table_format).schema(columns).load(self._path(table))
        return stored.where(F.col("run") <= run)

    def progress(self) -> tuple[int, set[tuple[str, str]]]:
        """Last finished run (-1: none), and feed and path of every file taken in by then."""
        if not path_exists(self.spark, self._path("progress")):
            return -1, set()
        taken = self.spark.read.format(self.lake.table_format).schema(PROGRESS).load(self._path("progress")).collect()
        return max((row.run for row in taken), default=-1), {(row.feed, row.file) for row in taken}

    def _latest_versions(self, run: int) -> DataFrame:
        versions = self._read("bill_versions", self.version_schema, run).drop("run")
        if run <= 0:  # one run writes one version of each id
            return versions
        return pick_per_key(versions, ["bill_id"], "received_at", ("_row_hash",))

    def silver_bills(self, run: int | None = None) -> DataFrame:
        """Accepted bills as of the last finished run."""
        latest = self._latest_versions(self.progress()[0] if run is None else run)
        return latest.where(F.col("reject_reason").isNull()).select(*SILVER_BILL_COLUMNS)

    def gold(self) -> DataFrame:
        """Gold as of the last finished run."""
        rows = self._read("store_hour", GOLD_SCHEMA, self.progress()[0])
        latest = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in STORE_HOUR]).agg(F.max("run").alias("_run"))
        same = F.col("run") == F.col("_run")
        for k in STORE_HOUR:
            same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
        return rows.join(latest, same, "left_semi").select(*GOLD_COLUMNS)

    def apply_new_landings(self) -> bool:
        """Take in all files that landed since the last finished run; False if there are none."""
        finished, taken = self.progress()
        landed = {(feed, file) for feed in ("bills", "footfall") for file in landed_files(self.spark, self.feeds_dir, feed)}
        new = sorted(landed - taken)
        if not new:
            return False
        run = finished + 1
        self._write(self._versions_of(self._bronze("bills", [file for feed, file in new if feed == "bills"])), "bill_versions", run)
        if self.with_gold:
            footfall = self._bronze("footfall", [file for feed, file in new if feed == "footfall"])
            self._write(stages.clean_footfall(footfall, self.cfg), "footfall", run)
            self._write(self._touched_gold(run), "store_hour", run)
        done = self.spark.createDataFrame([(run, feed, file) for feed, file in new], PROGRESS).coalesce(1)
        done.write.mode("append").format(self.lake.table_format).save(self._path("progress"))
        log.info("run %s took in %s files", run, len(new))
        return True

    def _touched_gold(self, run: int) -> DataFrame:
        versions = self._read("bill_versions", self.version_schema, run)
        readings = self._read("footfall", self.footfall_schema, run)
        bills = self.silver_bills(run)
        if run == 0:
            return stages.build_store_hour(readings.drop("run"), bills, self.stores, self.cfg)
        of_bill = [F.to_date("bill_ts").alias("trade_date"), F.hour("bill_ts").alias("hour")]
        changed = _matching(versions, versions.where(F.col("run") == run), ["bill_id"]).select("store_id", *of_bill)
        touched = changed.unionByName(readings.where(F.col("run") == run).select(*STORE_HOUR)).distinct()
        bills = _matching(bills.select("*", *of_bill), touched, STORE_HOUR).drop("trade_date", "hour")
        return stages.build_store_hour(_matching(readings.drop("run"), touched, STORE_HOUR), bills, self.stores, self.cfg)
