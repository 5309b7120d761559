"""Running the pipeline against a lake: bronze, silver, gold and the export.

Each stage reads only what earlier stages wrote and replaces its own tables
whole, so a stage can be rerun at any time.  A run records its instant and the
stages it completed in a small progress table; running again after a stop
resumes that run with the same instant, which makes every table identical to
an uninterrupted run.

Gold is gated: it is first written as a candidate, the checks are computed
from the candidate and the silver tables, and only a passing candidate is
copied over the published table.  A failing candidate stays where it is for
inspection and the earlier gold stays published.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from storelens.config import DEFAULT_CONFIG, GOLD_COLUMNS, PipelineConfig, prepare_session
from storelens.operators import quality
from storelens.operators.dedup import mark_repeats
from storelens.plans import stages
from storelens.sources.feeds import read_feed
from storelens.sources.layers import (
    Lake,
    export_sorted_csv,
    path_exists,
    read_layer,
    remove_own_folder,
    scan_csv_strings,
    write_layer,
)

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver_footfall", "silver_bills", "gold", "export")
GOLD_KEYS = ("store_id", "trade_date", "hour")

# The gold store-hour schema, used to read the CSV export back typed.
GOLD_SCHEMA = StructType(
    [
        StructField("store_id", StringType()),
        StructField("city", StringType()),
        StructField("format", StringType()),
        StructField("trade_date", DateType()),
        StructField("hour", IntegerType()),
        StructField("is_weekend", BooleanType()),
        StructField("footfall", IntegerType()),
        StructField("bills", LongType()),
        StructField("revenue", DoubleType()),
        StructField("conversion_rate", DoubleType()),
        StructField("sensor_ok", BooleanType()),
    ]
)


@dataclass
class GoldOutcome:
    """What the gold stage did: where the candidate is, the checks, and
    whether it was published."""

    candidate_path: str
    published_path: str
    checks: list[tuple]
    published: bool

    @property
    def failed(self) -> list[str]:
        return [c[0] for c in self.checks if not c[3]]


class StoreHourLake:
    """The pipeline's tables under one lake root."""

    def __init__(
        self,
        spark: SparkSession,
        feeds_dir: str,
        root: str,
        cfg: PipelineConfig = DEFAULT_CONFIG,
        run_at: dt.datetime | None = None,
    ):
        self.spark = prepare_session(spark)
        self.feeds_dir = feeds_dir
        self.lake = Lake(root, cfg.table_format)
        self.cfg = cfg
        self.run_at = run_at
        self.counts: dict[str, int] = {}

    # ------------------------------------------------------------ tables

    def table(self, layer: str, name: str) -> DataFrame:
        return read_layer(self.spark, self.lake, layer, name)

    @property
    def gold_path(self) -> str:
        return self.lake.path("gold", "store_hour")

    @property
    def candidate_path(self) -> str:
        return self.lake.path("gold", "_candidate_store_hour")

    @property
    def export_path(self) -> str:
        return self.lake.path("export", "store_hour_csv")

    # ------------------------------------------------------------ progress

    def _progress_path(self) -> str:
        return self.lake.path("_runs", "progress")

    def _read_progress(self) -> tuple[dt.datetime | None, list[str]]:
        path = self._progress_path()
        if not path_exists(self.spark, path):
            return None, []
        rows = self.spark.read.schema("run_at TIMESTAMP, stage STRING").json(path).collect()
        if not rows:
            return None, []
        return rows[0]["run_at"], [r["stage"] for r in rows if r["stage"]]

    def _write_progress(self, done: list[str]) -> None:
        rows = [(self.run_at, s) for s in done] or [(self.run_at, None)]
        df = self.spark.createDataFrame(rows, "run_at TIMESTAMP, stage STRING")
        df.coalesce(1).write.mode("overwrite").json(self._progress_path())

    # ------------------------------------------------------------ stages

    def land_bronze(self, feeds: tuple[str, ...] = ("stores", "footfall", "bills")) -> None:
        """Land raw feeds untyped with lineage, replacing bronze."""
        for feed in feeds:
            raw = read_feed(self.spark, self.feeds_dir, feed, with_source_file=True)
            obs = Observation(f"bronze_{feed}")
            bronze = stages.ingest_bronze(raw, feed, self.run_at).observe(obs, F.count(F.lit(1)).alias("rows"))
            write_layer(bronze, self.lake, "bronze", feed)
            self.counts[f"bronze_{feed}_rows"] = int(obs.get["rows"])

    def clean_footfall(self) -> None:
        """Silver footfall and its quarantine, with ERR and OFFLINE counts."""
        bronze = self.table("bronze", "footfall")
        obs = Observation("silver_footfall")
        watched = bronze.observe(
            obs,
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.coalesce(F.col("footfall") == F.lit("ERR"), F.lit(False))).alias("err"),
            F.count_if(F.coalesce(F.col("counter_status") == F.lit(self.cfg.offline_status), F.lit(False))).alias(
                "offline"
            ),
        )
        write_layer(stages.footfall_quarantine(bronze, self.cfg), self.lake, "silver", "data_quality_footfall")
        write_layer(stages.clean_footfall(watched, self.cfg), self.lake, "silver", "footfall")
        got = obs.get
        self.counts.update(
            footfall_rows=int(got["rows"]), footfall_err=int(got["err"]), footfall_offline=int(got["offline"])
        )
        log.info("silver footfall: %s rows, %s ERR, %s OFFLINE", got["rows"], got["err"], got["offline"])

    def clean_bills(self) -> None:
        """Silver bills and rejects from one search for repeated ids.

        What that search finds is small and is kept for both writes, which each
        read bronze.  The bills themselves are never kept: they would fill memory
        and then disks.
        """
        bronze = self.table("bronze", "bills")
        stores = self.table("bronze", "stores")
        marks = mark_repeats(bronze, ["bill_id"]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            classified = stages.classify_bills(bronze, stores, self.cfg, marks=marks)
            write_layer(stages.rejected_bills(classified), self.lake, "silver", "bill_rejects")
            write_layer(stages.accepted_bills(classified), self.lake, "silver", "bills")
        finally:
            marks.unpersist()
        accepted = self.table("silver", "bills").count()
        rejected = {r["reject_reason"]: int(r["rejected"]) for r in quality.count_by_reason(self.table("silver", "bill_rejects")).collect()}
        self.counts.update(
            bills_before_dedup=bronze.count(),
            bills_after_dedup=accepted + sum(rejected.values()),
            bills_rejected_unknown_store=rejected.get(self.cfg.reject_unknown_store, 0),
            bills_rejected_outside_hours=rejected.get(self.cfg.reject_outside_hours, 0),
            bills_out=accepted,
        )
        log.info("silver bills: %s", self.counts)

    def build_gold(self, publish_on_failure: bool = False) -> GoldOutcome:
        """Build gold as a candidate, check it, and publish it if it passes.

        With ``publish_on_failure`` the checks are recorded but do not block
        publishing (for runs whose feeds are known to repeat door-count keys).
        """
        footfall = self.table("silver", "footfall")
        bills = self.table("silver", "bills")
        stores = self.table("bronze", "stores")
        gold = stages.build_store_hour(footfall, bills, stores, self.cfg)
        gold.write.mode("overwrite").format(self.lake.table_format).save(self.candidate_path)
        candidate = self.spark.read.format(self.lake.table_format).load(self.candidate_path)
        checks_df = quality.store_hour_checks(footfall, bills, candidate, GOLD_COLUMNS, self.cfg.revenue_tolerance)
        checks = [tuple(r) for r in checks_df.collect()]
        self.spark.createDataFrame(checks, checks_df.schema).coalesce(1).write.mode("overwrite").format(
            self.lake.table_format
        ).save(self.lake.path("gold", "store_hour_checks"))
        passed = all(c[3] for c in checks)
        outcome = GoldOutcome(self.candidate_path, self.gold_path, checks, False)
        if passed or publish_on_failure:
            candidate.write.mode("overwrite").format(self.lake.table_format).save(self.gold_path)
            outcome.published = True
        if not passed:
            log.warning("gold checks failed: %s", ", ".join(outcome.failed))
        return outcome

    def export(self, source_path: str | None = None, files: int = 1) -> str:
        """Sorted headered CSV export of gold."""
        src = self.spark.read.format(self.lake.table_format).load(source_path or self.gold_path)
        export_sorted_csv(src.select(*GOLD_COLUMNS), GOLD_KEYS, self.export_path, files)
        return self.export_path

    def read_export(self) -> DataFrame:
        return scan_csv_strings(self.spark, self.export_path, GOLD_SCHEMA)

    # ------------------------------------------------------------ the whole run

    def refresh(self, start_from: str | None = None, publish_on_failure: bool = False) -> GoldOutcome | None:
        """Run every stage in order, resuming an interrupted run.

        Without ``start_from`` the run resumes after the last completed stage
        of an unfinished run (reusing that run's instant), or starts afresh.
        """
        prior_at, done = self._read_progress()
        finished = done and done[-1] == STAGES[-1]
        if start_from is not None:
            if start_from not in STAGES:
                raise ValueError(f"unknown stage {start_from!r}")
            done = list(STAGES[: STAGES.index(start_from)])
        elif finished:
            done, prior_at = [], None
        if self.run_at is None:
            self.run_at = prior_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        self._write_progress(done)
        outcome = None
        for stage in STAGES:
            if stage in done:
                continue
            if stage == "bronze":
                self.land_bronze()
            elif stage == "silver_footfall":
                self.clean_footfall()
            elif stage == "silver_bills":
                self.clean_bills()
            elif stage == "gold":
                outcome = self.build_gold(publish_on_failure)
                if not outcome.published:
                    raise quality.CheckFailed("gold not published: " + ", ".join(outcome.failed))
            elif stage == "export":
                self.export()
            done.append(stage)
            self._write_progress(done)
        return outcome


def cleanup_candidate(spark: SparkSession, lake: StoreHourLake) -> None:
    """Remove the gold candidate written by this run once it is published."""
    remove_own_folder(spark, lake.candidate_path)


# ---------------------------------------------------------------- layout jobs


def publish_by_date(gold: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write gold with one folder per trade date (NULL dates in their own).

    Rows are dealt by date first, so a date gets few files; Spark splits large dates.
    """
    gold.hint("rebalance", "trade_date").write.mode("overwrite").format(fmt).partitionBy("trade_date").save(path)


def read_by_date(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a date-partitioned gold table back with gold's column order."""
    return spark.read.format(fmt).schema(GOLD_SCHEMA).load(path).select(*GOLD_COLUMNS)


def backfill_dates(
    spark: SparkSession,
    silver_footfall: DataFrame,
    silver_bills: DataFrame,
    stores: DataFrame,
    published_path: str,
    from_date: dt.date,
    to_date: dt.date,
    cfg: PipelineConfig = DEFAULT_CONFIG,
    fmt: str = "parquet",
) -> None:
    """Recompute gold for trade dates in ``[from_date, to_date]`` and replace
    only those date folders of a date-partitioned published table.

    Footfall is filtered to the range before the join and bills are filtered
    on the date of their bill time, so the work is proportional to the range;
    dynamic partition overwrite leaves every other date folder untouched. A
    published date that has no rows any more is replaced by an empty file.
    """
    in_range = F.col("trade_date").between(F.lit(from_date), F.lit(to_date))
    ff = silver_footfall.where(in_range)
    bl = silver_bills.where(F.to_date("bill_ts").between(F.lit(from_date), F.lit(to_date)))
    fresh = stages.build_store_hour(ff, bl, stores, cfg)
    published = read_by_date(spark, published_path, fmt).where(in_range).select("trade_date").distinct()
    gone = published.join(ff.select("trade_date").distinct(), "trade_date", "left_anti").collect()  # days at most
    (
        fresh.hint("rebalance", "trade_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy("trade_date")
        .save(published_path)
    )
    empty = spark.createDataFrame([], GOLD_SCHEMA).drop("trade_date")
    for row in gone:
        empty.write.mode("overwrite").format(fmt).save(f"{published_path}/trade_date={row.trade_date}")
