"""Pipeline settings and session preparation.

All business constants of the cleaning rules live in one immutable object so a
job can be re-aimed at another chain (other trading hours, other status tokens)
without touching operator code.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Names of the gold store-hour columns, in their contracted order.
GOLD_COLUMNS = (
    "store_id",
    "city",
    "format",
    "trade_date",
    "hour",
    "is_weekend",
    "footfall",
    "bills",
    "revenue",
    "conversion_rate",
    "sensor_ok",
)

# Columns added by ingestion to every bronze table.
LINEAGE_COLUMNS = ("_source_file", "_ingested_at", "_row_hash")


@dataclass(frozen=True)
class PipelineConfig:
    """Business rules shared by every stage.

    Attributes:
        open_hour / close_hour: first and last trading hour (inclusive).
        offline_status: the counter status whose reading means "unknown".
        fault_tokens: raw counts set aside in the footfall quarantine.
        revenue_tolerance: allowed gap between gold and silver revenue.
        calendar_start / calendar_days: the trading calendar of the grid.
        table_format: storage format of layer tables.
    """

    open_hour: int = 10
    close_hour: int = 21
    offline_status: str = "OFFLINE"
    fault_tokens: tuple[str, ...] = ("ERR",)
    revenue_tolerance: float = 1.0
    calendar_start: dt.date = dt.date(2026, 3, 2)
    calendar_days: int = 90
    table_format: str = "parquet"
    reject_unknown_store: str = "unknown_store"
    reject_outside_hours: str = "outside_trading_hours"
    quarantine_reason: str = "unparseable_footfall"
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def trading_hours(self) -> list[int]:
        return list(range(self.open_hour, self.close_hour + 1))


DEFAULT_CONFIG = PipelineConfig()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Store clocks and landing times are UTC, so the session time zone is UTC;
    adaptive execution re-plans joins and splits skewed shuffle partitions at
    run time.  Settings that a cluster operator may have tuned (shuffle
    partitions, broadcast threshold) are left alone.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.parquet.datetimeRebaseModeInWrite", "CORRECTED")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Durable intermediate tables and streaming progress go here, never to a
    machine-local temporary folder.  Only a local session that names no such
    folder gets a fresh one under /tmp.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        configured = tempfile.mkdtemp(prefix="storelens-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_root(spark: SparkSession, job: str, feeds_dir: str) -> str:
    """A stable lake root for one job over one set of feeds.

    ``storelens.lake.root`` in the session overrides the location; otherwise
    the root lives in the shared folder, keyed by the job and the feed folder
    so that reruns of a job replace their own tables and different jobs never
    overwrite each other.
    """
    base = spark.conf.get("storelens.lake.root", None) or f"{shared_dir(spark)}/storelens"
    key = hashlib.sha1(feeds_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{job}/{key}"


def new_run_id() -> str:
    """A unique id for one run, used to name staging folders."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
