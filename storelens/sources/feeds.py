"""Raw feeds as they land.

The three feeds keep every business column as text exactly as sent; only
``received_at``, the landing instant, is typed.  They are read from Parquet
(the landing format of the deployment); ``sources.layers.scan_csv_strings``
reads the same feeds when they land as CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

# The text columns of each feed, in table order.  These are the columns that
# the lineage fingerprint covers.
FEED_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    "stores": ("store_id", "city", "format"),
    "footfall": ("store_id", "trade_date", "hour", "counter_status", "footfall"),
    "bills": ("bill_id", "store_id", "bill_ts", "items", "bill_amount"),
}

# The typed landing column carried by the transactional feeds.
LANDING_COLUMN = "received_at"


def feed_columns(name: str) -> list[str]:
    """All columns of a raw feed in table order."""
    cols = list(FEED_TEXT_COLUMNS[name])
    if name != "stores":
        cols.append(LANDING_COLUMN)
    return cols


def feed_schema(name: str) -> StructType:
    """The landing schema of a raw feed: text columns, then ``received_at``."""
    fields = [StructField(c, StringType(), True) for c in FEED_TEXT_COLUMNS[name]]
    if name != "stores":
        fields.append(StructField(LANDING_COLUMN, TimestampType(), True))
    return StructType(fields)


def feed_path(feeds_dir: str, name: str) -> str:
    return f"{feeds_dir.rstrip('/')}/{name}.parquet"


def landed_files(spark: SparkSession, feeds_dir: str, name: str) -> set[str]:
    """The files that a raw feed consists of by now."""
    return set(spark.read.parquet(feed_path(feeds_dir, name)).inputFiles())


def read_feed(
    spark: SparkSession, feeds_dir: str, name: str, with_source_file: bool = False, files: list[str] | None = None
) -> DataFrame:
    """Read one raw feed, or only some of its files, projecting only its own columns.

    With ``with_source_file`` the scan also yields ``_source_file``, the path of
    the file each row came from, read from the scan's hidden file metadata
    (it is only available directly on the scan).
    """
    df = spark.read.parquet(*(files or [feed_path(feeds_dir, name)]))
    if files == []:
        df = df.where(F.lit(False))
    cols = [F.col(c) for c in feed_columns(name)]
    if with_source_file:
        cols.append(F.col("_metadata.file_path").alias("_source_file"))
    return df.select(*cols)


def read_feeds(spark: SparkSession, feeds_dir: str, with_source_file: bool = False) -> dict[str, DataFrame]:
    """The three raw feeds keyed by name."""
    return {name: read_feed(spark, feeds_dir, name, with_source_file) for name in FEED_TEXT_COLUMNS}
