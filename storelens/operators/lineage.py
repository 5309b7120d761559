"""Lineage columns added at ingestion.

Every bronze row records the file it came from (``_source_file``), the
instant of the run that stored it (``_ingested_at``) and a fingerprint of its
raw text (``_row_hash``).  The columns travel through silver unchanged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.hashing import ROW_HASH_SEPARATOR, row_hash


def add_source_file(df: DataFrame) -> DataFrame:
    """Record each row's input file as ``_source_file``.

    Must be applied directly on a file scan, where Spark exposes the hidden
    ``_metadata`` column.
    """
    return df.withColumn("_source_file", F.col("_metadata.file_path"))


def add_ingested_at(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Stamp every row with one ``_ingested_at`` instant.

    Without ``at`` the instant is the query's current time, which Spark fixes
    once per query, so every row of a run gets the same value.  Passing ``at``
    makes reruns reproduce identical tables.
    """
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn("_ingested_at", stamp)


def add_row_hash(df: DataFrame, columns: Sequence[str], sep: str = ROW_HASH_SEPARATOR) -> DataFrame:
    """Add ``_row_hash`` over the raw text ``columns`` in the given order."""
    return df.withColumn("_row_hash", row_hash(columns, sep))


def _has_file_metadata(df: DataFrame) -> bool:
    """Whether ``df`` is a file scan exposing the hidden ``_metadata`` column."""
    try:
        df.select(F.col("_metadata.file_path")).schema
    except Exception:
        return False
    return True


def add_lineage(
    df: DataFrame,
    text_columns: Sequence[str],
    at: dt.datetime | None = None,
    source_file: bool = True,
) -> DataFrame:
    """Add all three lineage columns in their fixed order.

    ``_source_file`` is taken from a column already selected off the scan, or
    from the scan's file metadata; with ``source_file=False`` it is NULL.
    """
    if "_source_file" in df.columns:
        src = F.col("_source_file")
    elif source_file and _has_file_metadata(df):
        src = F.col("_metadata.file_path")
    else:
        src = F.lit(None).cast("string")
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    base = [c for c in df.columns if c not in ("_source_file", "_ingested_at", "_row_hash")]
    return df.select(
        *[F.col(c) for c in base],
        src.alias("_source_file"),
        stamp.alias("_ingested_at"),
        row_hash(text_columns).alias("_row_hash"),
    )
