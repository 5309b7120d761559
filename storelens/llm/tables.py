"""Reading document tables and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.config import shared_dir
from storelens.sources.layers import remove_own_folder

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Whether shuffle files go as soon as the query that made them ends, not when the driver next collects garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@lru_cache(maxsize=None)
def _ship(application: str) -> None:
    package = Path(__file__).resolve().parents[1]
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="storelens-code-")), "storelens.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for file in sorted(package.rglob("*.py")):
            z.write(file, file.relative_to(package.parent))
    SparkSession.active().sparkContext.addPyFile(archive)


def ship_code() -> None:
    """Make this package importable in the active session's Python tasks, wherever they run."""
    _ship(SparkSession.active().sparkContext.applicationId)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_key() -> Column:
    """A number for each distinct pair of `doc_id` and `text`, which tells documents apart whose id is null or reused."""
    return F.xxhash64("doc_id", F.isnull("doc_id"), "text")


def new_folder(spark: SparkSession, label: str) -> str:
    """An unused path in the folder that all executors share."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def _written(df: DataFrame, path: str, rows_per_batch: int | None) -> DataFrame:
    conf = df.sparkSession.conf
    usual = {name: conf.get(name) for name in (BATCH_ROWS, DROP_SHUFFLES)}
    try:
        conf.set(BATCH_ROWS, str(rows_per_batch or usual[BATCH_ROWS]))
        conf.set(DROP_SHUFFLES, "true")
        df.write.parquet(path)
    finally:
        for name, value in usual.items():
            conf.set(name, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, label: str, rows_per_batch: int | None = None) -> DataFrame:
    """`df` written once and read back, so later jobs neither recompute it nor lose it with an executor.

    `rows_per_batch` bounds the rows that its Python tasks get at once, for rows that are or become large.
    """
    return _written(df, new_folder(df.sparkSession, label), rows_per_batch)


@contextmanager
def passing_tables() -> Iterator[Callable[..., DataFrame]]:
    """A function like `saved`, whose tables are removed at the end of the block. What is used later must be saved by then."""
    folders: list[str] = []

    def keep(df: DataFrame, label: str, rows_per_batch: int | None = None) -> DataFrame:
        folders.append(new_folder(df.sparkSession, label))
        return _written(df, folders[-1], rows_per_batch)

    try:
        yield keep
    finally:
        for folder in folders:
            remove_own_folder(SparkSession.active(), folder)
