"""Layer tables, CSV files and the sorted export.

A lake is a root folder with one sub-folder per layer (bronze, silver, gold,
export).  Tables are replaced whole on each run, so reruns never accumulate
rows.  Writes go through Spark's writers, which are parallel and survive the
loss of an executor by re-running its tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV settings that keep text byte for byte: no trimming on write, quotes
# escaped by doubling, NULL written as an empty field and empty text as "".
# On read, an empty field yields the NUL character, which is declared the
# NULL marker (it never occurs in feed text), while "" stays empty text.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "inferSchema": "false",
    "mode": "PERMISSIVE",
}


# Rows of a CSV part file at most.
CSV_FILE_ROWS = 1_000_000
# Fingerprints are most of what a bill takes on disk, and only an entropy coder makes them smaller.
TABLE_OPTIONS = {"compression": "zstd"}


@dataclass(frozen=True)
class Lake:
    """Where the layers of one lake live and in which format."""

    root: str
    table_format: str = "parquet"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"


def scan_csv_strings(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a headered CSV directory with every column as nullable text.

    Column names come from the header unless a schema is given.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a directory with headered CSV part files.

    Quoted text may span lines, so a reader can't split a file. None gets more than ``CSV_FILE_ROWS`` rows.
    """
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", CSV_FILE_ROWS).csv(path)


def write_layer(
    df: DataFrame,
    lake: Lake,
    layer: str,
    name: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
) -> str:
    """Write a whole table of a layer, replacing earlier content by default.

    The layer folder is created when missing.  ``partition_by`` lays the table
    out one folder per value so that filtered reads skip other folders.
    """
    path = lake.path(layer, name)
    writer = df.write.mode(mode).format(lake.table_format).options(**TABLE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_layer(spark: SparkSession, lake: Lake, layer: str, name: str) -> DataFrame:
    """Read a stored layer table."""
    return spark.read.format(lake.table_format).load(lake.path(layer, name))


def export_sorted_csv(df: DataFrame, keys: Sequence[str], path: str, files: int = 1) -> None:
    """Export a table as headered CSV, sorted by ``keys`` (NULLs first).

    With ``files=1`` the single file that its readers ask for is written by one task.  All tasks
    sort first, a key range each, into a table beside ``path``; the writer only copies the ranges in their order,
    holding no more than a batch of rows.  For ``files > 1`` each file holds one key range, sorted, and the files are
    ordered by their part number.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    if files > 1:
        out = df.repartitionByRange(files, *order).sortWithinPartitions(*order)
        out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
        return
    spark, sorted_path = df.sparkSession, f"{path.rstrip('/')}-sorted-{uuid.uuid4().hex}"
    try:
        df.repartitionByRange(*order).sortWithinPartitions(*order).write.options(**TABLE_OPTIONS).parquet(sorted_path)
        ranges = [spark.read.schema(df.schema).parquet(f"{sorted_path}/{name}") for name in data_files(spark, sorted_path, ".parquet")]
        out = reduce(DataFrame.union, ranges).coalesce(1)
        out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    finally:
        remove_own_folder(spark, sorted_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (through the cluster file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling run created itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def data_files(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """Names of the data files directly inside a folder (hidden files skipped)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.endswith(suffix) and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)
