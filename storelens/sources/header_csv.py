"""Landing CSV files with whatever columns their headers name."""

from __future__ import annotations

import csv
import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from storelens.operators.lineage import add_lineage
from storelens.sources.layers import CSV_READ_OPTIONS

#: Headers read at once.
READERS = 16


def read_headers(spark: SparkSession, folder: str) -> dict[str, tuple[str, ...]]:
    """Column names of each uncompressed CSV file under `folder`, by path. Only first lines are read."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listed, paths = fs.listFiles(root, True), []
    while listed.hasNext():
        status = listed.next()
        if status.getLen() and not status.getPath().getName().startswith(("_", ".")):
            paths.append(status.getPath().toString())

    def header(path: str) -> tuple[str, ...]:
        stream = jvm.java.io.InputStreamReader(fs.open(jvm.org.apache.hadoop.fs.Path(path)), "UTF-8")
        reader = jvm.java.io.BufferedReader(stream)
        try:
            return tuple(next(csv.reader([reader.readLine().removeprefix("\ufeff")]), ()))
        finally:
            reader.close()

    paths.sort()
    with ThreadPoolExecutor(READERS) as pool:
        return dict(zip(paths, pool.map(header, paths)))


def scan_csv_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """All CSV files under `folder` as text columns matched by name, with `_source_file`.

    Columns stand in the order in which the sorted files first name them. A column is null for files
    that lack it.
    """
    files: dict[tuple[str, ...], list[str]] = {}
    for path, names in read_headers(spark, folder).items():
        files.setdefault(names, []).append(path)
    if not files:
        raise ValueError(f"no CSV file with a header in {folder}")
    landed: DataFrame | None = None
    for names, paths in files.items():
        schema = StructType([StructField(name, StringType()) for name in names])
        part = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(paths)
        part = part.select("*", F.col("_metadata.file_path").alias("_source_file"))
        landed = part if landed is None else landed.unionByName(part, allowMissingColumns=True)
    return landed


def bronze_by_header(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """The files' rows with lineage; the fingerprint covers every column that a header names."""
    landed = scan_csv_by_header(spark, folder)
    names = [c for c in landed.columns if c != "_source_file"]
    return add_lineage(landed.select(*names, "_source_file"), names, at=at)
