"""Layer tables under names in a catalog schema, so that readers need no paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.layers import Lake

LAYER_TABLES = (
    ("bronze", "stores"),
    ("bronze", "footfall"),
    ("bronze", "bills"),
    ("silver", "footfall"),
    ("silver", "data_quality_footfall"),
    ("silver", "bills"),
    ("silver", "bill_rejects"),
    ("gold", "store_hour"),
)


def table_name(schema: str, layer: str, name: str) -> str:
    return f"`{schema}`.`{layer}_{name}`"


def register_layers(spark: SparkSession, lake: Lake, schema: str, tables: tuple[tuple[str, str], ...] = LAYER_TABLES) -> None:
    """Name the stored tables of a lake in `schema`, which is created if missing.

    A name that exists is pointed to the present table. The files belong to the lake, so replacing a
    name removes none.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{lake.path('catalog', schema)}'")
    for layer, name in tables:
        named = table_name(schema, layer, name)
        spark.sql(f"DROP TABLE IF EXISTS {named}")
        spark.sql(f"CREATE TABLE {named} USING {lake.table_format} LOCATION '{lake.path(layer, name)}'")


def describe_layers(spark: SparkSession, schema: str, tables: tuple[tuple[str, str], ...] = LAYER_TABLES) -> DataFrame:
    """Columns and row count of each named table: layer, table_name, column_names, row_count."""
    described: DataFrame | None = None
    for layer, name in tables:
        table = spark.table(table_name(schema, layer, name))
        columns = ",".join(table.columns)
        counted = table.agg(F.count("*").alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit(columns).alias("column_names"), "row_count"
        )
        described = counted if described is None else described.unionByName(counted)
    return described
