"""Read the input tables under declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema.

    Declaring the schema keeps scraped text as text (a season label such as
    '2001-02' must not turn into a date) and lets Spark prune columns and push
    filters into the Parquet scan.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))
