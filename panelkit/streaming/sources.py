"""Streaming reads of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.schema import TABLE_SCHEMAS


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of folder ``root`` under its declared schema.

    The one-name glob matches the table whether it is stored as a single file
    or as a folder of files, and new files arriving later are picked up.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{{{name}.parquet}}")
