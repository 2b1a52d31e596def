"""Grouped aggregates: modes and small groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def modal_value(df: DataFrame, key: str, col: str, name: str | None = None) -> DataFrame:
    """Most frequent non-null value per key; ties go to the lowest value."""
    return df.groupBy(key).agg(F.mode(col, True).alias(name or col))


def short_groups(df: DataFrame, key: str, n: int = 10, name: str = "rows") -> DataFrame:
    """Keys with fewer than ``n`` rows, with their row counts."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) < n)
