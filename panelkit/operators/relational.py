"""Projections, filters, recoding, membership and set operations."""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_by_position(df: DataFrame, start: int, stop: int | None = None, drop: Iterable[int] = ()) -> DataFrame:
    """Keep columns by ordinal range, minus some ordinals."""
    cols = df.columns[start:stop]
    skip = {df.columns[i] for i in drop}
    return df.select(*[c for c in cols if c not in skip])


def exclude_containing(df: DataFrame, col: str, text: str) -> DataFrame:
    """Drop rows whose text contains ``text`` (case-sensitive); nulls are kept."""
    return df.filter(~F.coalesce(F.col(col).contains(text), F.lit(False)))


def zero_row_on_blank(df: DataFrame, metrics: list[str]) -> DataFrame:
    """Zero every metric of a row in which any metric is null."""
    any_blank = reduce(lambda a, b: a | b, [F.col(m).isNull() for m in metrics])
    return df.withColumns({m: F.when(any_blank, F.lit(0.0)).otherwise(F.col(m)) for m in metrics})


def recode(col, mapping: Mapping[str, str]) -> Column:
    """Map listed categories to new values; others (and null) pass through."""
    c = F.col(col) if isinstance(col, str) else col
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(lookup[c], c)


def threshold_flag(col, limit: float = 0.5) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > limit, F.lit(1)).otherwise(F.lit(0))


def membership_flag(df: DataFrame, keys: DataFrame, key: str, name: str) -> DataFrame:
    """Add a 0/1 column telling whether ``key`` is in ``keys`` (no row multiplication)."""
    marks = keys.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(1))
    return df.join(marks, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("int"))


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Stack tables by column name; with ``allow_missing`` a column that one lacks is null there."""
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=allow_missing), dfs)


def except_tuples(df: DataFrame, tuples: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows matching any listed tuple, comparing nulls as equal."""
    t = tuples.select(*[F.col(c).alias(f"__x_{c}") for c in cols])
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(t[f"__x_{c}"]) for c in cols])
    return df.join(t, cond, "left_anti")
