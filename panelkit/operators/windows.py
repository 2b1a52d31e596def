"""Per-entity ordered operations: top row, tenure, folds, backfill."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.sources.locations import run_dir


def keep_top_row(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first by the ``order`` expressions, which should leave no ties.

    Spark keeps only the first row of each key in every map task before the shuffle, so a key with a
    large share of all rows (a catch-all entity, say) doesn't gather in one reducer, and columns that
    the caller doesn't use are never read.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    kept = df.withColumn("__place", place).where(F.col("__place") == 1)
    return kept.select(*keys, *[c for c in df.columns if c not in keys])


def tenure_index(df: DataFrame, entity: str, period: str, name: str = "tenure") -> DataFrame:
    """Number each entity's periods from 1 in period order; gaps do not count."""
    w = Window.partitionBy(entity).orderBy(period)
    return df.withColumn(name, F.dense_rank().over(w).cast("long"))


def first_n_periods(df: DataFrame, entity: str, n: int, tenure: str = "tenure") -> DataFrame:
    """Rows of tenure 1..n of entities that reached tenure n."""
    reach = F.max(tenure).over(Window.partitionBy(entity))
    return df.withColumn("__reach", reach).filter((F.col("__reach") >= n) & (F.col(tenure) <= n)).drop("__reach")


def backfill(df: DataFrame, cols: Iterable[str], order: str, partition: str | None) -> DataFrame:
    """Replace a null by the nearest later non-null value of the same partition.

    Uses a running frame over the reversed order (linear), not a frame that
    ends at the last row (quadratic). Without ``partition``, rows are stored in
    ranges of the order; each is filled by itself, then from the later ranges.
    """
    cols = list(cols)
    if partition is not None:
        w = Window.partitionBy(partition).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})
    path = run_dir(df.sparkSession, "backfill")
    df.repartitionByRange(F.col(order)).withColumn("__range", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    # one row per range, with the first value of each column in it and then that of the ranges after it
    firsts = ranged.groupBy("__range").agg(*[F.min_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"__next{i}")
                                             for i, c in enumerate(cols)])
    later = Window.orderBy(F.col("__range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    following = firsts.select("__range", *[F.last(f"__next{i}", ignorenulls=True).over(later).alias(f"__next{i}")
                                           for i in range(len(cols))])
    w = Window.partitionBy("__range").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = ranged.join(F.broadcast(following), "__range").withColumns(
        {c: F.coalesce(F.last(c, ignorenulls=True).over(w), f"__next{i}") for i, c in enumerate(cols)})
    return filled.select(*df.columns)


def holdout_split(df: DataFrame, entity: str, order: str, n_test: int = 2, name: str = "role") -> DataFrame:
    """Mark each entity's last ``n_test`` rows 'test' and the rest 'train'."""
    w = Window.partitionBy(entity).orderBy(F.col(order).desc())
    return (df.withColumn("__rk", F.row_number().over(w))
              .withColumn(name, F.when(F.col("__rk") <= n_test, "test").otherwise("train"))
              .drop("__rk"))


def expanding_folds(df: DataFrame, order: str, folds=(3, 4, 5)) -> DataFrame:
    """Copy rows into expanding folds: train on ``order < s``, validate at ``s``."""
    out = df.withColumn("fold", F.explode(F.array(*[F.lit(int(s)) for s in folds])))
    out = out.filter(F.col(order) <= F.col("fold"))
    return out.withColumn("role", F.when(F.col(order) < F.col("fold"), "train").otherwise("validate"))
