"""Exact medians and percentiles of large groups.

Spark's exact percentile keeps all values of a group in one task. Here approximate percentiles first give an
interval around the wanted place. Values outside it are only counted; those inside, a small share, are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def _near_place(df: DataFrame, groups: list[str], value: str, share: float) -> DataFrame:
    """Distinct values around ``share`` of each group: (h, g, n, v, last), ``last`` being the place of the last ``v``."""
    rows = df.select(F.struct(*groups).alias("g"), F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    # an approximate percentile is off by at most one in ACCURACY of the rows
    around = [max(share - 2 / ACCURACY, 0.0), min(share + 2 / ACCURACY, 1.0)]
    bounds = rows.groupBy(F.xxhash64("g").alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", around, ACCURACY).alias("b"))
    # one row for each group
    near = rows.withColumn("h", F.xxhash64("g")).join(bounds, "h")
    inside = near.withColumn("v", F.when(F.col("v") >= F.col("b")[0], F.col("v"))).filter(F.coalesce(F.col("v") <= F.col("b")[1], F.lit(True)))
    # values below the interval share one row, which comes first
    counts = inside.groupBy("h", "g", "n", "v").count()
    up_to = F.sum("count").over(Window.partitionBy("h").orderBy(F.col("v").asc_nulls_first()))
    return counts.withColumn("last", up_to)


def exact_medians(df: DataFrame, groups: list[str], value: str, name: str = "median") -> DataFrame:
    """(groups, name): the median of ``value``, null ones left out; the mean of the middle two if they are even.

    ``df`` is read twice, so store it if it is costly. Groups are compared with nulls equal.
    """
    middle = [F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1]
    found = [F.min(F.when(F.col("last") >= m, F.col("v"))) for m in middle]
    return (_near_place(df, groups, value, 0.5).groupBy("h", "g")
            .agg(((found[0] + found[1]) / 2).alias(name)).select("g.*", name))


def exact_percentile(df: DataFrame, groups: list[str], value: str, percent: int, name: str) -> DataFrame:
    """(groups, name): the smallest ``value`` that at least ``percent`` % of the group's values don't exceed.

    Nulls are left out; ``df`` is read twice, and groups are compared with nulls equal, as for medians.
    """
    place = F.greatest(F.ceil(F.col("n") * percent / 100), F.lit(1))
    return (_near_place(df, groups, value, percent / 100).groupBy("h", "g")
            .agg(F.min(F.when(F.col("last") >= place, F.col("v"))).alias(name)).select("g.*", name))
