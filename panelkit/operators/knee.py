"""Knee of a decreasing error curve per group (Kneedle, sensitivity 1).

Per group the curve is min-max scaled to x and y and d = 1 - y - x. Local
maxima of d (interior points with d at least both neighbours) are
candidates with threshold d - S/(m-1); at a local minimum the threshold
drops to 0. Walking upward from the first candidate, the knee is the last
candidate seen when the next d falls below the threshold. A curve with no
knee, or a flat one, falls back to the point of largest d (lowest x on
ties; the first point when flat) and is flagged.

Each group's curve has one point per tried k, so it is gathered into one
small array and walked with Spark's higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def knee_points(curves: DataFrame, group: str, x: str, y: str, sensitivity: float = 1.0,
                name: str = "knee_k") -> DataFrame:
    pts = curves.groupBy(group).agg(
        F.array_sort(F.collect_list(F.struct(F.col(x).cast("double").alias("x"),
                                             F.col(y).cast("double").alias("y")))).alias("pts"))
    xs = F.transform("pts", lambda p: p["x"])
    ys = F.transform("pts", lambda p: p["y"])
    m = F.size("pts")
    staged = pts.select(group, xs.alias("xs"), ys.alias("ys"), m.alias("m"),
                        F.array_min(ys).alias("ymin"), F.array_max(ys).alias("ymax"))
    xspan = F.element_at("xs", -1) - F.element_at("xs", 1)
    yspan = F.col("ymax") - F.col("ymin")
    d = F.transform(
        F.arrays_zip("xs", "ys"),
        lambda p: F.lit(1.0) - F.try_divide(p["ys"] - F.col("ymin"), yspan)
                  - F.try_divide(p["xs"] - F.element_at("xs", 1), xspan))
    staged = staged.withColumn("d", F.when(yspan > 0, d))
    step = F.lit(sensitivity) / (F.col("m") - 1)

    def walk(acc, i):
        di, dp, dn = F.get("d", i), F.get("d", i - 1), F.get("d", i + 1)
        is_max = (di >= dp) & (di >= dn)
        is_min = (di <= dp) & (di <= dn)
        started = acc["started"] | is_max
        t1 = F.when(is_max, di - step).otherwise(acc["t"])
        cand = F.when(is_max, F.get("xs", i)).otherwise(acc["cand"])
        t2 = F.when(started & is_min, F.lit(0.0)).otherwise(t1)
        hit = started & acc["knee"].isNull() & (dn < t2)
        knee = F.when(hit, cand).otherwise(acc["knee"])
        return F.struct(t2.alias("t"), cand.alias("cand"), knee.alias("knee"), started.alias("started"))

    start = F.struct(F.lit(None).cast("double").alias("t"), F.lit(None).cast("double").alias("cand"),
                     F.lit(None).cast("double").alias("knee"), F.lit(False).alias("started"))
    idx = F.when(F.col("m") >= 3, F.sequence(F.lit(1), F.col("m") - 2)).otherwise(F.array().cast("array<int>"))
    walked = staged.withColumn("__w", F.aggregate(idx, start, walk))
    best = F.array_max(F.transform(F.arrays_zip("d", "xs"), lambda p: F.struct(p["d"].alias("d"), (-p["xs"]).alias("nx"))))
    fallback = F.when(F.col("d").isNull(), F.element_at("xs", 1)).otherwise(-best["nx"])
    knee = F.coalesce(F.col("__w.knee"), fallback)
    return walked.select(group, knee.cast("int").alias(name),
                         F.when(F.col("__w.knee").isNull(), 1).otherwise(0).cast("int").alias("flagged"))
