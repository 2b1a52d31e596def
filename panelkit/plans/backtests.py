"""Validation of simple predictors of efficiency rating on expanding folds.

Fold s trains on the cohort's seasons before s and validates on season s
(s = 3, 4, 5). The naive predictor repeats last season; the forest is an
MLlib random forest on tenure, previous rating, previous change and a dense
player index.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import rmsle
from panelkit.operators.indexing import dense_ids
from panelkit.operators.windows import expanding_folds
from panelkit.plans.panel import load_panel
from panelkit.plans.profiles import COHORT_SERIES_SQL, LATEST_SEASON, cohort_rows

FOLDS = (3, 4, 5)
DEFAULT_FEATURES = ["tenure", "prev_per", "prev_change", "idx"]
LEAKING_FEATURES = ["tenure", "prev_per", "change", "idx"]


def _cohort_per(panel: DataFrame, period: str) -> DataFrame:
    rows = cohort_rows(panel, period).select("player_id", "tenure", F.coalesce("per", F.lit(0.0)).alias("per"))
    w = Window.partitionBy("player_id").orderBy("tenure")
    return rows.withColumn("prev_per", F.lag("per").over(w))


def naive_backtest(panel: DataFrame, period: str = LATEST_SEASON, folds=FOLDS) -> DataFrame:
    """RMSLE of 'same as last season' at each fold season."""
    rows = _cohort_per(panel, period).filter(F.col("tenure").isin(list(folds)))
    return (rows.groupBy(F.col("tenure").cast("int").alias("fold"))
                .agg(F.count(F.lit(1)).alias("rows"), rmsle(F.abs("per"), F.abs("prev_per")).alias("rmsle")))


def mean_fold_error(scores: DataFrame, model: str) -> DataFrame:
    """Unweighted mean of the fold errors."""
    return scores.agg(F.avg("rmsle").alias("mean_rmsle")).select(F.lit(model).alias("model"), "mean_rmsle")


def forest_features(panel: DataFrame, period: str = LATEST_SEASON) -> DataFrame:
    """Feature rows per cohort season from tenure 2 on, with the absolute target."""
    rows = _cohort_per(panel, period)
    w = Window.partitionBy("player_id").orderBy("tenure")
    rows = rows.withColumn("change", F.col("per") - F.col("prev_per"))
    rows = rows.withColumn("prev_change", F.coalesce(F.lag("change").over(w), F.lit(0.0)))
    rows = rows.filter(F.col("tenure") >= 2)
    ids = dense_ids(rows, "player_id")
    out = rows.join(ids, "player_id")
    return out.select("player_id", "tenure", "prev_per", "change",
                      F.when(F.col("tenure") == 2, F.lit(0.0)).otherwise(F.col("prev_change")).alias("prev_change"),
                      "idx", F.abs("per").alias("target"))


def forest_backtest(features: DataFrame, folds=FOLDS, feature_cols=DEFAULT_FEATURES, trees: int = 100,
                    seed: int = 0, max_depth: int = 10) -> DataFrame:
    """RMSLE of a random forest per fold, trained on seasons before the fold."""
    assembled = VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(
        features.withColumns({c: F.col(c).cast("double") for c in feature_cols}))
    assembled = assembled.select("tenure", "features", "target").cache()
    scores = []
    spark = features.sparkSession
    for s in folds:
        train = assembled.filter(F.col("tenure") < s)
        valid = assembled.filter(F.col("tenure") == s)
        model = RandomForestRegressor(featuresCol="features", labelCol="target", numTrees=trees, seed=seed,
                                      maxDepth=max_depth, featureSubsetStrategy="all").fit(train)
        scored = model.transform(valid).agg(F.count(F.lit(1)).alias("rows"),
                                            rmsle("target", "prediction").alias("rmsle"))
        scores.append(scored.select(F.lit("forest").alias("model"), F.lit(int(s)).alias("fold"), "rows", "rmsle"))
    out = scores[0]
    for s in scores[1:]:
        out = out.unionByName(s)
    rows = out.collect()  # one for each fold
    assembled.unpersist()
    return spark.createDataFrame(rows, out.schema)


def cohort_folds(panel: DataFrame, period: str = LATEST_SEASON, folds=FOLDS) -> DataFrame:
    rows = cohort_rows(panel, period).select("player_id", "tenure").filter(F.col("tenure") >= 2)
    out = expanding_folds(rows, "tenure", folds)
    return out.select(F.col("fold").cast("int"), "player_id", "tenure", "role")


def run_naive_backtest(spark: SparkSession, root: str) -> DataFrame:
    return naive_backtest(load_panel(spark, root))


def run_naive_mean_error(spark: SparkSession, root: str) -> DataFrame:
    return mean_fold_error(naive_backtest(load_panel(spark, root)), "naive")


def run_forest_features(spark: SparkSession, root: str) -> DataFrame:
    return forest_features(load_panel(spark, root))


def run_forest_backtest(spark: SparkSession, root: str) -> DataFrame:
    return forest_backtest(forest_features(load_panel(spark, root)))


def run_expanding_folds(spark: SparkSession, root: str) -> DataFrame:
    return cohort_folds(load_panel(spark, root))


# --- DuckDB statements used by the tests --------------------------------------

_PER_SERIES = f"""
{COHORT_SERIES_SQL},
per AS (SELECT player_id, tenure, y AS per, lag(y) OVER (PARTITION BY player_id ORDER BY tenure) AS prev_per
        FROM series WHERE metric = 'per')"""

NAIVE_BACKTEST_SQL = f"""
WITH {_PER_SERIES}
SELECT CAST(tenure AS INTEGER) AS fold, count(*) AS rows,
  sqrt(avg((ln(1 + abs(per)) - ln(1 + abs(prev_per))) ^ 2)) AS rmsle
FROM per WHERE tenure IN (3, 4, 5) GROUP BY 1
"""

NAIVE_MEAN_ERROR_SQL = f"""
SELECT 'naive' AS model, avg(rmsle) AS mean_rmsle FROM ({NAIVE_BACKTEST_SQL})
"""

FOREST_FEATURES_SQL = f"""
WITH {_PER_SERIES},
ch AS (SELECT *, per - prev_per AS change FROM per),
pc AS (SELECT *, lag(change) OVER (PARTITION BY player_id ORDER BY tenure) AS pchange FROM ch),
ids AS (SELECT player_id, CAST(dense_rank() OVER (ORDER BY player_id) - 1 AS BIGINT) AS idx
        FROM (SELECT DISTINCT player_id FROM per))
SELECT player_id, tenure, prev_per, change,
  CASE WHEN tenure = 2 THEN 0.0 ELSE coalesce(pchange, 0.0) END AS prev_change, idx, abs(per) AS target
FROM pc JOIN ids USING (player_id) WHERE tenure >= 2
"""

EXPANDING_FOLDS_SQL = f"""
WITH {COHORT_SERIES_SQL},
rows AS (SELECT DISTINCT player_id, tenure FROM series WHERE tenure >= 2)
SELECT CAST(f AS INTEGER) AS fold, player_id, tenure, CASE WHEN tenure < f THEN 'train' ELSE 'validate' END AS role
FROM rows, (VALUES (3), (4), (5)) v(f) WHERE tenure <= f
"""
