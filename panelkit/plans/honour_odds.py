"""How likely an active player's projected career is to be honoured."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.profiles import run_horizon_profile
from panelkit.schema import PROFILE_METRICS
from panelkit.sources.locations import stored


def honour_odds(horizon: DataFrame, metrics: list[str] = PROFILE_METRICS) -> DataFrame:
    """Probability that each active player (``current`` = 1) is honoured, by a logistic model of past players.

    Metrics are standardised over the past players, and the squared weights are penalised by a half of
    their sum. There are no rows unless some past players were honoured and some were not.
    """
    past = horizon.where("current = 0")
    seen = past.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("hof").alias("kinds"), F.avg("hof").alias("share"),
                    *[F.struct(F.avg(m).alias("mean"), F.stddev_pop(m).alias("spread"), (F.min(m) < F.max(m)).alias("varies")).alias(m)
                      for m in metrics]).first()
    used = [m for m in metrics if seen[m]["varies"]]
    if seen["kinds"] < 2 or not used:  # nothing to learn from; with both outcomes, their share is the best guess
        active = horizon.where("current = 1").select("player_id", F.lit(seen["share"]).cast("double").alias("probability"))
        return active if seen["kinds"] == 2 else active.limit(0)
    scaled = horizon.select("player_id", "current", F.col("hof").cast("double").alias("label"),
                            *[((F.col(m) - seen[m]["mean"]) / seen[m]["spread"]).alias(m) for m in used])
    rows = VectorAssembler(inputCols=used, outputCol="features").transform(scaled).select("player_id", "current", "label", "features")
    # the library takes the mean loss, so the penalty is divided by the number of rows too
    fit = LogisticRegression(regParam=1 / seen["n"], standardization=False, tol=1e-14, maxIter=1000)
    model = fit.fit(rows.where("current = 0"))
    return model.transform(rows.where("current = 1")).select("player_id", vector_to_array("probability")[1].alias("probability"))


def run_honour_odds(spark: SparkSession, root: str) -> DataFrame:
    return honour_odds(stored(run_horizon_profile(spark, root), "horizon-profiles"))
