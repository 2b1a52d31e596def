"""Seasons compared fairly: with their own league and season, and with the same player's season before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.aggregates import modal_value
from panelkit.operators.windows import tenure_index
from panelkit.plans.panel import PANEL_SQL, dedup_lines, load_panel, parse_lines
from panelkit.schema import PROFILE_METRICS
from panelkit.sources import read_table, run_dir


def era_adjusted(panel: DataFrame, metrics: list[str] = PROFILE_METRICS) -> DataFrame:
    """Metrics as standard deviations from the mean of all players of that league (``lg``) and season.

    Nulls stay null; where all values are equal the result is 0. The means are aggregated first and
    joined back, one row per league and season, so a large season is never gathered in one task.
    """
    peers = panel.groupBy(F.col("lg").alias("_lg"), F.col("season").alias("_season")).agg(
        *[F.struct(F.avg(m).alias("mean"), F.stddev_pop(m).alias("spread"), (F.min(m) == F.max(m)).alias("equal")).alias(f"_{m}")
          for m in metrics])
    joined = panel.join(peers, F.col("lg").eqNullSafe(F.col("_lg")) & F.col("season").eqNullSafe(F.col("_season")))

    def adjusted(m: str):
        score = F.when(F.col(f"_{m}.equal"), F.lit(0.0)).otherwise((F.col(m) - F.col(f"_{m}.mean")) / F.col(f"_{m}.spread"))
        return F.when(F.col(m).isNotNull(), F.round(score, 6)).alias(m)

    return joined.select("player_id", "season", "lg", "tenure", *[adjusted(m) for m in metrics])


def career_curves(panel: DataFrame, metrics: list[str] = PROFILE_METRICS) -> DataFrame:
    """How each metric changes from one season of a career to the next, by position.

    Players are compared only with themselves, so weaker players' early ends don't bend a curve.
    ``curve`` adds up the mean changes since the first season.
    """
    career = Window.partitionBy("player_id").orderBy("tenure")
    changes = panel.select("player_id", "tenure", *[(F.col(m) - F.lag(m).over(career)).alias(m) for m in metrics])
    placed = changes.where("tenure > 1").join(modal_value(panel, "player_id", "pos"), "player_id")
    means = placed.groupBy("pos", "tenure").agg(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.count(m).alias("players"), F.avg(m).alias("change")) for m in metrics]).alias("found"))
    long = means.select("pos", "tenure", F.inline("found")).where("players > 0")
    so_far = Window.partitionBy("pos", "metric").orderBy("tenure")
    return long.select("pos", "metric", "tenure", "players", F.round("change", 9).alias("mean_change"),
                       F.round(F.sum("change").over(so_far), 9).alias("curve"))


def run_era_adjusted_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel with every metric measured against its league and season; the panel is stored, as two steps read it."""
    path = run_dir(spark, "league-panel")
    best = dedup_lines(parse_lines(read_table(spark, root, "stat_lines"), keep=["lg"]))
    tenure_index(best, "player_id", "season").select("player_id", "season", "lg", "tenure", *PROFILE_METRICS).write.parquet(path)
    return era_adjusted(spark.read.parquet(path))


def run_career_curves(spark: SparkSession, root: str) -> DataFrame:
    return career_curves(load_panel(spark, root))


# --- DuckDB statements of the same results, used by the tests -------------------

_PEERS = "OVER (PARTITION BY lg, season)"

ERA_ADJUSTED_PANEL_SQL = f"""
WITH panel AS ({PANEL_SQL}),
kept AS (
  SELECT player_id, season, lg FROM (
    SELECT player_id, season, lg, row_number() OVER (PARTITION BY player_id, season
      ORDER BY TRY_CAST(trim(g) AS DOUBLE) IS NULL, TRY_CAST(trim(g) AS DOUBLE) DESC, line_id) AS place
    FROM stat_lines WHERE player_id IS NOT NULL) WHERE place = 1)
SELECT player_id, season, lg, tenure,
  {", ".join(f"CASE WHEN {m} IS NULL THEN NULL WHEN min({m}) {_PEERS} = max({m}) {_PEERS} THEN 0 "
             f"ELSE round(({m} - avg({m}) {_PEERS}) / stddev_pop({m}) {_PEERS}, 6) END AS {m}" for m in PROFILE_METRICS)}
FROM panel JOIN kept USING (player_id, season)
"""

CAREER_CURVES_SQL = f"""
WITH panel AS ({PANEL_SQL}),
positions AS (
  SELECT player_id, pos FROM (
    SELECT player_id, pos, row_number() OVER (PARTITION BY player_id ORDER BY pos IS NULL, count(*) DESC, pos) AS place
    FROM panel GROUP BY 1, 2) WHERE place = 1),
long AS (
  SELECT player_id, tenure, metric, value FROM panel
  UNPIVOT (value FOR metric IN ({", ".join(PROFILE_METRICS)}))),
means AS (
  SELECT p.pos, b.metric, b.tenure, count(*) AS players, avg(b.value - a.value) AS change
  FROM long b JOIN long a ON a.player_id = b.player_id AND a.metric = b.metric AND a.tenure = b.tenure - 1
  JOIN positions p ON p.player_id = b.player_id GROUP BY 1, 2, 3)
SELECT pos, metric, tenure, players, round(change, 9) AS mean_change,
  round(sum(change) OVER (PARTITION BY pos, metric ORDER BY tenure), 9) AS curve
FROM means
"""
