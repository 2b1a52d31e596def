"""Every state of the panel as pages were captured again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import clean_name
from panelkit.plans.panel import parse_lines
from panelkit.schema import LINE_METRICS
from panelkit.sources import read_table

SEASON = ["player_id", "season"]
SHOWN = ["player", "pos", "tm", "age", "g", *LINE_METRICS]
# Into how many parts a season's lines are split for the first pass.
PARTS = 16


def improvements(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Lines that the panel would prefer to every earlier one of their ``keys``; one at most for each moment."""
    arrival = Window.partitionBy(*keys).orderBy("fetched_at", "_order").rowsBetween(Window.unboundedPreceding, -1)
    ranked = lines.withColumn("_best", F.min("_order").over(arrival))
    return ranked.where(F.col("_best").isNull() | (F.col("_order") < F.col("_best"))).drop("_best")


def panel_history(lines: DataFrame) -> DataFrame:
    """One row for each version of a player's season, with the time from which and until which it showed.

    A version is the line that the panel would keep of those captured by then; it lasts until one of its
    values changes. Lines are compared within parts of a season first. Few are left to compare across
    the parts, so a season with very many captures doesn't burden one task.
    """
    order = F.struct(F.col("g").isNull(), F.coalesce(-F.col("g"), F.lit(0.0)), F.col("line_id"))
    parsed = parse_lines(lines, keep=["fetched_at"]).withColumn("_order", order)
    parts = improvements(parsed.withColumn("_part", F.pmod(F.xxhash64("line_id"), F.lit(PARTS))), [*SEASON, "_part"])
    kept = improvements(parts, SEASON).withColumn("player", clean_name("player"))
    time = Window.partitionBy(*SEASON).orderBy("fetched_at")
    values = F.struct(*SHOWN)
    changed = kept.withColumn("_same", (F.row_number().over(time) > 1) & values.eqNullSafe(F.lag(values).over(time))).where("not _same")
    return changed.select(*SEASON, F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(time).alias("valid_to"), *SHOWN)


def run_panel_history(spark: SparkSession, root: str) -> DataFrame:
    return panel_history(read_table(spark, root, "stat_lines"))


_NUMBER = r"'^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$'"

# DuckDB statement of the history, used by the tests: the best line at each moment of capture.
PANEL_HISTORY_SQL = f"""
WITH parsed AS (
  SELECT player_id, season, line_id, fetched_at, pos, tm,
    nfc_normalize(trim(regexp_replace(regexp_replace(player, '\\*', '', 'g'), '\\s+', ' ', 'g'))) AS player,
    {", ".join(f"CASE WHEN regexp_matches({m}, {_NUMBER}) THEN CAST(trim({m}) AS DOUBLE) END AS {m}" for m in ["age", "g", *LINE_METRICS])}
  FROM stat_lines WHERE player_id IS NOT NULL),
moments AS (SELECT DISTINCT player_id, season, fetched_at FROM parsed),
shown AS (
  SELECT m.player_id, m.season, m.fetched_at AS valid_from, {", ".join(f"p.{c}" for c in SHOWN)}
  FROM moments m JOIN parsed p ON p.player_id = m.player_id AND p.season = m.season AND p.fetched_at <= m.fetched_at
  QUALIFY row_number() OVER (PARTITION BY m.player_id, m.season, m.fetched_at ORDER BY p.g IS NULL, p.g DESC, p.line_id) = 1),
marked AS (
  SELECT *, row({", ".join(SHOWN)})::VARCHAR AS all_values,
    lag(all_values) OVER (PARTITION BY player_id, season ORDER BY valid_from) AS before
  FROM shown)
SELECT player_id, season, valid_from, lead(valid_from) OVER (PARTITION BY player_id, season ORDER BY valid_from) AS valid_to,
  {", ".join(SHOWN)}
FROM marked WHERE before IS NULL OR before <> all_values
"""
