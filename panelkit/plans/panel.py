"""The clean player-season panel.

Raw advanced-statistics lines arrive as scraped text with repeated header and
separator rows, traded players listed once per team plus a season total, and
late re-captures. The panel keeps one row per (player_id, season): the line
with the most games (numeric games, blanks last), ties to the lowest line_id.
Names are cleaned once here so every later name comparison agrees, and
tenure numbers each player's seasons from 1.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import clean_name, parse_number
from panelkit.operators.windows import keep_top_row, tenure_index
from panelkit.schema import LINE_METRICS, PANEL_COLUMNS, PANEL_SCHEMA
from panelkit.sources import read_table, run_dir


def parse_lines(lines: DataFrame, key: str = "player_id", keep: Iterable[str] = ()) -> DataFrame:
    """Lines with a key, numbers parsed (blank or non-numeric -> null), spacers dropped; also the columns ``keep``."""
    return lines.filter(F.col(key).isNotNull()).select(
        key, "season", "line_id", "player", "pos", "tm",
        parse_number("age").alias("age"), parse_number("g").alias("g"),
        *[parse_number(m).alias(m) for m in LINE_METRICS], *keep,
    )


def dedup_lines(parsed: DataFrame, key: str = "player_id", tiebreak: list[str] = ("line_id",)) -> DataFrame:
    """Keep the best line per (key, season); keeps the tiebreak columns."""
    order = [F.col("g").isNull(), F.coalesce(-F.col("g"), F.lit(0.0))] + [F.col(t) for t in tiebreak]
    return keep_top_row(parsed, [key, "season"], order)


def finish_panel(best: DataFrame) -> DataFrame:
    """Clean names and number tenure on deduplicated rows."""
    named = best.withColumn("player", clean_name("player"))
    return tenure_index(named, "player_id", "season").select(*PANEL_COLUMNS)


def build_panel(lines: DataFrame) -> DataFrame:
    """Raw ``stat_lines`` -> the clean panel (one row per player_id and season)."""
    return finish_panel(dedup_lines(parse_lines(lines)))


def write_panel(panel: DataFrame, path: str) -> None:
    """Store the panel partitioned by season.

    The rebalance hint lets adaptive execution split a large season into
    several files instead of funnelling it through one task.
    """
    panel.hint("rebalance", "season").write.partitionBy("season").parquet(path)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PANEL_SCHEMA).parquet(path).select(*PANEL_COLUMNS)


def load_panel(spark: SparkSession, root: str) -> DataFrame:
    return build_panel(read_table(spark, root, "stat_lines"))


def without_listed_players(panel: DataFrame, exclusions: DataFrame) -> DataFrame:
    """The panel without the players whom an analyst has listed as faulty (scope ``panel``).

    Only ``player_id`` decides, so namesakes stay; a listed row without one removes nobody.
    """
    listed = exclusions.filter(F.col("scope") == "panel").select("player_id").distinct()
    return panel.join(listed, "player_id", "left_anti")


def run_panel_deny_list(spark: SparkSession, root: str) -> DataFrame:
    """The clean panel without listed players."""
    return without_listed_players(load_panel(spark, root), read_table(spark, root, "exclusions"))


def run_panel_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the panel, store it partitioned by season and return the stored table."""
    path = run_dir(spark, "panel")
    write_panel(load_panel(spark, root), path)
    return read_panel(spark, path)


# DuckDB statement of the panel, used by the tests as an independent check.
PANEL_SQL = """
WITH parsed AS (
  SELECT player_id, season, line_id, player, pos, tm,
    CASE WHEN regexp_matches(age, '^\\s*[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?\\s*$') THEN CAST(trim(age) AS DOUBLE) END AS age,
    CASE WHEN regexp_matches(g, '^\\s*[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?\\s*$') THEN CAST(trim(g) AS DOUBLE) END AS g,
    {metrics}
  FROM stat_lines WHERE player_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id, season
      ORDER BY g IS NULL, g DESC, line_id) AS rn
  FROM parsed
)
SELECT player_id, season,
  nfc_normalize(trim(regexp_replace(regexp_replace(player, '\\*', '', 'g'), '\\s+', ' ', 'g'))) AS player,
  pos, tm, age, g, {metric_names},
  CAST(dense_rank() OVER (PARTITION BY player_id ORDER BY season) AS BIGINT) AS tenure
FROM ranked WHERE rn = 1
""".format(
    metrics=",\n    ".join(
        f"CASE WHEN regexp_matches({m}, '^\\s*[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?\\s*$') "
        f"THEN CAST(trim({m}) AS DOUBLE) END AS {m}" for m in LINE_METRICS),
    metric_names=", ".join(LINE_METRICS),
)

PANEL_DENY_LIST_SQL = f"""
SELECT * FROM ({PANEL_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM exclusions x WHERE x.scope = 'panel' AND x.player_id = p.player_id)
"""
