"""Basic per-game statistics: gap filling and career averages by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import parse_number
from panelkit.operators.relational import exclude_containing
from panelkit.operators.windows import backfill
from panelkit.schema import BOX_STATS
from panelkit.sources import read_table

FILLED_STATS = [c for c in BOX_STATS if c != "mp"]


def backfill_box_lines(box: DataFrame, partition: str | None = "name") -> DataFrame:
    """Fill each null stat from the same name's nearest later row (by box_id)
    that has it. ``partition=None`` fills across names in file order."""
    filled = backfill(box.select("box_id", "name", *FILLED_STATS), FILLED_STATS, "box_id", partition)
    return filled.select("box_id", *FILLED_STATS)


def career_averages(box: DataFrame) -> DataFrame:
    """Per name: mean of the 26 stats over played seasons after backfilling.

    Rows whose mp notes a season not played ('Did Not Play', 'Did Not Dress')
    are dropped; other non-numeric mp text becomes null.
    """
    played = exclude_containing(box, "mp", "Did").withColumn("mp", parse_number("mp"))
    filled = backfill(played.select("box_id", "name", *BOX_STATS), BOX_STATS, "box_id", "name")
    return filled.groupBy("name").agg(*[F.avg(c).alias(c) for c in BOX_STATS])


def run_backfill_box_lines(spark: SparkSession, root: str) -> DataFrame:
    return backfill_box_lines(read_table(spark, root, "box_lines"))


def run_career_averages(spark: SparkSession, root: str) -> DataFrame:
    return career_averages(read_table(spark, root, "box_lines"))


def _fill_sql(cols, src):
    return ", ".join(
        f"coalesce({c}, first({c} IGNORE NULLS) OVER (PARTITION BY name ORDER BY box_id "
        f"ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS {c}" for c in cols)


BACKFILL_BOX_LINES_SQL = f"""
SELECT box_id, {_fill_sql(FILLED_STATS, "box_lines")} FROM box_lines
"""

CAREER_AVERAGES_SQL = f"""
WITH played AS (
  SELECT box_id, name, {", ".join(c for c in BOX_STATS if c != "mp")},
    CASE WHEN regexp_matches(mp, '^\\s*[-+]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?\\s*$')
         THEN CAST(trim(mp) AS DOUBLE) END AS mp
  FROM box_lines WHERE mp IS NULL OR NOT contains(mp, 'Did')
),
filled AS (SELECT name, {_fill_sql(BOX_STATS, "played")} FROM played)
SELECT name, {", ".join(f"avg({c}) AS {c}" for c in BOX_STATS)} FROM filled GROUP BY name
"""
