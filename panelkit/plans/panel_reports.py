"""Checks and small reports over raw lines and the clean panel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import clean_name, parse_number
from panelkit.operators.aggregates import modal_value, short_groups
from panelkit.operators.indexing import dense_ids
from panelkit.operators.windows import holdout_split
from panelkit.plans.panel import PANEL_SQL, load_panel
from panelkit.plans.profiles import LATEST_SEASON
from panelkit.schema import LINE_METRICS, STAT_LINES_SCHEMA
from panelkit.sources import read_table, run_dir

# A metric cell that passes validation: '' or an optional '-', digits with at
# most one point and at least one digit, no spaces. Patterns end in \z, not $,
# so a trailing line break does not pass.
STRICT_DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


# --- raw-line checks ------------------------------------------------------------

def usable_lines(lines: DataFrame, after: str = "1950-1951") -> DataFrame:
    """Raw lines with every column set and a readable rating, seasons after
    ``after``; adds ``per_value`` with blanks read as 0."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in lines.columns])
    per_ok = (F.col("per") == "") | F.col("per").rlike(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$")
    used = lines.filter(complete & per_ok & (F.col("season") > after))
    return used.withColumn("per_value", F.when(F.col("per") == "", F.lit(0.0)).otherwise(parse_number("per")))


def season_mean_per(lines: DataFrame, after: str = "1950-1951") -> DataFrame:
    """Mean efficiency rating per (league, season) over complete raw lines,
    before any dedup, blanks read as 0."""
    return usable_lines(lines, after).groupBy("lg", "season").agg(
        F.avg("per_value").alias("mean_per"), F.count(F.lit(1)).alias("lines"))


def line_reasons(lines: DataFrame) -> DataFrame:
    """Each line with ``reason``: the first rule it fails, or null when it passes."""
    season_ok = F.col("season").rlike(r"^[0-9]{4}-[0-9]{4}\z") & (
        F.substring("season", 6, 4).cast("int") == F.substring("season", 1, 4).cast("int") + 1)
    games_ok = F.col("g").rlike(r"^[0-9]+\z") & F.col("g").rlike(r"[1-9]")
    metric_ok = reduce(lambda a, b: a & b, [
        F.col(m).isNotNull() & ((F.col(m) == "") | F.col(m).rlike(STRICT_DECIMAL)) for m in LINE_METRICS])
    reason = (F.when(F.col("player_id").isNull(), "no_player")
               .when(~F.coalesce(season_ok, F.lit(False)), "bad_season")
               .when(~F.coalesce(games_ok, F.lit(False)), "bad_games")
               .when(~F.coalesce(metric_ok, F.lit(False)), "bad_metric"))
    return lines.withColumn("reason", reason)


def line_validation(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Split lines into a clean table and a quarantine table with reasons.

    One scan and one write: lines are tagged and written partitioned by
    outcome, so ``{out}/lines/outcome=clean`` holds the passing lines and
    ``outcome=quarantine`` the failing ones with their reason. Counts per
    reason go to ``{out}/reason_counts``. Returns the quarantined
    (line_id, reason) rows.
    """
    tagged = line_reasons(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    tagged.write.partitionBy("outcome").parquet(f"{out}/lines")
    stored = spark.read.parquet(f"{out}/lines")
    stored.filter(F.col("outcome") == "quarantine").groupBy("reason").count() \
        .write.parquet(f"{out}/reason_counts")
    return stored.filter(F.col("outcome") == "quarantine").select("line_id", "reason")


def clean_lines_table(spark: SparkSession, out: str) -> DataFrame:
    """The passing lines written by ``line_validation``."""
    return spark.read.parquet(f"{out}/lines").filter(F.col("outcome") == "clean") \
        .select(*[f.name for f in STAT_LINES_SCHEMA.fields])


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines equal in every column but line_id and fetched_at.

    Few lines have copies, so grouping them before the shuffle would only hold every line of a file in memory.
    """
    content = [c for c in lines.columns if c not in ("line_id", "fetched_at")]
    groups = lines.repartition(*content).groupBy(*content).agg(
        F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies"),
        F.max("fetched_at").alias("last_fetched_at"))
    return groups.filter(F.col("copies") >= 2).select("first_line_id", "copies", "last_fetched_at")


def name_variants(lines: DataFrame) -> DataFrame:
    """Players whose raw name text varies, and how many variants survive cleaning."""
    pairs = lines.filter(F.col("player_id").isNotNull() & F.col("player").isNotNull()) \
        .select("player_id", "player").distinct()
    cleaned = pairs.withColumn("clean", clean_name("player"))
    counts = cleaned.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("raw_variants"), F.count_distinct("clean").alias("clean_variants"))
    return counts.filter(F.col("raw_variants") > 1)


def distinct_players_approx(lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Lines and an estimate of distinct players per (league, season).

    HyperLogLog++ sketches merge by register-wise max, so the estimate does
    not depend on partitioning; rsd 0.02 keeps it well inside 10%.
    """
    return lines.groupBy("lg", "season").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("player_id", rsd).cast("long").alias("players"))


# --- panel reports --------------------------------------------------------------

def namesake_report(panel: DataFrame) -> DataFrame:
    return (panel.filter(F.col("player").isNotNull()).groupBy(F.col("player").alias("name"))
                 .agg(F.count_distinct("player_id").alias("players")).filter(F.col("players") > 1))


def panel_preview(panel: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` panel rows by player and season (distributed top-n)."""
    return panel.orderBy("player_id", "season").limit(n).select("player_id", "season", "player", "per")


def position_counts(panel: DataFrame) -> DataFrame:
    return (panel.filter(F.col("pos").isNotNull()).groupBy("player_id", "pos")
                 .agg(F.count(F.lit(1)).alias("seasons")))


def modal_position(panel: DataFrame) -> DataFrame:
    return modal_value(panel, "player_id", "pos")


def short_careers(panel: DataFrame, n: int = 10) -> DataFrame:
    return short_groups(panel, "player_id", n, "seasons")


def active_cohort(panel: DataFrame, period: str = LATEST_SEASON, lo: int = 5, hi: int = 10) -> DataFrame:
    return (panel.filter((F.col("season") == period) & (F.col("tenure") >= lo) & (F.col("tenure") < hi))
                 .select("player_id", "tenure", "pos"))


def lag_and_change(panel: DataFrame) -> DataFrame:
    w = Window.partitionBy("player_id").orderBy("tenure")
    out = panel.select("player_id", "tenure", "per").withColumn("prev_per", F.lag("per").over(w))
    return out.filter(F.col("tenure") >= 2).withColumn("change", F.col("per") - F.col("prev_per"))


def player_index(panel: DataFrame) -> DataFrame:
    return dense_ids(panel, "player_id")


def panel_holdout(panel: DataFrame, n_test: int = 2) -> DataFrame:
    return holdout_split(panel.select("player_id", "tenure"), "player_id", "tenure", n_test)


# --- jobs -----------------------------------------------------------------------

def run_season_mean_per(spark: SparkSession, root: str) -> DataFrame:
    return season_mean_per(read_table(spark, root, "stat_lines"))


def run_line_validation(spark: SparkSession, root: str) -> DataFrame:
    return line_validation(spark, read_table(spark, root, "stat_lines"), run_dir(spark, "line-validation"))


def run_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_lines(read_table(spark, root, "stat_lines"))


def run_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return name_variants(read_table(spark, root, "stat_lines"))


def run_distinct_players_approx(spark: SparkSession, root: str) -> DataFrame:
    return distinct_players_approx(read_table(spark, root, "stat_lines"))


def run_namesake_report(spark: SparkSession, root: str) -> DataFrame:
    return namesake_report(load_panel(spark, root))


def run_panel_preview(spark: SparkSession, root: str) -> DataFrame:
    return panel_preview(load_panel(spark, root))


def run_position_counts(spark: SparkSession, root: str) -> DataFrame:
    return position_counts(load_panel(spark, root))


def run_modal_position(spark: SparkSession, root: str) -> DataFrame:
    return modal_position(load_panel(spark, root))


def run_short_careers(spark: SparkSession, root: str) -> DataFrame:
    return short_careers(load_panel(spark, root))


def run_active_cohort(spark: SparkSession, root: str) -> DataFrame:
    return active_cohort(load_panel(spark, root))


def run_lag_and_change(spark: SparkSession, root: str) -> DataFrame:
    return lag_and_change(load_panel(spark, root))


def run_player_index(spark: SparkSession, root: str) -> DataFrame:
    return player_index(load_panel(spark, root))


def run_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return panel_holdout(load_panel(spark, root))


# --- DuckDB statements used by the tests --------------------------------------

_P = f"WITH panel AS ({PANEL_SQL})"
_NUM = r"'^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$'"
_ALL_COLS = [f.name for f in STAT_LINES_SCHEMA.fields]

SEASON_MEAN_PER_SQL = f"""
SELECT lg, season, avg(CASE WHEN per = '' THEN 0 ELSE CAST(trim(per) AS DOUBLE) END) AS mean_per,
       count(*) AS lines
FROM stat_lines
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _ALL_COLS)}
  AND (per = '' OR regexp_matches(per, {_NUM})) AND season > '1950-1951'
GROUP BY 1, 2
"""

LINE_VALIDATION_SQL = f"""
SELECT line_id, reason FROM (
  SELECT line_id, CASE
    WHEN player_id IS NULL THEN 'no_player'
    WHEN NOT coalesce(regexp_full_match(season, '[0-9]{{4}}-[0-9]{{4}}')
         AND CAST(substr(season, 6, 4) AS INT) = CAST(substr(season, 1, 4) AS INT) + 1, false) THEN 'bad_season'
    WHEN NOT coalesce(regexp_full_match(g, '[0-9]+') AND regexp_matches(g, '[1-9]'), false) THEN 'bad_games'
    WHEN NOT coalesce({" AND ".join(f"({m} IS NOT NULL AND ({m} = '' OR regexp_full_match({m}, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)')))" for m in LINE_METRICS)}, false) THEN 'bad_metric'
  END AS reason FROM stat_lines
) WHERE reason IS NOT NULL
"""

DUPLICATE_LINES_SQL = f"""
SELECT min(line_id) AS first_line_id, count(*) AS copies, max(fetched_at) AS last_fetched_at
FROM stat_lines GROUP BY {", ".join(c for c in _ALL_COLS if c not in ("line_id", "fetched_at"))}
HAVING count(*) >= 2
"""

NAME_VARIANTS_SQL = """
SELECT player_id, count(DISTINCT player) AS raw_variants,
  count(DISTINCT nfc_normalize(trim(regexp_replace(regexp_replace(player, '\\*', '', 'g'), '\\s+', ' ', 'g')))) AS clean_variants
FROM stat_lines WHERE player_id IS NOT NULL AND player IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT player) > 1
"""

NAMESAKE_REPORT_SQL = f"""{_P}
SELECT player AS name, count(DISTINCT player_id) AS players FROM panel
WHERE player IS NOT NULL GROUP BY 1 HAVING count(DISTINCT player_id) > 1
"""

PANEL_PREVIEW_SQL = f"""{_P}
SELECT player_id, season, player, per FROM panel ORDER BY player_id, season LIMIT 5
"""

POSITION_COUNTS_SQL = f"""{_P}
SELECT player_id, pos, count(*) AS seasons FROM panel WHERE pos IS NOT NULL GROUP BY 1, 2
"""

MODAL_POSITION_SQL = f"""{_P},
counts AS (SELECT player_id, pos, count(*) AS n FROM panel WHERE pos IS NOT NULL GROUP BY 1, 2),
best AS (SELECT player_id, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY n DESC, pos) AS rn FROM counts) WHERE rn = 1)
SELECT p.player_id, best.pos FROM (SELECT DISTINCT player_id FROM panel) p LEFT JOIN best USING (player_id)
"""

SHORT_CAREERS_SQL = f"""{_P}
SELECT player_id, count(*) AS seasons FROM panel GROUP BY 1 HAVING count(*) < 10
"""

ACTIVE_COHORT_SQL = f"""{_P}
SELECT player_id, tenure, pos FROM panel WHERE season = '{LATEST_SEASON}' AND tenure >= 5 AND tenure < 10
"""

LAG_AND_CHANGE_SQL = f"""{_P},
l AS (SELECT player_id, tenure, per, lag(per) OVER (PARTITION BY player_id ORDER BY tenure) AS prev_per FROM panel)
SELECT player_id, tenure, per, prev_per, per - prev_per AS change FROM l WHERE tenure >= 2
"""

PLAYER_INDEX_SQL = f"""{_P}
SELECT player_id, CAST(dense_rank() OVER (ORDER BY player_id) - 1 AS BIGINT) AS idx
FROM (SELECT DISTINCT player_id FROM panel)
"""

HOLDOUT_SPLIT_SQL = f"""{_P}
SELECT player_id, tenure,
  CASE WHEN row_number() OVER (PARTITION BY player_id ORDER BY tenure DESC) <= 2 THEN 'test' ELSE 'train' END AS role
FROM panel
"""
