"""Honour teams, award and honour coverage against the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import clean_name, collapse_spaces
from panelkit.plans.panel import PANEL_SQL, load_panel
from panelkit.plans.profiles import AWARD_TALLY_SQL, award_tally
from panelkit.sources import read_table


def filled_slots(selections: DataFrame, *keep: str) -> DataFrame:
    """One row per filled slot of each honour-team selection: the columns ``keep``, slot and raw text."""
    slots = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(f"slot_{i}").alias("raw")) for i in range(1, 6)])
    return selections.select(*keep, F.inline(slots)).filter(F.col("raw").isNotNull())


def roster_members(selections: DataFrame) -> DataFrame:
    """One row per named member of each honour-team selection."""
    return filled_slots(selections, "selection_id", "kind", "season").select(
        "selection_id", "kind", "season", F.col("slot").cast("int"),
        collapse_spaces(F.regexp_replace("raw", r"\*", "")).alias("member"),
        F.when(F.col("raw").contains("*"), 1).otherwise(0).cast("int").alias("starred"))


def selection_counts(selections: DataFrame) -> DataFrame:
    """Selections per (member, kind, tier); tier comes from the selection."""
    members = roster_members(selections).join(selections.select("selection_id", "tier"), "selection_id")
    return members.groupBy("member", "kind", "tier").agg(F.count(F.lit(1)).alias("selections"))


def honour_team_links(selections: DataFrame, lines: DataFrame) -> DataFrame:
    """Each honour-team member with the player meant: the only one of that name in the selection's league and season.

    ``candidates`` counts the players of that name there; with none or several, ``player_id`` is null.
    Lines are reduced to distinct spellings before names are cleaned, so the cleaning doesn't grow with
    repeated lines.
    """
    spelled = lines.where("player_id is not null and player is not null").select("lg", "season", "player", "player_id").distinct()
    known = (spelled.withColumn("member", clean_name("player")).groupBy("lg", "season", "member")
             .agg(F.countDistinct("player_id").alias("candidates"), F.min("player_id").alias("player_id")))
    members = filled_slots(selections, "selection_id", "lg", "season").withColumn("member", clean_name("raw"))
    return members.join(known, ["lg", "season", "member"], "left").select(
        "selection_id", F.col("slot").cast("int"), "member", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("player_id")).alias("player_id"))


def award_unmatched(awards: DataFrame, panel: DataFrame) -> DataFrame:
    """Award winners whose cleaned name equals no cleaned panel name."""
    names = panel.select(F.col("player").alias("name")).filter(F.col("name").isNotNull())
    return award_tally(awards).join(names, "name", "left_anti").select("name", "total_awards")


def honour_coverage(hof: DataFrame, panel: DataFrame) -> DataFrame:
    """Honoured-player rows with no player link, or linked to no panel player."""
    players = hof.filter(F.col("category") == "Player").select("hof_id", "player_id")
    known = panel.select("player_id").distinct().withColumn("__known", F.lit(True))
    joined = players.join(known, "player_id", "left")
    reason = (F.when(F.col("player_id").isNull(), "no_link")
               .when(F.col("__known").isNull(), "not_in_panel"))
    return joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()) \
        .select("hof_id", "player_id", "reason")


def run_roster_members(spark: SparkSession, root: str) -> DataFrame:
    return roster_members(read_table(spark, root, "team_selections"))


def run_honour_team_links(spark: SparkSession, root: str) -> DataFrame:
    return honour_team_links(read_table(spark, root, "team_selections"), read_table(spark, root, "stat_lines"))


def run_selection_counts(spark: SparkSession, root: str) -> DataFrame:
    return selection_counts(read_table(spark, root, "team_selections"))


def run_award_unmatched(spark: SparkSession, root: str) -> DataFrame:
    return award_unmatched(read_table(spark, root, "award_rows"), load_panel(spark, root))


def run_honour_coverage(spark: SparkSession, root: str) -> DataFrame:
    return honour_coverage(read_table(spark, root, "hall_of_fame"), load_panel(spark, root))


ROSTER_MEMBERS_SQL = """
SELECT selection_id, kind, season, CAST(slot AS INTEGER) AS slot,
  trim(regexp_replace(regexp_replace(raw, '\\*', '', 'g'), '\\s+', ' ', 'g')) AS member,
  CAST(CASE WHEN contains(raw, '*') THEN 1 ELSE 0 END AS INTEGER) AS starred
FROM (
  SELECT selection_id, kind, season, 1 AS slot, slot_1 AS raw FROM team_selections UNION ALL
  SELECT selection_id, kind, season, 2, slot_2 FROM team_selections UNION ALL
  SELECT selection_id, kind, season, 3, slot_3 FROM team_selections UNION ALL
  SELECT selection_id, kind, season, 4, slot_4 FROM team_selections UNION ALL
  SELECT selection_id, kind, season, 5, slot_5 FROM team_selections
) WHERE raw IS NOT NULL
"""

HONOUR_TEAM_LINKS_SQL = f"""
WITH members AS (
  SELECT m.selection_id, s.lg, s.season, m.slot, nfc_normalize(m.member) AS member
  FROM ({ROSTER_MEMBERS_SQL}) m JOIN team_selections s USING (selection_id)),
known AS (
  SELECT DISTINCT lg, season, player_id,
    nfc_normalize(trim(regexp_replace(regexp_replace(player, '\\*', '', 'g'), '\\s+', ' ', 'g'))) AS member
  FROM stat_lines WHERE player_id IS NOT NULL)
SELECT m.selection_id, m.slot, m.member, count(k.player_id) AS candidates,
  CASE WHEN count(k.player_id) = 1 THEN min(k.player_id) END AS player_id
FROM members m LEFT JOIN known k ON k.lg = m.lg AND k.season = m.season AND k.member = m.member
GROUP BY 1, 2, 3
"""

SELECTION_COUNTS_SQL = f"""
SELECT member, kind, tier, count(*) AS selections
FROM ({ROSTER_MEMBERS_SQL}) m JOIN team_selections USING (selection_id, kind, season)
GROUP BY 1, 2, 3
"""

AWARD_UNMATCHED_SQL = f"""
WITH panel AS ({PANEL_SQL}), tally AS ({AWARD_TALLY_SQL})
SELECT name, total_awards FROM tally
WHERE name NOT IN (SELECT player FROM panel WHERE player IS NOT NULL)
"""

HONOUR_COVERAGE_SQL = f"""
WITH panel AS ({PANEL_SQL})
SELECT hof_id, player_id, CASE WHEN player_id IS NULL THEN 'no_link' ELSE 'not_in_panel' END AS reason
FROM hall_of_fame
WHERE category = 'Player' AND (player_id IS NULL OR player_id NOT IN (SELECT player_id FROM panel))
"""
