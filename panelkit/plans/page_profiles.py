"""Early player profiles from stored pages alone.

The pages give no player key, so people are told apart by their cleaned names, in the statistics as
in the honours and awards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import collapse_spaces, nfc, parse_int, strip_markers
from panelkit.operators.relational import membership_flag
from panelkit.plans.pages import award_page_rows, hof_page_rows, latest_captures, panel_from_page_rows, season_page_rows
from panelkit.plans.profiles import early_means, honoree_name
from panelkit.schema import AWARD_COUNT_COLUMNS, AWARDS, PROFILE_METRICS
from panelkit.sources import read_table


def comparable(name: Column) -> Column:
    return nfc(collapse_spaces(name))


def award_counts_from_pages(pages: DataFrame) -> DataFrame:
    """Award counts per cleaned winner name, over all divisions.

    Only the latest usable capture of each URL counts. It is looked up after the rows are extracted, so
    the pages' texts are not shuffled; a page stored twice under one id counts once.
    """
    rows = (award_page_rows(pages).join(latest_captures(pages), "page_id", "left_semi")
            .dropDuplicates(["page_id", "row_no"]).withColumn("player", comparable(strip_markers("player"))))
    value = F.coalesce(parse_int("count_text"), F.lit(0))
    return rows.where("player is not null").groupBy("player").agg(
        *[F.sum(F.when(F.col("award") == a, value).otherwise(0)).cast("long").alias(f"{a}_count") for a in AWARDS])


def profiles_from_pages(pages: DataFrame) -> DataFrame:
    """One row per name that reached five seasons: early means, position, honour flag and award counts."""
    profiles = early_means(panel_from_page_rows(season_page_rows(pages)), "player")
    honoured = hof_page_rows(pages).where("category = 'Player'").select(comparable(honoree_name("name")).alias("player"))
    found = (membership_flag(profiles, honoured, "player", "hof").join(award_counts_from_pages(pages), "player", "left")
             .fillna(0, AWARD_COUNT_COLUMNS))
    return found.select("player", "pos", *PROFILE_METRICS, "hof", *AWARD_COUNT_COLUMNS,
                        sum(F.col(c) for c in AWARD_COUNT_COLUMNS).alias("total_awards"))


def run_profiles_from_pages(spark: SparkSession, root: str) -> DataFrame:
    return profiles_from_pages(read_table(spark, root, "web_pages"))
