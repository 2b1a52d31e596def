import pytest
from table_checks import assert_matches_sql, frames_match

from panelkit.plans import boxscores, exports, honours, panel
from panelkit.plans.panel import PANEL_SQL, load_panel
from panelkit.sources import read_table, run_dir
from panelkit.sources.csv import read_csv, write_csv


@pytest.mark.parametrize("fn,sql,key", [
    (boxscores.run_backfill_box_lines, boxscores.BACKFILL_BOX_LINES_SQL, ["box_id"]),
    (boxscores.run_career_averages, boxscores.CAREER_AVERAGES_SQL, ["name"]),
    (honours.run_roster_members, honours.ROSTER_MEMBERS_SQL, ["selection_id", "slot"]),
    (honours.run_selection_counts, honours.SELECTION_COUNTS_SQL, ["member", "kind", "tier"]),
    (honours.run_award_unmatched, honours.AWARD_UNMATCHED_SQL, ["name"]),
    (honours.run_honour_coverage, honours.HONOUR_COVERAGE_SQL, ["hof_id"]),
])
def test_against_sql(spark, medium, fn, sql, key):
    assert_matches_sql(fn(spark, medium), sql, medium, key)


@pytest.mark.parametrize("fn,sql,key", [
    (boxscores.run_career_averages, boxscores.CAREER_AVERAGES_SQL, ["name"]),
    (boxscores.run_backfill_box_lines, boxscores.BACKFILL_BOX_LINES_SQL, ["box_id"]),
])
def test_odd_tables(spark, odd, fn, sql, key):
    assert_matches_sql(fn(spark, odd), sql, odd, key)


def test_backfill_example(spark):
    box = spark.createDataFrame(
        [(1, "A", None), (2, "A", 2.0), (3, "A", None), (4, "B", 7.0)], "box_id long, name string, g double")
    from panelkit.operators.windows import backfill
    by_name = {r.box_id: r.g for r in backfill(box, ["g"], "box_id", "name").collect()}
    assert by_name == {1: 2.0, 2: 2.0, 3: None, 4: 7.0}
    file_order = {r.box_id: r.g for r in backfill(box, ["g"], "box_id", None).collect()}
    assert file_order == {1: 2.0, 2: 2.0, 3: 7.0, 4: 7.0}


def test_backfill_in_file_order_is_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    from panelkit.operators.windows import backfill
    values = {i: float(i) if i % 700 == 0 else None for i in range(3000)}
    box = spark.createDataFrame(list(values.items()), "box_id long, g double").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = backfill(box, ["g"], "box_id", None).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.box_id: r.g for r in found} == {i: -(-i // 700) * 700.0 if i <= 2800 else None for i in values}
    assert len({r.task for r in found}) > 1


def test_panel_csv_round_trip(spark, medium):
    back = exports.export_panel_csv(spark, load_panel(spark, medium), run_dir(spark, "test-panel-csv"))
    assert_matches_sql(back, PANEL_SQL, medium, ["player_id", "season"], tol=0)


def test_csv_keeps_awkward_text(spark):
    # Made-up rows with commas, quotes, accents, spaces and an empty string.
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("s", T.StringType())])
    rows = [(1, 'a, "b"'), (2, "  trailing  "), (3, "José"), (4, ""), (5, None), (6, "two\nlines")]
    from panelkit.sources.csv import read_csv, write_csv
    path = run_dir(spark, "test-csv")
    write_csv(spark.createDataFrame(rows, schema), path)
    back = sorted(tuple(r) for r in read_csv(spark, path, schema).collect())
    assert back == sorted(rows, key=lambda r: r[0])


def test_league_averages_round_trip(spark, medium):
    back = exports.run_league_averages_export(spark, medium)
    assert_matches_sql(back, exports.LEAGUE_AVERAGES_EXPORT_SQL, medium, ["row_no"], tol=0)


def test_csv_keeps_text_that_looks_like_a_null(spark, tmp_path):
    rows = [(1, "\\N"), (2, None), (3, "\\\\N"), (4, ""), (5, "a\\N"), (6, "N")]
    df = spark.createDataFrame(rows, "id long, text string")
    write_csv(df, f"{tmp_path}/t")
    assert sorted(tuple(r) for r in read_csv(spark, f"{tmp_path}/t", df.schema).collect()) == rows


def test_panel_without_listed_players(spark, small):
    assert_matches_sql(panel.run_panel_deny_list(spark, small), panel.PANEL_DENY_LIST_SQL, small, ["player_id", "season"])
