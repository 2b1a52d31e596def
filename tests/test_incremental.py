import pytest
from table_checks import assert_matches_sql
from panelkit.plans.panel import PANEL_SQL
from panelkit.plans.panel_reports import SEASON_MEAN_PER_SQL
from panelkit.sources import read_table, run_dir
from panelkit.streaming import jobs
from panelkit.streaming.sources import stream_table


def _split_copy(spark, df, name, parts):
    """Write ``df`` as ``parts`` files under a new folder, in no particular order."""
    folder = run_dir(spark, "test-source")
    df.repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_panel_stream_and_restart(spark, small):
    src = _split_copy(spark, read_table(spark, small, "stat_lines"), "stat_lines", 4)
    out = run_dir(spark, "test-panel-stream")
    first = jobs.panel_stream(spark, stream_table(spark, src, "stat_lines", max_files_per_trigger=1), out)
    assert_matches_sql(first, PANEL_SQL, small, ["player_id", "season"])
    again = jobs.panel_stream(spark, stream_table(spark, src, "stat_lines", max_files_per_trigger=1), out)
    assert_matches_sql(again, PANEL_SQL, small, ["player_id", "season"])


def test_season_mean_stream_and_restart(spark, small):
    src = _split_copy(spark, read_table(spark, small, "stat_lines"), "stat_lines", 3)
    out = run_dir(spark, "test-mean-stream")
    first = jobs.season_mean_stream(spark, stream_table(spark, src, "stat_lines", max_files_per_trigger=1), out)
    assert_matches_sql(first, SEASON_MEAN_PER_SQL, small, ["lg", "season"], tol=1e-9)
    again = jobs.season_mean_stream(spark, stream_table(spark, src, "stat_lines", max_files_per_trigger=1), out)
    assert_matches_sql(again, SEASON_MEAN_PER_SQL, small, ["lg", "season"], tol=1e-9)
