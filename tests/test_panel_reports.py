import pytest
from table_checks import assert_matches_sql
from pyspark.sql import functions as F

from panelkit.plans import backtests as bt
from panelkit.plans import panel_reports as pr
from panelkit.plans.panel import load_panel
from panelkit.schema import PANEL_SCHEMA
from panelkit.sources import read_table, run_dir


@pytest.fixture(scope="module")
def panel(spark, medium):
    return load_panel(spark, medium).cache()


@pytest.fixture(scope="module")
def lines(spark, medium):
    return read_table(spark, medium, "stat_lines")


def test_season_mean_per(lines, medium):
    assert_matches_sql(pr.season_mean_per(lines), pr.SEASON_MEAN_PER_SQL, medium, ["lg", "season"])


def test_line_validation(spark, lines, medium):
    out = run_dir(spark, "test-validation")
    assert_matches_sql(pr.line_validation(spark, lines, out), pr.LINE_VALIDATION_SQL, medium, ["line_id"])
    clean = pr.clean_lines_table(spark, out)
    assert clean.count() + spark.read.parquet(f"{out}/lines").filter("outcome = 'quarantine'").count() == lines.count()
    counts = spark.read.parquet(f"{out}/reason_counts")
    assert counts.agg(F.sum("count")).first()[0] == spark.read.parquet(f"{out}/lines").filter(
        "outcome = 'quarantine'").count()


def test_duplicate_lines(lines, medium):
    assert_matches_sql(pr.duplicate_lines(lines), pr.DUPLICATE_LINES_SQL, medium, ["first_line_id"])


def test_duplicate_lines_are_grouped_after_the_shuffle(lines):
    plan = pr.duplicate_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan[plan.index("Exchange"):]



def test_name_variants(lines, medium):
    assert_matches_sql(pr.name_variants(lines), pr.NAME_VARIANTS_SQL, medium, ["player_id"])


def test_distinct_players_approx(lines, medium):
    from table_checks import duck
    est = pr.distinct_players_approx(lines).toPandas()
    exact = duck(medium).sql("SELECT lg, season, count(*) AS lines, count(DISTINCT player_id) AS exact "
                             "FROM stat_lines GROUP BY 1, 2").df()
    m = est.merge(exact, on=["lg", "season"])
    assert len(m) == len(exact) == len(est)
    assert (m.lines_x == m.lines_y).all()
    assert ((m.players - m.exact).abs() <= 0.1 * m.exact).all()
    assert (m.players[m.exact == 0] == 0).all()
    again = pr.distinct_players_approx(lines.repartition(7)).toPandas()
    assert est.sort_values(["lg", "season"]).players.tolist() == again.sort_values(["lg", "season"]).players.tolist()


@pytest.mark.parametrize("name,fn,key", [
    ("NAMESAKE_REPORT_SQL", pr.namesake_report, ["name"]),
    ("PANEL_PREVIEW_SQL", pr.panel_preview, ["player_id", "season"]),
    ("POSITION_COUNTS_SQL", pr.position_counts, ["player_id", "pos"]),
    ("MODAL_POSITION_SQL", pr.modal_position, ["player_id"]),
    ("SHORT_CAREERS_SQL", pr.short_careers, ["player_id"]),
    ("ACTIVE_COHORT_SQL", pr.active_cohort, ["player_id"]),
    ("LAG_AND_CHANGE_SQL", pr.lag_and_change, ["player_id", "tenure"]),
    ("PLAYER_INDEX_SQL", pr.player_index, ["player_id"]),
    ("HOLDOUT_SPLIT_SQL", pr.panel_holdout, ["player_id", "tenure"]),
])
def test_panel_reports(panel, medium, name, fn, key):
    assert_matches_sql(fn(panel), getattr(pr, name), medium, key)


@pytest.mark.parametrize("name,fn,key", [
    ("NAIVE_BACKTEST_SQL", bt.naive_backtest, ["fold"]),
    ("FOREST_FEATURES_SQL", bt.forest_features, ["player_id", "tenure"]),
    ("EXPANDING_FOLDS_SQL", bt.cohort_folds, ["fold", "player_id", "tenure"]),
])
def test_backtest_inputs(panel, medium, name, fn, key):
    assert_matches_sql(fn(panel), getattr(bt, name), medium, key)


def _toy_panel(spark, series):
    rows = []
    for pid, values in series.items():
        n = len(values)
        for i, v in enumerate(values):
            end = 2024 - (n - 1 - i)
            rows.append((pid, f"{end - 1}-{end}", "P", "C", "T", 25.0, 50.0) + (None,) + (float(v),)
                        + (None,) * 19 + (i + 1,))
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_naive_worked_example(spark):
    panel = _toy_panel(spark, {1: [10, 14, 16, 17, 17.5], 2: [10, 14, 16, 4, 30]})
    got = {r.fold: r.rmsle for r in bt.naive_backtest(panel).collect()}
    assert got[3] == pytest.approx(0.125163, abs=1e-6)
    assert got[4] == pytest.approx(0.866283, abs=1e-6)
    assert got[5] == pytest.approx(1.290297, abs=1e-6)
    mean = bt.mean_fold_error(bt.naive_backtest(panel), "naive").first()
    assert mean.model == "naive" and mean.mean_rmsle == pytest.approx(0.760581, abs=1e-6)


def test_forest_predictions_stay_in_target_range(spark):
    panel = _toy_panel(spark, {i: [10 + (i % 5), 14, 16 - (i % 3), 17, 17.5 + i % 4] for i in range(1, 40)})
    scores = bt.forest_backtest(bt.forest_features(panel), trees=5)
    assert sorted(r.fold for r in scores.collect()) == [3, 4, 5]
    assert all(r.rmsle >= 0 and r.rows == 39 for r in scores.collect())


def test_forest_learns_from_earlier_seasons_alone(spark):
    # Steady ratings v, then 4 * v + 3: a forest that has seen only the steady seasons predicts v and misses by ln 4.
    panel = _toy_panel(spark, {i: [v] * 4 + [4 * v + 3] for i in range(1, 40) for v in [(8.0, 12.0, 20.0)[i % 3]]})
    scores = {r.fold: r.rmsle for r in bt.forest_backtest(bt.forest_features(panel), trees=5).collect()}
    assert scores == pytest.approx({3: 0.0, 4: 0.0, 5: 1.3862943611}, abs=1e-6)


def test_cohort_reads_only_the_columns_it_needs(spark, small):
    plan = pr.run_active_cohort(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "ts_pct" not in plan and "vorp" not in plan
