"""Seasons against their peers, careers by season, honours and the panel's history. Small rows are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from table_checks import assert_matches_sql

from panelkit.plans import comparisons, history, honours
from panelkit.plans.honour_odds import honour_odds
from panelkit.plans.panel import load_panel
from panelkit.sources import read_table


@pytest.mark.parametrize("fn,sql,key,tol", [
    (comparisons.run_era_adjusted_panel, comparisons.ERA_ADJUSTED_PANEL_SQL, ["player_id", "season"], 2e-6),
    (comparisons.run_career_curves, comparisons.CAREER_CURVES_SQL, ["metric", "tenure", "players", "pos", "curve"], 1e-8),
    (history.run_panel_history, history.PANEL_HISTORY_SQL, ["player_id", "season", "valid_from"], 1e-9),
    (honours.run_honour_team_links, honours.HONOUR_TEAM_LINKS_SQL, ["selection_id", "slot"], 0),
])
@pytest.mark.parametrize("table", ["medium", "odd"])
def test_against_sql(spark, request, table, fn, sql, key, tol):
    root = request.getfixturevalue(table)
    assert_matches_sql(fn(spark, root), sql, root, key, tol)


def test_last_versions_are_the_panel(spark, small):
    versions = history.panel_history(read_table(spark, small, "stat_lines")).where("valid_to is null")
    panel = load_panel(spark, small).select(*[c for c in versions.columns if not c.startswith("valid_")])
    last = versions.select(*panel.columns)
    assert last.count() == panel.count() and last.exceptAll(panel).count() == 0


def test_equal_peers_and_lone_players_are_average(spark):
    rows = [(1, "a", "x", 1, 0.1), (2, "a", "x", 1, 0.1), (3, "a", "x", 1, None), (4, "a", "y", 1, 5.0), (5, "b", "x", 1, 1.0), (6, "b", "x", 1, 3.0)]
    panel = spark.createDataFrame(rows, "player_id long, season string, lg string, tenure long, per double")
    assert {r.player_id: r.per for r in comparisons.era_adjusted(panel, ["per"]).collect()} == {1: 0, 2: 0, 3: None, 4: 0, 5: -1, 6: 1}


def test_honour_odds_are_the_minimum(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(3, 2, (300, 2))
    y = (x[:, 0] + rng.normal(0, 2, 300) > 4).astype(int)
    rows = [(i, float(a), float(b), 7.0, int(h), int(i >= 250)) for i, ((a, b), h) in enumerate(zip(x, y))]
    horizon = spark.createDataFrame(rows, "player_id long, per double, ws double, bpm double, hof int, current int")
    z = (x - x[:250].mean(0)) / x[:250].std(0)
    z = np.column_stack([np.ones(300), z])
    w, penalty = np.zeros(3), np.diag([0, 1, 1])
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-z[:250] @ w))
        w -= np.linalg.solve(z[:250].T @ (z[:250] * (p * (1 - p))[:, None]) + penalty, z[:250].T @ (p - y[:250]) + penalty @ w)
    found = {r.player_id: r.probability for r in honour_odds(horizon, ["per", "ws", "bpm"]).collect()}
    assert sorted(found) == list(range(250, 300))
    assert [found[i] for i in range(250, 300)] == pytest.approx(1 / (1 + np.exp(-z[250:] @ w)), abs=1e-6)
    assert [r.probability for r in honour_odds(horizon, ["bpm"]).collect()] == pytest.approx([y[:250].mean()] * 50)
    assert honour_odds(horizon.withColumn("hof", F.lit(0)), ["per"]).count() == 0

