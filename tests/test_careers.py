import numpy as np
import pytest
from table_checks import assert_matches_sql
from pyspark.sql import functions as F
from panelkit.operators.medians import exact_medians, exact_percentile
from panelkit.plans import careers
from panelkit.plans.panel import load_panel


def test_comparables_match_sql(spark, medium):
    assert_matches_sql(careers.run_career_comparables(spark, medium), careers.CAREER_COMPARABLES_SQL, medium, ["player_id", "rank"])


def test_projection_errors_match_sql(spark, medium):
    assert_matches_sql(careers.run_career_projection_backtest(spark, medium), careers.CAREER_PROJECTION_BACKTEST_SQL, medium, ["metric"])


def test_projection_ranges_match_sql(spark, medium):
    assert_matches_sql(careers.run_projection_ranges(spark, medium), careers.PROJECTION_RANGES_SQL, medium, ["player_id", "metric"])


def test_projection_ranges_of_odd_rows_match_sql(spark, odd):
    assert_matches_sql(careers.run_projection_ranges(spark, odd), careers.PROJECTION_RANGES_SQL, odd, ["player_id", "metric"])


def test_projections_without_past_players_have_no_range(spark, small):
    panel = load_panel(spark, small)
    young = panel.join(panel.filter("tenure >= 10").select("player_id").distinct(), "player_id", "left_anti")
    found = careers.projection_ranges(young, metrics=["per"]).collect()
    assert found and all(r.low is None and r.high is None and r.projected is not None for r in found)
    assert careers.projection_ranges(panel.limit(0), metrics=["per"]).count() == 0


def test_later_seasons_do_not_change_a_projection(spark, small):
    panel = load_panel(spark, small).filter("player_id % 3 = 0").cache()
    metrics = ["per", "ws"]
    before = careers.career_projection_backtest(panel, metrics).collect()
    # an offset of a player's later seasons moves the real mean alone, by half as much
    moved = panel.withColumns({m: F.when(F.col("tenure") > 5, F.coalesce(m, F.lit(0.0)) + 1e6).otherwise(F.col(m)) for m in metrics})
    for a, b in zip(sorted(before), sorted(careers.career_projection_backtest(moved, metrics).collect())):
        assert b.players == a.players > 0
        assert b.projected_error == pytest.approx(5e5, rel=1e-3) and b.early_error == pytest.approx(5e5, rel=1e-3)


@pytest.fixture(scope="module")
def cloud(spark):
    """Made-up points in groups, with many ties and one place that holds a third of them."""
    rng = np.random.default_rng(8)
    rows = []
    for i in range(900):
        x = [0.0, 0.0, 0.0] if i % 3 == 0 else [float(v) for v in rng.integers(0, 12, 3) / 4 + (i % 5 == 0) * rng.normal(size=3)]
        rows.append((["a", "b", None][i * 7 % 11 % 3] if i % 9 else "a", i, *x))
    rows += [("lonely", 1000, 1.0, 1.0, 1.0), ("few", 1001, 1.0, 1.0, 1.0), ("few", 1002, 1.0, 1.0, 2.0), ("few", 1004, 9.0, 1.0, 2.0)]
    return spark.createDataFrame(rows, "g string, key long, x double, y double, z double").repartition(4).cache()


def test_medians_are_exact(spark):
    rng = np.random.default_rng(5)
    values = {"many": rng.normal(size=60_001), "even": rng.integers(0, 4, 1000), "two": [1.0, 4.0], "one": [3.0], None: [2.0] * 7 + [5.0] * 7}
    rows = [(g, float(v)) for g, found in values.items() for v in found] + [("one", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    assert {r.g: r.median for r in exact_medians(df, ["g"], "v").collect()} == {g: float(np.median(v)) for g, v in values.items()}


def test_percentiles_are_exact(spark):
    rng = np.random.default_rng(6)
    values = {"many": rng.normal(size=50_003), "ties": rng.integers(0, 30, 999), "ten": range(10), "eleven": range(11), "one": [3.0], None: [2.0, 5.0]}
    df = spark.createDataFrame([(g, float(v)) for g, found in values.items() for v in found] + [("none", None)], "g string, v double").repartition(5)
    for percent in (0, 10, 90, 100):
        expected = {g: float(sorted(found)[max(-(-len(found) * percent // 100), 1) - 1]) for g, found in values.items()}
        assert {r.g: r.v for r in exact_percentile(df, ["g"], "v", percent, "v").collect()} == expected
