import pytest
from table_checks import assert_matches_sql
from pyspark.sql import functions as F

from panelkit.operators.forecast import ar1_fit_wide, ar1_fits, fits_long, forecast_path, series_steps
from panelkit.plans import forecasting as fc
from panelkit.plans.panel import load_panel


@pytest.fixture(scope="module")
def panel(spark, medium):
    return load_panel(spark, medium).cache()


def test_ar1_fit(panel, medium):
    assert_matches_sql(fc.ar1_fit(panel), fc.AR1_FIT_SQL, medium, ["player_id", "metric"])


def test_ar1_forecast(panel, medium):
    assert_matches_sql(fc.ar1_forecast(panel), fc.AR1_FORECAST_SQL, medium, ["player_id", "metric", "tenure"])


def test_ar1_forecast_offset(panel, medium):
    assert_matches_sql(fc.ar1_forecast(panel, skip=1), fc.AR1_FORECAST_OFFSET_SQL, medium,
                       ["player_id", "metric", "tenure"])


def test_fit_failures(panel, medium):
    assert_matches_sql(fc.fit_failures(panel), fc.FIT_FAILURES_SQL, medium, ["player_id", "metric", "fit"])


def test_ar1_backtest(panel, medium):
    assert_matches_sql(fc.ar1_backtest(panel), fc.AR1_BACKTEST_SQL, medium, ["player_id", "metric"])


def test_backtest_error_by_metric(panel, medium):
    assert_matches_sql(fc.backtest_error_by_metric(fc.ar1_backtest(panel)), fc.BACKTEST_ERROR_BY_METRIC_SQL,
                       medium, ["metric"])


def test_complete_history(panel, medium):
    out = fc.complete_history(panel)
    assert_matches_sql(out, fc.COMPLETE_HISTORY_SQL, medium, ["player_id", "tenure"])
    counts = out.groupBy("player_id").count().select(F.min("count"), F.max("count")).first()
    assert tuple(counts) == (10, 10)


def test_zero_blank_rows(panel, medium):
    assert_matches_sql(fc.zero_blank_rows(panel), fc.ZERO_BLANK_ROWS_SQL, medium, ["player_id", "tenure"])


def _series(spark, values, entity=1):
    return spark.createDataFrame([(entity, i + 1, float(v)) for i, v in enumerate(values)],
                                 "player_id long, tenure long, per double")


def test_worked_fit_and_forecast(spark):
    fits = fits_long(ar1_fit_wide(_series(spark, [10, 14, 16, 17, 17.5]), "player_id", "tenure", ["per"]),
                     "player_id", ["per"])
    row = fits.first()
    assert row.status == "ok" and row.phi == pytest.approx(0.5) and row.c == pytest.approx(9.0)
    path = fits.select(forecast_path(F.col("c"), F.col("phi"), F.col("last"), F.lit(5)).alias("p")).first().p
    assert path == pytest.approx([17.75, 17.875, 17.9375, 17.96875, 17.984375])
    unit = fits_long(ar1_fit_wide(_series(spark, [1, 2, 3, 4, 5]), "player_id", "tenure", ["per"]),
                     "player_id", ["per"])
    p = unit.select(forecast_path(F.col("c"), F.col("phi"), F.col("last"), F.lit(5)).alias("p")).first().p
    assert p == pytest.approx([6, 7, 8, 9, 10])


def test_fit_fallbacks(spark):
    const = fits_long(ar1_fit_wide(_series(spark, [5, 5, 5, 5, 9]), "player_id", "tenure", ["per"]),
                      "player_id", ["per"]).first()
    assert const.status == "constant_lag" and const.phi == 0 and const.c == pytest.approx(6.0)
    one = fits_long(ar1_fit_wide(_series(spark, [7]), "player_id", "tenure", ["per"]), "player_id", ["per"]).first()
    assert one.status == "too_short" and one.c == pytest.approx(7.0)
    two = fits_long(ar1_fit_wide(_series(spark, [7, 3]), "player_id", "tenure", ["per"]), "player_id", ["per"]).first()
    assert two.status == "too_short" and two.c == pytest.approx(3.0)


def test_no_forecast_steps_for_full_series(spark):
    fits = fits_long(ar1_fit_wide(_series(spark, range(1, 11)), "player_id", "tenure", ["per"]),
                     "player_id", ["per"])
    p = fits.select(forecast_path(F.col("c"), F.col("phi"), F.col("last"), 10 - F.col("n_obs")).alias("p")).first().p
    assert p == []


def test_fits_by_series_equal_those_by_entity(spark):
    rows = _series(spark, [10, 14, 16, 17, 17.5]).union(_series(spark, [5, 5, 5, 5, 9], 2)).union(_series(spark, [7], 3)).union(
        _series(spark, [7, 3], 4)).withColumn("ws", F.col("per") * F.col("tenure"))
    train = F.col("tenure") <= 4
    columns = ["player_id", "metric", "n_obs", "phi", "c", "last"]
    wide = fits_long(ar1_fit_wide(rows, "player_id", "tenure", ["per", "ws"], train=train), "player_id", ["per", "ws"])
    by_series = ar1_fits(series_steps(rows, "player_id", "tenure", ["per", "ws"]), ["player_id", "metric"], "tenure", train=train)
    assert sorted(by_series.select(columns).collect()) == sorted(wide.select(columns).collect())
