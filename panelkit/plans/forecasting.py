"""Autoregressive fits, forecasts and backtests of every player's metrics.

The cohort is the players active in the latest season in their fifth to
ninth season; their series run over tenure with nulls read as 0. All fits of
one player come from one window + aggregate pass over the panel, which is
already partitioned by player, so these jobs add no shuffle after the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import rmsle
from panelkit.operators.forecast import ar1_fit_wide, fits_long, forecast_path
from panelkit.operators.relational import threshold_flag, zero_row_on_blank
from panelkit.plans.panel import load_panel
from panelkit.plans.profiles import (
    AR1_FITS_SQL_BODY, COHORT_SERIES_SQL, HORIZON, LATEST_SEASON, _panel_cte, cohort_rows, zeroed,
)
from panelkit.schema import PROFILE_METRICS

FIT_COLUMNS = ["player_id", "metric", "n_obs", "phi", "c", "status"]


def ar1_fit(panel: DataFrame, metrics=PROFILE_METRICS) -> DataFrame:
    """One AR(1) fit per (player, metric) over the whole panel."""
    wide = ar1_fit_wide(zeroed(panel, metrics), "player_id", "tenure", metrics)
    return fits_long(wide, "player_id", metrics).select(*FIT_COLUMNS)


def _cohort_fits(panel: DataFrame, period: str, metrics=PROFILE_METRICS, backtest: bool = False) -> DataFrame:
    rows = zeroed(cohort_rows(panel, period), metrics)
    if not backtest:
        return ar1_fit_wide(rows, "player_id", "tenure", metrics)
    n = F.count(F.lit(1)).over(Window.partitionBy("player_id"))
    rows = rows.withColumn("__n", n)
    actuals = []
    for m in metrics:
        actuals += [F.max(F.when(F.col("tenure") == F.col("__n") - 1, F.col(m))).alias(f"{m}__a1"),
                    F.max(F.when(F.col("tenure") == F.col("__n"), F.col(m))).alias(f"{m}__a2")]
    return ar1_fit_wide(rows, "player_id", "tenure", metrics,
                        train=F.col("tenure") <= F.col("__n") - 2, extra_aggs=actuals)


def ar1_forecast(panel: DataFrame, period: str = LATEST_SEASON, horizon: int = HORIZON, skip: int = 0,
                 metrics=PROFILE_METRICS) -> DataFrame:
    """Recursive forecasts from the last observed season up to ``horizon``.

    With ``skip=1`` each tenure gets the forecast one step further ahead, the
    offset form kept for comparison with older results.
    """
    fits = fits_long(_cohort_fits(panel, period, metrics), "player_id", metrics)
    steps = F.lit(horizon) - F.col("n_obs") + F.lit(skip)
    path = forecast_path(F.col("c"), F.col("phi"), F.col("last"), steps)
    if skip:
        path = F.when(F.size(path) > skip, F.slice(path, skip + 1, horizon)).otherwise(F.array().cast("array<double>"))
    exploded = fits.select("player_id", "metric", "n_obs", F.posexplode(path).alias("__h", "value"))
    return exploded.select("player_id", "metric", (F.col("n_obs") + F.col("__h") + 1).cast("long").alias("tenure"),
                           "value")


def fit_failures(panel: DataFrame, period: str = LATEST_SEASON, metrics=PROFILE_METRICS) -> DataFrame:
    """Cohort series whose forecast or backtest fit fell back from 'ok'."""
    fc = fits_long(_cohort_fits(panel, period, metrics), "player_id", metrics).withColumn("fit", F.lit("forecast"))
    bt = fits_long(_cohort_fits(panel, period, metrics, backtest=True), "player_id", metrics) \
        .withColumn("fit", F.lit("backtest"))
    both = fc.select("player_id", "metric", "fit", "status").unionByName(bt.select("player_id", "metric", "fit", "status"))
    return both.filter(F.col("status") != "ok")


def ar1_backtest(panel: DataFrame, period: str = LATEST_SEASON, limit: float = 0.5, metrics=PROFILE_METRICS) -> DataFrame:
    """Hold out the last two values of each cohort series and score the forecast."""
    wide = _cohort_fits(panel, period, metrics, backtest=True)
    rows = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}__phi").alias("phi"), F.col(f"{m}__c").alias("c"),
                 F.col(f"{m}__last").alias("last"), F.col(f"{m}__a1").alias("actual_1"),
                 F.col(f"{m}__a2").alias("actual_2"))
        for m in metrics])
    long = wide.select("player_id", F.inline(rows))
    p1 = F.col("c") + F.col("phi") * F.col("last")
    out = long.withColumn("pred_1", p1).withColumn("pred_2", F.col("c") + F.col("phi") * F.col("pred_1"))

    def sq(a, p):
        return F.pow(F.log1p(F.abs(F.col(a))) - F.log1p(F.abs(F.col(p))), 2)

    out = out.withColumn("rmsle", F.sqrt((sq("actual_1", "pred_1") + sq("actual_2", "pred_2")) / 2))
    return out.select("player_id", "metric", "pred_1", "pred_2", "actual_1", "actual_2", "rmsle",
                      threshold_flag("rmsle", limit).alias("large_error"))


def backtest_error_by_metric(backtest: DataFrame) -> DataFrame:
    return backtest.groupBy("metric").agg(
        F.count(F.lit(1)).alias("players"), F.avg("rmsle").alias("mean_rmsle"),
        F.avg("large_error").cast("double").alias("large_error_share"))


def complete_history(panel: DataFrame, period: str = LATEST_SEASON, horizon: int = HORIZON,
                     metrics=PROFILE_METRICS) -> DataFrame:
    """Ten rows per cohort player: observed seasons (nulls as 0), then forecasts."""
    rows = zeroed(cohort_rows(panel, period), metrics)
    observed = rows.select("player_id", "tenure", F.lit(0).alias("is_forecast"), *metrics)
    wide = ar1_fit_wide(rows, "player_id", "tenure", metrics)
    steps = F.lit(horizon) - F.col("n_obs")
    paths = [forecast_path(F.col(f"{m}__c"), F.col(f"{m}__phi"), F.col(f"{m}__last"), steps).alias(m)
             for m in metrics]
    zipped = wide.select("player_id", "n_obs", F.arrays_zip(*paths).alias("__z"))
    future = zipped.select("player_id", "n_obs", F.posexplode("__z").alias("__h", "__v"))
    future = future.select("player_id", (F.col("n_obs") + F.col("__h") + 1).cast("long").alias("tenure"),
                           F.lit(1).alias("is_forecast"), *[F.col(f"__v.{m}").alias(m) for m in metrics])
    return observed.unionByName(future).withColumn("is_forecast", F.col("is_forecast").cast("int"))


def zero_blank_rows(panel: DataFrame, period: str = LATEST_SEASON, metrics=PROFILE_METRICS) -> DataFrame:
    """Cohort rows where one blank metric zeroes the whole row."""
    rows = cohort_rows(panel, period).select("player_id", "tenure", *metrics)
    return zero_row_on_blank(rows, metrics)


def run_ar1_fit(spark: SparkSession, root: str) -> DataFrame:
    return ar1_fit(load_panel(spark, root))


def run_ar1_forecast(spark: SparkSession, root: str) -> DataFrame:
    return ar1_forecast(load_panel(spark, root))


def run_ar1_forecast_offset(spark: SparkSession, root: str) -> DataFrame:
    return ar1_forecast(load_panel(spark, root), skip=1)


def run_fit_failures(spark: SparkSession, root: str) -> DataFrame:
    return fit_failures(load_panel(spark, root))


def run_ar1_backtest(spark: SparkSession, root: str) -> DataFrame:
    return ar1_backtest(load_panel(spark, root))


def run_backtest_error_by_metric(spark: SparkSession, root: str) -> DataFrame:
    return backtest_error_by_metric(ar1_backtest(load_panel(spark, root)))


def run_complete_history(spark: SparkSession, root: str) -> DataFrame:
    return complete_history(load_panel(spark, root))


def run_zero_blank_rows(spark: SparkSession, root: str) -> DataFrame:
    return zero_blank_rows(load_panel(spark, root))


# --- DuckDB statements used by the tests --------------------------------------

_M = PROFILE_METRICS

ALL_SERIES_SQL = f"""
{_panel_cte()},
series AS (
  SELECT player_id, tenure, metric, coalesce(value, 0) AS y
  FROM panel UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(_M)}))
)"""

AR1_FIT_SQL = f"""
WITH {ALL_SERIES_SQL},
{AR1_FITS_SQL_BODY.format(src="series")}
SELECT player_id, metric, n_obs, phi, c, status FROM fits
"""

# Forecast steps by exact recursion.
_STEPS_SQL = """
steps AS (
  WITH RECURSIVE r(player_id, metric, n_obs, h, v) AS (
    SELECT player_id, metric, n_obs, 1, c + phi * last FROM fits WHERE n_obs < {limit}
    UNION ALL
    SELECT r.player_id, r.metric, r.n_obs, r.h + 1, f.c + f.phi * r.v
    FROM r JOIN fits f USING (player_id, metric) WHERE r.h < {limit} - r.n_obs
  ) SELECT * FROM r
)"""

AR1_FORECAST_SQL = f"""
WITH {COHORT_SERIES_SQL},
{AR1_FITS_SQL_BODY.format(src="series")},
{_STEPS_SQL.format(limit=HORIZON)}
SELECT player_id, metric, CAST(n_obs + h AS BIGINT) AS tenure, v AS value FROM steps
"""

AR1_FORECAST_OFFSET_SQL = f"""
WITH {COHORT_SERIES_SQL},
{AR1_FITS_SQL_BODY.format(src="series")},
{_STEPS_SQL.format(limit=HORIZON + 1)}
SELECT player_id, metric, CAST(n_obs + h - 1 AS BIGINT) AS tenure, v AS value FROM steps WHERE h >= 2
"""

_BACKTEST_FITS_SQL = f"""
{COHORT_SERIES_SQL},
train AS (SELECT * FROM series WHERE tenure <= n - 2),
{AR1_FITS_SQL_BODY.format(src="train")},
held AS (
  SELECT player_id, metric, max(CASE WHEN tenure = n - 1 THEN y END) AS actual_1,
         max(CASE WHEN tenure = n THEN y END) AS actual_2
  FROM series GROUP BY 1, 2
)"""

AR1_BACKTEST_SQL = f"""
WITH {_BACKTEST_FITS_SQL},
preds AS (
  SELECT f.player_id, f.metric, c + phi * last AS pred_1, c + phi * (c + phi * last) AS pred_2,
         actual_1, actual_2
  FROM fits f JOIN held USING (player_id, metric)
),
scored AS (
  SELECT *, sqrt(((ln(1 + abs(actual_1)) - ln(1 + abs(pred_1))) ^ 2
                + (ln(1 + abs(actual_2)) - ln(1 + abs(pred_2))) ^ 2) / 2) AS rmsle
  FROM preds
)
SELECT player_id, metric, pred_1, pred_2, actual_1, actual_2, rmsle,
       CAST(CASE WHEN rmsle > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS large_error
FROM scored
"""

BACKTEST_ERROR_BY_METRIC_SQL = f"""
WITH b AS ({AR1_BACKTEST_SQL})
SELECT metric, count(*) AS players, avg(rmsle) AS mean_rmsle, avg(large_error) AS large_error_share
FROM b GROUP BY 1
"""

FIT_FAILURES_SQL = f"""
WITH {COHORT_SERIES_SQL},
{AR1_FITS_SQL_BODY.format(src="series")},
fc AS (SELECT player_id, metric, 'forecast' AS fit, status FROM fits),
train AS (SELECT * FROM series WHERE tenure <= n - 2),
{AR1_FITS_SQL_BODY.replace("pairs AS", "bpairs AS").replace("FROM pairs", "FROM bpairs")
    .replace("stats AS", "bstats AS").replace("FROM stats", "FROM bstats")
    .replace("fits AS", "bfits AS").format(src="train")},
bt AS (SELECT player_id, metric, 'backtest' AS fit, status FROM bfits)
SELECT * FROM (SELECT * FROM fc UNION ALL SELECT * FROM bt) WHERE status <> 'ok'
"""

COMPLETE_HISTORY_SQL = f"""
WITH {COHORT_SERIES_SQL},
{AR1_FITS_SQL_BODY.format(src="series")},
{_STEPS_SQL.format(limit=HORIZON)},
obs AS (SELECT player_id, tenure, 0 AS is_forecast, metric, y AS v FROM series),
fut AS (SELECT player_id, CAST(n_obs + h AS BIGINT) AS tenure, 1 AS is_forecast, metric, v FROM steps),
allv AS (SELECT * FROM obs UNION ALL SELECT * FROM fut)
SELECT player_id, tenure, CAST(is_forecast AS INTEGER) AS is_forecast, {", ".join(_M)}
FROM (PIVOT allv ON metric IN ({", ".join(f"'{m}'" for m in _M)}) USING first(v) GROUP BY player_id, tenure, is_forecast)
"""

ZERO_BLANK_ROWS_SQL = f"""
WITH {_panel_cte()},
cohort AS (SELECT player_id FROM panel WHERE season = '{LATEST_SEASON}' AND tenure >= 5 AND tenure < 10),
rows AS (SELECT * FROM panel WHERE player_id IN (SELECT player_id FROM cohort))
SELECT player_id, tenure,
  {", ".join(f"CASE WHEN {' OR '.join(f'{x} IS NULL' for x in _M)} THEN 0.0 ELSE {m} END AS {m}" for m in _M)}
FROM rows
"""
