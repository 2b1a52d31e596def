"""How careers go on: past players who began alike, and how far the ten-season projection can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.forecast import ar1_fit_wide, ar1_fits, forecast_path, series_steps
from panelkit.operators.medians import exact_medians, exact_percentile
from panelkit.operators.neighbours import nearest_neighbours
from panelkit.operators.windows import first_n_periods
from panelkit.plans.clustering import _profiles
from panelkit.plans.dashboard import COMPARISON_SQL
from panelkit.plans.panel import load_panel
from panelkit.plans.profiles import AR1_FITS_SQL_BODY, EARLY_PROFILE_SQL, HORIZON, LATEST_SEASON, _panel_cte, zeroed
from panelkit.schema import PROFILE_METRICS
from panelkit.sources.locations import stored

LIKENESS = ["per", "ows", "dws", "tov_pct"]
EARLY = 5


def career_comparables(early: DataFrame, horizon: DataFrame, k: int = 5) -> DataFrame:
    """For every active young player, the ``k`` past players of the same position who began most alike.

    Compares the early profiles' efficiency rating, win shares and turnovers. ``per_five`` and ``per_ten`` are
    the past player's ratings over the first five and ten seasons.
    """
    both = stored(early.select("player_id", "pos", *LIKENESS)
                  .join(horizon.select("player_id", "current", F.col("per").alias("per_ten")), "player_id"), "careers")
    past = both.filter(F.col("current") == 0)
    near = nearest_neighbours(both.filter(F.col("current") == 1), past, "pos", "player_id", LIKENESS, k)
    known = past.select(F.col("player_id").alias("neighbour"), F.col("per").alias("per_five"), "per_ten")
    return near.join(known, "neighbour").select(
        F.col("query").alias("player_id"), "rank", F.col("neighbour").alias("comparable_id"), "distance", "per_five", "per_ten")


def career_projection_backtest(panel: DataFrame, metrics=PROFILE_METRICS) -> DataFrame:
    """How far the ten-season projection misses, next to assuming that the early average lasts.

    For players with ten seasons, the mean of each metric is projected from the first five seasons alone, as
    for active players, and compared with the real one. Errors are medians over the players.
    """
    rows = zeroed(first_n_periods(panel, "player_id", HORIZON), metrics)
    known = F.col("tenure") <= EARLY
    sums = [F.sum(F.when(seasons, F.col(m))).alias(f"{name}_{m}")
            for m in metrics for name, seasons in (("early", known), ("all", F.lit(True)))]
    fits = ar1_fit_wide(rows, "player_id", "tenure", metrics, train=known, extra_aggs=sums)
    errors = []
    for m in metrics:
        path = forecast_path(F.col(f"{m}__c"), F.col(f"{m}__phi"), F.col(f"{m}__last"), F.lit(HORIZON - EARLY))
        early, actual = F.col(f"early_{m}"), F.col(f"all_{m}") / HORIZON
        projected = (early + F.aggregate(path, F.lit(0.0), lambda a, v: a + v)) / HORIZON
        errors += [F.struct(F.lit(m).alias("metric"), F.lit(name).alias("method"), F.abs(mean - actual).alias("error"))
                   for name, mean in (("projected", projected), ("early", early / EARLY))]
    errors = stored(fits.select(F.inline(F.array(*errors))), "projection-errors")
    medians = exact_medians(errors, ["metric", "method"], "error")
    players = errors.filter(F.col("method") == "early").groupBy("metric").agg(F.count(F.lit(1)).alias("players"))
    return (medians.groupBy("metric").agg(*[F.max(F.when(F.col("method") == name, F.col("median"))).alias(f"{name}_error")
                                            for name in ("projected", "early")])
            .join(players, "metric").select("metric", "players", "projected_error", "early_error"))


def projection_ranges(panel: DataFrame, period: str = LATEST_SEASON, metrics=PROFILE_METRICS,
                      percents: tuple[int, int] = (10, 90)) -> DataFrame:
    """Every active player's projected ten-season means, each with the range that past misses give it.

    A player with n seasons is projected from these n. The same is done for all players with ten known seasons,
    cut off after n; the ``percents`` percentiles of what their real means were above the projection, added to
    the active player's, are ``low`` and ``high`` (null without such players).
    """
    career = Window.partitionBy("player_id")
    now = F.max(F.when(F.col("season") == period, F.col("tenure"))).over(career)
    rows = zeroed(panel, metrics).withColumn("past", F.max("tenure").over(career) >= HORIZON).withColumn("now", now)
    cuts = F.when(F.col("past"), F.sequence(F.lit(EARLY), F.lit(HORIZON - 1))).when(F.col("now") >= EARLY, F.array(F.col("now").cast("int")))
    rows = rows.filter(F.col("tenure") <= HORIZON).select("player_id", "tenure", "past", cuts.alias("cuts"), *metrics).filter("cuts IS NOT NULL")
    steps = series_steps(rows, "player_id", "tenure", metrics).withColumn("seasons", F.explode("cuts"))
    known = F.col("tenure") <= F.col("seasons")
    fits = ar1_fits(steps, ["player_id", "past", "seasons", "metric"], "tenure", train=known,
                    extra_aggs=[F.sum(F.when(known, F.col("y"))).alias("known"), F.sum("y").alias("all")])
    path = forecast_path(F.col("c"), F.col("phi"), F.col("last"), F.lit(HORIZON) - F.col("seasons"))
    projected = (F.col("known") + F.aggregate(path, F.lit(0.0), lambda a, v: a + v)) / HORIZON
    estimates = stored(fits.select("player_id", F.col("seasons").cast("long").alias("seasons"), "past", "metric",
                                   projected.alias("projected"), (F.col("all") / HORIZON).alias("actual")), "projections")
    misses = estimates.filter("past").select("metric", "seasons", (F.col("actual") - F.col("projected")).alias("miss"))
    out = estimates.filter("NOT past")
    for name, percent in zip(("low", "high"), percents):
        out = out.join(exact_percentile(misses, ["metric", "seasons"], "miss", percent, f"{name}_miss"), ["metric", "seasons"], "left")
    return out.select("player_id", "metric", "seasons", "projected", (F.col("projected") + F.col("low_miss")).alias("low"),
                      (F.col("projected") + F.col("high_miss")).alias("high"))


def run_career_comparables(spark: SparkSession, root: str) -> DataFrame:
    _, early, horizon = _profiles(spark, root)
    return career_comparables(early, horizon)


def run_career_projection_backtest(spark: SparkSession, root: str) -> DataFrame:
    return career_projection_backtest(load_panel(spark, root))


def run_projection_ranges(spark: SparkSession, root: str) -> DataFrame:
    return projection_ranges(load_panel(spark, root))


# --- DuckDB statements used by the tests --------------------------------------

CAREER_COMPARABLES_SQL = f"""WITH {COMPARISON_SQL},
early AS ({EARLY_PROFILE_SQL}),
pairs AS (
  SELECT a.player_id, b.player_id AS comparable_id,
    round(sqrt({" + ".join(f"pow(a.{m} - b.{m}, 2)" for m in LIKENESS)}), 6) AS distance, b.per AS per_five, cb.per_ten
  FROM early a JOIN cmp ca ON ca.player_id = a.player_id AND ca.current = 1
  JOIN early b ON a.pos IS NOT DISTINCT FROM b.pos JOIN cmp cb ON cb.player_id = b.player_id AND cb.current = 0
)
SELECT player_id, CAST(row_number() OVER (PARTITION BY player_id ORDER BY distance, comparable_id) AS INTEGER) AS rank,
  comparable_id, distance, per_five, per_ten
FROM pairs QUALIFY rank <= 5
"""

CAREER_PROJECTION_BACKTEST_SQL = f"""
WITH {_panel_cte()},
series AS (
  SELECT player_id, tenure, metric, coalesce(value, 0) AS y
  FROM (SELECT * FROM panel WHERE tenure <= 10 AND player_id IN (SELECT player_id FROM panel WHERE tenure = 10))
  UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(PROFILE_METRICS)}))
),
known AS (SELECT * FROM series WHERE tenure <= 5),
{AR1_FITS_SQL_BODY.format(src="known")},
forecasts AS (
  SELECT player_id, metric, sum(CASE WHEN phi = 1 THEN last + c * h
    ELSE pow(phi, h) * last + c * (1 - pow(phi, h)) / (1 - phi) END) AS total
  FROM fits, generate_series(1, 5) t(h) GROUP BY 1, 2
),
errors AS (
  SELECT player_id, metric, abs((sum(y) FILTER (tenure <= 5) + any_value(total)) / 10 - avg(y)) AS projected_error,
    abs(avg(y) FILTER (tenure <= 5) - avg(y)) AS early_error
  FROM series JOIN forecasts USING (player_id, metric) GROUP BY 1, 2
)
SELECT metric, count(*) AS players, median(projected_error) AS projected_error, median(early_error) AS early_error
FROM errors GROUP BY 1
"""

# A cut-off career is a series of its own, so its key is the player with the number of seasons.
PROJECTION_RANGES_SQL = f"""
WITH {_panel_cte()},
reach AS (SELECT player_id, max(tenure) >= 10 AS past, max(tenure) FILTER (season = '{LATEST_SEASON}') AS now FROM panel GROUP BY 1),
series AS (
  SELECT {{'id': player_id, 'n': n}} AS player_id, past, tenure, metric, coalesce(value, 0) AS y
  FROM (SELECT p.*, past, n FROM panel p JOIN reach USING (player_id), generate_series(5, 9) t(n) WHERE tenure <= 10 AND (past OR now = n))
  UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(PROFILE_METRICS)}))
),
known AS (SELECT * FROM series WHERE tenure <= player_id.n),
{AR1_FITS_SQL_BODY.format(src="known")},
forecasts AS (
  SELECT player_id, metric, sum(CASE WHEN phi = 1 THEN last + c * h
    ELSE pow(phi, h) * last + c * (1 - pow(phi, h)) / (1 - phi) END) AS total
  FROM fits, generate_series(1, 5) t(h) WHERE h <= 10 - n_obs GROUP BY 1, 2
),
estimates AS (
  SELECT player_id.id AS player_id, metric, player_id.n AS seasons, past,
    (sum(y) FILTER (tenure <= player_id.n) + any_value(total)) / 10 AS projected, avg(y) AS actual
  FROM series JOIN forecasts USING (player_id, metric) GROUP BY ALL
),
misses AS (
  SELECT metric, seasons, actual - projected AS miss, count(*) OVER (PARTITION BY metric, seasons) AS n,
    row_number() OVER (PARTITION BY metric, seasons ORDER BY actual - projected) AS place
  FROM estimates WHERE past
),
ranges AS (
  SELECT metric, seasons, min(miss) FILTER (place * 10 >= n) AS low, min(miss) FILTER (place * 10 >= n * 9) AS high
  FROM misses GROUP BY 1, 2
)
SELECT player_id, metric, seasons, projected, projected + low AS low, projected + high AS high
FROM estimates LEFT JOIN ranges USING (metric, seasons) WHERE NOT past
"""
