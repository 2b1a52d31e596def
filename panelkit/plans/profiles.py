"""Player profiles: early (first five seasons), veteran (ten seasons),
projected (active players completed to ten seasons by forecasts) and the
stacked ten-season horizon profile, plus the honour and award lookups they
use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import (
    exact_mean_rounded, first_tokens, parse_int, replace_tags, round_half_even,
    strip_markers, truncate_toward_zero,
)
from panelkit.operators.forecast import ar1_fits, forecast_path, series_steps
from panelkit.operators.relational import membership_flag, recode
from panelkit.operators.windows import first_n_periods
from panelkit.plans.panel import load_panel
from panelkit.schema import (
    AWARD_COUNT_COLUMNS, AWARDS, EARLY_POSITION_RECODE, HONOUR_ROLE_TAGS,
    HORIZON_POSITION_RECODE, PROFILE_METRICS,
)
from panelkit.sources import read_table

LATEST_SEASON = "2023-2024"
HORIZON = 10


# --- honours and awards -------------------------------------------------------

def honoree_name(col) -> Column:
    """A name of the honours table without the role tags that follow it."""
    return F.trim(replace_tags(first_tokens(F.trim(col), 2), HONOUR_ROLE_TAGS))


def honoree_list(hof: DataFrame) -> DataFrame:
    """Honoured players with role tags cleaned off their names."""
    return hof.filter(F.col("category") == "Player").select("hof_id", "player_id", honoree_name("name").alias("name"))


def honoured_ids(hof: DataFrame) -> DataFrame:
    return hof.filter(F.col("category") == "Player").select("player_id")


def award_counts(awards: DataFrame, key: str, key_expr=None) -> DataFrame:
    """Six award counts and their total per key.

    Rows identical in every column count once. A rookie award row counts 1;
    other rows are per-player summaries whose count is the whole number in
    ``count_text`` (nothing when it is missing or not a number).
    """
    distinct = awards.distinct()
    keyed = distinct.withColumn(key, key_expr) if key_expr is not None else distinct
    keyed = keyed.filter(F.col(key).isNotNull())
    value = F.when(F.col("award") == "roy", F.lit(1)).otherwise(F.coalesce(parse_int("count_text"), F.lit(0)))
    sums = [F.coalesce(F.sum(F.when(F.col("award") == a, value)), F.lit(0)).cast("bigint").alias(f"{a}_count")
            for a in AWARDS]
    counted = keyed.groupBy(key).agg(*sums)
    return counted.withColumn("total_awards", sum(F.col(c) for c in AWARD_COUNT_COLUMNS).cast("bigint"))


def award_tally(awards: DataFrame) -> DataFrame:
    """Award counts per cleaned winner name (markers removed, exact compare)."""
    return award_counts(awards, "name", strip_markers("player")).select("name", *AWARD_COUNT_COLUMNS, "total_awards")


def add_awards(df: DataFrame, awards: DataFrame) -> DataFrame:
    counts = award_counts(awards, "player_id")
    out = df.join(counts, "player_id", "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in AWARD_COUNT_COLUMNS + ["total_awards"]})


# --- profiles -------------------------------------------------------------------

def early_means(panel: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Means over the first ``n`` seasons (nulls skipped, all-null -> 0) and the
    recoded most frequent position of everyone who reached ``n``."""
    return first_n_periods(panel, key, n).groupBy(key).agg(
        F.mode("pos", True).alias("pos"),
        *[F.coalesce(F.avg(m), F.lit(0.0)).alias(m) for m in PROFILE_METRICS],
    ).withColumn("pos", recode("pos", EARLY_POSITION_RECODE))


def early_profile(panel: DataFrame, hof: DataFrame, awards: DataFrame, n: int = 5) -> DataFrame:
    """Early means and position with honour flag and award counts."""
    prof = early_means(panel, "player_id", n)
    prof = membership_flag(prof, honoured_ids(hof), "player_id", "hof")
    prof = add_awards(prof, awards)
    return prof.select("player_id", "pos", *PROFILE_METRICS, "hof", *AWARD_COUNT_COLUMNS, "total_awards")


def veteran_profile(panel: DataFrame, hof: DataFrame, n: int = HORIZON) -> DataFrame:
    """Rounded means over the first ``n`` seasons of players who reached ``n``
    (nulls count as 0), most frequent position (not recoded) and honour flag."""
    rows = first_n_periods(panel, "player_id", n)
    prof = rows.groupBy("player_id").agg(
        F.mode("pos", True).alias("pos"),
        *[exact_mean_rounded(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in PROFILE_METRICS],
    )
    prof = membership_flag(prof, honoured_ids(hof), "player_id", "hof")
    return prof.select("player_id", "pos", *PROFILE_METRICS, "hof")


def cohort_rows(panel: DataFrame, period: str = LATEST_SEASON, lo: int = 5, hi: int = HORIZON) -> DataFrame:
    """Panel rows of players active in ``period`` with ``lo <= tenure < hi`` there.

    Adds ``cohort_pos`` (the position in ``period``). Uses a window over the
    player, which reuses the panel's partitioning: no join, no extra shuffle.
    """
    w = Window.partitionBy("player_id")
    now = F.max(F.when(F.col("season") == period, F.col("tenure"))).over(w)
    pos = F.max(F.when(F.col("season") == period, F.col("pos"))).over(w)
    return (panel.withColumn("__now", now).withColumn("cohort_pos", pos)
                 .filter((F.col("__now") >= lo) & (F.col("__now") < hi)).drop("__now"))


def zeroed(df: DataFrame, metrics=PROFILE_METRICS) -> DataFrame:
    return df.withColumns({m: F.coalesce(F.col(m), F.lit(0.0)) for m in metrics})


def projected_profile(panel: DataFrame, period: str = LATEST_SEASON, horizon: int = HORIZON) -> DataFrame:
    """Ten-season means of the active cohort: observed seasons (nulls as 0)
    completed by recursive AR(1) forecasts, mp truncated toward zero, rounded
    half to even to 2 decimals; hof is 0."""
    rows = zeroed(cohort_rows(panel, period)).select("player_id", F.col("cohort_pos").alias("pos"), "tenure", *PROFILE_METRICS)
    minutes = F.col("metric") == "mp"
    observed = F.sum(F.when(minutes, truncate_toward_zero("y")).otherwise(F.col("y"))).alias("observed")
    fits = ar1_fits(series_steps(rows, "player_id", "tenure", PROFILE_METRICS), ["player_id", "pos", "metric"], "tenure",
                    extra_aggs=[observed])
    path = forecast_path(F.col("c"), F.col("phi"), F.col("last"), F.lit(horizon) - F.col("n_obs"))
    path = F.transform(path, lambda v: F.when(minutes, truncate_toward_zero(v)).otherwise(v))
    total = F.col("observed") + F.aggregate(path, F.lit(0.0), lambda a, v: a + v)
    means = fits.select("player_id", "pos", "metric", round_half_even(total / F.lit(float(horizon))).alias("mean"))
    return means.groupBy("player_id", "pos").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("mean"))).alias(m) for m in PROFILE_METRICS]).withColumn("hof", F.lit(0).cast("int"))


def horizon_profile(projected: DataFrame, veteran: DataFrame, awards: DataFrame) -> DataFrame:
    """Projected and veteran profiles stacked, positions recoded, awards added."""
    stacked = (projected.withColumn("current", F.lit(1))
               .unionByName(veteran.withColumn("current", F.lit(0))))
    stacked = stacked.withColumn("pos", recode("pos", HORIZON_POSITION_RECODE))
    out = add_awards(stacked, awards)
    return out.select("player_id", "pos", *PROFILE_METRICS, "hof", *AWARD_COUNT_COLUMNS,
                      "total_awards", F.col("current").cast("int"))


# --- jobs -----------------------------------------------------------------------

def run_honoree_list(spark: SparkSession, root: str) -> DataFrame:
    return honoree_list(read_table(spark, root, "hall_of_fame"))


def run_award_tally(spark: SparkSession, root: str) -> DataFrame:
    return award_tally(read_table(spark, root, "award_rows"))


def run_early_profile(spark: SparkSession, root: str) -> DataFrame:
    return early_profile(load_panel(spark, root), read_table(spark, root, "hall_of_fame"),
                         read_table(spark, root, "award_rows"))


def run_veteran_profile(spark: SparkSession, root: str) -> DataFrame:
    return veteran_profile(load_panel(spark, root), read_table(spark, root, "hall_of_fame"))


def run_projected_profile(spark: SparkSession, root: str) -> DataFrame:
    return projected_profile(load_panel(spark, root))


def run_horizon_profile(spark: SparkSession, root: str) -> DataFrame:
    panel = load_panel(spark, root)
    return horizon_profile(projected_profile(panel),
                           veteran_profile(panel, read_table(spark, root, "hall_of_fame")),
                           read_table(spark, root, "award_rows"))


# --- DuckDB statements of the same profiles, used by the tests ------------------

def _panel_cte() -> str:
    from panelkit.plans.panel import PANEL_SQL
    return f"panel AS ({PANEL_SQL})"


_METRICS = PROFILE_METRICS

AWARD_COUNTS_SQL_BODY = """
  SELECT {key} AS {key_name},
    {sums}
  FROM (SELECT DISTINCT * FROM award_rows) a
  WHERE {key} IS NOT NULL
  GROUP BY 1
""".format(
    key="{key}", key_name="{key_name}",
    sums=",\n    ".join(
        f"CAST(coalesce(sum(CASE WHEN award = '{a}' THEN "
        "(CASE WHEN award = 'roy' THEN 1 ELSE coalesce(TRY_CAST(CASE WHEN regexp_matches(count_text, '^\\s*[-+]?[0-9]+\\s*$') THEN trim(count_text) END AS BIGINT), 0) END) END), 0) AS BIGINT)"
        f" AS {a}_count" for a in AWARDS),
)


def award_counts_sql(key: str, key_name: str) -> str:
    body = AWARD_COUNTS_SQL_BODY.replace("{key}", key).replace("{key_name}", key_name)
    total = " + ".join(AWARD_COUNT_COLUMNS)
    return f"SELECT *, CAST({total} AS BIGINT) AS total_awards FROM ({body})"


AWARD_TALLY_SQL = award_counts_sql(
    "trim(regexp_replace(player, '\\*|\\(Tie\\)', '', 'g'))", "name")

HONOREE_LIST_SQL = """
SELECT hof_id, player_id,
  trim(replace(replace(replace(replace(replace(replace(
    array_to_string(list_slice(string_split(trim(name), ' '), 1, 2), ' '),
    'WNBA', ' '), 'Player', ' '), 'Int''l', ' '), 'CBB', ' '), 'NBL', ' '), 'Coach', ' ')) AS name
FROM hall_of_fame WHERE category = 'Player'
"""

EARLY_PROFILE_SQL = f"""
WITH {_panel_cte()},
reach AS (SELECT player_id FROM panel GROUP BY 1 HAVING max(tenure) >= 5),
rows5 AS (SELECT * FROM panel WHERE tenure <= 5 AND player_id IN (SELECT player_id FROM reach)),
modal AS (
  SELECT player_id, pos FROM (
    SELECT player_id, pos, row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, pos) rn
    FROM rows5 WHERE pos IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
means AS (SELECT player_id, {", ".join(f"coalesce(avg({m}), 0) AS {m}" for m in _METRICS)} FROM rows5 GROUP BY 1),
hof AS (SELECT DISTINCT player_id FROM hall_of_fame WHERE category = 'Player' AND player_id IS NOT NULL),
aw AS ({award_counts_sql("player_id", "player_id")})
SELECT m.player_id,
  CASE modal.pos WHEN 'F-C' THEN 'PF' WHEN 'F-G' THEN 'SF' WHEN 'G-F' THEN 'SG' ELSE modal.pos END AS pos,
  {", ".join(f"m.{m}" for m in _METRICS)},
  CAST(CASE WHEN hof.player_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS hof,
  {", ".join(f"coalesce(aw.{c}, 0) AS {c}" for c in AWARD_COUNT_COLUMNS)},
  coalesce(aw.total_awards, 0) AS total_awards
FROM means m LEFT JOIN modal USING (player_id) LEFT JOIN hof USING (player_id) LEFT JOIN aw USING (player_id)
"""

# Exactly ten rows per veteran, so the mean times 100 is the decimal sum times 10
# and can be rounded exactly.
VETERAN_PROFILE_SQL = f"""
WITH {_panel_cte()},
reach AS (SELECT player_id FROM panel GROUP BY 1 HAVING max(tenure) >= 10),
rows10 AS (SELECT * FROM panel WHERE tenure <= 10 AND player_id IN (SELECT player_id FROM reach)),
modal AS (
  SELECT player_id, pos FROM (
    SELECT player_id, pos, row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, pos) rn
    FROM rows10 WHERE pos IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
means AS (SELECT player_id, {", ".join(f"CAST(round_even(sum(CAST(coalesce({m}, 0) AS DECIMAL(24,8))) * 10, 0) AS DOUBLE) / 100 AS {m}" for m in _METRICS)}
  FROM rows10 GROUP BY 1),
hof AS (SELECT DISTINCT player_id FROM hall_of_fame WHERE category = 'Player' AND player_id IS NOT NULL)
SELECT m.player_id, modal.pos, {", ".join(f"m.{m}" for m in _METRICS)},
  CAST(CASE WHEN hof.player_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS hof
FROM means m LEFT JOIN modal USING (player_id) LEFT JOIN hof USING (player_id)
"""

# AR(1) forecasts in closed form: f(h) = phi^h * last + c * (1 + phi + ... + phi^(h-1)).
COHORT_SERIES_SQL = f"""
{_panel_cte()},
now AS (SELECT player_id, tenure AS n, pos AS cohort_pos FROM panel
        WHERE season = '{LATEST_SEASON}' AND tenure >= 5 AND tenure < 10),
series AS (
  SELECT player_id, tenure, n, cohort_pos, metric, coalesce(value, 0) AS y
  FROM (SELECT p.*, n, cohort_pos FROM panel p JOIN now USING (player_id))
  UNPIVOT INCLUDE NULLS (value FOR metric IN ({", ".join(_METRICS)}))
)"""

AR1_FITS_SQL_BODY = """
pairs AS (
  SELECT player_id, metric, tenure, y,
    lag(y) OVER (PARTITION BY player_id, metric ORDER BY tenure) AS x
  FROM {src}
),
stats AS (
  SELECT player_id, metric, count(*) AS n_obs, count(x) AS k,
    min(x) AS xmin, max(x) AS xmax,
    regr_slope(y, x) AS slope, regr_intercept(y, x) AS icpt,
    avg(CASE WHEN x IS NOT NULL THEN y END) AS ymean,
    arg_max(y, tenure) AS last
  FROM pairs GROUP BY 1, 2
),
fits AS (
  SELECT player_id, metric, n_obs, last,
    CASE WHEN k < 2 THEN 'too_short' WHEN xmin = xmax THEN 'constant_lag' ELSE 'ok' END AS status,
    CASE WHEN k >= 2 AND xmin <> xmax THEN slope ELSE 0.0 END AS phi,
    CASE WHEN k >= 2 AND xmin <> xmax THEN icpt WHEN k >= 1 THEN ymean ELSE last END AS c
  FROM stats
)"""

PROJECTED_PROFILE_SQL = f"""
WITH {COHORT_SERIES_SQL},
{AR1_FITS_SQL_BODY.format(src="series")},
steps AS (
  SELECT f.player_id, f.metric, h,
    CASE WHEN phi = 1 THEN last + c * h
         ELSE pow(phi, h) * last + c * (1 - pow(phi, h)) / (1 - phi) END AS v
  FROM fits f, generate_series(1, 10) t(h) WHERE h <= 10 - f.n_obs
),
vals AS (
  SELECT player_id, metric, y AS v FROM series
  UNION ALL SELECT player_id, metric, v FROM steps
),
means AS (
  SELECT player_id, metric,
    round_even(sum(CASE WHEN metric = 'mp' THEN trunc(v) ELSE v END) / 10 * 100, 0) / 100 AS m
  FROM vals GROUP BY 1, 2
),
wide AS (PIVOT means ON metric IN ({", ".join(f"'{m}'" for m in _METRICS)}) USING first(m) GROUP BY player_id)
SELECT w.player_id, c.cohort_pos AS pos, {", ".join(f"w.{m}" for m in _METRICS)}, CAST(0 AS INTEGER) AS hof
FROM wide w JOIN (SELECT DISTINCT player_id, cohort_pos FROM series) c USING (player_id)
"""
