"""First-order autoregression per series, as Spark aggregates.

For a series y[1..n] the pairs are (x, y) = (y[t-1], y[t]). A fit is

* ``ok``: phi = cov(x, y) / var(x), c = mean(y) - phi * mean(x);
* ``constant_lag`` when every x is equal: phi = 0, c = mean(y);
* ``too_short`` with fewer than two pairs: phi = 0, c = mean(y), or the only
  value of a one-point series.

``ar1_fit_wide`` gives one row per entity with the columns of every metric.
``ar1_fits`` gives one row per series and is several times faster on many
entities, as its aggregate has a few plain numbers to keep for each series
instead of hundreds for each entity. Both need one window over an entity's
rows. Forecasts are folds over ``sequence`` and stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ar1_fit_wide(
    df: DataFrame,
    entity: str | list[str],
    order: str,
    metrics: list[str],
    train: Column | None = None,
    prefix: str = "",
    extra_aggs: list[Column] | None = None,
) -> DataFrame:
    """One row per entity: ``{prefix}n_obs`` and per metric ``{prefix}{m}__phi``,
    ``__c``, ``__status`` and ``__last`` (last training value).

    ``entity`` is one key column or several. ``train`` marks the rows to fit on; it must select a prefix of each series
    in ``order`` (as a holdout of the last points does). ``extra_aggs`` are
    further per-entity aggregates computed in the same pass and kept.
    """
    keys = [entity] if isinstance(entity, str) else list(entity)
    w = Window.partitionBy(*keys).orderBy(order)
    t = train if train is not None else F.lit(True)
    staged = df.withColumn("__train", t).withColumns({f"__x_{m}": F.lag(m).over(w) for m in metrics})
    aggs = [F.count(F.when(F.col("__train"), 1)).alias(f"{prefix}n_obs")]
    for m in metrics:
        pair = F.col("__train") & F.col(f"__x_{m}").isNotNull() & F.col(m).isNotNull()
        x = F.when(pair, F.col(f"__x_{m}"))
        y = F.when(pair, F.col(m))
        aggs += [
            F.count(x).alias(f"__{m}_pairs"),
            F.min(x).alias(f"__{m}_xmin"),
            F.max(x).alias(f"__{m}_xmax"),
            F.regr_slope(y, x).alias(f"__{m}_slope"),
            F.regr_intercept(y, x).alias(f"__{m}_icpt"),
            F.avg(y).alias(f"__{m}_ymean"),
            F.max(F.when(F.col("__train"), F.struct(F.col(order), F.col(m)))).alias(f"__{m}_last"),
        ]
    extra_aggs = list(extra_aggs or [])
    fitted = staged.groupBy(*keys).agg(*aggs, *extra_aggs)
    cols = [*map(F.col, keys), F.col(f"{prefix}n_obs")]
    cols += [F.col(fitted.columns[len(aggs) + len(keys) + i]) for i in range(len(extra_aggs))]
    for m in metrics:
        pairs, xmin, xmax = F.col(f"__{m}_pairs"), F.col(f"__{m}_xmin"), F.col(f"__{m}_xmax")
        last = F.col(f"__{m}_last").getField(m)
        status = (F.when(pairs < 2, F.lit("too_short"))
                   .when(xmin == xmax, F.lit("constant_lag"))
                   .otherwise(F.lit("ok")))
        phi = F.when(status == "ok", F.col(f"__{m}_slope")).otherwise(F.lit(0.0))
        c = (F.when(status == "ok", F.col(f"__{m}_icpt"))
              .when(pairs >= 1, F.col(f"__{m}_ymean"))
              .otherwise(last))
        cols += [phi.alias(f"{prefix}{m}__phi"), c.alias(f"{prefix}{m}__c"),
                 status.alias(f"{prefix}{m}__status"), last.alias(f"{prefix}{m}__last")]
    return fitted.select(*cols)


def series_steps(df: DataFrame, entity: str, order: str, metrics: list[str]) -> DataFrame:
    """One row per row of ``df`` and metric: ``metric``, its value ``y`` and the entity's value before, ``x``.

    The other columns of ``df`` are kept.
    """
    before = df.withColumn("__before", F.lag(F.struct(*metrics)).over(Window.partitionBy(entity).orderBy(order)))
    steps = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"__before.{m}").alias("x"), F.col(m).alias("y")) for m in metrics])
    return before.select(*[c for c in df.columns if c not in metrics], F.inline(steps))


def ar1_fits(steps: DataFrame, series: list[str], order: str, train: Column | None = None, extra_aggs: list[Column] = ()) -> DataFrame:
    """One row per series of ``series_steps``: ``n_obs``, ``phi``, ``c`` and ``last`` (last training value).

    ``series`` are the columns that identify one; ``train`` and ``extra_aggs`` are as in ``ar1_fit_wide``.
    """
    train = F.lit(True) if train is None else train
    pair = train & F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(pair, F.col("x")), F.when(pair, F.col("y"))
    fitted = steps.groupBy(*series).agg(
        F.count(F.when(train, 1)).alias("n_obs"), F.max_by("y", F.when(train, F.col(order))).alias("last"),
        F.count(x).alias("__pairs"), F.min(x).alias("__xmin"), F.max(x).alias("__xmax"), F.avg(y).alias("__ymean"),
        F.regr_slope(y, x).alias("__slope"), F.regr_intercept(y, x).alias("__icpt"), *extra_aggs)
    sloped = (F.col("__pairs") >= 2) & (F.col("__xmin") != F.col("__xmax"))
    return fitted.withColumns({
        "phi": F.when(sloped, F.col("__slope")).otherwise(F.lit(0.0)),
        "c": F.when(sloped, F.col("__icpt")).when(F.col("__pairs") >= 1, F.col("__ymean")).otherwise(F.col("last")),
    }).drop("__pairs", "__xmin", "__xmax", "__ymean", "__slope", "__icpt")


def fits_long(wide: DataFrame, entity: str, metrics: list[str], prefix: str = "", extra: list[str] | None = None) -> DataFrame:
    """Unstack ``ar1_fit_wide`` output to one row per (entity, metric)."""
    extra = extra or []
    rows = F.array(*[
        F.struct(F.lit(m).alias("metric"),
                 F.col(f"{prefix}{m}__phi").alias("phi"),
                 F.col(f"{prefix}{m}__c").alias("c"),
                 F.col(f"{prefix}{m}__status").alias("status"),
                 F.col(f"{prefix}{m}__last").alias("last"))
        for m in metrics
    ])
    return wide.select(entity, F.col(f"{prefix}n_obs").alias("n_obs"), *extra, F.inline(rows))


def forecast_path(c: Column, phi: Column, last: Column, steps: Column) -> Column:
    """Array of ``steps`` recursive forecasts: f1 = c + phi*last, fh = c + phi*f(h-1)."""
    seq = F.when(steps > 0, F.sequence(F.lit(1), steps.cast("int"))).otherwise(F.array().cast("array<int>"))
    start = F.array().cast("array<double>")
    return F.aggregate(
        seq, start,
        lambda acc, _: F.concat(acc, F.array(c + phi * F.coalesce(F.try_element_at(acc, F.lit(-1)), last))),
    )
