"""Time-series operators over long tables ``(keys..., t, y)`` holding many series.

Everything here is a Spark plan: spines by ``explode(sequence)``, lags by
windows partitioned by the series key, autocorrelation by a lagged self-join
on the series key and a day index, least-squares fits by closed-form sums.
Recursive fits (smoothing, ARIMA) live in :mod:`tessera.operators.forecasting`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Null-safe equi-join on ``keys`` keeping the left key columns (safe for self-joins)."""
    r = right.select(*[F.col(k).alias(f"_jk_{i}") for i, k in enumerate(keys)],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_jk_{i}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_jk_{i}" for i in range(len(keys))])


def calendar_spine(keys_df: DataFrame, keys: Sequence[str], start: Column, end: Column, step: str,
                   name: str) -> DataFrame:
    """Every period from ``start`` to ``end`` for each key row (``step``: '1 day', '1 month', ...)."""
    seq = F.sequence(start, end, F.expr(f"interval {step}"))
    return keys_df.select(*keys, F.explode(seq).alias(name))


def fill_on_spine(spine: DataFrame, values: DataFrame, keys: Sequence[str], t: str, y: str) -> DataFrame:
    """Left-join values onto a spine on ``keys + t`` (null-safe keys); missing values become 0."""
    v = values.select(*[F.col(k).alias(f"_v_{k}") for k in keys], F.col(t).alias("_v_t"), F.col(y).alias("_v_y"))
    cond = F.col(t) == F.col("_v_t")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_v_{k}"))
    return spine.join(v, cond, "left").select(*keys, t, F.coalesce(F.col("_v_y"), F.lit(0)).alias(y))


def with_index(df: DataFrame, keys: Sequence[str], t: str, name: str = "idx") -> DataFrame:
    """0-based position within each series in time order."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(t)) - 1)


def autocorrelation(df: DataFrame, keys: Sequence[str], t: str, y: str, nlags: int = 36) -> DataFrame:
    """ACF about the full-series mean: ``sum_{t>k} d_t d_{t-k} / sum d_t^2``.

    Each point is paired with the point ``k`` steps earlier by an equi-join on
    ``(keys, idx)`` after exploding ``k = 0..nlags``: work is ``n * (nlags+1)``
    per series and every join key is one series position, so no group grows
    with the data.  Lags ``>= n`` are absent; a constant series gives null.
    """
    w = Window.partitionBy(*keys)
    s = with_index(df.select(*keys, t, F.col(y).cast("double").alias("_y")), keys, t)
    s = s.withColumn("_d", F.col("_y") - F.avg("_y").over(w)).withColumn("_n", F.count(F.lit(1)).over(w))
    denom = s.groupBy(*keys).agg(F.sum(F.col("_d") * F.col("_d")).alias("_den"), F.first("_n").alias("_n"))
    left = s.select(*keys, "idx", "_d", F.explode(F.sequence(F.lit(0), F.lit(nlags))).alias("lag"))
    right = s.select(*[F.col(k).alias(f"_r_{k}") for k in keys], (F.col("idx") + 0).alias("_ridx"),
                     F.col("_d").alias("_rd"))
    cond = F.col("_ridx") == F.col("idx") - F.col("lag")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    sums = left.join(right, cond).groupBy(*keys, "lag").agg(F.sum(F.col("_d") * F.col("_rd")).alias("_num"))
    out = join_keys(sums, denom, keys).select(
        *keys, F.col("lag").cast("int").alias("lag"),
        F.when(F.col("_den") > 0, F.col("_num") / F.col("_den")).alias("acf"), F.col("_n"),
    )
    return out.filter(F.col("lag") < F.col("_n")).drop("_n")


def differences(df: DataFrame, keys: Sequence[str], t: str, y: str, n: int = 12) -> DataFrame:
    """First and second differences and a trailing ``n``-point mean detrend."""
    w = Window.partitionBy(*keys).orderBy(t)
    roll = Window.partitionBy(*keys).orderBy(t).rowsBetween(1 - n, 0)
    d1 = F.col(y) - F.lag(y).over(w)
    out = df.withColumn("diff1", d1)
    out = out.withColumn("diff2", F.col("diff1") - F.lag("diff1").over(w))
    mean = F.when(F.count(F.lit(1)).over(roll) == n, F.avg(F.col(y).cast("double")).over(roll))
    out = out.withColumn("rolling_mean", mean)
    return out.withColumn("detrended", F.col(y) - F.col("rolling_mean"))


def centred_moving_average(y: str, keys: Sequence[str], t: str, period: int) -> Column:
    """Centred MA over ``period`` values (2 x period with half-weight ends when even); null near edges."""
    base = Window.partitionBy(*keys).orderBy(t)
    if period % 2 == 1:
        h = period // 2
        fr = base.rowsBetween(-h, h)
        return F.when(F.count(F.lit(1)).over(fr) == period, F.avg(F.col(y).cast("double")).over(fr))
    h = period // 2
    fr = base.rowsBetween(-h, h)
    total = F.sum(F.col(y).cast("double")).over(fr)
    ends = F.lag(y, h).over(base) + F.lead(y, h).over(base)
    return F.when(F.count(F.lit(1)).over(fr) == period + 1, (total - 0.5 * ends) / F.lit(float(period)))


def seasonal_decompose(df: DataFrame, keys: Sequence[str], t: str, y: str, period: int = 7) -> DataFrame:
    """Additive decomposition: centred MA trend, phase means of ``y - trend`` centred to 0, residual."""
    s = with_index(df, keys, t, "_idx").withColumn("trend", centred_moving_average(y, keys, t, period))
    s = s.withColumn("_phase", F.col("_idx") % period)
    phase_means = s.groupBy(*keys, "_phase").agg(F.avg(F.col(y) - F.col("trend")).alias("_pm"))
    phase_means = phase_means.withColumn("seasonal", F.col("_pm") - F.avg("_pm").over(Window.partitionBy(*keys)))
    pm = phase_means.select(*[F.col(k).alias(f"_p_{k}") for k in keys], F.col("_phase").alias("_pp"), "seasonal")
    cond = F.col("_phase") == F.col("_pp")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_p_{k}"))
    out = s.join(pm, cond, "left")
    return out.select(
        *keys, t, y, "trend", "seasonal",
        (F.col(y) - F.col("trend") - F.col("seasonal")).alias("resid"),
        (F.col(y) - F.col("seasonal")).alias("deseasonalised"),
    )


def harmonic_fit(df: DataFrame, keys: Sequence[str], t_idx: str, y: str, period: int = 12) -> DataFrame:
    """Two-stage fit per series: line ``a + b t``, then ``c sin + d cos`` on its residuals.

    Both stages are closed-form from sums in two aggregates; output per key
    ``a, b, amplitude, phase, n``.
    """
    yd = F.col(y).cast("double")
    td = F.col(t_idx).cast("double")
    line = df.groupBy(*keys).agg(
        F.regr_intercept(yd, td).alias("a"), F.regr_slope(yd, td).alias("b"), F.count(F.lit(1)).alias("n")
    )
    ang = 2 * math.pi * td / F.lit(float(period))
    joined = join_keys(df, line, keys).select(
        *keys, F.sin(ang).alias("_s"), F.cos(ang).alias("_c"),
        (yd - F.col("a") - F.col("b") * td).alias("_r"),
    )
    sums = joined.groupBy(*keys).agg(
        F.sum(F.col("_s") * F.col("_s")).alias("ss"), F.sum(F.col("_c") * F.col("_c")).alias("cc"),
        F.sum(F.col("_s") * F.col("_c")).alias("sc"), F.sum(F.col("_r") * F.col("_s")).alias("rs"),
        F.sum(F.col("_r") * F.col("_c")).alias("rc"),
    )
    det = F.col("ss") * F.col("cc") - F.col("sc") * F.col("sc")
    c = F.when(det != 0, (F.col("rs") * F.col("cc") - F.col("rc") * F.col("sc")) / det)
    d = F.when(det != 0, (F.col("rc") * F.col("ss") - F.col("rs") * F.col("sc")) / det)
    coef = sums.select(*keys, c.alias("c"), d.alias("d"))
    out = join_keys(line, coef, keys).select(
        *keys, "a", "b", "n",
        F.sqrt(F.col("c") * F.col("c") + F.col("d") * F.col("d")).alias("amplitude"),
        F.atan2(F.col("d"), F.col("c")).alias("phase"),
    )
    return out


def levene_halves(df: DataFrame, keys: Sequence[str], t: str, y: str) -> DataFrame:
    """Median-centred Levene statistic comparing the first floor(n/2) points with the rest.

    Output per key ``n, w`` (one-way ANOVA F of ``|y - median of half|``); the
    p-value is applied by the caller on this one-row-per-series result.
    """
    w_all = Window.partitionBy(*keys)
    s = with_index(df, keys, t, "_idx").withColumn("_n", F.count(F.lit(1)).over(w_all))
    s = s.withColumn("_half", (F.col("_idx") >= F.floor(F.col("_n") / 2)).cast("int"))
    wh = Window.partitionBy(*keys, "_half")
    s = s.withColumn("_med", F.percentile(F.col(y).cast("double"), 0.5).over(wh))
    s = s.withColumn("_z", F.abs(F.col(y) - F.col("_med")))
    g = s.groupBy(*keys, "_half").agg(
        F.count(F.lit(1)).alias("_ng"), F.avg("_z").alias("_zg"),
        F.sum(F.col("_z") * F.col("_z")).alias("_zz"),
    )
    agg = g.groupBy(*keys).agg(
        F.sum("_ng").alias("n"),
        F.sum(F.col("_ng") * F.col("_zg")).alias("_sz"),
        F.sum(F.col("_ng") * F.col("_zg") * F.col("_zg")).alias("_between_raw"),
        F.sum("_zz").alias("_zz"),
        F.count(F.lit(1)).alias("_k"),
    )
    grand = F.col("_sz") / F.col("n")
    between = F.col("_between_raw") - F.col("n") * grand * grand
    within = F.col("_zz") - F.col("_between_raw")
    k = F.col("_k")
    wstat = F.when((within > 1e-12) & (k == 2),
                   (between / (k - 1)) / (within / (F.col("n") - k)))
    return agg.select(*keys, F.col("n").cast("bigint").alias("n"), wstat.alias("w"))
