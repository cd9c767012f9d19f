"""Marketing-mix jobs over a weekly market panel: alignment, carry-over, regressions and search.

Input tables: ``media_weeks`` (one row per market and week; repeated
market-weeks keep the higher sales) and ``economy_months`` (monthly
indicators per market, ending before the panel does).
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import monday_week_number
from tessera.functions.distributions import normal_ppf
from tessera.operators.clean import latest_per_key
from tessera.operators.stats import keyed_ols, normal_equation_sums
from tessera.sources.tables import dataset_tag, output_path, read_table, saved_table

CHANNELS = ["tv", "radio", "press", "banners", "online"]
CONTROLS = ["competitor_spend", "economy_index", "brand_knowledge", "weather_index", "precipitation_index",
            "stores_opened", "public_holidays", "christmas_dummy"]
INDICATORS = ["unemployment", "tourists", "gdp", "confidence"]
# Normal-quantile probability grid for the sales Q-Q table.
QQ_GRID = [0.01, 0.05, 0.10, 0.20, 0.30, 0.40, 0.50, 0.60, 0.70, 0.80, 0.90, 0.95, 0.99]


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly panel with ``week`` parsed; a repeated (geo, week) keeps the row with greater sales."""
    m = read_table(spark, data_dir, "media_weeks").withColumn("week", F.try_to_date("week", "dd.MM.yyyy"))
    return latest_per_key(m.filter(F.col("week").isNotNull()), ["geo", "week"], ["sales"])


def media_weekly_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly indicators interpolated by day onto each market's weeks.

    Monthly values sit on their first day; gaps between known days are linear by
    day position, leading days stay null and trailing days repeat the last known
    value.  Only the days of panel weeks and of monthly values are laid out, as
    no other day is read or known.
    """
    p = panel(spark, data_dir)
    econ = read_table(spark, data_dir, "economy_months").withColumn("day", F.try_to_date("month", "yyyy-MM-dd"))
    econ = econ.groupBy("geo", "day").agg(*[F.avg(c).alias(c) for c in INDICATORS])
    span = p.groupBy("geo").agg(F.min("week").alias("_lo"), F.max("week").alias("_hi"))
    known = econ.join(span, "geo").filter(F.col("day").between(F.col("_lo"), F.col("_hi"))).select("geo", "day")
    spine = p.select("geo", F.col("week").alias("day")).union(known).distinct()
    s = spine.join(econ, ["geo", "day"], "left").withColumn("_pos", F.unix_date("day"))
    back = Window.partitionBy("geo").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    # A running frame in descending order finds the next known value in linear time.
    fwd = Window.partitionBy("geo").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    cols = []
    for v in INDICATORS:
        kp = F.when(F.col(v).isNotNull(), F.col("_pos"))
        pv, pp = F.last(v, ignorenulls=True).over(back), F.last(kp, ignorenulls=True).over(back)
        nv, np_ = F.last(v, ignorenulls=True).over(fwd), F.last(kp, ignorenulls=True).over(fwd)
        cols.append(F.when(F.col(v).isNotNull(), F.col(v)).when(
            pv.isNotNull() & nv.isNotNull(), pv + (nv - pv) * (F.col("_pos") - pp) / (np_ - pp)).when(
            pv.isNotNull(), pv).alias(v))
    daily = s.select(F.col("geo").alias("_g"), "day", *cols)
    return p.join(daily, (F.col("geo") == F.col("_g")) & (F.col("week") == F.col("day")), "left").select(
        "geo", "week", "sales", *INDICATORS)


def adstock_long(p: DataFrame, beta: dict[str, float] | float = 0.5, alpha: dict[str, float] | float = 1.0
                 ) -> DataFrame:
    """Carry-over ``A_t = x_t + beta A_{t-1}`` (from 0) and saturation ``A^alpha`` per market and channel.

    Each (market, channel) series is folded in time order by ``aggregate`` over
    its sorted weeks; the recurrence never forms powers of beta, so long series
    neither overflow nor lose precision.
    """
    b = beta if isinstance(beta, dict) else {c: beta for c in CHANNELS}
    a = alpha if isinstance(alpha, dict) else {c: alpha for c in CHANNELS}
    long = p.select("geo", "week", F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(f"spend_{c}").cast("double").alias("spend"),
                 F.lit(float(b[c])).alias("beta"), F.lit(float(a[c])).alias("alpha")) for c in CHANNELS])).alias("e")
                  ).select("geo", "week", "e.*")
    series = long.groupBy("geo", "channel").agg(
        F.sort_array(F.collect_list(F.struct("week", "spend"))).alias("s"), F.first("beta").alias("beta"),
        F.first("alpha").alias("alpha"))
    folded = F.aggregate(
        "s", F.array().cast("array<double>"),
        lambda acc, x: F.concat(acc, F.array(F.coalesce(x["spend"], F.lit(0.0)) + F.col("beta") * F.coalesce(
            F.try_element_at(acc, F.lit(-1)), F.lit(0.0)))))
    out = series.select("geo", "channel", "alpha", F.arrays_zip(F.col("s"), folded.alias("ad")).alias("z"))
    out = out.select("geo", "channel", "alpha", F.explode("z").alias("z"))
    return out.select("geo", F.col("z")["s"]["week"].alias("week"), "channel", F.col("z")["s"]["spend"].alias("spend"),
                      F.col("z")["ad"].alias("adstock"), F.pow(F.col("z")["ad"], F.col("alpha")).alias("saturated"))


def media_adstock(spark: SparkSession, data_dir: str, beta: float = 0.5, alpha: float = 1.0) -> DataFrame:
    """Long table of spend, adstock and saturated adstock per market, week and channel."""
    return adstock_long(panel(spark, data_dir), beta, alpha)


def media_channel_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market OLS on spend and squared spend plus controls; turning points, response and ROI."""
    p = panel(spark, data_dir).filter(F.col("sales").isNotNull())
    xs, names = [], []
    for c in CHANNELS:
        xs += [F.col(f"spend_{c}"), F.pow(F.col(f"spend_{c}"), 2)]
        names += [f"{c}|1", f"{c}|2"]
    xs += [F.col(c) for c in CONTROLS]
    names += CONTROLS
    fit = keyed_ols(p, "sales", xs, names, ["geo"])
    coef = fit.filter(F.col("term").contains("|")).select(
        "geo", F.split("term", r"\|")[0].alias("channel"), F.split("term", r"\|")[1].alias("_k"), "coef")
    wide = coef.groupBy("geo", "channel").agg(F.max(F.when(F.col("_k") == "1", F.col("coef"))).alias("beta1"),
                                              F.max(F.when(F.col("_k") == "2", F.col("coef"))).alias("beta2"))
    tp = F.when(F.col("beta2") < 0, -F.col("beta1") / (2 * F.col("beta2")))
    spend = F.when(F.col("beta2") < 0, tp).when(F.col("beta2").isNotNull(), F.lit(100.0))
    out = wide.select("geo", "channel", "beta1", "beta2", tp.alias("turning_point"), spend.alias("spend"))
    out = out.withColumn("response", F.col("beta1") * F.col("spend") + F.col("beta2") * F.col("spend") * F.col("spend"))
    out = out.withColumn("roi", F.try_divide(F.col("response") - F.col("spend"), F.col("spend")) * 100)
    return out.withColumn("efficiency", F.col("roi") + 100)


def media_polynomial_trend(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    """Least-squares polynomial trend of weekly sales per market (coefficients above degree are null)."""
    p = panel(spark, data_dir).filter(F.col("sales").isNotNull())
    first = p.groupBy("geo").agg(F.min("week").alias("_w0"))
    p = p.join(first, "geo").withColumn("t", (F.datediff("week", "_w0") / 7).cast("int").cast("double"))
    fit = keyed_ols(p, "sales", [F.pow(F.col("t"), k) for k in range(1, degree + 1)],
                    [f"c{k}" for k in range(1, degree + 1)], ["geo"])
    wide = fit.groupBy("geo").agg(F.first("n").alias("n"), F.first("r2").alias("r2"), *[
        F.max(F.when(F.col("term") == ("const" if k == 0 else f"c{k}"), F.col("coef"))).alias(f"c{k}")
        for k in range(degree + 1)])
    ok = F.col("n") >= degree + 1
    return wide.select("geo", F.col("n").cast("bigint").alias("n"),
                       *[(F.when(ok, F.col(f"c{k}")) if k <= degree else F.lit(None).cast("double")).alias(f"c{k}")
                         for k in range(4)], F.when(ok, F.col("r2")).alias("r2"))


def media_sales_normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample quantiles of sales per market against normal quantiles on a fixed grid."""
    p = panel(spark, data_dir).filter(F.col("sales").isNotNull())
    g = p.groupBy("geo").agg(F.percentile("sales", F.array(*[F.lit(x) for x in QQ_GRID])).alias("_q"),
                             F.avg("sales").alias("_m"), F.stddev_samp("sales").alias("_s"), F.count("sales").alias("_n"))
    e = g.select("geo", "_m", "_s", "_n", F.posexplode("_q").alias("_i", "sample_quantile"))
    probs = F.array(*[F.lit(x) for x in QQ_GRID])
    e = e.withColumn("p", F.element_at(probs, F.col("_i") + 1))
    return e.select("geo", "p", "sample_quantile",
                    F.when(F.col("_n") >= 2, F.col("_m") + F.col("_s") * normal_ppf(F.col("p"))).alias("normal_quantile"))


def media_sales_winsorize(spark: SparkSession, data_dir: str, lower: float = 0.01, upper: float = 0.01) -> DataFrame:
    """Replace the lowest and highest floor(n*limit) sales per market by the nearest kept value."""
    p = panel(spark, data_dir).select("geo", "week", "sales")
    w = Window.partitionBy("geo").orderBy(F.col("sales").asc_nulls_last(), "week")
    s = p.withColumn("_r", F.row_number().over(w)).withColumn(
        "_n", F.count("sales").over(Window.partitionBy("geo")))
    kl, ku = F.floor(F.col("_n") * lower), F.floor(F.col("_n") * upper)
    lo_val = F.max(F.when(F.col("_r") == kl + 1, F.col("sales"))).over(Window.partitionBy("geo"))
    hi_val = F.max(F.when(F.col("_r") == F.col("_n") - ku, F.col("sales"))).over(Window.partitionBy("geo"))
    wz = (F.when(F.col("sales").isNull(), None).when(F.col("_r") <= kl, lo_val)
          .when(F.col("_r") > F.col("_n") - ku, hi_val).otherwise(F.col("sales")))
    return s.select("geo", "week", "sales", wz.alias("sales_winsorized"))


def media_week_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose stored year-week code disagrees with their date (or whose date does not parse)."""
    m = read_table(spark, data_dir, "media_weeks")
    d = F.try_to_date("week", "dd.MM.yyyy")
    expected = (F.year(d) * 100 + monday_week_number(d)).cast("int")
    out = m.select("geo", "week", "year_week", expected.alias("expected"))
    return out.filter(F.col("expected").isNull() | (F.col("year_week") != F.col("expected")))


MEDIA_WEEK_MISMATCH_SQL = """
SELECT geo, week, year_week, CAST(year(d) * 100 + CAST(strftime(d, '%W') AS INTEGER) AS INTEGER) AS expected
FROM (SELECT *, CAST(try_strptime(week, '%d.%m.%Y') AS DATE) AS d FROM media_weeks)
WHERE d IS NULL OR year_week <> year(d) * 100 + CAST(strftime(d, '%W') AS INTEGER)
"""


def _mix_terms(spend: np.ndarray, alphas: np.ndarray, betas: np.ndarray) -> np.ndarray:
    """Saturated adstock per candidate, week and channel for rows of ``alphas`` and ``betas``."""
    ad = np.zeros(alphas.shape)
    sat = np.zeros((len(alphas), len(spend), spend.shape[1]))
    for t in range(len(spend)):
        ad = spend[t][None, :] + betas * ad
        sat[:, t, :] = np.power(ad, alphas)
    return sat


def _mix_arrays(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sales, spend and controls of one market in the order of its weeks; missing spend and controls count as 0."""
    return (pdf["sales"].to_numpy(float), np.nan_to_num(pdf[[f"spend_{c}" for c in CHANNELS]].to_numpy(float)),
            np.nan_to_num(pdf[CONTROLS].to_numpy(float)))


def _mix_search_geo(pdf: pd.DataFrame, budget: int, seed: int) -> pd.DataFrame:
    pdf = pdf.sort_values("week")
    geo = pdf["geo"].iloc[0]
    y, spend, ctrl = _mix_arrays(pdf)
    rng = np.random.default_rng([seed, zlib.crc32(str(geo).encode())])
    alphas = rng.uniform(0, 1, size=(budget, len(CHANNELS)))
    betas = rng.uniform(0, 1, size=(budget, len(CHANNELS)))
    alphas[0], betas[0] = 1.0, 0.0
    sat = _mix_terms(spend, alphas, betas)
    X = np.concatenate([np.ones((budget, len(y), 1)), sat, np.broadcast_to(ctrl, (budget,) + ctrl.shape)], axis=2)
    nz = y != 0
    rows = []
    for i in range(budget):
        coef, *_ = np.linalg.lstsq(X[i], y, rcond=None)
        fitted = X[i] @ coef
        mape = float(100 * np.mean(np.abs(y[nz] - fitted[nz]) / np.abs(y[nz]))) if nz.any() else float("nan")
        rows.append((geo, i, alphas[i].tolist(), betas[i].tolist(), coef[1:1 + len(CHANNELS)].tolist(), mape))
    return pd.DataFrame(rows, columns=["geo", "candidate", "alphas", "betas", "coefs", "mape"])


def _mix_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel(spark, data_dir).filter(F.col("sales").isNotNull()).select(
        "geo", "week", "sales", *[f"spend_{c}" for c in CHANNELS], *CONTROLS)


def media_mix_search(spark: SparkSession, data_dir: str, budget: int = 2500, seed: int = 42) -> DataFrame:
    """Seeded random search of carry-over and saturation per market by in-sample MAPE, then the refit.

    Each market's weekly series is one ``applyInPandas`` group (bounded by the
    panel's span); its candidates are adstocked together as one NumPy array
    and each is fitted by least squares.  All candidates are written; the best
    one per market is returned per channel.  Candidate 0 is alpha 1, beta 0.
    """
    p = _mix_panel(spark, data_dir)
    cands = p.groupBy("geo").applyInPandas(
        lambda pdf: _mix_search_geo(pdf, budget, seed),
        "geo string, candidate int, alphas array<double>, betas array<double>, coefs array<double>, mape double")
    path = output_path(spark, "media_mix_search", "candidates")
    cands.write.mode("overwrite").parquet(path)
    cands = spark.read.parquet(path)
    best = cands.groupBy("geo").agg(F.min_by(F.struct("alphas", "betas", "coefs", "mape"),
                                             F.struct("mape", "candidate")).alias("b"))
    chans = F.array(*[F.lit(c) for c in CHANNELS])
    z = F.arrays_zip(chans.alias("channel"), F.col("b.alphas").alias("alpha"), F.col("b.betas").alias("beta"),
                     F.col("b.coefs").alias("coef"))
    return best.select("geo", F.col("b.mape").alias("mape"), F.explode(z).alias("z")).select(
        "geo", F.col("z.channel").alias("channel"), F.col("z.alpha").alias("alpha"), F.col("z.beta").alias("beta"),
        F.col("z.coef").alias("coef"), "mape")


def _contributions(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("week")
    y, spend, ctrl = _mix_arrays(pdf)
    alphas, betas, coefs = (np.array(pdf[c].iloc[0], float) for c in ("alphas", "betas", "coefs"))
    sat = _mix_terms(spend, alphas[None], betas[None])[0]
    design = np.column_stack([np.ones(len(y)), sat, ctrl])
    fitted = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    parts = sat * coefs
    parts = np.column_stack([parts, fitted - parts.sum(axis=1)])
    names = [*CHANNELS, "baseline"]
    return pd.DataFrame({
        "geo": pdf["geo"].iloc[0], "week": np.repeat(pdf["week"].to_numpy(), len(names)), "component": names * len(y),
        "contribution": parts.ravel(), "fitted": np.repeat(fitted, len(names)),
        "spend": np.column_stack([spend, np.full(len(y), np.nan)]).ravel()})


def media_sales_contributions(spark: SparkSession, data_dir: str, budget: int = 2500, seed: int = 42) -> DataFrame:
    """Weekly sales per market, split into what each channel brought under the fitted mix and a baseline.

    A group is one market's weeks.  Totals per market and component are written with the return on spend.
    """
    best = media_mix_search(spark, data_dir, budget, seed).groupBy("geo").agg(F.map_from_entries(F.collect_list(F.struct(
        "channel", F.struct("alpha", "beta", "coef")))).alias("fit")).select("geo", *(
            F.array(*(F.col("fit")[c][field] for c in CHANNELS)).alias(f"{field}s") for field in ("alpha", "beta", "coef")))
    parts = saved_table(spark, _mix_panel(spark, data_dir).join(best, "geo").groupBy("geo").applyInPandas(
        _contributions, "geo string, week date, component string, contribution double, fitted double, spend double"))
    totals = parts.groupBy("geo", "component").agg(
        F.sum("contribution").alias("contribution"), F.sum(F.nanvl("spend", F.lit(None))).alias("spend"))
    totals.withColumn("return_on_spend", F.try_divide("contribution", "spend")).write.mode("overwrite").parquet(
        output_path(spark, "media_sales_contributions", dataset_tag(data_dir), "totals"))
    return parts.select("geo", "week", "component", "contribution", F.try_divide("contribution", "fitted").alias("share"))


def channel_returns(p: DataFrame, beta: float = 0.5, alpha: float = 0.5, replicates: int = 200, seed: int = 42,
                    level: float = 0.9) -> DataFrame:
    """Incremental sales, return, marginal return and cost per incremental sale of each channel over all markets.

    Sales per head are regressed on spend per head after carry-over ``beta`` and saturation ``alpha``, controls and
    a level for each market.  Intervals come from drawing quarters of markets again: their sums are computed once,
    and every replicate only weighs these sums with Poisson counts hashed from the seed, market and quarter.
    The marginal return is that of the next unit of spend when all weeks grow in proportion.
    """
    heads = p.select("geo", "week", "population", (F.col("sales") / F.col("population")).alias("y"), *CONTROLS,
                     *((F.col(f"spend_{c}") / F.col("population")).alias(f"spend_{c}") for c in CHANNELS))
    carried = adstock_long(heads, beta, alpha).groupBy("geo", "week").agg(
        *(F.max(F.when(F.col("channel") == c, F.col("saturated"))).alias(c) for c in CHANNELS))
    terms = [*CHANNELS, *CONTROLS]
    rows = heads.where(F.col("y").isNotNull()).drop(*(f"spend_{c}" for c in CHANNELS)).join(carried, ["geo", "week"])
    # Subtracting each market's means leaves the slopes that a level for each market would give.
    means = rows.groupBy("geo").agg(*(F.avg(c).alias(f"mean_{c}") for c in ["y", *terms]))
    centred = rows.join(means, "geo").select("geo", F.floor(F.unix_date("week") / 91).alias("quarter"), *(
        (F.col(c) - F.col(f"mean_{c}")).alias(c) for c in ["y", *terms]))
    sums = saved_table(p.sparkSession, normal_equation_sums(centred, "y", terms, ["geo", "quarter"], intercept=False))

    # Counts of a Poisson variable with mean 1: a uniform hash against its cumulative probabilities.
    uniform = F.pmod(F.xxhash64(F.lit(seed), "replicate", "geo", "quarter"), F.lit(2**40)) / float(2**40)
    steps = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)]).tolist()
    drawn = sum(((uniform >= s).cast("int") for s in steps), F.lit(0))
    weight = F.when(F.col("replicate") == 0, 1).otherwise(drawn)
    weighed = sums.withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates)))).withColumn("w", weight)
    size = len(terms)
    systems = weighed.where("w > 0").groupBy("replicate").agg(
        F.array(*(F.sum(F.col("w") * F.col("xtx")[i]) for i in range(size * size))).alias("xtx"),
        F.array(*(F.sum(F.col("w") * F.col("xty")[i]) for i in range(size))).alias("xty"))

    def solve(batches):
        for pdf in batches:
            slopes = []
            for xtx, xty in zip(pdf["xtx"], pdf["xty"], strict=True):
                scale = np.sqrt(np.diag(np.reshape(xtx, (size, size))))
                scale[scale == 0] = 1
                slopes.append((np.linalg.pinv(np.reshape(xtx, (size, size)) / np.outer(scale, scale), rcond=1e-10, hermitian=True)
                               @ (xty / scale) / scale)[:len(CHANNELS)])
            yield pd.DataFrame({"replicate": np.repeat(pdf["replicate"], len(CHANNELS)), "channel": CHANNELS * len(pdf),
                                "slope": np.concatenate(slopes)})

    totals = adstock_long(heads, beta, alpha).join(p.select("geo", "week", "population"), ["geo", "week"]).groupBy("channel").agg(
        F.sum(F.col("spend") * F.col("population")).alias("spend"), F.sum(F.col("saturated") * F.col("population")).alias("effect"))
    each = systems.mapInPandas(solve, "replicate int, channel string, slope double").join(totals, "channel").select(
        "replicate", "channel", "spend", (F.col("slope") * F.col("effect")).alias("incremental_sales"))
    tails = F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2))
    resampled = F.when(F.col("replicate") > 0, F.col("incremental_sales"))
    whole = F.max(F.when(F.col("replicate") == 0, F.col("incremental_sales")))
    out = each.groupBy("channel").agg(F.first("spend").alias("spend"), whole.alias("incremental_sales"),
                                      F.percentile(resampled, tails).alias("range"))
    low, high = F.col("range")[0], F.col("range")[1]
    roi = F.try_divide("incremental_sales", "spend")
    return out.select("channel", "spend", "incremental_sales", low.alias("incremental_low"), high.alias("incremental_high"),
                      roi.alias("roi"), F.try_divide(low, F.col("spend")).alias("roi_low"),
                      F.try_divide(high, F.col("spend")).alias("roi_high"), (alpha * roi).alias("marginal_roi"),
                      # Spend that brings no sales has no cost per sale.
                      F.when(F.col("incremental_sales") > 0, F.col("spend") / F.col("incremental_sales")).alias("cost_per_sale"),
                      F.when(high > 0, F.col("spend") / high).alias("cost_low"),
                      F.when(low > 0, F.col("spend") / low).alias("cost_high"))


def media_geo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each channel brought across all markets for its spend, with bootstrap intervals."""
    return channel_returns(panel(spark, data_dir))
