"""Statistics operators: keyed least squares, correlation, ordered prefix sums.

Least squares is solved from sufficient statistics: one aggregate per key
collects ``n``, ``X'X``, ``X'y`` and ``y'y`` (map-side combined, so a hot key
costs no more than a cold one), and the small per-key system is solved with
NumPy in ``applyInPandas`` over the aggregated table (one row per key).
Residual mean and variance follow from the same sums, so no second pass over
the data is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.distributions import f_upper_p_np, t_two_sided_p_np
from tessera.sources.tables import saved_table


def _terms(xs: Sequence[Column | str], intercept: bool) -> list[Column]:
    cols = [F.col(x) if isinstance(x, str) else x for x in xs]
    cols = [c.cast("double") for c in cols]
    return ([F.lit(1.0)] if intercept else []) + cols


def normal_equation_sums(df: DataFrame, y: str | Column, xs: Sequence[Column | str], keys: Sequence[str] = (),
                         intercept: bool = True) -> DataFrame:
    """Per key: ``n``, ``xtx`` (row-major array), ``xty`` (array), ``yty`` over complete rows."""
    terms = _terms(xs, intercept)
    yc = (F.col(y) if isinstance(y, str) else y).cast("double")
    complete = yc.isNotNull()
    for t in terms:
        complete = complete & t.isNotNull()
    p = len(terms)
    row = df.select(*keys, F.when(complete, F.array(*terms)).alias("_x"), F.when(complete, yc).alias("_y")).filter(
        F.col("_y").isNotNull())
    xtx = [F.sum(F.col("_x")[i] * F.col("_x")[j]).alias(f"_a{i}_{j}") for i in range(p) for j in range(i, p)]
    xty = [F.sum(F.col("_x")[i] * F.col("_y")).alias(f"_b{i}") for i in range(p)]
    agg = row.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *xtx, *xty,
                                 F.sum(F.col("_y") * F.col("_y")).alias("yty"), F.sum("_y").alias("sy"))
    full = [F.col(f"_a{min(i, j)}_{max(i, j)}") for i in range(p) for j in range(p)]
    return agg.select(*keys, "n", F.array(*full).alias("xtx"), F.array(*[F.col(f"_b{i}") for i in range(p)]).alias(
        "xty"), "yty", "sy")


def solve_ols(n: int, xtx: np.ndarray, xty: np.ndarray, yty: float, sy: float, intercept: bool = True) -> dict:
    """Coefficients, classical standard errors, t, p, R², adjusted R², F and residual moments."""
    p = len(xty)
    out = {"n": n, "coef": np.full(p, np.nan), "se": np.full(p, np.nan), "t": np.full(p, np.nan),
           "p": np.full(p, np.nan), "r2": np.nan, "adj_r2": np.nan, "f": np.nan, "resid_mean": np.nan,
           "resid_std": np.nan, "ok": False}
    if n < p or n == 0:
        return out
    d = np.sqrt(np.abs(np.diag(xtx)))
    if np.any(d == 0):
        return out
    # Rank on the scale-free matrix, so columns of very different magnitude do not look singular.
    if np.linalg.matrix_rank(xtx / np.outer(d, d), tol=1e-10) < p:
        return out
    b = np.linalg.solve(xtx, xty)
    sse = float(yty - 2 * b @ xty + b @ xtx @ b)
    sse = max(sse, 0.0)
    ybar = sy / n
    sst = float(yty - n * ybar * ybar)
    dof = n - p
    out.update(coef=b, ok=True)
    if dof > 0:
        s2 = sse / dof
        cov = s2 * np.linalg.inv(xtx)
        se = np.sqrt(np.maximum(np.diag(cov), 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            t = b / se
        out.update(se=se, t=t, p=t_two_sided_p_np(t, np.full(p, float(dof))))
    if sst > 0:
        r2 = 1 - sse / sst
        k = p - 1 if intercept else p
        out["r2"] = r2
        if dof > 0:
            out["adj_r2"] = 1 - (1 - r2) * (n - 1) / dof
            if k > 0 and r2 < 1:
                out["f"] = (r2 / k) / ((1 - r2) / dof)
    # Residual mean and population std from the same sums (X'e = 0 when an intercept is fitted).
    if intercept:
        # The intercept row of X'X holds n and the column sums, so sum(e) = sum(y) - b . X'X[0].
        out["resid_mean"] = (sy - float(b @ xtx[0])) / n
    out["resid_std"] = float(np.sqrt(max(sse / n - (out["resid_mean"] if intercept else 0.0) ** 2, 0.0)))
    return out


def keyed_ols(df: DataFrame, y: str | Column, xs: Sequence[Column | str], names: Sequence[str],
              keys: Sequence[str] = (), intercept: bool = True) -> DataFrame:
    """OLS per key; one row per key and term with coefficient table and fit statistics."""
    sums = normal_equation_sums(df, y, xs, keys, intercept)
    term_names = (["const"] if intercept else []) + list(names)
    key_types = {f.name: f.dataType.simpleString() for f in sums.schema.fields if f.name in keys}
    schema = ", ".join([f"{k} {key_types[k]}" for k in keys] + [
        "term string", "coef double", "std_err double", "t_value double", "p_value double", "n bigint",
        "r2 double", "adj_r2 double", "f_stat double", "resid_mean double", "resid_std double"])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            p = len(r["xty"])
            res = solve_ols(int(r["n"]), np.array(r["xtx"], float).reshape(p, p), np.array(r["xty"], float),
                            float(r["yty"]), float(r["sy"]), intercept)
            for i, name in enumerate(term_names):
                rows.append({**{k: r[k] for k in keys}, "term": name, "coef": res["coef"][i],
                             "std_err": res["se"][i], "t_value": res["t"][i], "p_value": res["p"][i],
                             "n": int(r["n"]), "r2": res["r2"], "adj_r2": res["adj_r2"], "f_stat": res["f"],
                             "resid_mean": res["resid_mean"], "resid_std": res["resid_std"]})
        cols = [*keys, "term", "coef", "std_err", "t_value", "p_value", "n", "r2", "adj_r2", "f_stat",
                "resid_mean", "resid_std"]
        return pd.DataFrame(rows, columns=cols)

    grouped = sums.groupBy(*keys) if keys else sums.groupBy(F.lit(1).alias("_all"))
    if not keys:
        sums = sums.withColumn("_all", F.lit(1))
        return sums.groupBy("_all").applyInPandas(lambda pdf: solve(pdf.drop(columns=["_all"])), schema)
    return grouped.applyInPandas(solve, schema)


def pearson_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair, with the pair's row count.

    r is null when fewer than 2 rows or a column is constant on the pair's rows.
    """
    aggs = []
    for a in cols:
        for b in cols:
            xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [F.regr_count(xa, xb).alias(f"n|{a}|{b}"),
                     F.try_divide(F.regr_sxy(xa, xb), F.sqrt(F.regr_sxx(xa, xb) * F.regr_syy(xa, xb))).alias(
                         f"r|{a}|{b}")]
    wide = df.agg(*aggs)
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                         F.col(f"`n|{a}|{b}`").alias("n"), F.col(f"`r|{a}|{b}`").alias("r"))
                                for a in cols for b in cols])).alias("_p")
    out = wide.select(pairs).select("_p.*")
    r = F.when((F.col("n") >= 2) & ~F.isnan("r"), F.col("r"))
    return out.select("col_a", "col_b", F.col("n").cast("bigint").alias("n"), r.alias("r"))


def ordered_prefix(df: DataFrame, keys: Sequence[str], order: str, sums: Sequence[str],
                   descending: bool = False) -> DataFrame:
    """Running (inclusive) sums of ``sums`` along ``order`` within each key, plus the next order value.

    ``df`` holds one row per key and order value.  Rows are range-partitioned
    and stored once, since another evaluation could draw other range bounds; each partition's totals (a table of partitions x keys) give the
    offsets, so no single task sees a whole key.  Adds ``cum_<col>`` and
    ``next_<order>`` (null for the last value of a key).
    """
    o = F.col(order)
    sort_col = (-o) if descending else o
    d = saved_table(df.sparkSession, df.withColumn("_o", sort_col).repartitionByRange(*keys, "_o")
                    .withColumn("_pid", F.spark_partition_id()))
    tot = d.groupBy(*keys, "_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums], F.min("_o").alias("_first"))
    wk = Window.partitionBy(*keys).orderBy("_pid")
    prev = wk.rowsBetween(Window.unboundedPreceding, -1)
    tot = tot.select(*keys, "_pid", *[F.coalesce(F.sum(f"_t_{c}").over(prev), F.lit(0)).alias(f"_off_{c}")
                                      for c in sums], F.lead("_first").over(wk).alias("_next_first"))
    wp = Window.partitionBy(*keys, "_pid").orderBy("_o")
    run = Window.partitionBy(*keys, "_pid").orderBy("_o").rowsBetween(Window.unboundedPreceding, 0)
    local = d.select("*", *[F.sum(c).over(run).alias(f"_run_{c}") for c in sums],
                     F.lead("_o").over(wp).alias("_next_local"))
    joined = local.join(tot, [*keys, "_pid"])
    nxt = F.coalesce(F.col("_next_local"), F.col("_next_first"))
    return joined.select(*df.columns, *[(F.col(f"_run_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sums],
                         ((-nxt) if descending else nxt).alias(f"next_{order}"))
