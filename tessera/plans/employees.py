"""Salary-survey jobs: keyed feature table, descriptive statistics, regression and classification.

Input table ``employees``: a raw survey with numbers typed as text, repeated
ids and sparse columns.  ``feature_table`` cleans it; every other job starts
from that table.  Salary is the regression target, ``is_manager`` the class.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterable
from functools import partial, reduce
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, NaiveBayes, RandomForestClassifier)
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.distributions import normal_cdf, normal_ppf
from tessera.functions.numbers import parse_truncated_int
from tessera.operators.clean import inside_fences, null_profile, sparse_columns
from tessera.operators.distances import nearest_to
from tessera.operators.features import frequency_codes, sample_skewness
from tessera.operators.timeseries import join_keys
from tessera.operators.stats import keyed_ols, normal_equation_sums, ordered_prefix, pearson_pairs, solve_ols
from tessera.sources.files import write_csv
from tessera.sources.tables import dataset_tag, output_path, read_table, saved_table

NUMERIC = ["age", "experience", "is_manager", "salary"]
TEXT = ["gender", "education", "country", "department"]
# Education levels in ascending order for the ordinal feature (case and spaces ignored).
EDUCATION_ORDER = {"high school": 1, "bachelor": 2, "master": 3, "phd": 4}


def cast_survey(raw: DataFrame) -> DataFrame:
    """Numbers read from text (trimmed, truncated toward zero); salary stays double."""
    return raw.select(
        "id",
        parse_truncated_int("age").alias("age"),
        parse_truncated_int("experience").alias("experience"),
        parse_truncated_int(F.col("is_manager").cast("string")).alias("is_manager"),
        F.col("salary").cast("double").alias("salary"),
        *TEXT,
        *[c for c in raw.columns if c not in ("id", "age", "experience", "is_manager", "salary", *TEXT)],
    )


def build_feature_table(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(features, quarantine, dedup report, null profile) from the raw survey.

    Exact duplicates go first, then columns with more than 60% nulls (one
    aggregate row decides), then ids that still repeat or are null are set
    aside with all their rows.
    """
    typed = cast_survey(raw)
    dedup = typed.distinct()
    report = typed.agg(F.count(F.lit(1)).alias("input_rows")).select(
        "input_rows", (F.col("input_rows") - dedup.agg(F.count(F.lit(1))).scalar()).alias("duplicates_removed"))
    profile = null_profile(dedup)
    drop = sparse_columns(dedup, 60.0)
    kept = dedup.drop(*drop)
    counts = kept.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    bad_ids = counts.filter((F.col("_n") > 1) | F.col("id").isNull()).select("id")
    quarantine = kept.join(bad_ids, kept["id"].eqNullSafe(bad_ids["id"]), "left_semi")
    good = kept.join(bad_ids, kept["id"].eqNullSafe(bad_ids["id"]), "left_anti").filter(F.col("id").isNotNull())
    return good.select("id", *NUMERIC, *TEXT), quarantine, report, profile


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    features, _, _, _ = build_feature_table(read_table(spark, data_dir, "employees"))
    return features


def salary_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate and key the survey; saved as a catalog table and read back."""
    features, quarantine, report, profile = build_feature_table(read_table(spark, data_dir, "employees"))
    report.write.mode("overwrite").parquet(output_path(spark, "salary_feature_table", "dedup_report"))
    profile.write.mode("overwrite").parquet(output_path(spark, "salary_feature_table", "null_profile"))
    quarantine.write.mode("overwrite").parquet(output_path(spark, "salary_feature_table", "quarantine"))
    name = "tessera_salary_features"
    (features.write.mode("overwrite").option("path", output_path(spark, "salary_feature_table", "table"))
     .saveAsTable(name))
    return spark.table(name)


def employee_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: numeric moments and quartiles, or categorical count, unique, top and frequency."""
    ft = feature_table(spark, data_dir)
    num_aggs = []
    for c in NUMERIC:
        x = F.col(c).cast("double")
        q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        num_aggs.append(F.struct(F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
                                 F.stddev_samp(x).alias("std"), F.min(x).alias("min"), q[0].alias("p25"),
                                 q[1].alias("p50"), q[2].alias("p75"), F.max(x).alias("max"),
                                 F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"),
                                 F.lit(None).cast("bigint").alias("freq")).alias(f"_{c}"))
    numeric = ft.agg(*num_aggs).select(F.explode(F.array(*[F.col(f"_{c}") for c in NUMERIC])).alias("s")).select("s.*")
    parts = [numeric]
    for c in TEXT:
        vc = ft.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(vc.agg(
            F.lit(c).alias("column_name"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("count"),
            *[F.lit(None).cast("double").alias(k) for k in ["mean", "std", "min", "p25", "p50", "p75", "max"]],
            F.count(F.lit(1)).cast("bigint").alias("unique"),
            F.min_by(F.col(c), F.struct(-F.col("_n"), F.col(c).cast("binary"))).alias("top"),
            F.max("_n").cast("bigint").alias("freq")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("unique", F.when(F.col("count") > 0, F.col("unique")))


def salary_iqr_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Rows kept inside their department's inclusive salary fences."""
    ft = feature_table(spark, data_dir).select("id", "department", "salary")
    return inside_fences(ft, ["department"], "salary", k).select(
        "id", "department", "salary", "q1", "q3", "lower_fence", "upper_fence")


def salary_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson matrix of the numeric features; strong when |r| > 0.5 off the diagonal."""
    out = pearson_pairs(feature_table(spark, data_dir), NUMERIC)
    return out.withColumn("strong", F.coalesce((F.abs("r") > 0.5) & (F.col("col_a") != F.col("col_b")),
                                               F.lit(False)))


def salary_box_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Box-Cox lambda of salary per department, with skewness before and after.

    The log-likelihood needs only ``sum ln x`` and the first two moments of
    ``x^lambda``, so every candidate lambda is one more pair of sums in the same
    aggregate: a coarse grid, then a fine grid around its best point.  Salaries
    are first divided by the group's geometric mean, which shifts the
    likelihood by a constant and keeps the powers well conditioned.
    """
    ft = feature_table(spark, data_dir).filter(F.col("salary") > 0).select("department", "salary")
    gm = ft.groupBy("department").agg(F.avg(F.log("salary")).alias("_lg"), F.count(F.lit(1)).alias("n"),
                                      F.min("salary").alias("_mn"), F.max("salary").alias("_mx"))
    base = join_keys(ft, gm, ["department"]).select("department", "salary", (F.col("salary") / F.exp("_lg")).alias("_x"))

    def best_on(grid_of: Column, width: int) -> DataFrame:
        # grid_of: per-department array of candidate lambdas (same length ``width``)
        sums = join_keys(base, cand, ["department"]).groupBy("department").agg(
            F.first("_grid").alias("_grid"), F.count(F.lit(1)).alias("_n"),
            *[F.sum(F.pow("_x", F.col("_grid")[i])).alias(f"_s{i}") for i in range(width)],
            *[F.sum(F.pow("_x", 2 * F.col("_grid")[i])).alias(f"_q{i}") for i in range(width)],
            F.sum(F.log("_x")).alias("_sl"), F.sum(F.log("_x") * F.log("_x")).alias("_sl2"))
        lls = []
        for i in range(width):
            lam = F.col("_grid")[i]
            m1 = F.col(f"_s{i}") / F.col("_n")
            m2 = F.col(f"_q{i}") / F.col("_n")
            var_pow = m2 - m1 * m1
            var_log = F.col("_sl2") / F.col("_n") - F.pow(F.col("_sl") / F.col("_n"), 2)
            var = F.when(F.abs(lam) < 1e-12, var_log).otherwise(var_pow / (lam * lam))
            ll = (lam - 1) * F.col("_sl") - F.col("_n") / 2 * F.log(var)
            lls.append(F.struct(F.coalesce(ll, F.lit(float("-inf"))).alias("ll"), (-lam).alias("neg"), lam.alias("lam")))
        return sums.select("department", F.greatest(*lls)["lam"].alias("lam"))

    coarse = [round(-3 + 0.05 * i, 4) for i in range(121)]
    cand = gm.select("department", F.array(*[F.lit(v) for v in coarse]).alias("_grid"))
    first = best_on(None, len(coarse))
    fine = [round(-0.05 + 0.001 * i, 4) for i in range(101)]
    cand = first.select("department", F.array(*[F.col("lam") + F.lit(v) for v in fine]).alias("_grid"))
    final = best_on(None, len(fine))
    y = F.when(F.abs(F.col("lam")) < 1e-12, F.log("_x")).otherwise((F.pow("_x", F.col("lam")) - 1) / F.col("lam"))
    with_l = join_keys(base, final, ["department"]).select("department", "salary", "lam", y.alias("_y"))
    stats = with_l.groupBy("department").agg(
        F.first("lam").alias("lam"), sample_skewness(F.col("salary")).alias("skew_before"),
        sample_skewness(F.col("_y")).alias("skew_after"))
    ok = (F.col("n") >= 3) & (F.col("_mx") > F.col("_mn"))
    return join_keys(gm, stats, ["department"], "left").select(
        "department", F.col("n").cast("bigint").alias("n"), F.when(ok, F.col("lam")).alias("lambda"),
        F.when(ok, F.col("skew_before")).alias("skew_before"), F.when(ok, F.col("skew_after")).alias("skew_after"))


def salary_normal_scores(spark: SparkSession, data_dir: str, low: float = 40000, high: float = 60000) -> DataFrame:
    """Normal fit of salary per department: interval probabilities and 5th/95th percentile cut-offs."""
    ft = feature_table(spark, data_dir).filter(F.col("salary").isNotNull())
    g = ft.groupBy("department").agg(F.count(F.lit(1)).alias("n"), F.avg("salary").alias("mean"),
                                     F.stddev_samp("salary").alias("std"))
    ok = (F.col("n") >= 2) & (F.col("std") > 0)
    zl = (F.lit(low) - F.col("mean")) / F.col("std")
    zh = (F.lit(high) - F.col("mean")) / F.col("std")
    cl, ch = normal_cdf(zl), normal_cdf(zh)
    return g.select(
        "department", "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        F.when(ok, cl).alias("p_below"), F.when(ok, ch - cl).alias("p_between"), F.when(ok, 1 - ch).alias("p_above"),
        F.when(ok, F.col("mean") + F.col("std") * normal_ppf(F.lit(0.05))).alias("cut_p05"),
        F.when(ok, F.col("mean") + F.col("std") * normal_ppf(F.lit(0.95))).alias("cut_p95"))


def salary_ols_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of salary on age, experience and the manager flag with coefficient table and fit statistics."""
    ft = feature_table(spark, data_dir)
    out = keyed_ols(ft, "salary", ["age", "experience", "is_manager"], ["age", "experience", "is_manager"])
    return out


def salary_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIF of each numeric feature regressed on the other three (with intercept)."""
    ft = feature_table(spark, data_dir).dropna(subset=NUMERIC)
    sums = normal_equation_sums(ft, F.lit(0.0), NUMERIC, ()).first()
    p = len(NUMERIC) + 1
    xtx = np.array(sums["xtx"], float).reshape(p, p)
    n = int(sums["n"])
    rows = []
    for j, name in enumerate(NUMERIC):
        idx = [0] + [i + 1 for i in range(len(NUMERIC)) if i != j]
        a = xtx[np.ix_(idx, idx)]
        b = xtx[idx, j + 1]
        res = solve_ols(n, a, b, float(xtx[j + 1, j + 1]), float(xtx[0, j + 1]))
        r2 = res["r2"]
        vif = None if (r2 is None or not np.isfinite(r2) or r2 >= 1) else 1.0 / (1.0 - r2)
        rows.append((name, None if not np.isfinite(r2) else float(r2), vif))
    return spark.createDataFrame(rows, "feature string, r2 double, vif double")


def salary_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of standardised age, experience and salary (eigen-decomposition of 3x3)."""
    cols = ["age", "experience", "salary"]
    ft = feature_table(spark, data_dir).dropna(subset=cols)
    sums = normal_equation_sums(ft, F.lit(0.0), cols, ()).first()
    p = len(cols) + 1
    m = np.array(sums["xtx"], float).reshape(p, p)
    n = float(sums["n"])
    mean = m[0, 1:] / n
    cov = m[1:, 1:] / n - np.outer(mean, mean)
    sd = np.sqrt(np.diag(cov))
    corr = cov / np.outer(sd, sd)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    rows = []
    for i in range(len(cols)):
        v = vecs[:, i]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        rows.append((i + 1, float(vals[i] / vals.sum()), *[float(x) for x in v]))
    return spark.createDataFrame(rows, "component int, explained_variance_ratio double, loading_age double, "
                                       "loading_experience double, loading_salary double")


def employee_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered codes for department and education, and education one-hot (last code dropped)."""
    ft = feature_table(spark, data_dir)
    dc = frequency_codes(ft, "department", "department_code")
    ec = frequency_codes(ft, "education", "education_code")
    # The code table is one row per distinct value; its size rides along as a column.
    ec = ec.withColumn("_n_codes", F.count(F.lit(1)).over(Window.partitionBy()))
    out = join_keys(join_keys(ft, dc, ["department"]), ec, ["education"])
    onehot = F.transform(F.sequence(F.lit(0), F.col("_n_codes") - 2),
                         lambda i: F.when(i == F.col("education_code"), 1).otherwise(0))
    onehot = F.when(F.col("_n_codes") >= 2, onehot).otherwise(F.array().cast("array<int>"))
    return out.select("id", "department", "department_code", "education", "education_code",
                      onehot.alias("education_onehot"))


def split_of(id_col: str | Column, seed: int = 42, test_share: float = 0.2) -> Column:
    """'test' or 'train' as a function of id and seed only (hash bucket of 10,000)."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.when(F.pmod(F.xxhash64(F.lit(seed), c), F.lit(10000)) < int(round(test_share * 10000)), "test").otherwise(
        "train")


def employee_random_split(spark: SparkSession, data_dir: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Seeded train/test label per id, independent of partitioning and of other rows."""
    return feature_table(spark, data_dir).select("id", split_of("id", seed, test_share).alias("split"))


def manager_threshold_metrics(spark: SparkSession, data_dir: str, threshold: float = 60000) -> DataFrame:
    """Confusion counts and class-1 metrics of the rule salary >= threshold."""
    ft = feature_table(spark, data_dir).dropna(subset=["is_manager", "salary"])
    pred = F.col("salary") >= threshold
    y = F.col("is_manager") == 1
    c = ft.agg(F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
               F.count_if(~pred & ~y).alias("tn"), F.count_if(~pred & y).alias("fn"))
    tp, fp, tn, fn = (F.col(x) for x in ["tp", "fp", "tn", "fn"])
    precision = F.try_divide(tp, F.nullif(tp + fp, F.lit(0)))
    recall = F.try_divide(tp, F.nullif(tp + fn, F.lit(0)))
    return c.select("tp", "fp", "tn", "fn",
                    F.try_divide(tp + tn, F.nullif(tp + fp + tn + fn, F.lit(0))).cast("double").alias("accuracy"),
                    precision.cast("double").alias("precision"), recall.cast("double").alias("recall"),
                    F.try_divide(2 * tp, F.nullif(2 * tp + fp + fn, F.lit(0))).cast("double").alias("f1"))


def manager_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per distinct salary (descending) and the Mann-Whitney AUC on every row.

    Per-salary class counts are cumulated by a range-partitioned prefix sum,
    so no task holds all distinct salaries.
    """
    ft = feature_table(spark, data_dir).dropna(subset=["is_manager", "salary"])
    per = ft.groupBy("salary").agg(F.count_if(F.col("is_manager") == 1).alias("pos"),
                                   F.count_if(F.col("is_manager") != 1).alias("neg")).withColumn("_k", F.lit(0))
    cum = ordered_prefix(per, ["_k"], "salary", ["pos", "neg"], descending=True)
    totals = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    P, N = totals.select("P").scalar(), totals.select("N").scalar()
    # A positive at salary s beats every negative below s and ties half of those at s.
    below = N - F.col("cum_neg")
    auc = cum.agg(F.sum(F.col("pos") * (below + 0.5 * F.col("neg")))).scalar() / (P * N)
    ok_p, ok_n = P > 0, N > 0
    return cum.select(F.col("salary").alias("threshold"),
                      F.when(ok_p, F.col("cum_pos") / P).alias("tpr"),
                      F.when(ok_n, F.col("cum_neg") / N).alias("fpr"),
                      F.when(ok_p & ok_n, auc).alias("auc"))


def gini_candidates(df: DataFrame, label: str, features: list[str], weight: Column | None = None) -> DataFrame:
    """Every midpoint threshold of every feature with weighted child sizes, impurities and gain."""
    w = weight if weight is not None else F.lit(1.0)
    long = df.select(label, w.alias("_w"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("_f")
                     ).select(label, "_w", "_f.*").filter(F.col("value").isNotNull())
    per = long.groupBy("feature", "value").agg(
        F.sum(F.when(F.col(label) == 1, F.col("_w")).otherwise(0.0)).alias("w1"),
        F.sum(F.when(F.col(label) != 1, F.col("_w")).otherwise(0.0)).alias("w0"),
        F.count(F.lit(1)).alias("c"))
    cum = ordered_prefix(per, ["feature"], "value", ["w1", "w0", "c"])
    tot = per.groupBy("feature").agg(F.sum("w1").alias("_T1"), F.sum("w0").alias("_T0"), F.sum("c").alias("_Ct"))
    cand = cum.filter(F.col("next_value").isNotNull()).join(tot, "feature")
    l1, l0 = F.col("cum_w1"), F.col("cum_w0")
    r1, r0 = F.col("_T1") - l1, F.col("_T0") - l0
    nl, nr, nt = l1 + l0, r1 + r0, F.col("_T1") + F.col("_T0")

    def gini(a, b, s):
        return F.when(s > 0, 1 - (a / s) * (a / s) - (b / s) * (b / s))

    parent = gini(F.col("_T1"), F.col("_T0"), nt)
    gl, gr = gini(l1, l0, nl), gini(r1, r0, nr)
    return cand.select(
        "feature", ((F.col("value") + F.col("next_value")) / 2).alias("threshold"),
        F.col("cum_c").cast("bigint").alias("n_left"), (F.col("_Ct") - F.col("cum_c")).cast("bigint").alias("n_right"),
        gl.alias("gini_left"), gr.alias("gini_right"),
        (parent - (nl * gl + nr * gr) / nt).alias("gain"),
        l1.alias("left_w1"), l0.alias("left_w0"), r1.alias("right_w1"), r0.alias("right_w0"))


def manager_gini_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every midpoint threshold of age, experience and salary by Gini gain for the manager flag."""
    ft = feature_table(spark, data_dir).filter(F.col("is_manager").isNotNull())
    c = gini_candidates(ft, "is_manager", ["age", "experience", "salary"])
    rank = F.row_number().over(Window.partitionBy("feature").orderBy(F.desc("gain"), "threshold"))
    return c.select("feature", "threshold", "n_left", "n_right", "gini_left", "gini_right", "gain",
                    rank.cast("int").alias("rank"))


def manager_adaboost(spark: SparkSession, data_dir: str, rounds: int = 5, lr: float = 1.0) -> DataFrame:
    """Boosted decision stumps: weighted-Gini stump, error and alpha per round.

    Row weights are an expression of the stumps chosen so far
    (``exp(sum alpha_r * wrong_r)``, normalisation cancels in every share), so
    each round is one aggregate over the data and only the stump reaches the driver.
    """
    feats = ["age", "experience", "salary"]
    ft = feature_table(spark, data_dir).dropna(subset=["is_manager", *feats]).select("is_manager", *feats).cache()
    order = {f: i for i, f in enumerate(feats)}
    stumps = []
    log_w = F.lit(0.0)
    for r in range(1, rounds + 1):
        w = F.exp(log_w)
        cand = gini_candidates(ft, "is_manager", feats, w)
        best = cand.withColumn("_fo", F.create_map(*[x for f, i in order.items() for x in (F.lit(f), F.lit(i))])[
            F.col("feature")]).orderBy(F.desc("gain"), "_fo", "threshold").first()
        if best is None:
            break
        left_class = 1 if best["left_w1"] >= best["left_w0"] else 0
        right_class = 1 if best["right_w1"] >= best["right_w0"] else 0
        pred = F.when(F.col(best["feature"]) <= best["threshold"], left_class).otherwise(right_class)
        wrong = (pred != F.col("is_manager")).cast("double")
        tot = ft.agg(F.sum(w * wrong).alias("e"), F.sum(w).alias("t")).first()
        error = tot["e"] / tot["t"] if tot["t"] else None
        alpha = None
        if error is not None and 0 < error < 0.5:
            alpha = lr * 0.5 * math.log((1 - error) / error)
        stumps.append((r, best["feature"], float(best["threshold"]), left_class, right_class,
                       None if error is None else float(error), alpha))
        if alpha is None:
            break
        log_w = log_w + F.lit(alpha) * wrong
    ft.unpersist()
    return spark.createDataFrame(stumps, "round int, feature string, threshold double, left_class int, "
                                         "right_class int, error double, alpha double")


# --- supervised models -------------------------------------------------------------------------------


def _education_ordinal() -> Column:
    e = F.lower(F.regexp_replace(F.col("education"), r"\s+", " "))
    e = F.trim(e)
    out = F.lit(0)
    for name, code in reversed(list(EDUCATION_ORDER.items())):
        out = F.when(e == name, F.lit(code)).otherwise(out)
    return out.cast("double")


def model_frame(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    ft = feature_table(spark, data_dir)
    return ft.select("*", _education_ordinal().alias("education_ord"), split_of("id", seed).alias("split"))


def feature_stages(categorical: list[str], numeric: list[str]) -> list:
    """Median imputation of numerics, index + one-hot of categoricals, assembly into ``features``."""
    imp = Imputer(inputCols=numeric, outputCols=[f"{c}_imp" for c in numeric], strategy="median")
    idx = StringIndexer(inputCols=categorical, outputCols=[f"{c}_idx" for c in categorical], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_oh" for c in categorical],
                        handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_imp" for c in numeric] + [f"{c}_oh" for c in categorical],
                          outputCol="features")
    return [imp, idx, ohe, asm]


REG_NUMERIC = ["age", "experience", "is_manager", "education_ord"]
REG_CATEGORICAL = ["gender", "country", "department"]


def _regressors(seed: int) -> dict:
    return {
        "linear": LinearRegression(labelCol="salary", regParam=0.0),
        "ridge": LinearRegression(labelCol="salary", regParam=1.0, elasticNetParam=0.0),
        "lasso": LinearRegression(labelCol="salary", regParam=1.0, elasticNetParam=1.0),
        "tree": DecisionTreeRegressor(labelCol="salary", seed=seed, maxDepth=8),
        "forest": RandomForestRegressor(labelCol="salary", numTrees=100, seed=seed, maxDepth=8),
        "boosting": GBTRegressor(labelCol="salary", maxIter=50, seed=seed, maxDepth=5),
    }


def _cast_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) if c in cols else F.col(c) for c in df.columns])


def regression_metrics(pred: DataFrame, y: str = "salary", p: str = "prediction") -> Column:
    e = F.col(y) - F.col(p)
    return F.struct(
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
        (1 - F.sum(e * e) / (F.sum(F.pow(F.col(y), 2)) - F.pow(F.sum(y), 2) / F.count(y))).alias("r2"),
        (100 * F.avg(F.when(F.col(y) != 0, F.abs(e) / F.abs(F.col(y))))).alias("mape"))


def _prepared(spark: SparkSession, data_dir: str, seed: int):
    # Preparation reads the rows several times, and the feature table is dear to build.
    mf = saved_table(spark, _cast_numeric(model_frame(spark, data_dir, seed).filter(F.col("salary").isNotNull()), REG_NUMERIC))
    train, test = mf.filter(F.col("split") == "train"), mf.filter(F.col("split") == "test")
    prep = Pipeline(stages=feature_stages(REG_CATEGORICAL, REG_NUMERIC)).fit(train)
    return prep, prep.transform(train).cache(), prep.transform(test).cache()


def _leaderboard(spark: SparkSession, data_dir: str, seed: int) -> tuple[DataFrame, PipelineModel]:
    """The ranked models, and the best one with its preparation."""
    prep, train, test = _prepared(spark, data_dir, seed)

    def fitted(named: tuple) -> tuple:
        name, est = named
        model = est.fit(train)
        model.write().overwrite().save(output_path(spark, "salary_models", name))
        m = model.transform(test).agg(regression_metrics(test).alias("m")).first()["m"]
        return model, (name, float(m["rmse"]), float(m["mae"]), float(m["r2"]), float(m["mape"]))

    found = at_once(spark, fitted, _regressors(seed).items(), 3)
    models, rows = {r[0]: model for model, r in found}, [r for _, r in found]
    prep.write().overwrite().save(output_path(spark, "salary_models", "_preparation"))
    rows.sort(key=lambda r: (r[1], r[0]))
    ranked = [(*r, i + 1) for i, r in enumerate(rows)]
    out = spark.createDataFrame(ranked, "model string, rmse double, mae double, r2 double, mape double, rank int")
    run = out.withColumn("run_at", F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))).withColumn(
        "params", F.lit(f"seed={seed};test_share=0.2"))
    run.write.mode("append").parquet(output_path(spark, "salary_model_leaderboard", "runs"))
    train.unpersist()
    test.unpersist()
    return out, PipelineModel(stages=[*prep.stages, models[rows[0][0]]])


def salary_model_leaderboard(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fit six regressors on one prepared feature set and rank them by held-out RMSE.

    Feature preparation is fitted once on train rows; each model is saved and
    one row per model is appended to a persistent run table.
    """
    return _leaderboard(spark, data_dir, seed)[0]


def salary_tree_regressors(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Held-out predictions of a tree, a 100-tree forest and 50-round boosting."""
    _, train, test = _prepared(spark, data_dir, seed)
    regs = _regressors(seed)
    parts = []
    for name, key in [("tree", "tree"), ("forest", "forest"), ("boosting", "boosting")]:
        parts.append(regs[key].fit(train).transform(test).select(
            F.lit(name).alias("model"), "id", F.col("salary").alias("actual"), "prediction"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def salary_linear_models(spark: SparkSession, data_dir: str, reg: float = 1.0) -> DataFrame:
    """Linear, ridge and lasso coefficients on raw-scale features with an unpenalised intercept."""
    cols = ["age", "experience", "is_manager"]
    ft = _cast_numeric(feature_table(spark, data_dir).dropna(subset=["salary", *cols]), cols)
    sums = normal_equation_sums(ft, "salary", cols).first()
    if sums is None:
        return spark.createDataFrame([], "model string, term string, coef double")
    xtx, xty = np.array(sums["xtx"]).reshape(len(cols) + 1, -1) / sums["n"], np.array(sums["xty"]) / sums["n"]
    # The penalty reg / 2 times the squared norm adds reg to the diagonal, but for the intercept.
    penalty = np.diag([0.0] + [reg] * len(cols))
    fits = {"linear": np.linalg.lstsq(xtx, xty)[0], "ridge": np.linalg.lstsq(xtx + penalty, xty)[0]}
    lasso = LinearRegression(labelCol="salary", regParam=reg, elasticNetParam=1.0, standardization=False, maxIter=1000,
                             tol=1e-10).fit(VectorAssembler(inputCols=cols, outputCol="features").transform(ft))
    fits["lasso"] = [lasso.intercept, *lasso.coefficients]
    return spark.createDataFrame([(model, term, float(v)) for model, coefs in fits.items()
                                  for term, v in zip(["intercept", *cols], coefs, strict=True)],
                                 "model string, term string, coef double")


def salary_cross_validate(spark: SparkSession, data_dir: str, seed: int = 42, folds: int = 5) -> DataFrame:
    """Five-fold RMSE of a random forest on train rows; preparation refitted inside each fold."""
    mf = _cast_numeric(model_frame(spark, data_dir, seed).filter(F.col("salary").isNotNull()), REG_NUMERIC)
    train = saved_table(spark, mf.filter(F.col("split") == "train").withColumn("fold", _fold_of(seed, folds)))

    def scored(k: int) -> tuple[int, int, float]:
        fit_part, score_part = train.filter(F.col("fold") != k), train.filter(F.col("fold") == k)
        pipe = Pipeline(stages=feature_stages(REG_CATEGORICAL, REG_NUMERIC) + [
            RandomForestRegressor(labelCol="salary", numTrees=100, seed=seed, maxDepth=8)])
        pred = pipe.fit(fit_part).transform(score_part)
        m = pred.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.pow(F.col("salary") - F.col("prediction"), 2)))
                     .alias("rmse")).first()
        return k, int(m["n"]), float(m["rmse"])

    rows = at_once(spark, scored, range(1, folds + 1), folds)
    rows.append((0, sum(r[1] for r in rows), float(np.mean([r[2] for r in rows]))))
    return spark.createDataFrame(rows, "fold int, n_rows bigint, rmse double")


def _fold_of(seed: int, folds: int) -> Column:
    """Fold 1 to ``folds`` as a function of id and seed."""
    return (F.pmod(F.xxhash64(F.lit(seed + 1), F.col("id")), F.lit(folds)) + 1).cast("int")


def at_once(spark: SparkSession, work: Callable, arguments: Iterable, parallelism: int) -> list:
    """Results of ``work`` for each argument, its Spark jobs being submitted from several threads.

    Each call is wrapped on its own, since threads that share one set of local properties overwrite each other's.
    """
    calls = [inheritable_thread_target(spark)(partial(work, x)) for x in arguments]
    with ThreadPool(parallelism) as pool:
        return pool.map(lambda call: call(), calls)


def salary_tune(spark: SparkSession, data_dir: str, seed: int = 42, trials: int = 10, rounds: int = 10, folds: int = 5,
                parallelism: int = 8) -> DataFrame:
    """Grid and seeded random search of boosted-tree depth and step size by cross-validated RMSE; the best is refitted.

    Preparation is fitted once per fold on its training part, as it doesn't depend on the candidate.  ``rounds`` trees are
    boosted each time; ``parallelism`` fits are submitted to Spark at once.
    """
    draw = np.random.default_rng(seed)
    candidates = [("grid", depth, step) for depth in (3, 5, 7) for step in (0.05, 0.1, 0.3)]
    candidates += [("random", int(draw.integers(2, 9)), float(draw.uniform(0.01, 0.5))) for _ in range(trials)]

    def rmse(train: DataFrame, test: DataFrame, candidate: tuple) -> float:
        model = GBTRegressor(labelCol="salary", maxIter=rounds, maxDepth=candidate[1], stepSize=candidate[2], seed=seed).fit(train)
        return model.transform(test).agg(F.sqrt(F.avg(F.pow(F.col("salary") - F.col("prediction"), 2)))).first()[0]

    mf = _cast_numeric(model_frame(spark, data_dir, seed).filter(F.col("salary").isNotNull()), REG_NUMERIC)
    mf = saved_table(spark, mf.withColumn("fold", F.when(F.col("split") == "train", _fold_of(seed, folds)).otherwise(0)))
    known = mf.where("fold > 0")

    def prepared(fit_part: DataFrame, score_part: DataFrame) -> list[DataFrame]:
        prep = Pipeline(stages=feature_stages(REG_CATEGORICAL, REG_NUMERIC)).fit(fit_part)
        return [prep.transform(part).select("salary", "features").cache() for part in (fit_part, score_part)]

    errors = np.zeros((folds, len(candidates)))
    for fold in range(1, folds + 1):
        parts = prepared(known.where(F.col("fold") != fold), known.where(F.col("fold") == fold))
        errors[fold - 1] = at_once(spark, partial(rmse, *parts), candidates, parallelism)
        for part in parts:
            part.unpersist()
    means = errors.mean(axis=0)
    best = int(np.argmin(means))
    parts = prepared(known, mf.where("fold = 0"))
    test_rmse = rmse(*parts, candidates[best])
    for part in parts:
        part.unpersist()
    return spark.createDataFrame([(*c, float(e), i == best, test_rmse if i == best else None)
                                  for i, (c, e) in enumerate(zip(candidates, means, strict=True))],
                                 "source string, max_depth int, step_size double, cv_rmse double, chosen boolean, test_rmse double")


def salary_batch_score(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Save the best leaderboard model with its preparation, reload it, score everyone and export CSV."""
    _, full = _leaderboard(spark, data_dir, seed)
    path = output_path(spark, "salary_batch_score", "model")
    full.write().overwrite().save(path)
    schema_path = output_path(spark, "salary_batch_score", "input_schema")
    spark.createDataFrame([(model_frame(spark, data_dir, seed).schema.json(),)], "schema string").write.mode(
        "overwrite").json(schema_path)
    reloaded = PipelineModel.load(path)
    everyone = _cast_numeric(model_frame(spark, data_dir, seed), REG_NUMERIC)
    out = reloaded.transform(everyone).select("id", "prediction")
    write_csv(out, output_path(spark, "salary_batch_score", "predictions"))
    return out


CLS_NUMERIC = ["age", "experience", "salary", "education_ord"]


def _classification_data(spark: SparkSession, data_dir: str, seed: int = 42):
    mf = model_frame(spark, data_dir, seed).filter(F.col("is_manager").isNotNull())
    mf = _cast_numeric(mf, CLS_NUMERIC).withColumn("label", F.col("is_manager").cast("double"))
    train, test = mf.filter(F.col("split") == "train"), mf.filter(F.col("split") == "test")
    prep = Pipeline(stages=feature_stages(["department"], CLS_NUMERIC)).fit(train)
    return prep.transform(train).cache(), prep.transform(test).cache()


def _prob1(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def manager_tree_classifiers(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Held-out labels and class-1 scores of an entropy tree (depth 3), a forest and boosted trees."""
    train, test = _classification_data(spark, data_dir, seed)
    models = {"tree": DecisionTreeClassifier(impurity="entropy", maxDepth=3, seed=seed),
              "forest": RandomForestClassifier(numTrees=100, seed=seed),
              "boosting": GBTClassifier(maxIter=50, seed=seed)}
    parts = []
    for name, est in models.items():
        pred = est.fit(train).transform(test)
        parts.append(pred.select(F.lit(name).alias("model"), "id", F.col("is_manager").cast("int").alias("label"),
                                 _prob1().alias("score"), (_prob1() >= 0.5).cast("int").alias("prediction")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _standardised(spark: SparkSession, data_dir: str, seed: int = 42):
    """Age, experience, salary standardised by train mean and population std; null rows left out."""
    cols = ["age", "experience", "salary"]
    mf = model_frame(spark, data_dir, seed).dropna(subset=["is_manager", *cols])
    train = mf.filter(F.col("split") == "train")
    mom = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
                    ).first()
    z = [((F.col(c) - mom[f"m_{c}"]) / mom[f"s_{c}"]).alias(f"z_{c}") for c in cols]
    mf = mf.select("id", "split", F.col("is_manager").cast("int").alias("label"), *z)
    mf = VectorAssembler(inputCols=[f"z_{c}" for c in cols], outputCol="features").transform(mf).withColumn(
        "y", F.col("label").cast("double"))
    return mf.filter(F.col("split") == "train"), mf.filter(F.col("split") == "test")


def manager_logistic(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """L2 logistic regression (strength 1/n_train) on train-standardised features; held-out scores."""
    train, test = _classification_data(spark, data_dir, seed)
    n = train.count()
    scaler = StandardScaler(inputCol="features", outputCol="zfeatures", withMean=True, withStd=True).fit(train)
    lr = LogisticRegression(featuresCol="zfeatures", regParam=1.0 / max(n, 1), elasticNetParam=0.0,
                            standardization=False, maxIter=200)
    model = lr.fit(scaler.transform(train))
    pred = model.transform(scaler.transform(test))
    return pred.select("id", F.col("is_manager").cast("int").alias("label"), _prob1().alias("score"),
                       (_prob1() >= 0.5).cast("int").alias("prediction"))


def manager_linear_svm(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Linear SVM (hinge loss, squared-norm penalty 0.01) on standardised features; margins and labels."""
    train, test = _standardised(spark, data_dir, seed)
    model = LinearSVC(labelCol="y", regParam=0.01, maxIter=200, standardization=False).fit(train)
    pred = model.transform(test)
    margin = vector_to_array(F.col("rawPrediction"))[1]
    return pred.select("id", "label", margin.alias("margin"), (margin > 0).cast("int").alias("prediction"))


def manager_naive_bayes(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Gaussian naive Bayes from per-class aggregates; posterior of class 1 for held-out rows."""
    cols = ["age", "experience", "salary"]
    mf = model_frame(spark, data_dir, seed).dropna(subset=["is_manager", *cols])
    train = mf.filter(F.col("split") == "train")
    test = mf.filter(F.col("split") == "test")
    eps = 1e-9 * max(train.agg(*[F.var_pop(c).alias(c) for c in cols]).first())
    params = {r["is_manager"]: r for r in train.groupBy("is_manager").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m_{c}") for c in cols],
        *[F.var_pop(c).alias(f"v_{c}") for c in cols]).collect()}
    n_all = sum(r["n"] for r in params.values())

    def loglik(k) -> Column:
        p = params[k]
        ll = F.lit(math.log(p["n"] / n_all))
        for c in cols:
            v = p[f"v_{c}"] + eps
            ll = ll - 0.5 * math.log(2 * math.pi * v) - F.pow(F.col(c) - p[f"m_{c}"], 2) / (2 * v)
        return ll

    if set(params) != {0, 1}:
        only = next(iter(params))
        score = F.lit(1.0 if only == 1 else 0.0)
    else:
        l0, l1 = loglik(0), loglik(1)
        score = 1 / (1 + F.exp(l0 - l1))
    return test.select("id", F.col("is_manager").cast("int").alias("label"), score.alias("score"),
                       (score > 0.5).cast("int").alias("prediction"))


def manager_knn(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Vote of the ``k`` nearest training employees by age, experience and salary, each standardised."""
    train, test = (part.select(F.col("id").alias("vec_id"), vector_to_array("features").alias("v"), "label")
                   for part in _standardised(spark, data_dir, seed))
    near = nearest_to(spark, test.drop("label"), train.drop("label"), k)
    votes = near.join(train.select(F.col("vec_id").alias("near_id"), F.col("label").alias("vote")), "near_id").groupBy("vec_id").agg(
        F.count_if(F.col("vote") == 1).cast("int").alias("votes_1"), F.count("*").alias("n"))
    return test.join(votes, "vec_id").select(F.col("vec_id").alias("id"), "label", "votes_1",
                                             (2 * F.col("votes_1") > F.col("n")).cast("int").alias("prediction"))


def _boosted_stumps(train: DataFrame, rounds: int, seed: int) -> list[tuple[float, DecisionTreeClassificationModel]]:
    """Depth-1 trees fitted on rows weighed by the errors of the earlier ones, each with its say."""
    stumps = []
    weighed = train.withColumn("w", F.lit(1.0))
    for _ in range(rounds):
        stump = DecisionTreeClassifier(maxDepth=1, weightCol="w", seed=seed).fit(weighed)
        wrong = (F.col("guess") != F.col("label")).cast("double")
        scored = stump.setPredictionCol("guess").setProbabilityCol("").setRawPredictionCol("").transform(weighed)
        error = scored.agg(F.sum(F.col("w") * wrong) / F.sum("w")).first()[0]
        # A perfect stump gets a large but finite say; one no better than chance ends the boosting.
        say = 0.5 * math.log((1 - error) / max(error, 1e-10)) if error < 0.5 else 0.0
        if say == 0 and stumps:
            break
        stumps.append((say or 1.0, stump))
        if say == 0 or error == 0:
            break
        # A few stumps are quicker to apply again than to save and read back their weights.
        weighed = scored.withColumn("w", F.col("w") * F.exp(2 * say * wrong)).drop("guess")
    return stumps


def _class_scores(train: DataFrame, rows: DataFrame, seed: int) -> DataFrame:
    """Scores of seven classifiers fitted on ``train`` for ``rows``: ``model``, ``id``, ``score`` (estimated chance of label 1).

    Both hold ``features``, and ``scaled`` with each feature standardised.
    """
    trees = {"tree": DecisionTreeClassifier(impurity="entropy", maxDepth=3, seed=seed),
             "forest": RandomForestClassifier(impurity="entropy", numTrees=3, seed=seed),
             "boosting": GBTClassifier(maxIter=3, maxDepth=3, seed=seed)}
    models = {**trees, "naive_bayes": NaiveBayes(modelType="gaussian"),
              "logistic": LogisticRegression(featuresCol="scaled", regParam=0.01, standardization=False)}
    parts = [est.fit(train).transform(rows).select(F.lit(name).alias("model"), "id", _prob1().alias("score"))
             for name, est in models.items()]

    votes, voted = F.lit(0.0), rows
    stumps = _boosted_stumps(train, 3, seed)
    for i, (say, stump) in enumerate(stumps):
        voted = stump.setPredictionCol(f"vote_{i}").transform(voted)
        votes = votes + say * F.col(f"vote_{i}")
    parts.append(voted.select(F.lit("adaboost").alias("model"), "id", (votes / sum(say for say, _ in stumps)).alias("score")))

    near = nearest_to(train.sparkSession, *(part.select(F.col("id").alias("vec_id"), vector_to_array("scaled").alias("v"))
                                            for part in (rows, train)), 5, same_ids=False)
    parts.append(near.join(train.select(F.col("id").alias("near_id"), "label"), "near_id").groupBy(F.col("vec_id").alias("id")).agg(
        F.avg("label").alias("score")).select(F.lit("knn").alias("model"), "id", "score"))
    return reduce(DataFrame.unionByName, parts)


def rank_classifiers(scores: DataFrame) -> DataFrame:
    """ROC area, accuracies and F1 per ``model`` from ``fold``, ``split``, ``label``, ``score`` and ``predicted``, best area first.

    Rows of fold 0 were scored by the model of all training rows, the others by one that had not seen their fold.
    """
    right = (F.col("label") == F.col("predicted")).cast("double")
    final, test = F.col("fold") == 0, (F.col("fold") == 0) & (F.col("split") == "test")
    hit, miss = F.count_if(test & (F.col("label") + F.col("predicted") == 2)), F.count_if(test & (right == 0))
    cv = scores.where(~final).groupBy("model", "fold").agg(F.avg(right).alias("a")).groupBy("model").agg(F.avg("a").alias("cv_accuracy"))
    rates = scores.groupBy("model").agg(
        F.avg(F.when(final & (F.col("split") == "train"), right)).alias("accuracy_train"), F.avg(F.when(test, right)).alias("accuracy_test"),
        F.try_divide(2 * hit, 2 * hit + miss).alias("f1"))
    counts = scores.where(test).groupBy("model", "score").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                                              F.count_if(F.col("label") == 0).alias("neg"))
    # A positive beats the negatives with lower scores and half of those with its own.
    beaten = F.sum(F.col("pos") * (F.col("cum_neg") - 0.5 * F.col("neg")))
    areas = ordered_prefix(counts, ["model"], "score", ["neg"]).groupBy("model").agg(
        F.try_divide(beaten, (F.sum("pos") * F.sum("neg")).cast("double")).alias("auc"))
    # One row per model.
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc_nulls_last("auc"), "model"))
    return rates.join(areas, "model", "left").join(cv, "model", "left").select(
        "model", "auc", "cv_accuracy", "accuracy_train", "accuracy_test", "f1", rank.alias("rank"))


def manager_model_comparison(spark: SparkSession, data_dir: str, seed: int = 42, folds: int = 5) -> DataFrame:
    """Seven classifiers of the manager flag, fitted on the same rows and ranked by held-out ROC area.

    Accuracy is also cross-validated on the training rows, with preparation and models refitted without each fold.  The
    score and predicted label of every row under each model are written.
    """
    mf = _cast_numeric(model_frame(spark, data_dir, seed).filter(F.col("is_manager").isNotNull()), CLS_NUMERIC)
    mf = saved_table(spark, mf.select("id", "department", *CLS_NUMERIC, "split", F.col("is_manager").cast("double").alias("label"),
                                      _fold_of(seed, folds).alias("part")))
    train = mf.where(F.col("split") == "train")

    def scored(fold: int) -> DataFrame:
        fit_part, rows = (train, mf) if fold == 0 else (train.where(F.col("part") != fold), train.where(F.col("part") == fold))
        prep = Pipeline(stages=[*feature_stages(["department"], CLS_NUMERIC), StandardScaler(
            inputCol="features", outputCol="scaled", withMean=True)]).fit(fit_part)
        fit_part, rows = (saved_table(spark, prep.transform(part).select("id", "label", "features", "scaled")) for part in (fit_part, rows))
        return saved_table(spark, _class_scores(fit_part, rows, seed).withColumn("fold", F.lit(fold)))

    scores = reduce(DataFrame.unionByName, at_once(spark, scored, range(folds + 1), folds + 1))
    scores = saved_table(spark, scores.join(mf.select("id", "split", F.col("label").cast("int").alias("label")), "id").select(
        "fold", "id", "split", "model", "label", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
    scores.write.mode("overwrite").parquet(output_path(spark, "manager_model_comparison", dataset_tag(data_dir), "scores"))
    return rank_classifiers(scores)
