import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tessera.operators.clean import inside_fences
from tessera.operators.stats import keyed_ols
from tessera.plans import employees as E
from tessera.sources.tables import dataset_tag, output_path


def test_iqr_example(spark):
    df = spark.createDataFrame([(i, "d", float(v)) for i, v in enumerate([4, 2, 750, 768, 860, 899, 950, 4000, 3000])],
                               "id long, department string, salary double")
    rows = inside_fences(df, ["department"], "salary").collect()
    assert len(rows) == 5
    r = rows[0]
    assert (r["q1"], r["q3"], r["lower_fence"], r["upper_fence"]) == (750.0, 950.0, 450.0, 1250.0)


def test_gini_example(spark):
    df = spark.createDataFrame([(v, 0) for v in (10, 20, 30)] + [(v, 1) for v in (60, 70, 80)], "x int, y int")
    best = E.gini_candidates(df, "y", ["x"]).orderBy(F.desc("gain")).first()
    assert best["threshold"] == 45.0 and abs(best["gain"] - 0.5) < 1e-12


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 2))
    y = 3 + x @ np.array([2.0, -1.0]) + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    got = {r["term"]: r["coef"] for r in keyed_ols(df, "y", ["a", "b"], ["a", "b"]).collect()}
    want = np.linalg.lstsq(np.column_stack([np.ones(200), x]), y, rcond=None)[0]
    assert np.allclose([got["const"], got["a"], got["b"]], want, rtol=1e-9)


def test_roc_auc_matches_pair_count(spark, sf001):
    rows = E.manager_roc_auc(spark, sf001).collect()
    ft = E.feature_table(spark, sf001).dropna(subset=["is_manager", "salary"]).select("is_manager", "salary").toPandas()
    pos = ft[ft.is_manager == 1].salary.to_numpy()
    neg = ft[ft.is_manager != 1].salary.to_numpy()
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert abs(rows[0]["auc"] - brute) < 1e-12
    assert max(r["tpr"] for r in rows) == 1.0


def test_split_is_stable(spark, sf001):
    a = {r["id"]: r["split"] for r in E.employee_random_split(spark, sf001).collect()}
    ids = spark.createDataFrame([(i,) for i in list(a)[:50]], "id long").repartition(7)
    b = {r["id"]: r["split"] for r in ids.select("id", E.split_of("id").alias("s")).withColumnRenamed("s", "split").collect()}
    assert all(a[i] == b[i] for i in b)


def test_feature_table_keyed(spark, sf001):
    ft = E.salary_feature_table(spark, sf001)
    assert ft.count() == ft.select("id").distinct().count()
    assert "bonus_pct" not in ft.columns and "remote_days" not in ft.columns


def test_pca_ratios_sum_to_one(spark, sf001):
    rows = E.salary_pca(spark, sf001).collect()
    assert abs(sum(r["explained_variance_ratio"] for r in rows) - 1) < 1e-12


def test_ridge_solves_its_normal_equations(spark, sf001):
    fits = {(r["model"], r["term"]): r["coef"] for r in E.salary_linear_models(spark, sf001, reg=1.0).collect()}
    cols = ["age", "experience", "is_manager"]
    rows = E._cast_numeric(E.feature_table(spark, sf001).dropna(subset=["salary", *cols]), cols).select("salary", *cols)
    data = rows.toPandas().astype(float)
    x, y = data[cols] - data[cols].mean(), data["salary"] - data["salary"].mean()
    for model, reg in (("linear", 0.0), ("ridge", 1.0)):
        expected = np.linalg.solve(x.T @ x / len(x) + reg * np.eye(3), x.T @ y / len(x))
        np.testing.assert_allclose([fits[model, c] for c in cols], expected, rtol=1e-6)


def test_nearest_employees_vote(spark, sf001):
    train, test = (p.select("id", "features", "label").toPandas() for p in E._standardised(spark, sf001))
    x, y = (np.stack([f.toArray() for f in p["features"]]) for p in (train, test))
    got = E.manager_knn(spark, sf001).toPandas().set_index("id")
    assert len(got) == len(test)
    for i in range(0, len(test), 25):
        order = np.lexsort((train["id"], np.sqrt(((x - y[i]) ** 2).sum(axis=1)).round(12)))[:5]
        votes = int(train["label"].to_numpy()[order].sum())
        assert tuple(got.loc[test["id"][i], ["votes_1", "prediction"]]) == (votes, int(votes > 2))


def test_search_refits_the_best_candidate(spark, sf001):
    out = E.salary_tune(spark, sf001, trials=2, rounds=3, folds=2).toPandas()
    assert list(out.source) == ["grid"] * 9 + ["random"] * 2 and (out.cv_rmse > 0).all()
    assert out.index[out.chosen].tolist() == [out.cv_rmse.idxmin()] == out.index[out.test_rmse.notna()].tolist()
    again = E.salary_tune(spark, sf001, trials=2, rounds=3, folds=2).toPandas()
    assert (again.step_size == out.step_size).all() and again.chosen.equals(out.chosen)


def test_classifier_ranks_follow_from_scores(spark):
    """Invented scores: one model with a tie between a positive and a negative, one without test rows of label 1."""
    rows = [("a", 0, "test", 1, 0.9), ("a", 0, "test", 0, 0.5), ("a", 0, "test", 1, 0.5), ("a", 0, "test", 0, 0.1),
            ("a", 0, "train", 1, 0.2), ("a", 1, "train", 1, 0.7), ("a", 2, "train", 0, 0.8), ("b", 0, "test", 0, 0.3)]
    scores = spark.createDataFrame(rows, "model string, fold int, split string, label int, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
    a, b = E.rank_classifiers(scores).orderBy("rank").collect()
    assert (a.model, a.auc, a.cv_accuracy, a.accuracy_train, a.accuracy_test, a.f1) == ("a", 0.875, 0.5, 0.0, 0.75, 0.8)
    assert (b.model, b.auc, b.f1, b.accuracy_test) == ("b", None, None, 1.0)


def test_compared_classifiers_score_every_row(spark, sf001):
    out = E.manager_model_comparison(spark, sf001, folds=2).toPandas()
    assert len(out) == 7 and out.auc.max() >= 0.8 and sorted(out["rank"]) == list(range(1, 8))
    scores = spark.read.parquet(output_path(spark, "manager_model_comparison", dataset_tag(sf001), "scores")).toPandas()
    rows = E.feature_table(spark, sf001).where("is_manager is not null").count()
    final = scores[scores.fold == 0]
    assert (final.groupby("model").id.nunique() == rows).all() and len(final) == 7 * rows
    for model, part in final[final.split == "test"].groupby("model"):
        up, down = part.score[part.label == 1].to_numpy(), part.score[part.label == 0].to_numpy()
        wins = (up[:, None] > down).mean() + (up[:, None] == down).mean() / 2
        assert abs(out.auc[out.model == model].item() - wins) < 1e-12


def test_boosted_stumps_save_no_weights(spark, monkeypatch):
    # Made-up rows whose label no single threshold separates.
    rows = [(Vectors.dense([float(i)]), float(10 <= i < 20 or i > 35)) for i in range(40)]
    saved = []
    monkeypatch.setattr(E, "saved_table", lambda _, df: saved.append(1) or df)
    stumps = E._boosted_stumps(spark.createDataFrame(rows, ["features", "label"]), 3, 1)
    assert len(stumps) == 3 and not saved


def test_batch_score_prepares_and_fits_once(spark, tmp_path, monkeypatch):
    # Made-up employees.
    rng = np.random.default_rng(5)
    rows = [(i, str(20 + i % 40), str(i % 20), i % 2, 1000.0 + 50 * (i % 20) + float(rng.normal()), "fm"[i % 2], "master", "CZ", "it")
            for i in range(80)]
    spark.createDataFrame(rows, "id long, age string, experience string, is_manager int, salary double, gender string, education string, "
                          "country string, department string").write.parquet(str(tmp_path / "employees.parquet"))
    prepared, calls = E._prepared, []
    monkeypatch.setattr(E, "_prepared", lambda *args: calls.append(1) or prepared(*args))
    fast = ("linear", "tree")
    regressors = E._regressors
    monkeypatch.setattr(E, "_regressors", lambda seed: {k: v for k, v in regressors(seed).items() if k in fast})
    assert E.salary_batch_score(spark, str(tmp_path)).where("prediction is not null").count() == 80
    assert len(calls) == 1
