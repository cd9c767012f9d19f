import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import distances
from tessera.operators.recommend import basket_pairs, cosine_top_k, dense_index, dot_top_k, negative_samples
from tessera.operators import recommend
from tessera.plans import purchases as P
from tessera.sources.tables import dataset_tag, output_path
from tests.oracle import assert_same

SQL_CASES = [
    (P.purchase_basket_pairs, P.PURCHASE_BASKET_PAIRS_SQL),
    (P.purchase_also_bought, P.PURCHASE_ALSO_BOUGHT_SQL),
    (P.purchase_user_items, P.PURCHASE_USER_ITEMS_SQL),
    (P.purchase_popular_recall, P.PURCHASE_POPULAR_RECALL_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_basket_example(spark):
    # Made-up baskets: a single-item basket is dropped before counting.
    rows = [(1, "coffee"), (1, "sugar"), (2, "coffee"), (2, "sugar"), (3, "coffee"), (4, "sugar")]
    df = spark.createDataFrame(rows, "order_id long, item string")
    got = {(r["item_a"], r["item_b"]): r["p_a_given_b"] for r in basket_pairs(df, "order_id", "item").collect()}
    assert got == {("coffee", "sugar"): 1.0, ("sugar", "coffee"): 1.0}


def test_dense_index_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(x,) for x in [50, 10, 30, 10, 20]], "v long").repartition(3)
    got = sorted((r["v"], r["idx"]) for r in dense_index(df, "v").collect())
    assert got == [(10, 0), (20, 1), (30, 2), (50, 3)]


def test_negative_samples_laws(spark, sf001):
    p = spark.read.parquet(f"{sf001}/purchases.parquet")
    pos = p.select("user_id", "item_id").distinct()
    a = negative_samples(pos, p.select("item_id"), "user_id", "item_id", 3, 7)
    b = negative_samples(pos.repartition(5), p.select("item_id").repartition(3), "user_id", "item_id", 3, 7)
    assert a.join(pos, ["user_id", "item_id"], "left_semi").count() == 0
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    per_user = a.groupBy("user_id").count().join(pos.groupBy("user_id").agg(F.count("*").alias("np")), "user_id")
    assert per_user.filter(F.col("count") > 3 * F.col("np")).count() == 0


def test_content_similar_excludes_self(spark, sf001):
    out = P.purchase_content_similar(spark, sf001)
    assert out.filter(F.col("item_id") == F.col("neighbor_id")).count() == 0
    assert out.groupBy("item_id").count().filter(F.col("count") > 3).count() == 0


def test_factors_of_users_who_bought_nothing(spark):
    # Made-up purchases: user 9 and item 5 only have lines with a count of zero.
    rows = [(u, i, 1 + (u * i) % 3) for u in range(1, 7) for i in (1, 2, 3)] + [(9, 1, 0), (2, 5, 0)]
    lines = spark.createDataFrame(rows, "user_id long, item_id long, count int")
    model = P.fit_als(P._indexed(lines)[0], rank=10, iters=15, reg=1.0, alpha=0.1)
    assert (model.userFactors.count(), model.itemFactors.count()) == (6, 3)
    users, items = ({r[0]: r["features"] for r in t.collect()} for t in P.als_factors(lines))
    assert set(users) == {1, 2, 3, 4, 5, 6, 9} and set(items) == {1, 2, 3, 5}
    assert users[9] == items[5] == [0.0, 0.0] and any(users[2])


def test_als_lists_are_ordered(spark, sf001):
    rows = P.purchase_als_recommend(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault(r["user_id"], []).append((r["rank"], r["score"], r["item_id"]))
    for lst in by.values():
        lst.sort()
        scores = [s for _, s, _ in lst]
        assert scores == sorted(scores, reverse=True)
        assert len({i for _, _, i in lst}) == len(lst)


def test_dot_top_k_over_several_blocks(spark, monkeypatch):
    for name, rows in (("USERS_AT_ONCE", 9), ("ITEMS_AT_ONCE", 7), ("SCORES_AT_ONCE", 20)):
        monkeypatch.setattr(recommend, name, rows)
    rng = np.random.default_rng(5)
    users, items = rng.integers(-2, 3, (30, 3)).astype(float), rng.integers(-2, 3, (25, 3)).astype(float)
    tables = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(t)], f"{key} long, v array<double>")
              for t, key in ((users, "u"), (items, "i"))]
    got = {(r["u"], r["rank"]): (r["i"], r["score"]) for r in dot_top_k(*tables, "u", "i", "v", 4).collect()}
    scores = users @ items.T
    expected = {(u, r + 1): (i, scores[u, i]) for u in range(30)
                for r, i in enumerate(np.argsort(-scores[u], kind="stable")[:4])}
    assert got == expected
    assert dot_top_k(tables[0], tables[1].limit(0), "u", "i", "v", 4).count() == 0


def test_hybrid_finds_held_out_items_as_often_as_popular_ones(spark, sf001):
    top = P.purchase_hybrid_recommend(spark, sf001).collect()
    train, held = P.leave_last_out(spark.read.parquet(f"{sf001}/purchases.parquet"))
    popular = {r[0] for r in train.groupBy("item_id").count().orderBy(F.desc("count"), "item_id").limit(3).collect()}
    wanted = {(r["user_id"], r["item_id"]) for r in held.collect()}
    assert all(0 <= r["score"] <= 1 for r in top)
    hits = len(wanted & {(r["user_id"], r["item_id"]) for r in top})
    assert hits >= sum(i in popular for _, i in wanted)


def test_training_set_keeps_rows_and_features(spark, sf001):
    got = P.purchase_training_set(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/purchases.parquet")
    train, _ = P.leave_last_out(lines)
    bought = {tuple(r) for r in train.select("user_id", "item_id").distinct().collect()}
    owned = {tuple(r) for r in lines.select("user_id", "item_id").distinct().collect()}
    rows = got.collect()
    positive = [(r.user_id, r.item_id) for r in rows if r.label == 1]
    negative = [(r.user_id, r.item_id) for r in rows if r.label == 0]
    assert len(positive) == len(set(positive)) and set(positive) == bought
    assert negative and not set(negative) & owned
    flags = {r.item_id: (r.v, r.f) for r in lines.groupBy("item_id").agg(F.max("is_vegan").alias("v"), F.max("is_fresh").alias("f")).collect()}
    assert all((r.is_vegan, r.is_fresh) == flags[r.item_id] and r.user_feature_bin is not None for r in rows)


def test_order_files_are_checked_against_their_footers(spark, tmp_path):
    """Invented files: one whole, one with a wrong footer, one that was cut before its footer."""
    files = {"2024-01-01": "11;4, 4,9\n12;7\nTOTAL;2\n", "2024-02-01": "13;4\nTOTAL;2\n", "2024-03-01": "14;4\n15;5\n"}
    for month, text in files.items():
        (tmp_path / "in" / f"month={month}").mkdir(parents=True)
        (tmp_path / "in" / f"month={month}" / "orders.txt").write_text(text)
    out = P.import_orders(spark, str(tmp_path / "in"), str(tmp_path / "aside"))
    assert sorted(map(tuple, out.collect())) == [(11, 1, 4), (11, 2, 4), (11, 3, 9), (12, 1, 7)]
    aside = spark.read.parquet(str(tmp_path / "aside")).collect()
    assert sorted((str(r.month), r.footer_orders, r.counted_orders) for r in aside) == [("2024-02-01", 2, 1), ("2024-03-01", None, 2)]


def test_recommenders_are_compared_on_the_lists_they_wrote(spark, sf001):
    out = {r.recommender: r for r in P.purchase_recommender_comparison(spark, sf001).collect()}
    lists = spark.read.parquet(output_path(spark, "purchase_recommender_comparison", dataset_tag(sf001), "lists")).toPandas()
    recall = P.purchase_popular_recall(spark, sf001, k=3).toPandas()
    last = dict(zip(recall.user_id, recall.held_out_item))
    assert set(out) == {"popular", "als", "hybrid"} and out["popular"].hits == recall.hit.sum()
    for name, r in out.items():
        rows = lists[lists.recommender == name]
        assert rows.user_id.is_unique and all(len(set(x)) == 3 for x in rows["items"])
        assert r.users == len(last) and r.hits == sum(last[u] in x for u, x in zip(rows.user_id, rows["items"]))
    ranked = sorted(out.values(), key=lambda r: r["rank"])
    assert ranked == sorted(ranked, key=lambda r: (-r.recall, r.recommender))


def test_most_similar_items_match_numpy_without_shuffling_pairs(spark, monkeypatch):
    monkeypatch.setattr(distances, "PART_ROWS", 7)
    rng = np.random.default_rng(4)
    # Made-up ratings of few values, so that many similarities are equal; the first user rates everything.
    dense = np.where(rng.random((50, 30)) < 0.15, 2.0, 0.0)
    dense[:, 0] = 2
    rows = [(f"i{i:02d}", f"u{u}", float(dense[i, u])) for i, u in zip(*np.nonzero(dense), strict=True)]
    found = cosine_top_k(spark.createDataFrame(rows, "item string, user string, v double"), "item", "user", "v", 4)
    norms = np.sqrt((dense * dense).sum(axis=1))
    alike = dense @ dense.T / np.outer(norms, norms)
    np.fill_diagonal(alike, 1)
    want = {(f"i{i:02d}", rank): f"i{j:02d}" for i in range(50) for rank, j in enumerate(np.argsort(-alike[i], kind="stable")[:4], 1)}
    assert {(r["item"], r["rank"]): r["neighbor"] for r in found.collect()} == want
    assert not re.search(r"hashpartitioning\(_i#\w+, _j#", found._jdf.queryExecution().executedPlan().toString())
