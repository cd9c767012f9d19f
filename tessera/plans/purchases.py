"""Grocery purchase jobs: baskets, co-purchase, content similarity and recommenders.

Input table ``purchases``: order lines with user, item, count, item flags and
the user's age band.  An order has one user and one time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import recommend as R
from tessera.sources.tables import dataset_tag, output_path, read_table, saved_table

FLAGS = ["is_organic", "is_vegan", "is_gluten_free", "is_local", "is_frozen", "is_fresh", "is_bulk", "is_premium"]


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def purchase_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts over multi-item orders and P(a | b) in both directions."""
    return R.basket_pairs(_purchases(spark, data_dir), "order_id", "item_id", 2)


PURCHASE_BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, item_id FROM purchases),
m AS (SELECT * FROM b WHERE order_id IN (SELECT order_id FROM b GROUP BY 1 HAVING count(*) >= 2)),
n AS (SELECT item_id, count(*) AS baskets_b FROM m GROUP BY 1),
p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS pair_baskets
      FROM m x JOIN m y ON x.order_id = y.order_id AND x.item_id <> y.item_id GROUP BY 1, 2)
SELECT item_a, item_b, pair_baskets, baskets_b, pair_baskets * 1.0 / baskets_b AS p_a_given_b
FROM p JOIN n ON p.item_b = n.item_id
"""


def purchase_also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-purchase scores ``100 C[a,b] / C[a,a]`` from the user-item count matrix."""
    x = _purchases(spark, data_dir).groupBy("user_id", "item_id").agg(F.sum("count").alias("x"))
    c = R.co_occurrence(x, "user_id", "item_id", "x")
    diag = c.filter(F.col("item_a") == F.col("item_b")).select(F.col("item_a").alias("_d"),
                                                               F.col("co_count").alias("_caa"))
    off = c.filter((F.col("item_a") != F.col("item_b")) & (F.col("co_count") > 0))
    return off.join(diag, off["item_a"] == diag["_d"]).filter(F.col("_caa") > 0).select(
        "item_a", "item_b", F.col("co_count").cast("bigint").alias("co_count"),
        (100.0 * F.col("co_count") / F.col("_caa")).alias("score"))


PURCHASE_ALSO_BOUGHT_SQL = """
WITH x AS (SELECT user_id, item_id, sum(count) AS x FROM purchases GROUP BY 1, 2),
c AS (SELECT a.item_id AS item_a, b.item_id AS item_b, sum(a.x * b.x) AS co FROM x a JOIN x b USING (user_id) GROUP BY 1, 2)
SELECT c.item_a, c.item_b, CAST(c.co AS BIGINT) AS co_count, 100.0 * c.co / d.co AS score
FROM c JOIN c d ON d.item_a = c.item_a AND d.item_b = c.item_a
WHERE c.item_a <> c.item_b AND c.co > 0 AND d.co > 0
"""


def purchase_user_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct items, item count and distinct orders per user."""
    p = _purchases(spark, data_dir)
    return p.groupBy("user_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.count_distinct("order_id").alias("n_orders"),
    ).select("user_id", "items", F.size("items").alias("n_items"), "n_orders")


PURCHASE_USER_ITEMS_SQL = """
SELECT user_id, list_sort(list(DISTINCT item_id)) AS items, CAST(count(DISTINCT item_id) AS INTEGER) AS n_items,
       count(DISTINCT order_id) AS n_orders
FROM purchases GROUP BY 1
"""


def item_attributes(p: DataFrame) -> DataFrame:
    """One row per item: the maximum of each flag over its lines and the smallest name."""
    return p.groupBy("item_id").agg(F.min("item_name").alias("item_name"), *[F.max(f).alias(f) for f in FLAGS])


def _norm(c):
    return F.sqrt(F.aggregate(c, F.lit(0.0), lambda a, x: a + x * x))


def purchase_content_similar(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top-k other items per item by cosine of the eight attribute flags (best item per neighbour name).

    Similarity depends only on the flag vectors, of which there are at most
    2^8; classes of equal vectors are compared with each other, and each class
    keeps its best ``k + 1`` neighbour names with two items each, which is
    enough to drop the item itself and still rank exactly.
    """
    attrs = item_attributes(_purchases(spark, data_dir))
    vec = F.array(*[F.col(f).cast("double") for f in FLAGS])
    attrs = attrs.withColumn("_vec", vec).withColumn("_cls", F.concat_ws("", *[F.col(f).cast("string") for f in FLAGS]))
    attrs = attrs.filter(F.aggregate("_vec", F.lit(0.0), lambda a, x: a + x) > 0)
    classes = attrs.select("_cls", "_vec").distinct()
    ca = classes.select(F.col("_cls").alias("cls_a"), F.col("_vec").alias("va"))
    cb = classes.select(F.col("_cls").alias("cls_b"), F.col("_vec").alias("vb"))
    # Classes are distinct 0/1 flag vectors, at most 2^8 of them, so comparing
    # every class with every other is a bounded 256 x 256 table.
    sim = ca.join(F.broadcast(cb), F.lit(True)).select(
        "cls_a", "cls_b",
        (F.aggregate(F.zip_with("va", "vb", lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
         / (_norm(F.col("va")) * _norm(F.col("vb")))).alias("similarity"))
    cand = F.broadcast(sim).join(attrs.select(F.col("_cls").alias("cls_b"), F.col("item_id").alias("neighbor_id"),
                                              F.col("item_name").alias("neighbor_name")), "cls_b")
    per_name = cand.withColumn("_r", F.row_number().over(Window.partitionBy("cls_a", "neighbor_name").orderBy(
        F.desc("similarity"), "neighbor_id"))).filter(F.col("_r") <= 2)
    best = per_name.filter(F.col("_r") == 1).withColumn("_nr", F.dense_rank().over(Window.partitionBy(
        "cls_a").orderBy(F.desc("similarity"), "neighbor_name", "neighbor_id"))).filter(F.col("_nr") <= k + 1)
    keep = per_name.join(best.select("cls_a", "neighbor_name"), ["cls_a", "neighbor_name"], "left_semi")
    per_item = attrs.select("item_id", F.col("_cls").alias("cls_a")).join(keep, "cls_a").filter(
        F.col("item_id") != F.col("neighbor_id"))
    dedup = per_item.withColumn("_r2", F.row_number().over(Window.partitionBy("item_id", "neighbor_name").orderBy(
        F.desc("similarity"), "neighbor_id"))).filter(F.col("_r2") == 1)
    ranked = dedup.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(
        F.desc("similarity"), "neighbor_name", "neighbor_id")).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("item_id", "rank", "neighbor_id", "neighbor_name", "similarity")


def leave_last_out(p: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into (train, held_out): each user's last line by time, order id, item id is held out."""
    last = p.groupBy("user_id").agg(F.max(F.struct("ordered_at", "order_id", "item_id")).alias("_last"))
    key = F.struct("ordered_at", "order_id", "item_id")
    j = p.join(last, "user_id")
    held = j.filter(key == F.col("_last")).drop("_last")
    train = j.filter(key != F.col("_last")).drop("_last")
    return train, held


def purchase_popular_recall(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Leave-last-out hit of a most-popular-k recommender per user; popular list and recall are written."""
    train, held = leave_last_out(_purchases(spark, data_dir))
    popular = _popular(train, k)
    per_user = held.select("user_id", F.col("item_id").alias("held_out_item")).distinct()
    out = per_user.join(F.broadcast(popular.select(F.col("item_id").alias("_p"))),
                        F.col("held_out_item") == F.col("_p"), "left").select(
        "user_id", "held_out_item", F.col("_p").isNotNull().alias("hit"))
    popular.write.mode("overwrite").parquet(output_path(spark, "purchase_popular_recall", "popular"))
    out.agg(F.avg(F.col("hit").cast("double")).alias("recall")).write.mode("overwrite").parquet(
        output_path(spark, "purchase_popular_recall", "recall"))
    return out


PURCHASE_POPULAR_RECALL_SQL = """
WITH r AS (SELECT *, max(struct_pack(ordered_at, order_id, item_id)) OVER (PARTITION BY user_id) AS l FROM purchases),
tr AS (SELECT * FROM r WHERE struct_pack(ordered_at, order_id, item_id) <> l),
ho AS (SELECT DISTINCT user_id, item_id FROM r WHERE struct_pack(ordered_at, order_id, item_id) = l),
pop AS (SELECT item_id FROM tr GROUP BY 1 ORDER BY count(*) DESC, item_id LIMIT 5)
SELECT user_id, item_id AS held_out_item, item_id IN (SELECT item_id FROM pop) AS hit FROM ho
"""


def purchase_negative_samples(spark: SparkSession, data_dir: str, n: int = 3, seed: int = 42) -> DataFrame:
    """Seeded uniform negative items per positive user-item pair, excluding the user's items."""
    p = _purchases(spark, data_dir)
    pos = p.select("user_id", "item_id").distinct()
    return R.negative_samples(pos, p.select("item_id"), "user_id", "item_id", n, seed)


def purchase_training_set(spark: SparkSession, data_dir: str, n: int = 3, seed: int = 42) -> DataFrame:
    """Bought and sampled unbought pairs of users and items with the features of both, looked up by key.

    Each user's last line is left out.  The feature tables, one row per user and per item, are written.
    """
    p = _purchases(spark, data_dir)
    tables = {"user": p.groupBy("user_id").agg(F.min("user_feature_bin").alias("user_feature_bin")),
              "item": p.groupBy("item_id").agg(*(F.max(f).alias(f) for f in FLAGS))}
    for name, features in tables.items():
        path = output_path(spark, "purchase_training_set", dataset_tag(data_dir), f"{name}_features")
        features.write.mode("overwrite").parquet(path)
        tables[name] = spark.read.parquet(path)
    bought = leave_last_out(p)[0].select("user_id", "item_id").distinct()
    owned = p.select("user_id", "item_id").distinct()
    pairs = bought.withColumn("label", F.lit(1)).unionByName(
        R.negative_samples(bought, p.select("item_id"), "user_id", "item_id", n, seed, owned=owned))
    return pairs.join(tables["user"], "user_id", "left").join(tables["item"], "item_id", "left").select(
        "user_id", "item_id", "label", "user_feature_bin", *FLAGS)


def _indexed(p: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    users = R.dense_index(p, "user_id", "_u")
    items = R.dense_index(p, "item_id", "_i")
    x = p.groupBy("user_id", "item_id").agg(F.sum("count").cast("double").alias("x"))
    x = x.join(users, "user_id").join(items, "item_id")
    return x, users, items


def fit_als(x: DataFrame, rank: int = 2, iters: int = 50, reg: float = 0.5, alpha: float = 40.0, seed: int = 42):
    """Implicit ALS on the pairs with a positive total; users and items that have none get no factors.

    A total of zero tells as little as a pair that never met.  The penalty grows with a user's positive pairs, so
    one with none would have no penalty and no unique solution.
    """
    als = ALS(rank=rank, maxIter=iters, regParam=reg, alpha=alpha, implicitPrefs=True, seed=seed,
              userCol="_u", itemCol="_i", ratingCol="x", coldStartStrategy="drop", checkpointInterval=10,
              nonnegative=False)
    return als.fit(x.where("x > 0").select(F.col("_u").cast("int"), F.col("_i").cast("int"), "x"))


def als_factors(p: DataFrame) -> tuple[DataFrame, DataFrame]:
    """User and item factors of implicit ALS on summed purchase counts, under their original ids; zeros where nothing was bought."""
    x, users, items = _indexed(p)
    model = fit_als(x)
    zeros = F.array_repeat(F.lit(0.0), model.rank)
    return tuple(saved_table(p.sparkSession, ids.where(F.col(key).isNotNull()).join(factors, F.col("id") == F.col(index), "left").select(
        key, F.coalesce(F.col("features").cast("array<double>"), zeros).alias("features")))
        for factors, ids, key, index in ((model.userFactors, users, "user_id", "_u"), (model.itemFactors, items, "item_id", "_i")))


def _als_factors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Factors of all purchases, also written under a tag of the input."""
    tables = als_factors(_purchases(spark, data_dir))
    for name, factors in zip(("user_factors", "item_factors"), tables, strict=True):
        factors.write.mode("overwrite").parquet(output_path(spark, "purchase_als_recommend", dataset_tag(data_dir), name))
    return tables


def purchase_als_recommend(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Implicit ALS on summed purchase counts; top-k items per user (bought items allowed).

    User and item factor tables (original ids, ``array<double>``) are written
    for later scoring.
    """
    return R.dot_top_k(*_als_factors(spark, data_dir), "user_id", "item_id", "features", k)


def purchase_dot_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank items per user by the dot product of ALS factors fitted on the given purchases."""
    return R.dot_top_k(*_als_factors(spark, data_dir), "user_id", "item_id", "features", k)


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def hybrid_top_k(train: DataFrame, p: DataFrame, dim: int = 10, k: int = 3, seed: int = 42) -> DataFrame:
    """The ``k`` items that each user of ``p`` most likely buys, learned from the lines ``train``.

    Half of the known pairs fit ALS factors.  The other half and sampled negatives fit a
    logistic regression on their dot product, the item's popularity, and how much the
    user's age band favours the item's flags; so the factors are weighed by what they
    tell about pairs they have not seen.  Factors of all known pairs then rank the items.
    ``p`` gives the features of users and items, and the pairs that are no negatives.
    The score is again a dot product of a user's and an item's vector, and the model on
    the driver doesn't grow with users or items.
    """
    pairs = saved_table(p.sparkSession, train.groupBy("user_id", "item_id").agg(F.sum("count").cast("double").alias("x")))
    for_factors = F.pmod(F.xxhash64(F.lit(seed), "user_id", "item_id"), F.lit(2)) == 0
    user_ids, item_ids = R.dense_index(p, "user_id", "_u"), R.dense_index(p, "item_id", "_i")

    flags = F.array(*(F.col(f).cast("double") for f in FLAGS))
    lines = train.join(p.groupBy("user_id").agg(F.min("user_feature_bin").alias("band")), "user_id")
    means = [F.coalesce(F.avg(F.col(f).cast("double")), F.lit(0.0)) for f in FLAGS]
    overall = F.array(*map(F.lit, lines.agg(*means).first()))
    bands = lines.groupBy("band").agg(F.array(*means).alias("rates")).select(
        "band", F.zip_with("rates", overall, lambda x, y: x - y).alias("taste"))
    no_factors, no_taste = F.array_repeat(F.lit(0.0), dim), F.array_repeat(F.lit(0.0), len(FLAGS))
    popular = train.groupBy("item_id").agg(F.count("*").alias("lines"))

    def factors(known: DataFrame) -> tuple[DataFrame, DataFrame]:
        als = fit_als(known.join(user_ids, "user_id").join(item_ids, "item_id"), rank=dim, iters=15, reg=1.0, alpha=0.1, seed=seed)
        users = (p.groupBy("user_id").agg(F.min("user_feature_bin").alias("band")).join(bands, "band", "left")
                 .join(user_ids, "user_id").join(als.userFactors, F.col("id") == F.col("_u"), "left")
                 .select("user_id", F.coalesce(F.col("features").cast("array<double>"), no_factors).alias("uf"),
                         F.coalesce("taste", no_taste).alias("taste")))
        items = (item_attributes(p).join(popular, "item_id", "left").join(item_ids, "item_id")
                 .join(als.itemFactors, F.col("id") == F.col("_i"), "left")
                 .select("item_id", F.coalesce(F.col("features").cast("array<double>"), no_factors).alias("if"),
                         F.transform(flags, lambda x: F.coalesce(x, F.lit(0.0))).alias("flags"),
                         F.log(F.coalesce("lines", F.lit(0)) + 0.5).alias("popularity")))
        return saved_table(p.sparkSession, users), saved_table(p.sparkSession, items)

    users, items = factors(pairs.where(for_factors))
    positive = pairs.where(~for_factors).select("user_id", "item_id", F.lit(1).alias("label"))
    negative = R.negative_samples(positive, p.select("item_id"), "user_id", "item_id", 3, seed,
                                  owned=p.select("user_id", "item_id").distinct())
    rows = positive.unionByName(negative).join(users, "user_id").join(items, "item_id").select("label", array_to_vector(
        F.array(_dot("uf", "if"), _dot("taste", "flags"), "popularity")).alias("features"))
    model = LogisticRegression(regParam=1e-3).fit(rows)
    latent, taste, popularity = model.coefficients.toArray().tolist()
    own = model.intercept + popularity * F.col("popularity")
    users, items = factors(pairs)
    top = R.dot_top_k(
        users.select("user_id", F.concat(F.transform("uf", lambda x: x * latent), F.transform("taste", lambda x: x * taste),
                                         F.array(F.lit(1.0))).alias("v")),
        items.select("item_id", F.concat("if", "flags", F.array(own)).alias("v")), "user_id", "item_id", "v", k)
    return top.withColumn("score", 1 / (1 + F.exp(-F.col("score"))))


def purchase_hybrid_recommend(spark: SparkSession, data_dir: str, dim: int = 10, k: int = 3,
                              seed: int = 42) -> DataFrame:
    """Probability that a user buys an item, from latent factors of both and side features; the best k items.

    The last purchase of each user is learned from nowhere.
    """
    p = _purchases(spark, data_dir)
    train, held = leave_last_out(p)
    return hybrid_top_k(train.join(held.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti"), p, dim, k, seed)


def _popular(train: DataFrame, k: int) -> DataFrame:
    return train.groupBy("item_id").agg(F.count(F.lit(1)).alias("lines")).orderBy(F.desc("lines"), "item_id").limit(k)


def count_hits(lists: DataFrame, held: DataFrame) -> DataFrame:
    """Per recommender, how many users' ``items`` hold their item of ``held``."""
    return lists.join(held.select("user_id", "item_id").distinct(), "user_id").groupBy("recommender").agg(
        F.count_if(F.array_contains("items", F.col("item_id"))).alias("hits"))


def _as_lists(top: DataFrame, recommender: str) -> DataFrame:
    return top.groupBy("user_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "item_id"))), lambda x: x["item_id"])
                                      .alias("items")).select(F.lit(recommender).alias("recommender"), "user_id", "items")


def purchase_recommender_comparison(spark: SparkSession, data_dir: str, k: int = 3, dims: tuple[int, ...] = (5, 10)) -> DataFrame:
    """How often the k best items of popularity, ALS and the hybrid hold a user's last purchase, which none of them saw.

    The number of latent factors of the hybrid is chosen by the same measure one purchase earlier.  All lists are written.
    """
    train, held = (saved_table(spark, part) for part in leave_last_out(_purchases(spark, data_dir)))
    earlier, later = (saved_table(spark, part) for part in leave_last_out(train))
    trials = [_as_lists(hybrid_top_k(earlier, earlier, dim, k), str(dim)) for dim in dims]
    hits = {int(r.recommender): r.hits for r in count_hits(reduce(DataFrame.unionByName, trials), later).collect()}
    dim = max(dims, key=lambda d: (hits.get(d, 0), -d))

    users = held.select("user_id").distinct()
    popular = F.transform(F.array_sort(F.collect_list(F.struct(-F.col("lines"), "item_id"))), lambda x: x["item_id"])
    lists = [users.select(F.lit("popular").alias("recommender"), "user_id", _popular(train, k).agg(popular).scalar().alias("items")),
             _as_lists(R.dot_top_k(*als_factors(train), "user_id", "item_id", "features", k), "als"),
             _as_lists(hybrid_top_k(train, train, dim, k), "hybrid")]
    path = output_path(spark, "purchase_recommender_comparison", dataset_tag(data_dir), "lists")
    lists = saved_table(spark, reduce(DataFrame.unionByName, lists))
    lists.write.mode("overwrite").parquet(path)
    names = spark.createDataFrame([(name,) for name in ("popular", "als", "hybrid")], "recommender string")
    out = names.join(count_hits(lists, held), "recommender", "left").select(
        "recommender", users.agg(F.count("*")).scalar().alias("users"), F.coalesce("hits", F.lit(0)).alias("hits"))
    recall = F.try_divide("hits", "users")
    # One row per recommender.
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("recall"), "recommender"))
    return out.withColumn("recall", recall).withColumn("rank", rank)


def import_orders(spark: SparkSession, path: str, set_aside_path: str) -> DataFrame:
    """Order lines from text files of orders, one row per item; a file that its footer contradicts is set aside whole.

    ``path`` holds a folder ``month=<first day>`` per file.  Each line is an order id, a semicolon and the order's item ids,
    parted by commas; the last one is ``TOTAL;`` and the number of orders.  A file without a footer is set aside too.
    Month, file, footer number and counted lines of these files go to ``set_aside_path``.
    """
    lines = spark.read.text(path).select("month", F.col("_metadata.file_path").alias("file"), F.split("value", ";", 2).alias("part"))
    footer = F.col("part")[0] == "TOTAL"
    files = lines.groupBy("month", "file").agg(F.max(F.when(footer, F.get("part", 1).try_cast("long"))).alias("footer_orders"),
                                               F.count_if(~footer & (F.col("part")[0] != "")).alias("counted_orders"))
    files = saved_table(spark, files)
    agrees = F.col("footer_orders").eqNullSafe(F.col("counted_orders"))
    files.where(~agrees).write.mode("overwrite").parquet(set_aside_path)
    orders = lines.where(~footer & (F.col("part")[0] != "")).join(files.where(agrees).select("file"), "file", "left_semi")
    items = orders.select(F.col("part")[0].cast("long").alias("order_id"), F.posexplode(F.split(F.get("part", 1), ",")).alias("i", "item"))
    return items.select("order_id", (F.col("i") + 1).alias("position"), F.trim("item").cast("long").alias("item_id"))
