"""Recommendation and similarity operators over long interaction tables.

Interactions stay as ``(user, item, value)`` rows and are never densified.
Co-occurrence sums are joins on the shared key followed by a grouped sum;
similar items are searched in pairs of blocks;
dot-product ranking scores blocks of users against blocks of items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.similarity import compare_sparse
from tessera.sources.tables import saved_table

# Mean rows of a block of users and of items, and scores held at once in a task.
USERS_AT_ONCE, ITEMS_AT_ONCE = 8192, 16384
SCORES_AT_ONCE = 4_000_000


def _block_nearest(k: int):
    """The ``k`` most similar vectors of two blocks for each vector of both; ties go to the smaller id."""

    def first_k(parts: list[np.ndarray]) -> list[np.ndarray]:
        ids, near, similarity = map(np.concatenate, zip(*parts, strict=True))
        order = np.lexsort((near, -similarity, ids))
        ids = ids[order]
        kept = np.arange(len(ids)) - np.searchsorted(ids, ids) < k
        return [ids[kept], near[order][kept], similarity[order][kept]]

    def nearest(x: pa.Table, y: pa.Table, dots: Iterator) -> Iterator[pa.Table]:
        ids, others, norms, other_norms = (t[c].to_numpy() for c in ("id", "_norm") for t in (x, y))
        parts, rows = [[np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]], 0
        for i, j, found in dots:
            alike = np.where(found != 0, found / np.outer(norms[i], other_norms[j]), -np.inf)
            alone = x is y and i == j
            if alone:
                np.fill_diagonal(alike, -np.inf)
            for own, near, s in ((ids[i], others[j], alike), (others[j], ids[i], alike.T))[: 1 if alone else 2]:
                # All that tie with the last place take part.
                last = np.partition(s, -k, axis=1)[:, -k, None] if s.shape[1] > k else -np.inf
                a, b = np.nonzero((s >= last) & (s > -np.inf))
                parts.append([own[a], near[b], s[a, b]])
                rows += len(a)
            if rows > SCORES_AT_ONCE:
                parts, rows = [first_k(parts)], 0
        yield pa.table(dict(zip(("id", "near", "similarity"), first_k(parts), strict=True)))

    return nearest


def cosine_top_k(vec: DataFrame, item: str, other: str, value: str, k: int, include_self: bool = True) -> DataFrame:
    """Top-k items by cosine similarity of sparse vectors ``(item, other, value)``.

    Every two blocks of items are compared in one task, which returns the best ``k`` of each item only.
    Items sharing no coordinate have similarity 0 and are not listed.
    Output ``(item, rank, neighbor, similarity)``.
    """
    v = vec.select(F.col(item).alias("_i"), F.col(other).alias("_o"), F.col(value).cast("double").alias("_v"))
    # Pairs of null don't meet, but they count in the item's length.
    number = F.when(F.col("_o").isNotNull() & F.col("_v").isNotNull(), F.struct(F.xxhash64("_o").alias("at"), F.col("_v").alias("n")))
    norms = saved_table(vec.sparkSession, v.groupBy("_i").agg(
        F.sqrt(F.sum(F.col("_v") * F.col("_v"))).alias("_norm"), F.collect_list(number).alias("_numbers")))
    ids = saved_table(vec.sparkSession, dense_index(norms, "_i", "id"))
    vectors = norms.where("_norm > 0").join(ids, "_i").select("id", "_numbers.at", "_numbers.n", "_norm")
    found = compare_sparse(saved_table(vec.sparkSession, vectors), _block_nearest(k), "id long, near long, similarity double")
    both = found.join(ids, "id").join(ids.select(F.col("_i").alias("_j"), F.col("id").alias("near")), "near").select("_i", "_j", "similarity")
    if include_self:
        both = both.unionByName(norms.filter(F.col("_norm") > 0).select(
            "_i", F.col("_i").alias("_j"), F.lit(1.0).alias("similarity")))
    ranked = both.withColumn("rank", F.row_number().over(
        Window.partitionBy("_i").orderBy(F.desc("similarity"), F.col("_j"))))
    return ranked.filter(F.col("rank") <= k).select(
        F.col("_i").alias(item), F.col("rank").cast("int").alias("rank"), F.col("_j").alias("neighbor"),
        "similarity")


def basket_pairs(lines: DataFrame, basket: str, item: str, min_size: int = 2) -> DataFrame:
    """Ordered item pairs across baskets with at least ``min_size`` distinct items.

    Output ``(item_a, item_b, pair_baskets, baskets_b, p_a_given_b)``.
    """
    b = lines.select(basket, item).distinct()
    sizes = b.groupBy(basket).agg(F.count(F.lit(1)).alias("_size")).filter(F.col("_size") >= min_size)
    b = b.join(sizes.select(basket), basket, "left_semi")
    per_item = b.groupBy(item).agg(F.count(F.lit(1)).alias("baskets_b"))
    r = b.select(F.col(basket).alias("_b2"), F.col(item).alias("item_b"))
    pairs = b.join(r, (F.col(basket) == F.col("_b2")) & (F.col(item) != F.col("item_b"))).groupBy(
        F.col(item).alias("item_a"), "item_b").agg(F.count(F.lit(1)).alias("pair_baskets"))
    out = pairs.join(per_item.withColumnRenamed(item, "item_b"), "item_b")
    return out.select("item_a", "item_b", "pair_baskets", "baskets_b",
                      (F.col("pair_baskets") / F.col("baskets_b")).alias("p_a_given_b"))


def co_occurrence(x: DataFrame, user: str, item: str, value: str) -> DataFrame:
    """``C[a,b] = sum_u X[u,a] X[u,b]`` for all a, b sharing a user (diagonal included)."""
    r = x.select(F.col(user).alias("_u2"), F.col(item).alias("item_b"), F.col(value).alias("_vb"))
    return x.join(r, F.col(user) == F.col("_u2")).groupBy(F.col(item).alias("item_a"), "item_b").agg(
        F.sum(F.col(value) * F.col("_vb")).alias("co_count"))


def dense_index(df: DataFrame, col: str, name: str = "idx") -> DataFrame:
    """Distinct values of ``col`` numbered 0..n-1 in ascending order, without a single-partition sort.

    Values are range-partitioned and stored once, as range bounds are sampled anew
    in every evaluation; each partition's size gives its
    offset (a small table of one row per partition), and a row number within
    the partition completes the index.
    """
    vals = df.select(col).distinct().repartitionByRange(col)
    vals = saved_table(df.sparkSession, vals.withColumn("_pid", F.spark_partition_id()))
    counts = vals.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select("_pid", (F.sum("_c").over(Window.orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_off"))
    local = vals.withColumn("_r", F.row_number().over(Window.partitionBy("_pid").orderBy(col)) - 1)
    return local.join(F.broadcast(offsets), "_pid").select(
        col, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_r")).cast("long").alias(name))


def negative_samples(positives: DataFrame, items: DataFrame, user: str, item: str, n: int = 3,
                     seed: int = 42, owned: DataFrame | None = None) -> DataFrame:
    """``n`` uniform item draws per positive pair; draws the user already has are dropped.

    ``owned`` lists the pairs that users have if ``positives`` are only a part of them.

    Draws are ``hash(seed, user, item, j) mod N`` into a dense item index, so the
    same seed gives the same rows whatever the partitioning.
    """
    idx = dense_index(items, item, "_idx")
    n_items = idx.agg(F.count(F.lit(1))).scalar()
    draws = positives.select(user, item, F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_j"))
    draws = draws.select(user, F.pmod(F.xxhash64(F.lit(seed), F.col(user), F.col(item), F.col("_j")),
                                      n_items).alias("_idx"))
    drawn = draws.join(idx, "_idx").select(user, item)
    return drawn.join((owned or positives).select(user, item), [user, item], "left_anti").select(
        user, item, F.lit(0).alias("label"))


def _block_top_k(k: int):
    """Best ``k`` items of one item block for each user of one user block."""

    def score(users: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("id")
        matrices = [np.array(t["v"].to_pylist(), float) for t in (users, items)]
        kept = min(k, items.num_rows) if users.num_rows else 0
        best, scores = np.zeros((2, users.num_rows, kept))
        step = max(1, SCORES_AT_ONCE // max(1, items.num_rows))
        for first in range(0, users.num_rows if kept else 0, step):
            for row, s in enumerate(matrices[0][first : first + step] @ matrices[1].T, first):
                # All items that tie with the last place take part, so the smaller id wins.
                likely = np.flatnonzero(s >= np.partition(s, -kept)[-kept])
                best[row] = likely[np.argsort(-s[likely], kind="stable")[:kept]]
                scores[row] = s[best[row].astype(int)]
        return pa.table({"user": users["id"].take(np.repeat(np.arange(users.num_rows), kept)),
                         "item": items["id"].take(best.ravel().astype(int)), "score": scores.ravel()})

    return score


def dot_top_k(users: DataFrame, items: DataFrame, user: str, item: str, vec: str, k: int) -> DataFrame:
    """Rank items per user by dot product (ties to the smaller item id); keep k.

    Hashes deal users and items to blocks of bounded size.  Each pair of blocks is one
    matrix product in a task, and the best items of all blocks are merged per user, so
    neither table has to fit on the driver or in one task.
    """
    user_blocks = max(1, math.ceil(users.count() / USERS_AT_ONCE))
    item_blocks = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))

    def dealt(df: DataFrame, key: str, blocks: int, others: int, own: str, other: str) -> DataFrame:
        return df.select(F.col(key).alias("id"), F.col(vec).cast("array<double>").alias("v"),
                         F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)).groupBy("_ub", "_ib")

    found = dealt(users, user, user_blocks, item_blocks, "_ub", "_ib").cogroup(
        dealt(items, item, item_blocks, user_blocks, "_ib", "_ub")).applyInArrow(
        _block_top_k(k), f"user {dict(users.dtypes)[user]}, item {dict(items.dtypes)[item]}, score double")
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).select(
        F.col("user").alias(user), "rank", F.col("item").alias(item), "score")
