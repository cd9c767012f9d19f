"""Exact work on all pairs of vectors against brute force, with small parts so that many are compared."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import distances as D
from tessera.operators import graph


@pytest.fixture(scope="module")
def cloud(spark):
    """Three clouds of different density, outliers, equal vectors and exact ties of distance on a line."""
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(0, 0.5, (60, 3)), rng.normal(4, 0.8, (50, 3)), rng.uniform(-9, 9, (25, 3)),
                        np.array([[20.0 + i, 0, 0] for i in range(12)]), np.zeros((7, 3))])
    ids = rng.permutation(len(x)) + 5
    labels = [None if i % 17 == 0 else int(i % 4) for i in ids]
    df = spark.createDataFrame([(int(i), v.tolist(), c) for i, v, c in zip(ids, x, labels, strict=True)],
                               "vec_id long, v array<double>, label int")
    order = np.argsort(ids)
    apart = np.sqrt(((x[order][:, None] - x[order]) ** 2).sum(-1))
    return df.cache(), ids[order], apart, np.array([labels[i] if labels[i] is not None else -1 for i in order])


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(D, "PART_ROWS", 20)


def test_pairs_within_radius(spark, cloud):
    df, ids, apart, _ = cloud
    got = {(r.vec_a, r.vec_b): r.distance for r in D.neighbours_within(D.in_cells(spark, df.drop("label"), 1.0), 1.0).collect()}
    a, b = np.nonzero(np.triu(apart <= 1.0, 1))
    assert set(got) == set(zip(ids[a].tolist(), ids[b].tolist(), strict=True))
    assert np.allclose([got[ids[i], ids[j]] for i, j in zip(a, b, strict=True)], apart[a, b], atol=1e-12)


@pytest.mark.parametrize("eps, min_pts", [(1.0, 5), (1.0, 3), (0.4, 4), (0.01, 2), (50.0, 2)])
def test_density_clusters(spark, cloud, eps, min_pts):
    df, ids, apart, _ = cloud
    near = apart <= eps
    core = near.sum(axis=1) >= min_pts
    cluster = np.where(core, ids, -1)
    changed = True
    while changed:
        before = cluster.copy()
        for i in np.flatnonzero(core):
            cluster[i] = cluster[near[i] & core].min()
        changed = (before != cluster).any()
    for i in np.flatnonzero(~core):
        reach = np.flatnonzero(near[i] & core)
        if len(reach):
            cluster[i] = min((apart[i, j], cluster[j]) for j in reach)[1]
    got = {r.vec_id: r for r in D.density_clusters(spark, df, eps, min_pts).collect()}
    assert len(got) == len(ids)
    for i, n, c, is_core in zip(ids.tolist(), near.sum(axis=1).tolist(), cluster.tolist(), core.tolist(), strict=True):
        assert (got[i].cluster, got[i].is_core, got[i].neighbours) == (c, is_core, n)
        assert n <= got[i].neighbour_bound <= len(ids)


@pytest.mark.parametrize("few_edges", [200_000, 30])
def test_single_linkage(spark, cloud, monkeypatch, few_edges):
    monkeypatch.setattr(graph, "FEW_EDGES", few_edges)
    df, ids, apart, _ = cloud
    # Vectors on the line have tied distances, which leave the cut open.
    kept = df.where("v[0] < 20")
    used = np.isin(ids, [r.vec_id for r in kept.collect()])
    ids, apart = ids[used], apart[np.ix_(used, used)]
    for k in (1, 15):
        groups = {i: {i} for i in range(len(ids))}
        for i, j in sorted(zip(*np.triu_indices(len(ids), 1), strict=True), key=lambda p: apart[p]):
            if len({id(g) for g in groups.values()}) == k:
                break
            if groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for m in groups[j]:
                    groups[m] = groups[i]
        got = {r.vec_id: (r.cluster, r.size) for r in D.single_linkage(spark, kept, k).collect()}
        assert got == {ids[i]: (min(ids[list(g)]), len(g)) for i, g in groups.items()}


def test_silhouettes(spark, cloud):
    df, ids, apart, labels = cloud
    got = {r.vec_id: r for r in D.silhouettes(spark, df).collect()}
    assert set(got) == {i for i, c in zip(ids.tolist(), labels, strict=True) if c >= 0}
    for i, c in enumerate(labels):
        if c >= 0:
            own = (labels == c) & (np.arange(len(ids)) != i)
            a, b = apart[i, own].mean(), min(apart[i, labels == o].mean() for o in range(4) if o != c)
            r = got[ids[i]]
            assert np.allclose([r.a, r.b, r.s], [a, b, (b - a) / max(a, b)], atol=1e-9)
    one = D.silhouettes(spark, df.where("label = 1")).first()
    assert one.a > 0 and one.b is None and one.s is None


def test_nearest(spark, cloud):
    df, ids, apart, _ = cloud
    asks = df.where("vec_id % 5 = 0")
    got = {}
    for r in D.nearest_to(spark, asks, df, 4).orderBy("vec_id", "distance", "near_id").collect():
        got.setdefault(r.vec_id, []).append(r.near_id)
    for i in np.flatnonzero(ids % 5 == 0):
        others = sorted((apart[i, j].round(9), ids[j]) for j in range(len(ids)) if j != i)[:4]
        assert np.allclose([apart[i, np.flatnonzero(ids == j)[0]] for j in got[ids[i]]], [d for d, _ in others])


def test_no_vectors_give_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, v array<double>, label int")
    for found in (D.neighbours_within(D.in_cells(spark, none.drop("label"), 1.0), 1.0), D.density_clusters(spark, none, 1.0, 3),
                  D.single_linkage(spark, none, 3), D.silhouettes(spark, none), D.nearest_to(spark, none, none, 2)):
        assert found.count() == 0


def test_more_vectors_are_not_sent_more_often(spark, cloud, monkeypatch):
    monkeypatch.setattr(D, "PART_ROWS", 2)
    df, ids, _, _ = cloud
    for rows in (df, df.where("vec_id < 80")):
        assert len(D.in_cells(spark, rows).blocks) == D.BLOCKS**2


def test_nearest_of_equal_distances_have_the_smallest_ids(spark):
    # Made-up vectors: each place of a grid is held by four ids in different orders.
    places = [(float(x), y / 10) for x in range(12) for y in range(12)]
    table = spark.createDataFrame([(i * 37 % 577, list(places[i % 144])) for i in range(576)], "vec_id long, v array<double>")
    held = {}
    for i in range(576):
        held.setdefault(places[i % 144], []).append(i * 37 % 577)
    asks = spark.createDataFrame([(1000 + i, list(p)) for i, p in enumerate(places)], "vec_id long, v array<double>")
    got = {}
    for r in D.nearest_to(spark, asks, table, 3, same_ids=False).collect():
        got.setdefault(r.vec_id, set()).add((r.near_id, r.distance))
    assert got == {1000 + i: {(n, 0.0) for n in sorted(held[p])[:3]} for i, p in enumerate(places)}


def test_far_vectors_are_not_compared_for_the_nearest(monkeypatch):
    compared, nearer = [], D._nearer
    monkeypatch.setattr(D, "_nearer", lambda x, y, *rest: compared.append(len(x) * len(y)) or nearer(x, y, *rest))
    rng = np.random.default_rng(4)
    x, y, ids = rng.integers(0, 200, (2000, 2)) / 4, rng.integers(0, 200, (3000, 2)) / 4, rng.permutation(3000)
    who, apart = D._closest(x, np.arange(2000), y, ids, 3, np.full(2000, np.inf), same_ids=True)
    assert sum(compared) < x.shape[0] * y.shape[0] / 3
    for i in range(2000):
        away = np.where(ids == i, np.inf, np.sqrt(((y - x[i]) ** 2).sum(axis=1)))
        order = np.lexsort((ids, away))[:3]
        assert who[i].tolist() == ids[order].tolist() and apart[i].tolist() == away[order].tolist()
