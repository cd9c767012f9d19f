"""Near-duplicate vectors by counting window collisions in many one-dimensional projections."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.textblocks import mix, ragged_indices
from tessera.llm.tiles import joined_labels, pair_ranges, tiled
from tessera.operators.graph import connected_components
from tessera.sources.tables import saved_table

PAIRS_AT_ONCE = 250_000
ROUTED_AT_ONCE = 2048


@dataclass(frozen=True)
class Projections:
    """Seeded random projections and the collision count calibrated for one cosine.

    ``rounds`` times, two sets of ``per_set`` projections route a vector to the bucket
    named by its most extreme projection in each set.  Inside a bucket,
    ``counted`` further projections are sorted and a pair's collisions are counted in a
    window of half-width ``window`` around each vector.  At the cosine ``cosine`` itself a
    pair shares a bucket with a probability of about 0.9997 and passes the count with
    0.9995; closer pairs do better.
    """

    dimension: int
    cosine: float
    rounds: int = 16
    per_set: int = 32
    counted: int = 32
    missed: float = 5e-4
    seed: int = 7
    routing: np.ndarray = field(init=False, repr=False)
    counting: np.ndarray = field(init=False, repr=False)
    window: float = field(init=False)
    needed: int = field(init=False)

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        fix = lambda name, value: object.__setattr__(self, name, value)
        fix("routing", rng.normal(size=(self.dimension, self.rounds * 2 * self.per_set)))
        fix("counting", rng.normal(size=(self.dimension, self.counted)))
        apart = np.sqrt(2 - 2 * self.cosine)  # distance of unit vectors at this cosine
        fix("window", 1.6 * apart)
        # Differences of a pair's projections are normal with deviation ``apart``: draw many pairs
        # and take the count that all but a share of ``missed`` reach.
        drawn = np.abs(rng.normal(size=(200_000, self.counted))) <= 1.6
        fix("needed", int(np.quantile(drawn.sum(axis=1), self.missed)))

    def buckets(self, unit: np.ndarray) -> np.ndarray:
        """Bucket of every vector (row) in every round (column)."""
        keys = np.empty((len(unit), self.rounds), np.int64)
        for first in range(0, len(unit), ROUTED_AT_ONCE):
            part = slice(first, first + ROUTED_AT_ONCE)
            values = (unit[part] @ self.routing).reshape(-1, self.rounds, 2, self.per_set)
            top = np.abs(values).argmax(axis=3)
            code = top * 2 + (np.take_along_axis(values, top[..., None], axis=3)[..., 0] < 0)
            keys[part] = (np.arange(self.rounds) * 2 * self.per_set + code[..., 0]) * 2 * self.per_set + code[..., 1]
        return keys


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps very large and very small values finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.ChunkedArray | pa.Array, dimension: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def _compare(plan: Projections):
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.take(np.lexsort((rows["side"].to_numpy(), rows["pair"].to_numpy())))
        pair, side, node, copies, turn = (rows[c].to_numpy() for c in ("pair", "side", "node", "copies", "round"))
        unit = _unit(_matrix(rows["vector"], plan.dimension))
        keys = plan.buckets(unit)
        start, end = pair_ranges(pair, side)
        lengths = np.maximum(end - start, 0)

        # Query-centred windows on the sorted list of each projection, as ranges of ranks.
        values = unit @ plan.counting
        order = np.argsort(values, axis=0)
        ranks = np.empty(order.shape, np.int32)
        low, high = np.empty_like(ranks), np.empty_like(ranks)
        for p in range(plan.counted):
            ranks[order[:, p], p] = np.arange(len(node))
            listed = values[order[:, p], p]
            low[:, p] = np.searchsorted(listed, values[:, p] - plan.window)
            high[:, p] = np.searchsorted(listed, values[:, p] + plan.window, side="right")

        links = np.zeros(len(node), np.int64)
        label = np.arange(len(node))
        total = np.cumsum(lengths)
        first = 0
        while first < len(lengths):
            last = max(first + 1, int(np.searchsorted(total, total[first] - lengths[first] + PAIRS_AT_ONCE, "right")))
            b = ragged_indices(start[first:last], lengths[first:last])
            a = np.repeat(np.arange(first, last), lengths[first:last])
            # A pair that met in an earlier round was counted there.
            for r in range(plan.rounds - 1):
                new = (keys[a, r] != keys[b, r]) | (turn[a] <= r)
                a, b = a[new], b[new]
            hits = np.zeros(len(a), np.int16)
            for p in range(plan.counted):
                rank = ranks[b, p]
                hits += (rank >= low[a, p]) & (rank < high[a, p])
            likely = hits >= plan.needed
            a, b = a[likely], b[likely]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= plan.cosine
            a, b = a[near], b[near]
            links += np.bincount(a, copies[b], len(node)).astype(np.int64)
            links += np.bincount(b, copies[a], len(node)).astype(np.int64)
            label = joined_labels(label, a, b)
            first = last
        seen = np.flatnonzero(links)
        return pa.table({"a": node[seen], "b": node[label[seen]], "n": links[seen]})

    return compare


def _named_classes(spark: SparkSession, rows: DataFrame, dimension: int, cosine: float) -> DataFrame:
    """Distinct vectors of one length by ``digest``: the smallest id of their group and their number of links."""
    classes = saved_table(spark, rows.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("id").alias("id"), F.first("vector").alias("vector"))
        .withColumn("node", F.xxhash64("digest")))
    plan = Projections(dimension, cosine)

    def route(column: pa.Array) -> pa.Array:
        keys = plan.buckets(_unit(_matrix(column, dimension))) if len(column) else np.zeros((0, plan.rounds), np.int64)
        flat = mix(keys.ravel().astype(np.uint64)).view(np.int64)
        return pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * plan.rounds, pa.array(flat))

    routed = classes.select("node", "copies", "vector", F.posexplode(F.arrow_udf(route, "array<long>")("vector"))
                            .alias("round", "bucket"))
    work = tiled(routed)
    found = saved_table(spark, work.groupBy("task_group").applyInArrow(_compare(plan), "a long, b long, n long"))

    labels = connected_components(spark, found.select("a", "b"))
    direct = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    named = classes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("id").alias("smallest"))
    return named.join(smallest, "component").join(direct, "node", "left").select(
        "digest", "smallest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, id_col: str = "vec_id",
                           vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and group what links reach.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id in the group) and ``kept`` (whether the row has that id).
    A vector that is null, empty or zero, or holds a null or non-finite component, links with
    nothing; a null id counts as its own component.  Vectors link with those of their own length,
    and each length is a job of its own.

    Equal vectors are compared once and counted with their number of copies.  Each link is
    verified with the cosine in double precision, so none is false; how many true ones may be
    missed is stated at ``Projections``.
    """
    values = F.col(vector_col)
    # A sum over magnitudes is null, NaN or infinite if a component is, and 0 for the zero vector.
    size = F.aggregate(values, F.lit(0.0), lambda s, x: s + F.abs(x.cast("double")))
    usable = F.coalesce((size > 0) & (size < float("inf")) & ~F.isnan(size), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, values.cast("array<double>")).alias("vector"))
    # The digest stands for the vector in joins, in place of all its components.
    digest = F.sha2(F.to_json(F.struct("vector")), 256)
    whole = rows.where("vector is not null").withColumn("digest", digest)
    lengths = sorted(r["d"] for r in whole.select(F.size("vector").alias("d")).distinct().collect())
    if not lengths:
        lengths = [1]
    named = reduce(DataFrame.unionByName, (_named_classes(spark, whole.where(F.size("vector") == d), d, cosine) for d in lengths))
    return rows.withColumn("digest", F.when(F.col("vector").isNotNull(), digest)).join(named, "digest", "left").select(
        F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("smallest", "id").alias("component_id"),
        F.coalesce(F.coalesce("smallest", "id") == F.col("id"), F.lit(True)).alias("kept"))

