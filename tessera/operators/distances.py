"""Exact Euclidean work on all pairs of vectors, in tasks of bounded size.

Vectors are dealt to cells around a few of them, and cells to a fixed number of blocks.
Every pair of blocks is one group, so each vector is sent once per block however many
vectors there are.  Inside a group small tiles are compared as matrices.  With a reach, blocks
and tiles that lie farther apart are left out, which the triangle inequality proves.
Each comparison returns aggregates per vector (counts, sums, nearest ones), so a dense
cloud of vectors gives no more rows than a thin one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components, minimum_spanning_forest, shortest_without_cycles
from tessera.sources.tables import saved_table

#: Most vectors in a tile; a task holds the distances of two tiles at a time.
PART_ROWS = 1024
#: Most cells; their distances to each other are worked out on the driver.
CELLS = 128
#: Blocks of vectors that are compared with each other, and numbers in one block at most; more vectors get more blocks.
BLOCKS = 12
BLOCK_NUMBERS = 1 << 24
#: Vectors that a search for nearest ones takes together.
LEAF_ROWS = 128
#: Edges that a task gathers before it drops those that no spanning tree needs.
EDGES_AT_ONCE = 1 << 20


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as rows of a matrix."""
    values = column.combine_chunks()
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(values), -1) if len(values) else flat.reshape(0, 1)


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of two matrices; near ones are worked out from differences, so equal rows give 0."""
    centre = y.mean(axis=0) if len(y) else 0.0
    x, y = x - centre, y - centre
    xx, yy = (x * x).sum(axis=1), (y * y).sum(axis=1)
    squares = np.maximum(xx[:, None] + yy - 2 * x @ y.T, 0.0)
    a, b = np.nonzero(squares <= 1e-6 * (xx[:, None] + yy))
    for i in range(0, len(a), 1 << 16):
        part = slice(i, i + (1 << 16))
        squares[a[part], b[part]] = ((x[a[part]] - y[b[part]]) ** 2).sum(axis=1)
    return np.sqrt(squares)


@dataclass
class Cells:
    """Vectors with their ``cell`` and ``block``, and for every cell those within reach."""

    rows: DataFrame
    #: ``cell``, ``other`` and ``other_rows``; at most ``CELLS`` squared rows.
    within_reach: DataFrame
    #: Pairs of blocks that hold cells within reach, in both directions.
    blocks: list[tuple[int, int]]
    reach: float | None


def _hashed_rows(vectors: DataFrame, n: int) -> np.ndarray:
    """Up to ``n`` vectors, picked by a hash of their ids."""
    chosen = [r["v"] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).select("v").collect()]
    return np.array(chosen, np.float64) if chosen else np.zeros((0, 1))


def _nearest_pivot(pivots: np.ndarray) -> Callable:
    """Column function: number of the nearest pivot (``cell``) and the distance to it (``away``)."""

    def nearest(v: pa.Array) -> pa.Array:
        found = distances(matrix(pa.chunked_array([v])), pivots)
        cell = found.argmin(axis=1) if len(found) else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays([pa.array(cell.astype(np.int32)), pa.array(found[np.arange(len(cell)), cell])],
                                          names=["cell", "away"])

    return F.arrow_udf(nearest, "cell int, away double")


def in_cells(spark: SparkSession, vectors: DataFrame, reach: float | None = None) -> Cells:
    """Deal vectors (columns ``vec_id`` and ``v``, and others) to cells; without ``reach`` one cell holds all."""
    n = vectors.count()
    pivots = _hashed_rows(vectors, 1 if reach is None else min(CELLS, max(1, math.isqrt(n))))
    dealt = vectors.withColumn("_c", _nearest_pivot(pivots)("v"))
    sizes = {r["cell"]: r for r in dealt.groupBy(F.col("_c.cell").alias("cell")).agg(
        F.count("*").alias("n"), F.max("_c.away").alias("away")).orderBy("cell").collect()}
    apart = distances(pivots, pivots)
    reached = [(p, q, b["n"]) for p, a in sizes.items() for q, b in sizes.items()
               if reach is None or apart[p, q] - a["away"] - b["away"] <= reach * (1 + 1e-9)]

    # Cells lie in a row, which is cut into blocks of equal length.
    total = sum(r["n"] for r in sizes.values())
    blocks = max(min(BLOCKS, math.ceil(total / PART_ROWS)), math.ceil(total * pivots.shape[1] / BLOCK_NUMBERS))
    starts, before = {}, 0
    for p, r in sizes.items():
        starts[p] = before
        before += r["n"]
    held = {p: range(starts[p] * blocks // total, (starts[p] + r["n"] - 1) * blocks // total + 1) for p, r in sizes.items()}
    places = spark.createDataFrame([(p, starts[p], r["n"]) for p, r in sizes.items()], "cell int, start long, n long")
    rows = dealt.withColumn("cell", F.col("_c.cell")).drop("_c").join(F.broadcast(places), "cell").withColumn(
        "block", F.floor((F.col("start") + F.pmod(F.xxhash64("vec_id"), F.col("n"))) * blocks / max(total, 1)).cast("int")).drop("start", "n")
    return Cells(rows, spark.createDataFrame(reached, "cell int, other int, other_rows long"),
                 sorted({(a, b) for p, q, _ in reached for a in held[p] for b in held[q]}), reach)


def _compared(dealt: DataFrame, keys: list[str], compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Groups by ``keys`` and two parts, ``low`` and ``high``; rows of the latter are marked ``second``."""

    def both(key: tuple, rows: pa.Table) -> pa.Table:
        second, rows = rows["second"].combine_chunks(), rows.drop_columns([*keys, "low", "high", "second"])
        low, high = (k.as_py() for k in key[-2:])
        first = rows if low == high else rows.filter(pc.invert(second))
        return compare(first, first if low == high else rows.filter(second))

    return dealt.groupBy(*keys, "low", "high").applyInArrow(both, schema)


def compare_blocks(cells: Cells, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Call ``compare`` once for every two blocks within reach, and once for each block with itself (the same table twice).

    Rows come in the order of their ``cell``.
    """
    spark = cells.rows.sparkSession
    partners = spark.createDataFrame(cells.blocks, "block int, other int")
    dealt = cells.rows.join(F.broadcast(partners), "block").select(
        *(c for c in cells.rows.columns if c != "block"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), (F.col("block") > F.col("other")).alias("second"))

    def ordered(x: pa.Table, y: pa.Table) -> pa.Table:
        first = x.sort_by("cell")
        return compare(first, first if x is y else y.sort_by("cell"))

    # One task per pair of blocks, as little data is much work here.
    return _compared(dealt.repartition(max(1, len(cells.blocks)), "low", "high"), [], ordered, schema)


def _tiles(x: pa.Table, v: np.ndarray, rows: int, reach: float | None) -> list[tuple[slice, np.ndarray, float]]:
    """Slices of at most ``rows`` vectors, with a reach of one cell each, and their centres and radii."""
    cell = x["cell"].to_numpy()
    ends = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)] if reach is not None else [0, len(cell)]
    cuts = [slice(i, min(i + rows, end)) for start, end in zip(ends, ends[1:]) for i in range(start, end, rows)]
    if reach is None:
        return [(c, v[:1], 0.0) for c in cuts]
    centres = [v[c].mean(axis=0) for c in cuts]
    return [(c, m, float(np.sqrt(((v[c] - m) ** 2).sum(axis=1).max()))) for c, m in zip(cuts, centres, strict=True)]


def tile_pairs(x: pa.Table, y: pa.Table, vx: np.ndarray, vy: np.ndarray, rows: int, reach: float | None) -> Iterator[tuple[slice, slice]]:
    """Slices of two tables whose vectors may lie within reach; of one table with itself each two slices come once."""
    first = _tiles(x, vx, rows, reach)
    second = first if x is y else _tiles(y, vy, rows, reach)
    for i, (a, m, r) in enumerate(first):
        for b, o, s in second[i:] if x is y else second:
            if reach is None or np.sqrt(((m - o) ** 2).sum()) - r - s <= reach * (1 + 1e-9) + 1e-9 * (r + s):
                yield a, b


def neighbours_within(cells: Cells, radius: float) -> DataFrame:
    """All pairs ``vec_a`` < ``vec_b`` at a distance of at most ``radius``."""
    rows = PART_ROWS

    def pairs(x: pa.Table, y: pa.Table) -> pa.Table:
        vx, vy, ids, others = matrix(x["v"]), matrix(y["v"]), x["vec_id"].to_numpy(), y["vec_id"].to_numpy()
        parts = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
        for i, j in tile_pairs(x, y, vx, vy, rows, radius):
            found = distances(vx[i], vy[j])
            a, b = np.nonzero(found <= radius)
            one, two = ids[i][a], others[j][b]
            kept = one < two if x is y and i == j else one != two
            parts.append((np.minimum(one, two)[kept], np.maximum(one, two)[kept], found[a, b][kept]))
        return pa.table(dict(zip(("vec_a", "vec_b", "distance"), map(np.concatenate, zip(*parts, strict=True)), strict=True)))

    return compare_blocks(cells, pairs, "vec_a long, vec_b long, distance double")


def neighbour_counts(cells: Cells, radius: float) -> DataFrame:
    """``neighbours`` of each vector: how many are at most ``radius`` away, itself included."""
    rows = PART_ROWS

    def counts(x: pa.Table, y: pa.Table) -> pa.Table:
        vx, vy = matrix(x["v"]), matrix(y["v"])
        n = np.zeros(len(vx), np.int64)
        m = n if x is y else np.zeros(len(vy), np.int64)
        for i, j in tile_pairs(x, y, vx, vy, rows, radius):
            near = distances(vx[i], vy[j]) <= radius
            n[i] += near.sum(axis=1)
            if x is not y or i != j:
                m[j] += near.sum(axis=0)
        if x is y:
            return pa.table({"vec_id": x["vec_id"], "n": n})
        return pa.table({"vec_id": np.concatenate([x["vec_id"].to_numpy(), y["vec_id"].to_numpy()]), "n": np.concatenate([n, m])})

    return compare_blocks(cells, counts, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("neighbours"))


def _merged(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Group numbers after joining the groups ``a`` and ``b`` pairwise; each keeps its smallest number."""
    root: dict[int, int] = {}

    def find(g: int) -> int:
        while (above := root.get(g, g)) != g:
            root[g] = root.get(above, above)
            g = above
        return g

    for one, two in np.unique(np.stack([a, b], axis=1), axis=0).tolist():
        one, two = find(one), find(two)
        root[max(one, two)] = min(one, two)
    to = np.arange(len(group))
    for g in list(root):
        to[g] = find(g)
    return to[group]


def density_clusters(spark: SparkSession, vectors: DataFrame, eps: float, min_pts: int, bound_path: str | None = None) -> DataFrame:
    """Density-based clusters: ``vec_id``, ``cluster`` (-1: noise), ``is_core``, ``neighbours`` and ``neighbour_bound``.

    Cores have ``min_pts`` neighbours within ``eps``.  Cores within ``eps`` of each other share a cluster, named by its
    smallest core; another vector joins the nearest core within ``eps`` (ties: smaller cluster).  The bound counts
    all vectors in cells within reach.  It is known before the search and leaves nothing out; its sum over all vectors
    is written to ``bound_path`` first.
    """
    cells = in_cells(spark, vectors.select("vec_id", "v"), eps)
    bounds = cells.within_reach.groupBy("cell").agg(F.sum("other_rows").alias("neighbour_bound"))
    if bound_path:
        cells.rows.groupBy("cell").count().join(F.broadcast(bounds), "cell").agg(
            F.sum(F.col("count") * F.col("neighbour_bound")).alias("pairs")).write.mode("overwrite").parquet(bound_path)
    counted = saved_table(spark, cells.rows.join(F.broadcast(bounds), "cell").join(neighbour_counts(cells, eps), "vec_id")
                          .withColumn("is_core", F.col("neighbours") >= min_pts))

    tile_rows = PART_ROWS

    def links(x: pa.Table, y: pa.Table) -> pa.Table:
        """Each core with the first core of its group in these two blocks, and each other vector with its nearest cores."""
        rows = x if x is y else pa.concat_tables([x, y])
        shift = 0 if x is y else x.num_rows
        ids, core, v = rows["vec_id"].to_numpy(), rows["is_core"].to_numpy(), matrix(rows["v"])
        group, least = np.arange(len(ids)), np.full(len(ids), np.inf)
        border = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
        for i, j in tile_pairs(x, y, v[: x.num_rows], v[shift:], tile_rows, eps):
            one, two = np.arange(i.start, i.stop), np.arange(j.start, j.stop) + shift
            apart = distances(v[one], v[two])
            near = apart <= eps
            near &= core[one][:, None] & core[two]
            # One link per vector and round is enough, as joined groups leave few others.
            while len(a := np.flatnonzero((apart_groups := near & (group[one][:, None] != group[two])).any(axis=1))):
                group = _merged(group, group[one[a]], group[two[apart_groups[a].argmax(axis=1)]])
            for p, q, away in ((one, two, apart), (two, one, apart.T)):
                p, q, away = p[~core[p]], q[core[q]], away[np.ix_(~core[p], core[q])]
                if away.size:
                    least[p] = np.minimum(least[p], away.min(axis=1))
                    a, b = np.nonzero((away == least[p][:, None]) & (away <= eps))
                    border.append((p[a], q[b], away[a, b]))
        a, b, away = map(np.concatenate, zip(*border, strict=True))
        nearest = away == least[a]
        a, b, away = a[nearest], b[nearest], away[nearest]
        # Of equally near cores one of each group is enough.
        _, once = np.unique(a * len(ids) + group[b], return_index=True)
        cores = np.flatnonzero(core)
        return pa.table({"a": np.concatenate([ids[cores], ids[a[once]]]), "b": np.concatenate([ids[group[cores]], ids[b[once]]]),
                         "away": np.concatenate([np.full(len(cores), -1.0), away[once]])})

    marked = Cells(counted.select("vec_id", "v", "is_core", "cell", "block"), cells.within_reach, cells.blocks, cells.reach)
    found = saved_table(spark, compare_blocks(marked, links, "a long, b long, away double"))
    joined = connected_components(spark, found.where("away < 0").select("a", "b"))
    border = found.where("away >= 0").join(joined, F.col("b") == F.col("node"), "left").groupBy("a").agg(
        F.min(F.struct("away", F.coalesce("component", "b").alias("cluster"))).alias("nearest"))
    return counted.join(joined, F.col("vec_id") == F.col("node"), "left").join(border, F.col("vec_id") == F.col("a"), "left").select(
        "vec_id", F.when(F.col("is_core"), F.coalesce("component", "vec_id")).otherwise(F.coalesce("nearest.cluster", F.lit(-1)))
        .alias("cluster"), "is_core", "neighbours", "neighbour_bound")


def _spanning_tree(v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges of a minimum spanning tree of all rows, and their lengths."""
    apart = distances(v, v)
    nearest, least = np.zeros(len(v), np.int64), apart[0].copy()
    least[0] = np.inf
    outside = np.ones(len(v), bool)
    outside[0] = False
    ends, starts, lengths = [], [], []
    for _ in range(len(v) - 1):
        new = int(np.where(outside, least, np.inf).argmin())
        ends.append(new)
        starts.append(nearest[new])
        lengths.append(least[new])
        outside[new] = False
        closer = outside & (apart[new] < least)
        least[closer], nearest[closer] = apart[new][closer], new
    return np.array(starts, np.int64), np.array(ends, np.int64), np.array(lengths, np.float64)


def single_linkage(spark: SparkSession, vectors: DataFrame, k: int) -> DataFrame:
    """Single-linkage clusters: ``vec_id``, ``cluster`` (its smallest id) and ``size``.

    A spanning tree of every two blocks holds all edges that a tree of the whole can need.  The ``k`` - 1 longest
    edges of that tree are cut.  With at most ``k`` vectors each is a cluster.
    """

    tile_rows, at_once = PART_ROWS, EDGES_AT_ONCE

    def edges(x: pa.Table, y: pa.Table) -> pa.Table:
        vx, vy, ids, others = matrix(x["v"]), matrix(y["v"]), x["vec_id"].to_numpy(), y["vec_id"].to_numpy()
        kept = pa.table({"a": ids[:0], "b": ids[:0], "distance": np.zeros(0)})
        several = x is not y or x.num_rows > tile_rows
        for i, j in tile_pairs(x, y, vx, vy, tile_rows, None):
            if x is y and i == j and several:
                continue  # Trees of two slices hold the edges inside each.
            v, both = (vx[i], ids[i]) if not several else (np.concatenate([vx[i], vy[j]]), np.concatenate([ids[i], others[j]]))
            a, b, length = _spanning_tree(v)
            kept = pa.concat_tables([kept, pa.table({"a": both[a], "b": both[b], "distance": length})])
            if kept.num_rows > at_once:
                kept = shortest_without_cycles(kept)
        return shortest_without_cycles(kept)

    vectors = vectors.select("vec_id", "v")
    tree = saved_table(spark, minimum_spanning_forest(
        spark, compare_blocks(in_cells(spark, vectors), edges, "a long, b long, distance double")))
    longest = tree.orderBy(F.desc("distance"), F.desc("a"), F.desc("b")).limit(k - 1).collect() if k > 1 else []
    if longest:
        cut = longest[-1]
        tree = tree.where(F.struct("distance", "a", "b") < F.struct(
            F.lit(cut["distance"]), *(F.lit(cut[end]).cast("long") for end in ("a", "b"))))
    named = connected_components(spark, tree.select("a", "b"))
    clusters = vectors.select("vec_id").join(named, F.col("vec_id") == F.col("node"), "left").select(
        "vec_id", F.coalesce("component", "vec_id").alias("cluster"))
    return clusters.join(clusters.groupBy("cluster").agg(F.count("*").alias("size")), "cluster").select("vec_id", "cluster", "size")


def _label_sums(cells: Cells) -> DataFrame:
    """Sum of distances (``total``) from each vector to those with each label, for every place ``i`` of the array ``labels``."""
    tile_rows, numbers = PART_ROWS, BLOCK_NUMBERS

    def coded(x: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per vector the codes of its labels; per code the place and the label."""
        values = x["labels"].combine_chunks().flatten().to_numpy().reshape(x.num_rows, -1)
        codes, places, labels = np.zeros(values.shape, np.int64), [], []
        for i, column in enumerate(values.T):
            known, which = np.unique(column, return_inverse=True)
            codes[:, i] = which + sum(map(len, labels))
            places.append(np.full(len(known), i))
            labels.append(known)
        return codes, np.concatenate(places), np.concatenate(labels)

    def sums(x: pa.Table, y: pa.Table) -> pa.Table:
        vx, vy, parts = matrix(x["v"]), matrix(y["v"]), []
        sides = [(x["vec_id"].to_numpy(), *coded(x)), (y["vec_id"].to_numpy(), *coded(y))]

        def membership(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The codes that occur, and a column of ones and zeros for each."""
            known, which = np.unique(codes, return_inverse=True)
            member = np.zeros((len(codes), len(known)))
            member[np.arange(len(codes))[:, None], which.reshape(codes.shape)] = 1
            return known, member

        def rows(ids: np.ndarray, total: np.ndarray, places: np.ndarray, labels: np.ndarray) -> pa.Table:
            a, b = np.nonzero(total >= 0)
            return pa.table({"vec_id": ids[a], "i": places[b].astype(np.int32), "other": labels[b], "total": total[a, b]})

        (ids, codes, places, labels), (other_ids, other_codes, other_places, other_labels) = sides
        tiles = [(slice(j, j + tile_rows), *membership(other_codes[j : j + tile_rows])) for j in range(0, len(vy), tile_rows)]
        # With very many labels the sums of the second table are handed over tile by tile.
        strip = len(vx) if len(vy) * len(labels) <= numbers else tile_rows
        for start in range(0, len(vx), max(1, strip)):
            own, member = membership(codes[start : start + strip])
            back = np.zeros((0 if x is y else len(vy), len(own)))
            for first in range(start, min(start + strip, len(vx)), tile_rows):
                i = slice(first, min(first + tile_rows, start + strip))
                total = np.zeros((len(vx[i]), len(other_labels)))
                for j, known, others in tiles:
                    apart = distances(vx[i], vy[j])
                    total[:, known] += apart @ others
                    if x is not y:
                        back[j] += apart.T @ member[i.start - start : i.stop - start]
                parts.append(rows(ids[i], total, other_places, other_labels))
            parts.append(rows(other_ids[: len(back)], back, places[own], labels[own]))
        return pa.concat_tables(parts)

    return compare_blocks(cells, sums, "vec_id long, i int, other long, total double").groupBy("vec_id", "i", "other").agg(
        F.sum("total").alias("total"))


def silhouettes_of_all(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """Silhouettes under several clusterings, whose distances are worked out once.

    ``vectors`` has an array ``labels`` with one label per clustering, none of them null.  One row per vector and place
    ``i`` in the array, with ``label``, ``a``, ``b`` and ``s`` as in ``silhouettes``.
    """
    vectors = vectors.select("vec_id", "v", F.col("labels").cast("array<long>").alias("labels"))
    labelled = vectors.select("vec_id", F.posexplode("labels").alias("i", "label"))
    sizes = labelled.groupBy("i", F.col("label").alias("other")).agg(F.count("*").alias("n"))
    own = F.col("other") == F.col("label")
    means = _label_sums(in_cells(spark, vectors)).join(sizes, ["i", "other"]).join(labelled, ["vec_id", "i"]).groupBy("vec_id", "i", "label").agg(
        F.max(F.when(own & (F.col("n") > 1), F.col("total") / (F.col("n") - 1))).alias("a"),
        F.min(F.when(~own, F.col("total") / F.col("n"))).alias("b"))
    larger = F.greatest("a", "b")
    score = F.when(F.col("b").isNull(), None).when(F.col("a").isNull() | (larger == 0), 0.0).otherwise((F.col("b") - F.col("a")) / larger)
    return means.select("vec_id", "i", "label", "a", "b", score.alias("s"))


def silhouettes(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """Silhouette ``s`` of each vector under its ``label``, from the mean distances ``a`` to its own and ``b`` to the next label.

    Vectors without a label are left out.  ``s`` is 0 for a vector alone in its label; with one label, ``b`` and ``s`` are null.
    """
    return silhouettes_of_all(spark, vectors.where("label is not null").select("vec_id", "v", F.array("label").alias("labels"))).drop("i")


def _leaves(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows in which near ones follow each other, and where its parts of at most ``LEAF_ROWS`` rows start."""
    order, starts, open_parts = np.arange(len(v)), [], [(0, len(v))]
    while open_parts:
        start, end = open_parts.pop()
        if end - start <= LEAF_ROWS:
            starts.append(start)
            continue
        part, middle = order[start:end], (end - start) // 2
        widest = np.ptp(v[part], axis=0).argmax()
        order[start:end] = part[np.argpartition(v[part, widest], middle)]
        open_parts += [(start + middle, end), (start, start + middle)]
    return order, np.array(starts)


def _nearer(x: np.ndarray, y: np.ndarray, near_ids: np.ndarray, squares: np.ndarray, limit: np.ndarray, slack: np.ndarray,
            who: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest ids ``who`` and their distances ``best`` after asking the rows of ``y`` too; ``squares`` are rounded distances."""
    k = best.shape[1]
    near = squares <= np.minimum(limit**2 * (1 + 1e-9) + slack, np.finfo(np.float64).max)[:, None]
    if np.count_nonzero(near) > 4 * k * len(squares) and squares.shape[1] > k:
        near &= squares <= (np.partition(squares, k - 1, axis=1)[:, k - 1] + 2 * slack)[:, None]
    a, b = np.divmod(np.flatnonzero(near), near.shape[1])
    if not len(a):
        return who, best
    apart = np.concatenate([np.sqrt(((x[a[c : c + 65536]] - y[b[c : c + 65536]]) ** 2).sum(axis=1)) for c in range(0, len(a), 65536)])
    row = np.concatenate([a, np.repeat(np.arange(len(squares)), k)])
    apart, near_id = np.concatenate([apart, best.ravel()]), np.concatenate([near_ids[b], who.ravel()])
    order = np.lexsort((near_id, apart, row))
    row = row[order]
    order = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
    return near_id[order].reshape(-1, k), apart[order].reshape(-1, k)


def _closest(x: np.ndarray, ids: np.ndarray, y: np.ndarray, near_ids: np.ndarray, k: int, bound: np.ndarray, same_ids: bool) -> tuple:
    """Ids and distances of the ``k`` rows of ``y`` nearest to each row of ``x`` and at most ``bound`` away; the rest is infinite.

    Near rows of either side are asked together, nearest boxes first, until no other box can hold a nearer row.
    """
    best, who = np.full((len(x), k), np.inf), np.full((len(x), k), np.iinfo(np.int64).max)
    order, starts = _leaves(y)
    y, near_ids, ends = y[order], near_ids[order], np.append(starts[1:], len(y))
    low, high = np.minimum.reduceat(y, starts), np.maximum.reduceat(y, starts)
    centre = y.mean(axis=0)
    cx, cy = x - centre, y - centre
    xx, yy = (cx * cx).sum(axis=1), (cy * cy).sum(axis=1)
    # Rounding of squares by the product; candidates are measured again by differences.
    slack = 1e-12 * (xx + yy.max())
    asking, first = _leaves(x)
    for i in np.split(asking, first[1:]):
        gap = np.sqrt((np.maximum(np.maximum(low - x[i].max(axis=0), x[i].min(axis=0) - high), 0) ** 2).sum(axis=1))
        nearest, asked, step = gap.argsort(kind="stable"), 0, 1
        while asked < len(nearest):
            limit = np.minimum(best[i, -1], bound[i])
            boxes = nearest[asked : asked + step]
            boxes = boxes[gap[boxes] <= limit.max() * (1 + 1e-9) + np.sqrt(slack[i].max())]
            if not len(boxes):
                break
            j = np.concatenate([np.arange(starts[b], ends[b]) for b in boxes])
            squares = xx[i, None] + yy[j] - 2 * cx[i] @ cy[j].T
            if same_ids:
                squares[ids[i, None] == near_ids[j]] = np.inf
            who[i], best[i] = _nearer(x[i], y[j], near_ids[j], squares, limit, slack[i], who[i], best[i])
            asked, step = asked + step, min(2 * step, 16)
    return who, best


def nearest_to(spark: SparkSession, queries: DataFrame, vectors: DataFrame, k: int, same_ids: bool = True) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query (both ``vec_id`` and ``v``; ties: smaller id): ``vec_id``, ``near_id``, ``distance``.

    With ``same_ids`` a query's id names a vector, which isn't its own neighbour.  A query first asks the cell around it.  The
    distances found there bound its search, and only cells that reach into this bound are asked next.
    """
    queries, vectors = (saved_table(spark, t.select("vec_id", "v")) for t in (queries, vectors))
    n, m = vectors.count(), queries.count()
    pivots = _hashed_rows(vectors, min(8 * CELLS, max(1, n // PART_ROWS)))
    dims = pivots.shape[1]
    # In many dimensions a query reaches most cells, so there are fewer.
    pivots = pivots[: 8 * CELLS if dims <= 8 else CELLS]
    dealt = vectors.withColumn("_c", _nearest_pivot(pivots)("v"))
    sizes = {r["cell"]: r for r in dealt.groupBy(F.col("_c.cell").alias("cell")).agg(
        F.count("*").alias("n"), F.max("_c.away").alias("away")).orderBy("cell").collect()}
    # Pivots equal to an earlier one have no vectors.
    used = {p: i for i, p in enumerate(sizes)}
    pivots, radii = pivots[list(used)], np.array([r["away"] for r in sizes.values()])
    parts = spark.createDataFrame([(used[p], math.ceil(r["n"] * dims / BLOCK_NUMBERS)) for p, r in sizes.items()], "cell int, parts int")
    asking = max(1, math.ceil(m * dims / BLOCK_NUMBERS))
    keys = ("cell", "part", "asks")
    held = vectors.withColumn("cell", _nearest_pivot(pivots)("v").getField("cell")).join(F.broadcast(parts), "cell").select(
        "vec_id", "v", "cell", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(asking - 1))).alias("asks"))

    def best(x: pa.Table, y: pa.Table) -> pa.Table:
        if not x.num_rows or not y.num_rows:
            return pa.table({"vec_id": np.zeros(0, np.int64), "near_id": np.zeros(0, np.int64), "distance": np.zeros(0)})
        ids = x["vec_id"].to_numpy()
        who, apart = _closest(matrix(x["v"]), ids, matrix(y["v"]), y["vec_id"].to_numpy(), k, x["bound"].to_numpy(), same_ids)
        found = apart < np.inf
        return pa.table({"vec_id": np.repeat(ids, k)[found.ravel()], "near_id": who[found], "distance": apart[found]})

    def asked(rows: DataFrame) -> DataFrame:
        """Best vectors of the given cells; rows are queries with a ``cell`` and a ``bound``."""
        spread = rows.join(F.broadcast(parts), "cell").select(
            "vec_id", "v", "bound", "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
            F.pmod(F.xxhash64("vec_id"), F.lit(asking)).cast("int").alias("asks"))
        return spread.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(best, "vec_id long, near_id long, distance double")

    def others(v: pa.Array, bound: pa.Array) -> pa.Array:
        """Cells but the nearest that may hold a vector within the bound."""
        away = distances(matrix(pa.chunked_array([v])), pivots) if len(v) else np.zeros((0, len(pivots)))
        reached = away - radii <= bound.to_numpy(zero_copy_only=False)[:, None] * (1 + 1e-9) + 1e-9 * (radii + away)
        if len(v):
            reached[np.arange(len(away)), away.argmin(axis=1)] = False
        return pa.ListArray.from_arrays(np.concatenate([[0], reached.sum(axis=1).cumsum()]).astype(np.int32),
                                        np.nonzero(reached)[1].astype(np.int32))

    order = Window.partitionBy("vec_id").orderBy("distance", "near_id")

    def first_k(rows: DataFrame) -> DataFrame:
        return rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k)

    far = F.lit(float("inf"))
    around = saved_table(spark, first_k(asked(queries.select("vec_id", "v", _nearest_pivot(pivots)("v").getField("cell").alias("cell"),
                                                             far.alias("bound")))))
    bounds = around.where(F.col("n") == k).select("vec_id", F.col("distance").alias("bound"))
    bounded = queries.join(bounds, "vec_id", "left").withColumn("bound", F.coalesce("bound", far))
    beyond = asked(bounded.select("vec_id", "v", "bound", F.explode(F.arrow_udf(others, "array<int>")("v", "bound")).alias("cell")))
    return first_k(around.drop("n").union(beyond)).drop("n")
