"""Exact comparison of all rows that share a bucket, in tasks of bounded size.

``tiled`` cuts large buckets into tiles and deals every pair of tiles to a task
group; ``pair_ranges`` then lists, inside a task, the rows to compare with each
row.  A bucket may hold a third of all rows: its tile pairs spread over the
cluster, and no pair of rows is lost or met twice.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import saved_table

TILE_ROWS = 4096
GROUP_ROWS = 50_000


def tiled(rows: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Deal ``rows`` (columns ``bucket`` and ``node``, both long) to comparison groups.

    Adds ``pair`` (one value per pair of tiles), ``side`` (0 or 1: which of the two
    tiles the row is in) and ``task_group``.  Rows alone in their bucket are left
    out, since they have nothing to be compared with.  A row is copied once for every
    tile of its bucket; the number of groups follows these copies, so that a group keeps
    its size however large a bucket is.
    """
    sizes = saved_table(rows.sparkSession, rows.groupBy(F.col("bucket").alias("_b")).agg(F.count("*").alias("_n"))
                        .where("_n > 1").withColumn("_tiles", F.ceil(F.col("_n") / tile_rows).cast("int")))
    copies = sizes.agg(F.sum(F.col("_n") * F.col("_tiles"))).first()[0] or 0
    groups = max(1, math.ceil(copies / GROUP_ROWS))
    return (
        rows.join(sizes, F.col("bucket") == F.col("_b"))
        .withColumn("_tile", F.pmod(F.xxhash64("node"), F.col("_tiles")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
        .withColumn("pair", F.xxhash64("bucket", F.least("_tile", "_other"), F.greatest("_tile", "_other")))
        .withColumn("side", (F.col("_tile") > F.col("_other")).cast("int"))
        .withColumn("task_group", F.pmod("pair", F.lit(groups)))
        .drop("_b", "_n", "_tiles", "_tile", "_other")
    )


def pair_ranges(pair: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Partners of each row, as ranges of rows; needs rows sorted by ``pair`` and ``side``.

    In a group with both sides, rows of side 0 meet all rows of side 1; in a group
    with one side (a tile against itself) each row meets those after it.
    """
    n = len(pair)
    new = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]])) if n else np.zeros(0, np.int64)
    ends = np.append(new[1:], n)
    group = np.repeat(np.arange(len(new)), ends - new)
    second = ends - np.add.reduceat(side, new) if n else ends
    across = (second > new) & (second < ends)
    start = np.where(across[group], second[group], np.arange(1, n + 1))
    end = ends[group]
    return start, np.where(across[group] & (side == 1), start, end)


def local_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row number that each of n rows reaches over the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        for side in (label[a], label[b], a, b):
            np.minimum.at(label, side, low)
        label = label[label]
        if np.array_equal(label, before):
            return label


def joined_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels as of ``local_labels`` once the links a-b are added to those that gave ``label``."""
    a, b = label[a], label[b]
    apart = a != b
    return local_labels(len(label), a[apart], b[apart])[label] if apart.any() else label
