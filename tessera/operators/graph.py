"""Connected components and spanning forests of graphs held in DataFrames."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import saved_table

#: Edges between components that one task can take.
FEW_EDGES = 200_000


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node ``u`` has one edge, to a node ``v`` that is no ``u`` itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        edges.select("v", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return nodes.agg(F.count_if(F.expr("out > 1 or (out = 1 and into = 1)"))).first()[0] == 0


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node it reaches: columns ``node`` and ``component``.

    ``links`` has the long columns ``a`` and ``b``; direction, repeats and loops don't
    matter.  Large-star and small-star steps alternate until only stars are left, so
    the number of steps grows with the logarithm of the number of nodes.  Minima
    are aggregated before each shuffle, so a node with very many links is no
    burden, and each step is written to the shared folder.
    """
    edges = saved_table(spark, links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct())
    while not _are_stars(edges):
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(low).where("u <> v").distinct())
        edges = saved_table(spark, small)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def shortest_without_cycles(rows: pa.Table) -> pa.Table:
    """Edges of a spanning forest of a few edges, shortest first; ``u`` and ``v`` name what ``a`` and ``b`` belong to, if given."""
    if "u" not in rows.column_names:
        rows = rows.append_column("u", rows["a"]).append_column("v", rows["b"])
    rows = rows.sort_by([("distance", "ascending"), ("a", "ascending"), ("b", "ascending")])
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while (above := root.get(node, node)) != node:
            root[node] = root.get(above, above)
            node = above
        return node

    kept = []
    for u, v in zip(rows["u"].to_pylist(), rows["v"].to_pylist(), strict=True):
        u, v = find(u), find(v)
        kept.append(u != v)
        root[u] = v
    return rows.filter(pa.array(kept, pa.bool_())).select(["a", "b", "distance"])


def minimum_spanning_forest(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Edges of a minimum spanning forest; ``edges`` has the columns ``a``, ``b`` (long) and ``distance``.

    In each round every component takes its shortest edge to another one and joins it, so
    the components at least halve.  Of parallel edges between two components only the shortest is kept.
    The last ``FEW_EDGES`` are finished in one task.
    """
    ends = F.struct("distance", "a", "b").alias("edge")
    left = saved_table(spark, edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "distance")
                       .select(F.col("a").alias("u"), F.col("b").alias("v"), ends))
    taken = left.select("edge").limit(0)
    while left.count() > FEW_EDGES:
        both = left.union(left.select("v", "u", "edge"))
        shortest = saved_table(spark, both.groupBy("u").agg(F.min_by(F.struct("v", "edge"), "edge").alias("e")).select("u", "e.*"))
        taken = taken.union(shortest.select("edge").distinct())
        joined = connected_components(spark, shortest.select(F.col("u").alias("a"), F.col("v").alias("b")))
        for end in ("u", "v"):
            left = left.join(joined, left[end] == joined["node"]).drop(end, "node").withColumnRenamed("component", end)
        left = saved_table(spark, left.where("u <> v").groupBy(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).agg(
            F.min("edge").alias("edge")))
    last = left.select("u", "v", "edge.*").groupBy(F.lit("all")).applyInArrow(shortest_without_cycles, "a long, b long, distance double")
    return taken.select("edge.a", "edge.b", "edge.distance").union(last)
