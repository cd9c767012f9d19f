"""Customer jobs: segments by balance and spending."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.centres import best_centres, nearest_centre
from tessera.sources.tables import dataset_tag, output_path, read_table, saved_table


def _finite(c: str) -> Column:
    """The number, or null if it is NaN or infinite."""
    return F.when(F.abs(c) < float("inf"), F.col(c).cast("double"))


def customer_segments(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42, restarts: int = 10) -> DataFrame:
    """Groups of customers alike in account balance and total spending, the lowest spenders first.

    One profile per segment (customers, mean balance and spending) is written.
    """
    spend = read_table(spark, data_dir, "orders").groupBy(F.col("o_custkey").alias("c_custkey")).agg(F.sum(_finite("o_totalprice")).alias("spend"))
    rows = saved_table(spark, read_table(spark, data_dir, "customer").select("c_custkey", _finite("c_acctbal").alias("balance")).where(
        "balance is not null").join(spend, "c_custkey", "left").withColumn("spend", F.coalesce("spend", F.lit(0.0))))
    scale = rows.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("balance", "spend") for f in (F.avg, F.stddev_pop))).first()
    values = [(F.col(c) - scale[f"avg_{c}"]) / scale[f"stddev_pop_{c}"] if scale[f"stddev_pop_{c}"] else F.lit(0.0)
              for c in ("balance", "spend")]
    points = saved_table(spark, rows.select(F.col("c_custkey").alias("vec_id"), F.array(*values).alias("v"), "balance", "spend"))
    found = best_centres(spark, points, [k], seed, restarts).get(k)
    if found is None:
        return rows.withColumn("segment", F.lit(0))
    # With fewer distinct customers than segments some centres are equal, and the later ones stay empty.
    used = sorted(r[0] for r in points.select(nearest_centre("v", found.centres).getField("cluster")).distinct().collect())
    centres = found.centres[used]
    centres = centres[np.lexsort((centres[:, 0], centres[:, 1]))]
    out = points.select(F.col("vec_id").alias("c_custkey"), "balance", "spend", nearest_centre("v", centres).getField("cluster").alias("segment"))
    out.groupBy("segment").agg(F.count("*").alias("customers"), F.avg("balance").alias("mean_balance"), F.avg("spend").alias("mean_spend")).write.mode(
        "overwrite").parquet(output_path(spark, "customer_segments", dataset_tag(data_dir), "profiles"))
    return out
