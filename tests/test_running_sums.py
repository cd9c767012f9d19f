"""Running sums over range partitions against totals that are known in closed form."""

from pyspark.sql import functions as F

from tessera.operators.stats import ordered_prefix


def test_running_sums_hold_over_many_values(spark):
    n = 1_200_000
    rows = spark.range(n).select(F.lit(1).alias("k"), F.pmod(F.col("id") * 7919, F.lit(n)).cast("double").alias("v"),
                                 F.lit(1).alias("one"))
    found = ordered_prefix(rows, ["k"], "v", ["one"])
    bad = found.where((F.col("cum_one") != F.col("v") + 1) | (F.col("next_v") != F.col("v") + 1)).count()
    assert bad == 0 and found.count() == n
