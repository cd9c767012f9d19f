"""Customer segments on the given tables and on a few rows made up here."""

import numpy as np

from tessera.plans.customers import customer_segments


def test_segments_are_settled_and_ordered(spark, sf001):
    got = customer_segments(spark, sf001).toPandas()
    x = got[["balance", "spend"]].to_numpy()
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    means = np.stack([x[got.segment == i].mean(axis=0) for i in range(5)])
    assert (((x[:, None] - means) ** 2).sum(-1).argmin(axis=1) == got.segment).all()
    assert (np.diff(means[:, 1]) >= 0).all()


def test_few_distinct_customers(spark, tmp_path):
    customers = [(1, 5.0), (2, 5.0), (3, 9.0), (4, None), (5, float("nan")), (6, float("inf"))]
    spark.createDataFrame(customers, "c_custkey long, c_acctbal double").write.parquet(str(tmp_path / "customer.parquet"))
    spark.createDataFrame([(3, 7.0), (3, float("nan")), (3, None)], "o_custkey long, o_totalprice double").write.parquet(str(tmp_path / "orders.parquet"))
    got = customer_segments(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in got} == {(1, 5.0, 0.0, 0), (2, 5.0, 0.0, 0), (3, 9.0, 7.0, 1)}
