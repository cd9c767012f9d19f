import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tessera.plans import media as M
from tessera.sources.tables import dataset_tag, output_path
from tests.oracle import assert_same


def test_week_mismatch_matches_sql(spark, sf001):
    assert_same(M.media_week_mismatch(spark, sf001), M.MEDIA_WEEK_MISMATCH_SQL, sf001)


def test_adstock_recurrence(spark):
    # Made-up two-week panel: A1 = 10, A2 = 20 + 0.5 * 10.
    rows = [("g", "2021-01-04", *[10.0] * 5), ("g", "2021-01-11", *[20.0] * 5)]
    df = spark.createDataFrame(rows, "geo string, week string, " + ", ".join(f"spend_{c} double" for c in M.CHANNELS))
    out = M.adstock_long(df.withColumn("week", F.col("week").cast("date")), 0.5, 2.0).filter(F.col("channel") == "tv")
    got = [(r["adstock"], r["saturated"]) for r in out.orderBy("week").collect()]
    assert got == [(10.0, 100.0), (25.0, 625.0)]


def test_mix_search_laws(spark, sf001):
    out = M.media_mix_search(spark, sf001, budget=50)
    cands = spark.read.parquet(__import__("tessera.sources.tables", fromlist=["x"]).output_path(
        spark, "media_mix_search", "candidates"))
    base = {r["geo"]: r["mape"] for r in cands.filter(F.col("candidate") == 0).collect()}
    for r in out.select("geo", "mape").distinct().collect():
        assert r["mape"] <= base[r["geo"]] + 1e-12


def test_winsorize_only_touches_tails(spark, sf001):
    out = M.media_sales_winsorize(spark, sf001)
    changed = out.filter(F.col("sales") != F.col("sales_winsorized")).groupBy("geo").count().collect()
    n = out.filter(F.col("sales").isNotNull()).groupBy("geo").count().collect()
    limit = {r["geo"]: 2 * int(r["count"] * 0.01) for r in n}
    assert all(r["count"] <= limit[r["geo"]] for r in changed)


def test_contributions_add_up_to_sales(spark, sf001):
    out = M.media_sales_contributions(spark, sf001, budget=50).toPandas()
    fit = M.media_mix_search(spark, sf001, budget=50).toPandas()
    sales = M.panel(spark, sf001).where("sales is not null").groupBy("geo").agg(F.sum("sales").alias("s"), F.count("*").alias("n")).collect()
    assert {r.geo for r in sales} == set(out.geo)
    for r in sales:
        market = out[out.geo == r.geo]
        assert len(market) == 6 * r.n and abs(market.contribution.sum() / r.s - 1) < 1e-6
    assert abs(out.groupby(["geo", "week"]).share.sum() - 1).max() < 1e-9
    totals = spark.read.parquet(output_path(spark, "media_sales_contributions", dataset_tag(sf001), "totals")).toPandas()
    assert totals[totals.component == "baseline"].spend.isna().all() and totals[totals.component != "baseline"].spend.notna().all()
    # A channel without a coefficient in the search brings nothing here, and one with a coefficient follows its sign.
    signs = totals.merge(fit, left_on=["geo", "component"], right_on=["geo", "channel"])
    assert (np.sign(signs.contribution) == np.sign(signs.coef)).all()


def test_channel_returns_cover_a_known_effect(spark):
    """An invented panel of eight markets in which the square root of TV and online spend per head sells 3 and 1 a head."""
    rng = np.random.default_rng(5)
    rows = []
    for market in range(8):
        population = 1000 * (market + 1)
        carried = np.zeros(5)
        for week in range(156):
            spend = rng.uniform(0, 4, 5) * (rng.random(5) < 0.7)
            carried = spend + 0.5 * carried
            head = 10 + market + 3 * carried[0] ** 0.5 + carried[4] ** 0.5 + rng.normal(0, 0.3)
            rows.append((f"m{market}", dt.date(2021, 1, 4) + dt.timedelta(weeks=week), population, float(head * population),
                         *(float(x * population) for x in spend), *rng.normal(size=len(M.CONTROLS)).tolist()))
    panel = spark.createDataFrame(rows, "geo string, week date, population int, sales double, " + ", ".join(
        f"{c} double" for c in [f"spend_{c}" for c in M.CHANNELS] + M.CONTROLS))
    got = {r.channel: r for r in M.channel_returns(panel, replicates=100).collect()}
    effect = {r.channel: r.e for r in M.adstock_long(panel.select("geo", "week", *(
        (F.col(f"spend_{c}") / F.col("population")).alias(f"spend_{c}") for c in M.CHANNELS)), 0.5, 0.5).join(
        panel, ["geo", "week"]).groupBy("channel").agg(F.sum(F.col("saturated") * F.col("population")).alias("e")).collect()}
    for channel, slope in {"tv": 3, "online": 1}.items():
        r = got[channel]
        assert abs(r.incremental_sales / (slope * effect[channel]) - 1) < 0.05
        assert r.incremental_low < r.incremental_sales < r.incremental_high and r.roi_low > 0
        assert abs(r.marginal_roi - r.roi / 2) < 1e-9 and abs(r.cost_per_sale * r.roi - 1) < 1e-9
    assert abs(got["radio"].incremental_sales) < 0.05 * effect["radio"]
    again = {r.channel: r for r in M.channel_returns(panel.repartition(3), replicates=100).collect()}
    assert all(abs(again[c].incremental_low / got[c].incremental_low - 1) < 1e-6 for c in ("tv", "online"))


def test_align_lays_out_no_days_that_nobody_reads(spark, tmp_path):
    # Made-up markets whose two weeks lie almost ten thousand years apart: a row per day would be 1.4 billion rows.
    geos = spark.range(400).select(F.col("id").cast("string").alias("geo"))
    geos.select("geo", F.explode(F.array(F.lit("03.01.0001"), F.lit("27.12.9999"))).alias("week"), F.lit(1.0).alias("sales")).write.parquet(
        str(tmp_path / "media_weeks.parquet"))
    known = F.explode(F.array(*(F.struct(F.lit(m).alias("month"), F.lit(v).alias("v")) for m, v in (
        ("0001-01-01", 9.0), ("0001-01-02", 9.0), ("2000-01-01", 5.0), ("2000-01-11", 7.0))))).alias("k")
    geos.select("geo", known).select("geo", "k.month", *(F.col("k.v").alias(i) for i in M.INDICATORS)).write.parquet(
        str(tmp_path / "economy_months.parquet"))
    got = M.media_weekly_align(spark, str(tmp_path)).groupBy("week", "gdp").count().orderBy("week").collect()
    assert [(r["gdp"], r["count"]) for r in got] == [(None, 400), (7.0, 400)]
