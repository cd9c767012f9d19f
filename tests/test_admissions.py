import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import admissions as A
from tessera.sources.tables import dataset_tag, output_path
from tests.oracle import assert_same

SQL_CASES = [
    (A.admission_daily_counts, A.ADMISSION_DAILY_COUNTS_SQL),
    (A.admission_weekly_counts, A.ADMISSION_WEEKLY_COUNTS_SQL),
    (A.admission_calendar_enrich, A.ADMISSION_CALENDAR_ENRICH_SQL),
    (A.admission_shift_counts, A.ADMISSION_SHIFT_COUNTS_SQL),
    (A.admission_reason_counts, A.ADMISSION_REASON_COUNTS_SQL),
    (A.admission_weekday_pivot, A.ADMISSION_WEEKDAY_PIVOT_SQL),
    (A.admission_age_bands, A.ADMISSION_AGE_BANDS_SQL),
    (A.admission_bayes_table, A.ADMISSION_BAYES_TABLE_SQL),
    (A.admission_acf, A.ADMISSION_ACF_SQL),
    (A.admission_differences, A.ADMISSION_DIFFERENCES_SQL),
    (A.admission_mix_correlation, A.ADMISSION_MIX_CORRELATION_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_bayes_posteriors_sum_to_one(spark, sf001):
    sums = A.admission_bayes_table(spark, sf001).groupBy("admission_type").agg(F.sum("posterior").alias("s"))
    assert all(abs(r["s"] - 1) < 1e-9 for r in sums.collect())


def test_pacf_starts_at_one_and_matches_first_acf(spark, sf001):
    p = {(r["sent_to"], r["lag"]): r["pacf"] for r in A.admission_pacf(spark, sf001, 5).collect()}
    a = {(r["sent_to"], r["lag"]): r["acf"] for r in A.admission_acf(spark, sf001, 5).collect()}
    for (dept, lag), v in p.items():
        if lag == 0:
            assert v == 1.0
        if lag == 1 and v is not None:
            assert abs(v - a[(dept, 1)]) < 1e-12


def test_ses_alpha_in_unit_interval(spark, sf001):
    for r in A.admission_ses_forecast(spark, sf001).collect():
        assert 0 <= r["alpha"] <= 1


def test_backtest_ranks_are_dense(spark, sf001):
    rows = A.admission_backtest(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault(r["sent_to"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by.values())


def test_day_types_cover_the_span(spark, sf001):
    load = A.admission_holiday_load(spark, sf001).toPandas().fillna({"sent_to": "none"})
    daily = A.admission_daily_counts(spark, sf001).toPandas().fillna({"sent_to": "none"})
    for column, whole in (("days", daily.groupby("sent_to").size()), ("admissions", daily.groupby("sent_to").admissions.sum())):
        assert load.groupby("sent_to")[column].sum().to_dict() == whole.to_dict()
    years = daily.day.astype(str).str[:4].nunique()
    assert load[load.day_type == "holiday"].days.max() == 13 * years
    workday = load[load.day_type == "workday"]
    assert ((workday.vs_workday == 1) | (workday.admissions == 0)).all()


def test_reconciled_forecasts_and_their_errors(spark, sf001):
    got = A.admission_hierarchy_reconcile(spark, sf001).toPandas()
    total, parts = got[got.is_total].set_index("month"), got[~got.is_total]
    whole = parts.groupby("month").base.apply(lambda b: b.sum(skipna=False))
    assert np.allclose(total.bottom_up.astype(float), whole.loc[total.index].astype(float), equal_nan=True)
    assert (total.top_down == total.base).all() and len(total) == 12
    mape = spark.read.parquet(output_path(spark, "admission_hierarchy_reconcile", dataset_tag(sf001), "mape")).toPandas()
    own = mape[mape.is_total].iloc[0]
    assert np.isclose(own.mape_top_down, (100 * (total.actual - total.top_down).abs() / total.actual).mean())
    assert len(mape) == parts.sent_to.nunique() + 1
