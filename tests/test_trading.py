from pyspark.sql import functions as F

from tessera.operators.clean import repeated_rows
from tessera.plans import trading
from tests.oracle import assert_same


def test_daily_report_matches_sql(spark, sf001):
    assert_same(trading.trading_daily_report(spark, sf001, run_ts="20240101T000000"),
                trading.TRADING_DAILY_REPORT_SQL, sf001)


def test_daily_report_rerun_replaces(spark, sf001):
    first = trading.trading_daily_report(spark, sf001, run_ts="20240102T000000").count()
    again = trading.trading_daily_report(spark, sf001, run_ts="20240102T000000").count()
    assert first == again


def test_latest_matches_sql(spark, sf001):
    assert_same(trading.trade_bar_latest(spark, sf001), trading.TRADE_BAR_LATEST_SQL, sf001)


def test_duplicates_matches_sql(spark, sf001):
    assert_same(trading.trade_bar_duplicates(spark, sf001), trading.TRADE_BAR_DUPLICATES_SQL, sf001)


def test_late_files_matches_sql(spark, sf001):
    assert_same(trading.trade_late_files(spark, sf001), trading.TRADE_LATE_FILES_SQL, sf001)


def test_minute_returns_matches_sql(spark, sf001):
    assert_same(trading.trade_minute_returns(spark, sf001), trading.TRADE_MINUTE_RETURNS_SQL, sf001)


def test_null_profile_matches_sql(spark, sf001):
    assert_same(trading.trade_null_profile(spark, sf001), trading.TRADE_NULL_PROFILE_SQL, sf001)


def test_histogram_matches_sql(spark, sf001):
    assert_same(trading.trade_volume_histogram(spark, sf001), trading.TRADE_VOLUME_HISTOGRAM_SQL, sf001)


def test_outliers_matches_sql(spark, sf001):
    assert_same(trading.trade_volume_outliers(spark, sf001), trading.TRADE_VOLUME_OUTLIERS_SQL, sf001)


def test_latest_keeps_one_row_per_key(spark):
    # Made-up bars: two files for one minute, the later file must win.
    rows = [("X", "2024-01-02", "09:00", 1.0, 10, "2024-01-02/a_09.csv"),
            ("X", "2024-01-02", "09:00", 2.0, 5, "2024-01-03/a_09.csv"),
            ("X", "2024-01-02", "09:00", 2.0, 5, "2024-01-03/a_09.csv")]
    df = spark.createDataFrame(rows, "isin string, trade_date string, trade_time string, start_price double, "
                                     "traded_volume bigint, source_key string")
    from tessera.operators.clean import latest_per_key
    out = latest_per_key(df, trading.BAR_KEY, ["source_key", "start_price", "traded_volume"]).collect()
    assert len(out) == 1 and out[0]["start_price"] == 2.0


def test_repeated_rows_groups_only_rows_whose_hash_repeats(spark):
    rows = [(1, None, 0.0), (1, None, -0.0), (2, "a", 1.0), (2, "A", 1.0), (3, "b", None), (3, "b", None), (3, "b", None)]
    found = repeated_rows(spark.createDataFrame(rows, "i int, s string, x double"))
    assert sorted((r["i"], r["s"], r["x"], r["copies"]) for r in found.collect()) == [(1, None, 0.0, 2), (3, "b", None, 3)]
    assert "_hash" in found._jdf.queryExecution().optimizedPlan().toString()
