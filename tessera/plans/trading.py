"""Exchange minute-bar jobs: daily price report, deduplication and data-quality checks.

Input table ``trade_bars``: one row per landed bar, with the object key of the
hourly file it arrived in (``source_key`` starts with the landing day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import safe_div
from tessera.operators.aggregate import daily_bars, equal_width_histogram
from tessera.operators.clean import latest_per_key, null_profile, outside_fences, repeated_rows
from tessera.sources.files import landing_prefix_range, read_snapshot, run_stamp, write_snapshot
from tessera.sources.tables import output_path, read_table

PRICE_COLUMNS = ["start_price", "max_price", "min_price", "end_price"]
BAR_KEY = ["isin", "trade_date", "trade_time"]


def trading_daily_report(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-06-14",
    days: int = 10,
    run_ts: str | None = None,
) -> DataFrame:
    """Daily per-instrument report for ``days`` landing days from ``start``, published as a snapshot.

    Reads only the landing prefixes from ``start - 1`` (lookback for the
    previous close) to ``start + days - 1``; the prefix filter is a string range
    on ``source_key`` that Parquet statistics can prune.  Rows with a null in a
    used column are dropped, repeats count.  Doubles are rounded to 2 decimals
    after computing, then days before ``start`` are cut.  The result is written
    under ``run_ts=<stamp>``; rerunning with the same stamp replaces it.
    """
    first = dt.date.fromisoformat(start)
    bars = landing_prefix_range(
        read_table(spark, data_dir, "trade_bars"),
        "source_key",
        first - dt.timedelta(days=1),
        first + dt.timedelta(days=days - 1),
    )
    used = ["isin", "trade_date", "trade_time", *PRICE_COLUMNS, "traded_volume"]
    bars = bars.select(*used).dropna(subset=used)
    report = daily_bars(bars, "isin", "trade_date", "trade_time", "start_price", "min_price", "max_price",
                        "traded_volume")
    report = report.select(
        "isin",
        "trade_date",
        F.round("open", 2).alias("opening_price_eur"),
        F.round("close", 2).alias("closing_price_eur"),
        F.round("low", 2).alias("minimum_price_eur"),
        F.round("high", 2).alias("maximum_price_eur"),
        F.col("volume").alias("daily_traded_volume"),
        F.round("change_pct", 2).alias("change_prev_closing_pct"),
    ).filter(F.col("trade_date") >= F.lit(first))
    stamp = run_stamp(run_ts)
    root = output_path(spark, "trading_daily_report")
    write_snapshot(report, root, stamp)
    return read_snapshot(spark, root, stamp)


TRADING_DAILY_REPORT_SQL = """
WITH sel AS (
  SELECT * FROM trade_bars
  WHERE substr(source_key, 1, 10) BETWEEN '2024-06-13' AND '2024-06-23'
    AND isin IS NOT NULL AND trade_date IS NOT NULL AND trade_time IS NOT NULL
    AND start_price IS NOT NULL AND max_price IS NOT NULL AND min_price IS NOT NULL
    AND end_price IS NOT NULL AND traded_volume IS NOT NULL
), d AS (
  SELECT isin, trade_date,
         first(start_price ORDER BY trade_time, start_price) AS o,
         first(start_price ORDER BY trade_time DESC, start_price) AS c,
         min(min_price) AS lo, max(max_price) AS hi,
         CAST(sum(traded_volume) AS BIGINT) AS v
  FROM sel GROUP BY isin, trade_date
), l AS (
  SELECT *, lag(c) OVER (PARTITION BY isin ORDER BY trade_date) AS pc FROM d
)
SELECT isin, trade_date,
       round(o::DECIMAL(38, 12), 2)::DOUBLE AS opening_price_eur,
       round(c::DECIMAL(38, 12), 2)::DOUBLE AS closing_price_eur,
       round(lo::DECIMAL(38, 12), 2)::DOUBLE AS minimum_price_eur,
       round(hi::DECIMAL(38, 12), 2)::DOUBLE AS maximum_price_eur,
       v AS daily_traded_volume,
       round(((c - pc) * 100.0 / nullif(pc, 0))::DECIMAL(38, 12), 2)::DOUBLE AS change_prev_closing_pct
FROM l WHERE trade_date >= DATE '2024-06-14'
"""


def _latest_bars(bars: DataFrame) -> DataFrame:
    """One bar per instrument, day and minute: latest file, then greatest price and volume."""
    return latest_per_key(bars, BAR_KEY, ["source_key", "start_price", "traded_volume"])


def trade_bar_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated bar table written to the shared output area and read back."""
    latest = _latest_bars(read_table(spark, data_dir, "trade_bars"))
    path = output_path(spark, "trade_bar_latest")
    latest.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


TRADE_BAR_LATEST_SQL = """
SELECT isin, mnemonic, security_desc, security_type, currency, security_id, trade_date, trade_time,
       start_price, max_price, min_price, end_price, traded_volume, number_of_trades, source_key
FROM (
  SELECT *, row_number() OVER (PARTITION BY isin, trade_date, trade_time
        ORDER BY source_key DESC NULLS LAST, start_price DESC NULLS LAST, traded_volume DESC NULLS LAST) AS rn
  FROM trade_bars) WHERE rn = 1
"""


def trade_bar_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rows landed more than once, with their number of copies."""
    bars = read_table(spark, data_dir, "trade_bars")
    reps = repeated_rows(bars)
    return reps.select(
        "isin", "trade_date", "trade_time", "source_key", "start_price", "traded_volume",
        F.col("copies"), (F.col("copies") - 1).alias("extra_rows"),
    )


TRADE_BAR_DUPLICATES_SQL = """
SELECT isin, trade_date, trade_time, source_key, start_price, traded_volume,
       count(*) AS copies, count(*) - 1 AS extra_rows
FROM trade_bars
GROUP BY isin, mnemonic, security_desc, security_type, currency, security_id, trade_date, trade_time,
         start_price, max_price, min_price, end_price, traded_volume, number_of_trades, source_key
HAVING count(*) >= 2
"""


def trade_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars landed under a later day than they traded, per landing day and trade day."""
    bars = read_table(spark, data_dir, "trade_bars")
    landing = F.try_to_date(F.substring("source_key", 1, 10), "yyyy-MM-dd")
    late = bars.select(landing.alias("landing_date"), "trade_date", "isin").filter(
        F.col("landing_date") > F.col("trade_date")
    )
    return late.groupBy("landing_date", "trade_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct("isin").alias("instruments"),
    ).withColumn("days_late", F.datediff("landing_date", "trade_date"))


TRADE_LATE_FILES_SQL = """
SELECT CAST(substr(source_key, 1, 10) AS DATE) AS landing_date, trade_date,
       count(*) AS late_rows, count(DISTINCT isin) AS instruments,
       CAST(CAST(substr(source_key, 1, 10) AS DATE) - trade_date AS INTEGER) AS days_late
FROM trade_bars
WHERE CAST(substr(source_key, 1, 10) AS DATE) > trade_date
GROUP BY 1, 2
"""


def trade_minute_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of each bar's start price from the previous bar of the same day."""
    latest = _latest_bars(read_table(spark, data_dir, "trade_bars").select(
        *BAR_KEY, "start_price", "traded_volume", "source_key"))
    prev = F.lag("start_price").over(Window.partitionBy("isin", "trade_date").orderBy("trade_time"))
    return latest.select(
        *BAR_KEY,
        "start_price",
        safe_div((F.col("start_price") - prev) * 100.0, prev).alias("pct_change"),
    )


TRADE_MINUTE_RETURNS_SQL = """
WITH l AS (
  SELECT isin, trade_date, trade_time, start_price FROM (
    SELECT *, row_number() OVER (PARTITION BY isin, trade_date, trade_time
          ORDER BY source_key DESC NULLS LAST, start_price DESC NULLS LAST, traded_volume DESC NULLS LAST) AS rn
    FROM trade_bars) WHERE rn = 1
)
SELECT isin, trade_date, trade_time, start_price,
       (start_price - lag(start_price) OVER w) * 100.0 / nullif(lag(start_price) OVER w, 0) AS pct_change
FROM l WINDOW w AS (PARTITION BY isin, trade_date ORDER BY trade_time)
"""


def trade_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percent for every column of the landed bars."""
    return null_profile(read_table(spark, data_dir, "trade_bars"))


TRADE_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, "
    f"round(100.0 * (count(*) - count({c})) / count(*), 2) AS null_pct FROM trade_bars"
    for c in [
        "isin", "mnemonic", "security_desc", "security_type", "currency", "security_id", "trade_date",
        "trade_time", "start_price", "max_price", "min_price", "end_price", "traded_volume",
        "number_of_trades", "source_key",
    ]
)


def trade_volume_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width traded-volume histogram per security type, empty bins included."""
    bars = read_table(spark, data_dir, "trade_bars").select("security_type", "traded_volume")
    return equal_width_histogram(bars, ["security_type"], "traded_volume", bins)


TRADE_VOLUME_HISTOGRAM_SQL = """
WITH d AS (SELECT security_type, CAST(traded_volume AS DOUBLE) AS v FROM trade_bars WHERE traded_volume IS NOT NULL),
r AS (SELECT security_type, min(v) AS lo, max(v) AS hi FROM d GROUP BY 1),
b AS (
  SELECT d.security_type,
         CASE WHEN r.hi = r.lo THEN 1
              ELSE least(CAST(floor((d.v - r.lo) / ((r.hi - r.lo) / 10.0)) AS INTEGER) + 1, 10) END AS bin
  FROM d JOIN r USING (security_type)
),
c AS (SELECT security_type, bin, count(*) AS n FROM b GROUP BY 1, 2),
s AS (SELECT security_type, lo, hi, unnest(range(1, 11)) AS bin FROM r)
SELECT s.security_type, CAST(s.bin AS INTEGER) AS bin,
       s.lo + (s.bin - 1) * ((s.hi - s.lo) / 10.0) AS lower,
       s.lo + s.bin * ((s.hi - s.lo) / 10.0) AS upper,
       coalesce(c.n, 0) AS count
FROM s LEFT JOIN c ON s.security_type = c.security_type AND s.bin = c.bin
"""


def trade_volume_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Bars whose traded volume is outside the instrument's inclusive IQR fences."""
    bars = read_table(spark, data_dir, "trade_bars").select("isin", "trade_date", "trade_time", "traded_volume")
    out = outside_fences(bars, ["isin"], "traded_volume", k)
    return out.select("isin", "trade_date", "trade_time", "traded_volume", "q1", "q3", "lower_fence",
                      "upper_fence")


TRADE_VOLUME_OUTLIERS_SQL = """
WITH f AS (
  SELECT isin, quantile_cont(traded_volume, 0.25) AS q1, quantile_cont(traded_volume, 0.75) AS q3
  FROM trade_bars WHERE traded_volume IS NOT NULL GROUP BY isin
)
SELECT t.isin, t.trade_date, t.trade_time, t.traded_volume, f.q1, f.q3,
       f.q1 - 1.5 * (f.q3 - f.q1) AS lower_fence, f.q3 + 1.5 * (f.q3 - f.q1) AS upper_fence
FROM trade_bars t JOIN f ON t.isin IS NOT DISTINCT FROM f.isin
WHERE t.traded_volume IS NOT NULL
  AND (t.traded_volume < f.q1 - 1.5 * (f.q3 - f.q1) OR t.traded_volume > f.q3 + 1.5 * (f.q3 - f.q1))
"""
