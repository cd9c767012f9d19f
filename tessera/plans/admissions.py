"""Hospital admission jobs: calendar features, counts, probability tables and forecasting.

Input table ``admissions``: one row per admission; exact repeated rows are
copies of one record.  The daily series per receiving department (``sent_to``,
null being its own department) over the whole calendar span is the base of
the series jobs; monthly series sum it by calendar month.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import dates as D
from tessera.functions.dates import is_holiday
from tessera.functions.distributions import binomial_pmf_cdf, f_upper_p, poisson_pmf_cdf
from tessera.operators import forecasting as fc
from tessera.operators import timeseries as ts
from tessera.operators.aggregate import pivot_counts, value_counts
from tessera.sources.tables import dataset_tag, output_path, read_table, saved_table

DEPT = "sent_to"


def _admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "admissions")


def _distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _admissions(spark, data_dir).distinct()


def daily_series(adm: DataFrame) -> DataFrame:
    """``(sent_to, day, admissions)`` for every department and every day of the span (0 when none).

    The span is a scalar subquery over the whole table; each department row
    generates its own days, so no cross product is formed.
    """
    days = adm.select(DEPT, F.to_date("admitted_at").alias("day"))
    span_lo = days.agg(F.min("day")).scalar()
    span_hi = days.agg(F.max("day")).scalar()
    depts = days.select(DEPT).distinct()
    spine = ts.calendar_spine(depts, [DEPT], span_lo, span_hi, "1 day", "day")
    counts = days.groupBy(DEPT, "day").agg(F.count(F.lit(1)).alias("admissions"))
    return ts.fill_on_spine(spine, counts, [DEPT], "day", "admissions").select(
        DEPT, "day", F.col("admissions").cast("bigint").alias("admissions"))


def monthly_series(daily: DataFrame) -> DataFrame:
    """Calendar-month sums of the daily series: ``(sent_to, month, y)``."""
    return daily.groupBy(DEPT, F.trunc("day", "month").alias("month")).agg(
        F.sum("admissions").cast("bigint").alias("y"))


def admission_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts per department with zero-filled days; writes the series and a dedup report."""
    raw = _admissions(spark, data_dir)
    adm = raw.distinct()
    daily = daily_series(adm)
    path = output_path(spark, "admission_daily_counts", "daily")
    daily.write.mode("overwrite").parquet(path)
    report = raw.agg(F.count(F.lit(1)).alias("input_rows")).select(
        "input_rows", (F.col("input_rows") - adm.agg(F.count(F.lit(1))).scalar()).alias("repeated_removed"))
    report.write.mode("overwrite").parquet(output_path(spark, "admission_daily_counts", "dedup_report"))
    return spark.read.parquet(path)


ADMISSION_DAILY_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM admissions),
d AS (SELECT sent_to, CAST(admitted_at AS DATE) AS day FROM a),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
depts AS (SELECT DISTINCT sent_to FROM d),
spine AS (SELECT sent_to, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM depts, span),
c AS (SELECT sent_to, day, count(*) AS n FROM d GROUP BY ALL)
SELECT s.sent_to, s.day, coalesce(c.n, 0) AS admissions
FROM spine s LEFT JOIN c ON s.sent_to IS NOT DISTINCT FROM c.sent_to AND s.day = c.day
"""


# Czech public holidays: month and day, and days after Easter Sunday (Good Friday and Easter Monday).
PUBLIC_HOLIDAYS = [(1, 1), (5, 1), (5, 8), (7, 5), (7, 6), (9, 28), (10, 28), (11, 17), (12, 24), (12, 25), (12, 26)]
EASTER_HOLIDAYS = [-2, 1]


def admission_holiday_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions a day on public holidays, weekends and workdays for each department, and their ratio to workdays."""
    kind = F.when(is_holiday("day", PUBLIC_HOLIDAYS, EASTER_HOLIDAYS), "holiday").when(F.weekday("day") >= 5, "weekend").otherwise("workday")
    per = daily_series(_distinct(spark, data_dir)).groupBy(DEPT, kind.alias("day_type")).agg(
        F.count("*").alias("days"), F.sum("admissions").alias("admissions")).withColumn("mean_per_day", F.col("admissions") / F.col("days"))
    workday = F.max(F.when(F.col("day_type") == "workday", F.col("mean_per_day"))).over(Window.partitionBy(DEPT))
    return per.withColumn("vs_workday", F.col("mean_per_day") / F.nullif(workday, F.lit(0.0)))


def admission_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals per department, each week labelled by the Sunday that closes it."""
    daily = daily_series(_distinct(spark, data_dir))
    return daily.groupBy(DEPT, D.week_ending_sunday("day").alias("week_end")).agg(
        F.sum("admissions").cast("bigint").alias("admissions"),
        F.count(F.lit(1)).cast("int").alias("days"),
    )


ADMISSION_WEEKLY_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM admissions),
d AS (SELECT sent_to, CAST(admitted_at AS DATE) AS day FROM a),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
depts AS (SELECT DISTINCT sent_to FROM d),
spine AS (SELECT sent_to, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM depts, span),
c AS (SELECT sent_to, day, count(*) AS n FROM d GROUP BY ALL)
SELECT s.sent_to, CAST(s.day + CAST((7 - isodow(s.day)) % 7 AS INTEGER) AS DATE) AS week_end,
       CAST(sum(coalesce(c.n, 0)) AS BIGINT) AS admissions, CAST(count(*) AS INTEGER) AS days
FROM spine s LEFT JOIN c ON s.sent_to IS NOT DISTINCT FROM c.sent_to AND s.day = c.day
GROUP BY 1, 2
"""


def admission_calendar_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, season, shift and age features for every admission row."""
    adm = _admissions(spark, data_dir)
    ts_ = F.col("admitted_at")
    birth = D.two_digit_birth_year("birth_year")
    return adm.select(
        "admission_id", "admitted_at",
        F.hour(ts_).alias("hour"),
        D.weekday0(ts_).alias("weekday"),
        D.day_name(ts_).alias("day_name"),
        F.weekofyear(ts_).alias("iso_week"),
        F.dayofyear(ts_).alias("day_of_year"),
        F.month(ts_).alias("month"),
        F.year(ts_).alias("year"),
        (D.weekday0(ts_) >= 5).alias("weekend"),
        D.season(ts_).alias("season"),
        D.shift(ts_).alias("shift"),
        birth.cast("int").alias("birth_full"),
        (F.year(ts_) - birth).cast("int").alias("age"),
    )


ADMISSION_CALENDAR_ENRICH_SQL = """
SELECT admission_id, admitted_at,
  CAST(hour(admitted_at) AS INTEGER) AS hour,
  CAST(isodow(admitted_at) - 1 AS INTEGER) AS weekday,
  dayname(admitted_at) AS day_name,
  CAST(weekofyear(admitted_at) AS INTEGER) AS iso_week,
  CAST(dayofyear(admitted_at) AS INTEGER) AS day_of_year,
  CAST(month(admitted_at) AS INTEGER) AS month,
  CAST(year(admitted_at) AS INTEGER) AS year,
  isodow(admitted_at) >= 6 AS weekend,
  CASE WHEN month(admitted_at) IN (12, 1, 2) THEN 'winter' WHEN month(admitted_at) IN (3, 4, 5) THEN 'spring'
       WHEN month(admitted_at) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
  CASE WHEN admitted_at - date_trunc('day', admitted_at) > INTERVAL 6 HOUR
        AND admitted_at - date_trunc('day', admitted_at) < INTERVAL 18 HOUR THEN 'morning' ELSE 'night' END AS shift,
  CAST(CASE WHEN birth_year >= 10 THEN 1900 + birth_year WHEN birth_year IS NOT NULL THEN 2000 + birth_year END
       AS INTEGER) AS birth_full,
  CAST(year(admitted_at) - CASE WHEN birth_year >= 10 THEN 1900 + birth_year
       WHEN birth_year IS NOT NULL THEN 2000 + birth_year END AS INTEGER) AS age
FROM admissions
"""


def admission_shift_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning and night arrivals by weekday, month and season in one grouping-sets pass."""
    adm = _distinct(spark, data_dir)
    ts_ = F.col("admitted_at")
    base = adm.select(
        D.weekday0(ts_).cast("string").alias("weekday"),
        F.month(ts_).cast("string").alias("month"),
        D.season(ts_).alias("season"),
        D.shift(ts_).alias("shift"),
    )
    parts = []
    for grain in ("weekday", "month", "season"):
        parts.append(base.groupBy(F.lit(grain).alias("grain"), F.col(grain).alias("period")).agg(
            F.count_if(F.col("shift") == "morning").alias("morning"),
            F.count_if(F.col("shift") == "night").alias("night"),
        ))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("total", F.col("morning") + F.col("night"))


ADMISSION_SHIFT_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM admissions),
b AS (
  SELECT CAST(isodow(admitted_at) - 1 AS VARCHAR) AS weekday, CAST(month(admitted_at) AS VARCHAR) AS month,
    CASE WHEN month(admitted_at) IN (12, 1, 2) THEN 'winter' WHEN month(admitted_at) IN (3, 4, 5) THEN 'spring'
         WHEN month(admitted_at) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
    CASE WHEN admitted_at - date_trunc('day', admitted_at) > INTERVAL 6 HOUR
          AND admitted_at - date_trunc('day', admitted_at) < INTERVAL 18 HOUR THEN 'morning' ELSE 'night' END AS shift
  FROM a)
SELECT 'weekday' AS grain, weekday AS period, count(*) FILTER (shift = 'morning') AS morning,
       count(*) FILTER (shift = 'night') AS night, count(*) AS total FROM b GROUP BY 2
UNION ALL
SELECT 'month', month, count(*) FILTER (shift = 'morning'), count(*) FILTER (shift = 'night'), count(*) FROM b GROUP BY 2
UNION ALL
SELECT 'season', season, count(*) FILTER (shift = 'morning'), count(*) FILTER (shift = 'night'), count(*) FROM b GROUP BY 2
"""


def admission_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each normalised admission reason with its percent of all admissions."""
    adm = _distinct(spark, data_dir)
    return value_counts(adm, "reason", "admissions", "pct", key_expr=F.lower(F.trim("reason")))


ADMISSION_REASON_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM admissions)
SELECT lower(trim(reason)) AS reason, count(*) AS admissions,
       round(100.0 * count(*) / (SELECT count(*) FROM a), 2) AS pct
FROM a GROUP BY 1
"""


def admission_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per department with one column per weekday and a total."""
    adm = _distinct(spark, data_dir).select(DEPT, D.weekday0("admitted_at").alias("wd"))
    return pivot_counts(adm, DEPT, "wd", list(range(7)), ["mon", "tue", "wed", "thu", "fri", "sat", "sun"])


ADMISSION_WEEKDAY_PIVOT_SQL = """
WITH a AS (SELECT DISTINCT * FROM admissions)
SELECT sent_to,
""" + ",\n".join(
    f"  count(*) FILTER (isodow(admitted_at) = {i + 1}) AS {n}"
    for i, n in enumerate(["mon", "tue", "wed", "thu", "fri", "sat", "sun"])
) + """,
  count(*) AS total
FROM a GROUP BY sent_to
"""


AGE_EDGES = (0, 18, 40, 65, 120)
AGE_LABELS = ("child", "young", "middle", "senior")


def age_band(edges: tuple[float, ...] = AGE_EDGES, labels: tuple[str, ...] = AGE_LABELS) -> Column:
    """Right-closed band of a patient's age at admission; null outside the edges."""
    age = F.year("admitted_at") - D.two_digit_birth_year("birth_year")
    band = F.lit(None).cast("string")
    for lo, hi, lab in reversed(list(zip(edges[:-1], edges[1:], labels))):
        band = F.when((age > lo) & (age <= hi), F.lit(lab)).otherwise(band)
    return band


def admission_age_bands(spark: SparkSession, data_dir: str,
                        edges: tuple[float, ...] = AGE_EDGES, labels: tuple[str, ...] = AGE_LABELS) -> DataFrame:
    """Admissions and distinct patients per right-closed age band ``(edge_i, edge_i+1]``."""
    return _distinct(spark, data_dir).groupBy(age_band(edges, labels).alias("band")).agg(
        F.count(F.lit(1)).alias("admissions"), F.count_distinct("patient_id").alias("patients"))


ADMISSION_AGE_BANDS_SQL = """
WITH a AS (SELECT DISTINCT * FROM admissions),
g AS (SELECT patient_id, year(admitted_at) - CASE WHEN birth_year >= 10 THEN 1900 + birth_year
        WHEN birth_year IS NOT NULL THEN 2000 + birth_year END AS age FROM a)
SELECT CASE WHEN age > 0 AND age <= 18 THEN 'child' WHEN age > 18 AND age <= 40 THEN 'young'
            WHEN age > 40 AND age <= 65 THEN 'middle' WHEN age > 65 AND age <= 120 THEN 'senior' END AS band,
       count(*) AS admissions, count(DISTINCT patient_id) AS patients
FROM g GROUP BY 1
"""


def admission_mix_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the weekly admissions of every two kinds: reasons, departments, types, ages, seasons, shifts.

    Admissions are counted per kind and week first, so pairs are formed of kinds and not of admissions.
    """
    def plain(column: str) -> Column:
        return F.lower(F.regexp_replace(column, r"^\s+|\s+$", ""))

    kinds = {"reason": plain("reason"), "admission_type": plain("admission_type"), "sent_to": F.col(DEPT), "age_band": age_band(),
             "season": D.season("admitted_at"), "shift": D.shift("admitted_at")}
    admissions = _distinct(spark, data_dir).where(F.col("admitted_at").isNotNull())
    counts = admissions.select(D.week_ending_sunday(F.to_date("admitted_at")).alias("week"), F.explode(F.array(*(
        F.struct(F.lit(name).alias("attribute"), value.alias("value")) for name, value in kinds.items()))).alias("kind"))
    counts = saved_table(spark, counts.where(F.col("kind.value").isNotNull()).groupBy("kind", "week").agg(F.count("*").alias("n")))
    first, last = (admissions.agg(f("admitted_at").cast("date").alias("day")).select(D.week_ending_sunday("day")).scalar()
                   for f in (F.min, F.max))
    grid = counts.select("kind").distinct().select("kind", F.explode(F.sequence(first, last, F.expr("interval 7 days"))).alias("week"))
    weekly = saved_table(spark, grid.join(counts, ["kind", "week"], "left").select("kind", "week", F.coalesce("n", F.lit(0)).alias("n")))
    a, b = (weekly.select("week", F.col("kind").alias(x), F.col("n").cast("double").alias(f"n_{x}")) for x in "ab")
    varies = (F.min("n_a") < F.max("n_a")) & (F.min("n_b") < F.max("n_b"))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("n_a", "n_b")))
    return a.join(b, "week").where(F.col("a") < F.col("b")).groupBy("a", "b").agg(
        F.count("*").alias("weeks"), F.when(varies, r).alias("r")).select(
        F.col("a.attribute").alias("attribute_a"), F.col("a.value").alias("value_a"),
        F.col("b.attribute").alias("attribute_b"), F.col("b.value").alias("value_b"), "weeks", "r")


ADMISSION_MIX_CORRELATION_SQL = r"""
WITH adm AS (SELECT DISTINCT * FROM admissions),
f AS (
  SELECT CAST(admitted_at AS DATE) AS day, lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')) AS reason,
    lower(regexp_replace(admission_type, '^\s+|\s+$', '', 'g')) AS admission_type, sent_to, month(admitted_at) AS m,
    admitted_at - date_trunc('day', admitted_at) AS clock,
    year(admitted_at) - CASE WHEN birth_year >= 10 THEN 1900 + birth_year ELSE 2000 + birth_year END AS age FROM adm),
k AS (
  SELECT CAST(day + CAST((7 - isodow(day)) % 7 AS INTEGER) AS DATE) AS week, unnest([
    {'attribute': 'reason', 'value': reason}, {'attribute': 'admission_type', 'value': admission_type},
    {'attribute': 'sent_to', 'value': sent_to},
    {'attribute': 'age_band', 'value': CASE WHEN age > 0 AND age <= 18 THEN 'child' WHEN age > 18 AND age <= 40 THEN 'young'
        WHEN age > 40 AND age <= 65 THEN 'middle' WHEN age > 65 AND age <= 120 THEN 'senior' END},
    {'attribute': 'season', 'value': CASE WHEN m IN (12, 1, 2) THEN 'winter' WHEN m IN (3, 4, 5) THEN 'spring'
        WHEN m IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END},
    {'attribute': 'shift', 'value': CASE WHEN clock > INTERVAL 6 HOUR AND clock < INTERVAL 18 HOUR THEN 'morning' ELSE 'night' END}
  ]) AS kind FROM f),
c AS (SELECT kind.attribute AS attribute, kind.value AS value, week, count(*) AS n FROM k WHERE kind.value IS NOT NULL GROUP BY ALL),
w AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM k),
g AS (SELECT attribute, value, w.week, coalesce(n, 0) AS n FROM (SELECT DISTINCT attribute, value FROM c) CROSS JOIN w
      LEFT JOIN c USING (attribute, value, week))
SELECT a.attribute AS attribute_a, a.value AS value_a, b.attribute AS attribute_b, b.value AS value_b, count(*) AS weeks,
       CASE WHEN min(a.n) < max(a.n) AND min(b.n) < max(b.n) THEN corr(a.n, b.n) END AS r
FROM g a JOIN g b ON a.week = b.week AND (a.attribute, a.value) < (b.attribute, b.value) GROUP BY 1, 2, 3, 4
"""


def admission_bayes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior P(department), likelihood P(type | department), evidence P(type) and posterior."""
    adm = _distinct(spark, data_dir).filter(F.col(DEPT).isNotNull()).select(
        DEPT, F.lower(F.trim("admission_type")).alias("admission_type"))
    total = adm.agg(F.count(F.lit(1))).scalar()
    per_h = adm.groupBy(DEPT).agg(F.count(F.lit(1)).alias("_nh"))
    per_he = adm.groupBy(DEPT, "admission_type").agg(F.count(F.lit(1)).alias("_nhe"))
    t = per_he.join(per_h, DEPT)
    t = t.withColumn("prior", F.col("_nh") / total).withColumn("likelihood", F.col("_nhe") / F.col("_nh"))
    evidence = F.sum(F.col("likelihood") * F.col("prior")).over(Window.partitionBy("admission_type"))
    t = t.withColumn("evidence", evidence)
    return t.select(DEPT, "admission_type", "prior", "likelihood", "evidence",
                    (F.col("likelihood") * F.col("prior") / F.col("evidence")).alias("posterior"))


ADMISSION_BAYES_TABLE_SQL = """
WITH a AS (SELECT DISTINCT * FROM admissions),
b AS (SELECT sent_to, lower(trim(admission_type)) AS admission_type FROM a WHERE sent_to IS NOT NULL),
h AS (SELECT sent_to, count(*) AS nh FROM b GROUP BY 1),
he AS (SELECT sent_to, admission_type, count(*) AS nhe FROM b GROUP BY 1, 2),
t AS (SELECT he.sent_to, admission_type, nh * 1.0 / (SELECT count(*) FROM b) AS prior, nhe * 1.0 / nh AS likelihood
      FROM he JOIN h USING (sent_to)),
e AS (SELECT *, sum(likelihood * prior) OVER (PARTITION BY admission_type) AS evidence FROM t)
SELECT sent_to, admission_type, prior, likelihood, evidence, likelihood * prior / evidence AS posterior FROM e
"""


def admission_binomial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binomial PMF and CDF of each doctor's acute admissions under the pooled acute rate."""
    adm = _distinct(spark, data_dir).select(
        "doctor", (F.lower(F.trim("admission_type")) == "acute").alias("acute"))
    p = adm.agg(F.avg(F.col("acute").cast("double"))).scalar()
    per = adm.groupBy("doctor").agg(F.count(F.lit(1)).alias("trials"), F.count_if("acute").alias("successes"))
    per = per.withColumn("p", p)
    res = binomial_pmf_cdf("trials", "successes", "p")
    return per.select("doctor", "trials", "successes", "p", res["pmf"].alias("pmf"), res["cdf"].alias("cdf"))


def admission_poisson_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed days per daily count k against a Poisson law at the department's mean daily rate."""
    daily = daily_series(_distinct(spark, data_dir))
    rates = daily.groupBy(DEPT).agg(F.count(F.lit(1)).alias("_days"), F.avg("admissions").alias("rate"))
    obs = daily.groupBy(DEPT, F.col("admissions").alias("k")).agg(F.count(F.lit(1)).alias("observed_days"))
    t = ts.join_keys(obs, rates, [DEPT]).select(DEPT, "k", "rate", "observed_days", "_days")
    res = poisson_pmf_cdf("rate", "k")
    return t.select(DEPT, F.col("k").cast("bigint").alias("k"), "rate", "observed_days",
                    res["pmf"].alias("pmf"), res["cdf"].alias("cdf"),
                    (res["pmf"] * F.col("_days")).alias("expected_days"))


def admission_acf(spark: SparkSession, data_dir: str, nlags: int = 36) -> DataFrame:
    """Autocorrelation of each department's daily admissions for lags 0..nlags."""
    daily = daily_series(_distinct(spark, data_dir))
    return ts.autocorrelation(daily, [DEPT], "day", "admissions", nlags)


ADMISSION_ACF_SQL = """
WITH a AS (SELECT DISTINCT * FROM admissions),
d AS (SELECT sent_to, CAST(admitted_at AS DATE) AS day FROM a),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
depts AS (SELECT DISTINCT sent_to FROM d),
spine AS (SELECT sent_to, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM depts, span),
c AS (SELECT sent_to, day, count(*) AS n FROM d GROUP BY ALL),
s AS (SELECT s.sent_to, s.day, coalesce(c.n, 0) AS y,
             row_number() OVER (PARTITION BY s.sent_to ORDER BY s.day) - 1 AS idx
      FROM spine s LEFT JOIN c ON s.sent_to IS NOT DISTINCT FROM c.sent_to AND s.day = c.day),
m AS (SELECT *, y - avg(y) OVER (PARTITION BY sent_to) AS dv, count(*) OVER (PARTITION BY sent_to) AS n FROM s),
den AS (SELECT sent_to, sum(dv * dv) AS den, any_value(n) AS n FROM m GROUP BY 1),
lags AS (SELECT unnest(range(0, 37)) AS lag),
num AS (SELECT a.sent_to, l.lag, sum(a.dv * b.dv) AS num
        FROM m a CROSS JOIN lags l JOIN m b ON a.sent_to IS NOT DISTINCT FROM b.sent_to AND b.idx = a.idx - l.lag
        GROUP BY 1, 2)
SELECT num.sent_to, CAST(num.lag AS INTEGER) AS lag, CASE WHEN den > 0 THEN num / den END AS acf
FROM num JOIN den ON num.sent_to IS NOT DISTINCT FROM den.sent_to WHERE num.lag < den.n
"""


def admission_pacf(spark: SparkSession, data_dir: str, nlags: int = 30) -> DataFrame:
    """Partial autocorrelation for lags 0..nlags by Durbin-Levinson over each department's ACF."""
    acf = admission_acf(spark, data_dir, nlags)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        r = pdf["acf"].to_numpy(dtype=float)
        if len(r) == 0 or np.any(np.isnan(r)):
            vals = np.full(len(r), np.nan)
        else:
            vals = fc.pacf_from_acf(r)
        return pd.DataFrame({DEPT: pdf[DEPT].to_numpy(), "lag": pdf["lag"].to_numpy(dtype="int32"),
                             "pacf": vals})

    return acf.groupBy(DEPT).applyInPandas(per_series, f"{DEPT} string, lag int, pacf double")


def admission_levene_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-centred Levene test of equal variance between the halves of each daily series."""
    daily = daily_series(_distinct(spark, data_dir))
    stat = ts.levene_halves(daily, [DEPT], "day", "admissions")
    p = F.when(F.col("w").isNotNull(), f_upper_p(F.col("w"), F.lit(1.0), F.col("n").cast("double") - 2))
    return stat.withColumn("p_value", p).withColumn("equal_variance", F.col("p_value") >= 0.05)


def admission_seasonal_decompose(spark: SparkSession, data_dir: str, period: int = 7) -> DataFrame:
    """Additive decomposition of each department's daily admissions (weekly pattern by default)."""
    daily = daily_series(_distinct(spark, data_dir)).withColumnRenamed("admissions", "y")
    return ts.seasonal_decompose(daily, [DEPT], "day", "y", period)


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_series(daily_series(_distinct(spark, data_dir)))


def admission_differences(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """First and second differences and a rolling-mean detrend of the monthly series."""
    m = _monthly(spark, data_dir)
    out = ts.differences(m, [DEPT], "month", "y", n)
    return out.select(DEPT, "month", "y", F.col("diff1").cast("bigint").alias("diff1"),
                      F.col("diff2").cast("bigint").alias("diff2"), "rolling_mean", "detrended")


ADMISSION_DIFFERENCES_SQL = """
WITH a AS (SELECT DISTINCT * FROM admissions),
d AS (SELECT sent_to, CAST(admitted_at AS DATE) AS day FROM a),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
depts AS (SELECT DISTINCT sent_to FROM d),
spine AS (SELECT sent_to, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM depts, span),
c AS (SELECT sent_to, day, count(*) AS n FROM d GROUP BY ALL),
s AS (SELECT s.sent_to, CAST(date_trunc('month', s.day) AS DATE) AS month, CAST(sum(coalesce(c.n, 0)) AS BIGINT) AS y
      FROM spine s LEFT JOIN c ON s.sent_to IS NOT DISTINCT FROM c.sent_to AND s.day = c.day GROUP BY 1, 2),
d1 AS (SELECT *, y - lag(y) OVER w AS diff1,
         CASE WHEN count(*) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12
              THEN avg(y) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) END AS rolling_mean
       FROM s WINDOW w AS (PARTITION BY sent_to ORDER BY month))
SELECT sent_to, month, y, diff1, diff1 - lag(diff1) OVER (PARTITION BY sent_to ORDER BY month) AS diff2,
       rolling_mean, y - rolling_mean AS detrended
FROM d1
"""


def admission_harmonic_forecast(spark: SparkSession, data_dir: str, period: int = 12,
                                horizon: int = 24) -> DataFrame:
    """Linear trend plus one sinusoid per department, projected ``horizon`` months ahead."""
    m = ts.with_index(_monthly(spark, data_dir), [DEPT], "month", "t")
    fit = ts.harmonic_fit(m, [DEPT], "t", "y", period)
    last = m.groupBy(DEPT).agg(F.max("month").alias("_last"))
    fut = ts.join_keys(fit, last, [DEPT]).select(
        DEPT, "a", "b", "amplitude", "phase", "n", "_last",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    t = (F.col("n") - 1 + F.col("h")).cast("double")
    forecast = F.col("a") + F.col("b") * t + F.col("amplitude") * F.sin(
        2 * np.pi * t / F.lit(float(period)) + F.col("phase"))
    return fut.select(DEPT, F.add_months("_last", F.col("h")).alias("month"), "a", "b", "amplitude", "phase",
                      forecast.alias("forecast"))


def _series_pdf(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, pd.Timestamp]:
    pdf = pdf.sort_values("month")
    months = pd.to_datetime(pdf["month"])
    return pdf["y"].to_numpy(dtype=float), (months.dt.month.to_numpy() - 1), months.iloc[-1]


def admission_ses_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Simple exponential smoothing with least-squares alpha, flat forecast for ``horizon`` months."""
    m = _monthly(spark, data_dir)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        y, _, last = _series_pdf(pdf)
        alpha, level = fc.ses_fit(y)
        months = [fc.month_add(last, h).date() for h in range(1, horizon + 1)]
        return pd.DataFrame({DEPT: [pdf[DEPT].iloc[0]] * horizon, "month": months,
                             "alpha": [alpha] * horizon, "forecast": [level] * horizon})

    return m.groupBy(DEPT).applyInPandas(per_series, f"{DEPT} string, month date, alpha double, forecast double")


def _theta_rows(dept, y, phases, last, horizon, period=12, theta=2.0):
    fut_phases = np.array([(phases[-1] + h) % period for h in range(1, horizon + 1)])
    f = fc.theta_forecast(y, phases, fut_phases, period, theta)
    if f is None:
        return pd.DataFrame({DEPT: pd.Series([], dtype=object), "month": pd.Series([], dtype=object),
                             "h": pd.Series([], dtype="int32"), "forecast": pd.Series([], dtype=float)})
    months = [fc.month_add(last, h).date() for h in range(1, horizon + 1)]
    return pd.DataFrame({DEPT: [dept] * horizon, "month": months,
                         "h": np.arange(1, horizon + 1, dtype="int32"), "forecast": f})


def admission_theta_forecast(spark: SparkSession, data_dir: str, period: int = 12, horizon: int = 24,
                             theta: float = 2.0) -> DataFrame:
    """Theta-method forecast per department (multiplicative seasonal indices, half the drift)."""
    m = _monthly(spark, data_dir)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        y, phases, last = _series_pdf(pdf)
        return _theta_rows(pdf[DEPT].iloc[0], y, phases, last, horizon, period, theta)

    return m.groupBy(DEPT).applyInPandas(per_series, f"{DEPT} string, month date, h int, forecast double")


def admission_adf_test(spark: SparkSession, data_dir: str, max_lag: int | None = None) -> DataFrame:
    """Augmented Dickey-Fuller test with constant per department's monthly series, lag by AIC up to ``max_lag``.

    A department whose series can't be tested, such as a constant one, has nulls.
    """
    m = _monthly(spark, data_dir)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        y, _, _ = _series_pdf(pdf)
        found = pd.DataFrame([{DEPT: pdf[DEPT].iloc[0], **fc.adf_test(y, max_lag)}])
        return found.astype({"used_lag": "Int32", "n_obs": "Int64", "adf_stat": "float64", "crit_5pct": "float64",
                             "stationary": "boolean"})

    return m.groupBy(DEPT).applyInPandas(
        per_series, f"{DEPT} string, used_lag int, n_obs bigint, adf_stat double, crit_5pct double, "
                    "stationary boolean")


def _errors(actual: np.ndarray, pred: np.ndarray) -> tuple[float, float, float, int]:
    e = actual - pred
    rmse = float(np.sqrt(np.mean(e ** 2)))
    mae = float(np.mean(np.abs(e)))
    nz = actual != 0
    mape = float(100 * np.mean(np.abs(e[nz]) / actual[nz])) if nz.any() else float("nan")
    return rmse, mae, mape, int((~nz).sum())


def admission_backtest(spark: SparkSession, data_dir: str, n_test: int = 12) -> DataFrame:
    """Hold out the last ``n_test`` months and score naive, SES and theta forecasts per department."""
    m = _monthly(spark, data_dir)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        y, phases, _ = _series_pdf(pdf)
        dept = pdf[DEPT].iloc[0]
        rows = []
        if len(y) > n_test + 1:
            train, test = y[:-n_test], y[n_test * 0 + len(y) - n_test:]
            preds = {"naive": np.full(n_test, train[-1])}
            _, level = fc.ses_fit(train)
            preds["ses"] = np.full(n_test, level)
            fut = np.array([(phases[len(train) - 1] + h) % 12 for h in range(1, n_test + 1)])
            th = fc.theta_forecast(train, phases[: len(train)], fut)
            if th is not None:
                preds["theta"] = th
            for name, p in preds.items():
                rows.append((dept, name, *_errors(test, p)))
        out = pd.DataFrame(rows, columns=[DEPT, "model", "rmse", "mae", "mape", "zero_actuals"])
        out = out.sort_values(["rmse", "model"])
        out["rank"] = np.arange(1, len(out) + 1, dtype="int32")
        out["zero_actuals"] = out["zero_actuals"].astype("int32")
        return out

    return m.groupBy(DEPT).applyInPandas(
        per_series, f"{DEPT} string, model string, rmse double, mae double, mape double, zero_actuals int, rank int")


def admission_hierarchy_reconcile(spark: SparkSession, data_dir: str, n_test: int = 12) -> DataFrame:
    """Top-down (historical monthly shares) and bottom-up (sum of departments) reconciliation.

    Base forecasts are theta forecasts fitted on all but the last ``n_test``
    months, one ``applyInPandas`` group per series; shares, the total and the
    bottom-up sums are joins and aggregates in Spark.  The mean absolute percentage error of both is written
    per department and for the total.
    """
    m = _monthly(spark, data_dir).filter(F.col(DEPT).isNotNull())
    total = m.groupBy("month").agg(F.sum("y").cast("bigint").alias("y"))
    series = m.withColumn("is_total", F.lit(False)).unionByName(
        total.withColumn(DEPT, F.lit(None).cast("string")).withColumn("is_total", F.lit(True)))
    last_month = m.agg(F.max("month")).scalar()
    cutoff = F.add_months(last_month, -n_test)
    series = series.withColumn("_train", F.col("month") <= cutoff)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        train = pdf[pdf["_train"]]
        test = pdf[~pdf["_train"]]
        y, phases, last = _series_pdf(train[[DEPT, "month", "y"]])
        f = _theta_rows(pdf[DEPT].iloc[0], y, phases, last, len(test))
        base = f["forecast"].to_numpy() if len(f) else np.full(len(test), np.nan)
        return pd.DataFrame({DEPT: test[DEPT].to_numpy(), "is_total": test["is_total"].to_numpy(),
                             "month": pd.to_datetime(test["month"]).dt.date.to_numpy(),
                             "actual": test["y"].to_numpy(dtype="int64"), "base": pd.array(base, "Float64")})

    base = series.groupBy(DEPT, "is_total").applyInPandas(
        per_series, f"{DEPT} string, is_total boolean, month date, actual bigint, base double")
    train_m = m.filter(F.col("month") <= cutoff)
    tot_train = total.filter(F.col("month") <= cutoff).select("month", F.col("y").alias("_tot"))
    shares = train_m.join(tot_train, "month").filter(F.col("_tot") != 0).groupBy(
        DEPT, F.month("month").alias("_cm")).agg(F.avg(F.col("y") / F.col("_tot")).alias("share"))
    dept_base = base.filter(~F.col("is_total"))
    tot_base = base.filter(F.col("is_total")).select("month", F.col("base").alias("_tot_base"))
    # A sum that lacks a department would look like a fall in admissions.
    bottom = dept_base.groupBy("month").agg(F.when(F.count("base") == F.count("*"), F.sum("base")).alias("_bu"))
    depts = dept_base.join(tot_base, "month", "left").join(
        shares, (dept_base[DEPT] == shares[DEPT]) & (F.month(dept_base["month"]) == shares["_cm"]), "left"
    ).select(dept_base[DEPT], "is_total", "month", "actual", "base",
             (F.col("_tot_base") * F.col("share")).alias("top_down"), F.col("base").alias("bottom_up"))
    tot = base.filter(F.col("is_total")).join(bottom, "month", "left").select(
        DEPT, "is_total", "month", "actual", "base", F.col("base").alias("top_down"), F.col("_bu").alias("bottom_up"))
    out = saved_table(spark, depts.unionByName(tot))
    out.where("actual > 0").groupBy(DEPT, "is_total").agg(*(
        F.avg(100 * F.abs(F.col("actual") - F.col(f)) / F.col("actual")).alias(f"mape_{f}") for f in ("top_down", "bottom_up"))).write.mode(
        "overwrite").parquet(output_path(spark, "admission_hierarchy_reconcile", dataset_tag(data_dir), "mape"))
    return out


def admission_sarima_forecast(spark: SparkSession, data_dir: str, n_test: int = 12) -> DataFrame:
    """ARIMA(1,1,1)(1,1,1,12) per department by conditional least squares, scored on a true hold-out.

    Each department's monthly series is fitted on all but the last ``n_test``
    months and forecast dynamically over them; rows carry the estimates and
    the absolute percentage error of each held-out month.
    """
    m = _monthly(spark, data_dir)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        y, _, _ = _series_pdf(pdf)
        months = pd.to_datetime(pdf.sort_values("month")["month"]).dt.date.to_numpy()
        cols = [DEPT, "month", "step", "actual", "forecast", "ar1", "ma1", "sar1", "sma1"]
        if len(y) <= n_test:
            return pd.DataFrame(columns=cols)
        res = fc.sarima_111_111(y[:-n_test], n_test)
        if res is None:
            return pd.DataFrame(columns=cols)
        f, params = res
        return pd.DataFrame({DEPT: [pdf[DEPT].iloc[0]] * n_test, "month": months[-n_test:],
                             "step": np.arange(1, n_test + 1, dtype="int32"), "actual": y[-n_test:].astype("int64"),
                             "forecast": f, "ar1": params[0], "ma1": params[1], "sar1": params[2],
                             "sma1": params[3]})

    return m.groupBy(DEPT).applyInPandas(
        per_series, f"{DEPT} string, month date, step int, actual bigint, forecast double, ar1 double, "
                    "ma1 double, sar1 double, sma1 double")

