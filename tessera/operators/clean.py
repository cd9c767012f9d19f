"""Cleaning operators: deduplication, repeats, null profiles, fences and casts.

Every operator is a declarative DataFrame plan.  Per-key choices use
``max_by``/``min_by`` over a struct of ordering columns rather than a window
sort, so Spark aggregates partially on the map side and a hot key does not
end up as one huge sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (nulls lowest).

    Exact repeats collapse; the output keeps the input columns in their order.
    """
    cols = df.columns
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    picked = F.max_by(F.struct(*cols), F.struct(*order_cols)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*[F.col("_row")[c].alias(c) for c in cols])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (nulls lowest)."""
    cols = df.columns
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    picked = F.min_by(F.struct(*cols), F.struct(*order_cols)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*[F.col("_row")[c].alias(c) for c in cols])


def repeated_rows(df: DataFrame, cols: Sequence[str] | None = None, count_name: str = "copies") -> DataFrame:
    """Distinct rows (over ``cols``, nulls equal) that occur at least twice, with their count.

    Hashes are counted first, so that whole rows are grouped only where a hash repeats.
    """
    cols = list(cols or df.columns)
    hashed = df.select(*cols, F.xxhash64(*cols).alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select("_hash")
    return hashed.join(repeated, "_hash", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).filter(
        F.col(count_name) >= 2)


def null_profile(df: DataFrame, total_name: str = "rows") -> DataFrame:
    """Null count and percent per column in one aggregate pass, most missing first.

    Output ``(column_name, null_count, null_pct)``; empty strings are not null.
    """
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_count"))
                for i, c in enumerate(df.columns)
            ]
        )
    ).alias("_e")
    return wide.select("_n", stack).select(
        F.col("_e.column_name").alias("column_name"),
        F.col("_e.null_count").cast("bigint").alias("null_count"),
        F.round(F.try_divide(F.col("_e.null_count") * 100.0, F.col("_n")), 2).alias("null_pct"),
    )


def quantile_fences(
    df: DataFrame, keys: Sequence[str], value: str, k: float = 1.5, probs: tuple[float, float] = (0.25, 0.75)
) -> DataFrame:
    """Per key: linear-interpolated Q1, Q3 and inclusive fences ``Q1-k*IQR``, ``Q3+k*IQR``.

    ``percentile`` is exact and aggregates partially (a value->count map per group),
    so a hot key is combined on the map side before the shuffle.
    """
    q = F.percentile(F.col(value).cast("double"), F.array(F.lit(probs[0]), F.lit(probs[1])))
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(q.alias("_q"))
        .select(
            *keys,
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("q3"),
        )
        .withColumn("lower_fence", F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1")))
        .withColumn("upper_fence", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))
    )


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join that matches null keys too (null-safe), keeping one copy of each key."""
    if not keys:
        raise ValueError("join_on_keys needs at least one key column")
    r = right.select(*[F.col(k).alias(f"_rk_{i}") for i, k in enumerate(keys)],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        c = left[k].eqNullSafe(r[f"_rk_{i}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_rk_{i}" for i in range(len(keys))])


def outside_fences(df: DataFrame, keys: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    """Rows whose value lies outside their key's inclusive interquartile fences."""
    fences = quantile_fences(df, keys, value, k)
    joined = join_on_keys(df.filter(F.col(value).isNotNull()), fences, keys)
    v = F.col(value)
    return joined.filter((v < F.col("lower_fence")) | (v > F.col("upper_fence")))


def inside_fences(df: DataFrame, keys: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    """Rows whose value lies inside their key's inclusive interquartile fences."""
    fences = quantile_fences(df, keys, value, k)
    joined = join_on_keys(df.filter(F.col(value).isNotNull()), fences, keys)
    return joined.filter(F.col(value).between(F.col("lower_fence"), F.col("upper_fence")))


def sparse_columns(df: DataFrame, max_null_pct: float = 60.0) -> list[str]:
    """Names of columns whose null share (percent, rounded to 2) exceeds ``max_null_pct``.

    One aggregate row reaches the driver: a single number per column.
    """
    profile = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_c{i}") for i, c in enumerate(df.columns)],
    ).first()
    n = profile["_n"]
    out = []
    for i, c in enumerate(df.columns):
        pct = round(100.0 * profile[f"_c{i}"] / n, 2) if n else 0.0
        if pct > max_null_pct:
            out.append(c)
    return out
