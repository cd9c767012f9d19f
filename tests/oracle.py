"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, table_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(table_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        f = float(v)
        if math.isnan(f):
            return None
        if abs(f) < 1e-9:
            return 0.0
        return float(f"{f:.{digits}g}") + 0.0
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        # DuckDB hands dates to pandas as midnight timestamps.
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.ndarray | list | tuple):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "__float__") and not isinstance(v, str):
        return float(f"{float(v):.{digits}g}") + 0.0
    return v


def rows_of(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same(spark_df, sql: str, table_dir: str, digits: int = 9) -> None:
    got = spark_df.toPandas()
    want = duckdb_result(sql, table_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = rows_of(got, digits), rows_of(want, digits)
    for a, b in zip(g, w):
        assert a == b, (a, b)
