"""Compare a Spark job's rows with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def canon(v):
    """Canonical comparable form of a cell value."""
    if v is None or v is pd.NaT:
        return None
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns):
    return [tuple(canon(r[c]) for c in columns) for _, r in pdf.iterrows()]


def close(a, b, rel=1e-9, absolute=1e-6) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, absolute) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=absolute)
    return a == b


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, key=None, absolute=1e-6):
    columns = list(spark_df.columns)
    assert list(duck_pdf.columns) == columns, (list(duck_pdf.columns), columns)
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(duck_pdf, columns)
    assert len(got) == len(want), (len(got), len(want))
    idx = [columns.index(k) for k in key] if key else list(range(len(columns)))
    got.sort(key=lambda r: sort_key([r[i] for i in idx]))
    want.sort(key=lambda r: sort_key([r[i] for i in idx]))
    for g, w in zip(got, want):
        assert close(g, w, absolute=absolute), (g, w)
