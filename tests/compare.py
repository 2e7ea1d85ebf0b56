"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duck_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    # Floats sort by a rounded form so that last-bit differences cannot reorder rows.
    return tuple((x is None, str(type(x)), (round(x, 4) if isinstance(x, float) else x) if x is not None else 0)
                 for x in row)


def rows_of(frame: pd.DataFrame, columns) -> list:
    out = []
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-6):
    got = spark_df.toPandas()
    want = duck_frame(sql, data_dir)
    cols = list(got.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    assert_frames_close(got, want, cols, rel)


def assert_frames_close(got: pd.DataFrame, want: pd.DataFrame, cols, rel: float = 1e-6):
    """Same multiset of rows; floats equal within a relative tolerance."""
    a, b = rows_of(got, cols), rows_of(want, cols)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)
