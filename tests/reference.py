"""Run reference SQL in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["flights", "flight_csv_lines", "flight_updates", "airports", "carriers"]
_NULL = "~null"


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def norm(v, digits: int = 6):
    """A comparable form of one value: numbers as rounded floats, nulls and NaN alike."""
    if v is None or v is pd.NA or v is pd.NaT:
        return _NULL
    if isinstance(v, (bool, np.bool_)):
        return float(bool(v))
    if isinstance(v, (int, np.integer)):
        return float(v) if abs(int(v)) < 2**53 else int(v)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return _NULL if math.isnan(f) else round(f, digits) + 0.0
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x, digits) for x in v)
    return v


def normalized_rows(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    rows = [tuple(norm(v, digits) for v in rec) for rec in df.itertuples(index=False, name=None)]
    return sorted(rows, key=repr)


def assert_same_rows(spark_df, duck_df: pd.DataFrame, digits: int = 6):
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns), (list(got.columns), list(duck_df.columns))
    a, b = normalized_rows(got, digits), normalized_rows(duck_df, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
