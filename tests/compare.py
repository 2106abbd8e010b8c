"""Compare a Spark result with reference SQL run by DuckDB over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["materials", "hopper_history", "charge_rows", "lab_readings", "sheet_cells", "file_listings"]


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], (list, np.ndarray)):
            v = dict(zip(list(v["key"]), list(v["value"])))
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, dict, np.ndarray))
                                         and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, base_dir: str, sql: str) -> int:
    """Assert the Spark result equals the SQL result as a multiset of rows
    (floats to 6 places). Returns the row count."""
    got = spark_df.toPandas()
    want = duck(base_dir, sql)
    cols = list(got.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    a, b = rows(got, cols), rows(want, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark {x}\n sql   {y}"
    return len(a)
