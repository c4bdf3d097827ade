"""Comparison helpers: Spark results against DuckDB reference SQL or brute-force rows."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = ["stock_log", "order_log", "stock_records", "order_records"]


def canon(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, dict):
        return tuple((k, canon(x)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return canon(v.asDict(recursive=True))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    if isinstance(v, (pd.Timestamp, datetime)):
        ts = pd.Timestamp(v)
        ts = ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")
        return ts.value // 1000
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(canon(r[c]) for c in cols) for r in df.collect()), key=repr)


def pandas_rows(pdf, cols):
    return sorted((tuple(canon(r[c]) for c in cols) for r in pdf.to_dict("records")), key=repr)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def sql_rows(con, sql: str, cols):
    return pandas_rows(con.execute(sql).df(), cols)
