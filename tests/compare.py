"""Compare a Spark DataFrame with rows from DuckDB as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np

TABLES = ["products", "users", "carts", "cart_feed", "price_updates", "api_pages", "checkouts"]


def normalize(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (np.floating,)):
        return normalize(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, np.ndarray):
        return tuple(normalize(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        if hasattr(v, "asDict"):
            return tuple(normalize(x) for x in v)
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        elif os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(spark_df, data_dir: str, sql: str):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(data_dir, sql)
    assert list(s_cols) == list(d_cols), (s_cols, d_cols)
    s = sorted((tuple(normalize(x) for x in r) for r in s_rows), key=_key)
    d = sorted((tuple(normalize(x) for x in r) for r in d_rows), key=_key)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} duckdb {len(d)}"
    for a, b in zip(s, d):
        assert a == b, f"\nspark : {a}\nduckdb: {b}"
