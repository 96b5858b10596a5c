"""Compare a Spark result with a DuckDB reference statement as multisets."""

from __future__ import annotations

import datetime
import decimal
import glob
import os

import duckdb
from pyspark.sql import Row


def normalize(v):
    if isinstance(v, Row):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return ("D", format(v.normalize(), "f"))
    if isinstance(v, float):
        return ("F", round(v, 9))
    if isinstance(v, (datetime.date, datetime.datetime)):
        return ("T", v.isoformat())
    if isinstance(v, bool):
        return ("B", v)
    if isinstance(v, int):
        return ("I", v)
    return v


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return cols, rows


def assert_same(df, data_dir: str, sql: str):
    d_cols, d_rows = duck(data_dir, sql)
    s_cols = df.columns
    assert s_cols == d_cols, (s_cols, d_cols)
    s_rows = df.collect()
    s = sorted((normalize(r) for r in s_rows), key=repr)
    d = sorted((normalize(r) for r in d_rows), key=repr)
    assert len(s) == len(d), f"{len(s)} spark rows vs {len(d)} reference rows"
    for a, b in zip(s, d):
        assert a == b, f"first difference:\n spark     {a}\n reference {b}"
