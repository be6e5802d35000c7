"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(records, cols):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in cols))
    return out


def _key(row):
    return tuple((v is None, str(type(v)) if v is not None else "", v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, con, sql: str, columns: list[str] | None = None, rel=1e-9, abs_=1e-6) -> None:
    """Assert the Spark result equals the SQL result as a multiset of rows (doubles with tolerance)."""
    columns = columns or spark_df.columns
    got = _rows([r.asDict() for r in spark_df.select(*columns).collect()], columns)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    exp_records = [dict(zip(names, r)) for r in cur.fetchall()]
    exp = _rows(exp_records, columns)
    assert len(got) == len(exp), f"row count {len(got)} != expected {len(exp)}"
    got_s = sorted(got, key=_round_key)
    exp_s = sorted(exp, key=_round_key)
    for g, e in zip(got_s, exp_s):
        if not all(_close(x, y, rel, abs_) for x, y in zip(g, e)):
            raise AssertionError(f"row differs:\n got {g}\n exp {e}")


def _round_key(row):
    parts = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 4)
        parts.append((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0))
    return tuple(parts)
