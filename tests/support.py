"""Helpers for tests: building small DataFrames and comparing results with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from tillscope.sources import schemas as S

INPUT_TABLES = ("transactions", "products", "customers", "job_runs", "alert_reviews", "alert_decisions")


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    return [
        ("f", float(f"{v:.3g}")) if isinstance(v, float) else ("o", repr(v)) for v in row
    ]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, int) and isinstance(b, float) or isinstance(a, float) and isinstance(b, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def same_rows(left: list[tuple], right: list[tuple]) -> bool:
    """Multiset equality with a relative tolerance of 1e-9 on floating values."""
    if len(left) != len(right):
        return False
    a, b = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    return all(_close(x, y) for x, y in zip(a, b))


def matches_sql(df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    got = rows_of(df)
    want = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    ok = same_rows(got, want)
    detail = "" if ok else f"spark {len(got)} rows, duckdb {len(want)} rows; e.g. {sorted(set(got) ^ set(want), key=repr)[:3]}"
    return ok, detail


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def tx_frame(spark, rows: list[tuple]):
    """Transactions from tuples in column order (missing trailing fields become null)."""
    width = len(S.TRANSACTION_COLUMNS)
    padded = [tuple(r) + (None,) * (width - len(r)) for r in rows]
    return spark.createDataFrame(padded, S.TRANSACTIONS)


def products_frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, S.PRODUCTS)


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()
