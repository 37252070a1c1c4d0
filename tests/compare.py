"""Compare a job's result with the answer DuckDB gives for its reference SQL.

Both sides are compared as plain Python rows (no pandas), so 64-bit integers,
NULLs and dates keep their exact values.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = [
    "user_behavior",
    "ad_click_log",
    "login_log",
    "order_log",
    "receipt_log",
    "sensor_readings",
    "access_log",
    "marketing_events",
    "control_events",
    "text_lines",
    "response_log",
]


def duckdb_answer(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for table in RAW_TABLES:
            path = os.path.join(tables_dir, f"{table}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        columns = [d[0] for d in cur.description]
        return columns, cur.fetchall()
    finally:
        con.close()


def spark_answer(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(row) for row in df.collect()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row: tuple):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]]) -> None:
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, (a_cols, e_cols)
    a = sorted((tuple(_norm(v) for v in r) for r in a_rows), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in e_rows), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    diffs = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
