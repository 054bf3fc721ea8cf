"""Result comparison helpers: Spark results against DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("brewery_landing", "api_pages", "landing_lines", "quality_summaries", "check_reports", "quality_rules")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, round(v, 4), v)
    if isinstance(v, int):
        return (3, float(v), float(v))
    if isinstance(v, dt.datetime):
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if hasattr(v, "__float__") and not isinstance(v, str):
        return (3, round(float(v), 4), float(v))
    return (5, str(v))


def canonical(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, base_dir: str, rel_tol: float = 1e-9) -> int:
    """Assert that a Spark DataFrame and a DuckDB query give the same multiset of rows."""
    cols, expected = duck_rows(sql, base_dir)
    got_cols = spark_df.columns
    assert list(got_cols) == list(cols), f"columns differ: {got_cols} vs {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    a, b = canonical(got), canonical(expected)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if u[0] == 3 and v[0] == 3:
                assert math.isclose(u[2], v[2], rel_tol=rel_tol, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
    return len(a)
