"""Compare a Spark result with the same query stated in SQL and run by DuckDB.

Both sides are reduced to sorted lists of normalised tuples, so the check is a
multiset comparison that ignores row order.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["report_files", "dam_raw", "rtm_raw", "as_raw", "published_rows", "ingest_log"]
SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "lmpflow", "plans")


def read_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, bool):
        return (3, v)
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (6, tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray)):
        return (7, bytes(v))
    return (8, str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def _close_value(a, b) -> bool:
    if a == b:
        return True
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-5)
    if a[0] == 6:
        return len(a[1]) == len(b[1]) and all(_close_value(x, y) for x, y in zip(a[1], b[1]))
    return False


def _close(got: list[tuple], want: list[tuple]) -> bool:
    """Equal up to float noise in the last digits, row by row in sort order."""
    return len(got) == len(want) and all(
        len(g) == len(w) and all(_close_value(x, y) for x, y in zip(g, w)) for g, w in zip(got, want)
    )


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_matches_sql(df, sql: str, root: str) -> int:
    cols, expected = duckdb_rows(sql, root)
    assert list(df.columns) == cols, (df.columns, cols)
    got = normalise(spark_rows(df))
    want = normalise(expected)
    if got != want and not _close(got, want):
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}"
        )
    return len(got)
