"""Helpers for comparing a Spark report with an independent SQL statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

INPUT_TABLES = ["matches", "file_items", "links", "notices", "peer_sightings", "view_history", "estimate_docs",
                "tasks", "sites", "titles", "title_aliases", "site_ranks", "pages", "events"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    return v


def _sort_key(r):
    return tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in r)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(expected: list[tuple], actual: list[tuple]) -> bool:
    return len(expected) == len(actual) and all(_close(e, a) for e, a in zip(expected, actual))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff_rows(expected: list[tuple], actual: list[tuple], limit: int = 10) -> str:
    e, a = set(expected), set(actual)
    missing = sorted(e - a, key=str)[:limit]
    extra = sorted(a - e, key=str)[:limit]
    return f"rows expected={len(expected)} actual={len(actual)}\nmissing: {missing}\nextra: {extra}"


def assert_same(df, sql: str, data_dir: str) -> None:
    cols, actual = spark_rows(df)
    ecols, expected = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in ecols], (cols, ecols)
    e, a = normalize(expected), normalize(actual)
    assert same_rows(e, a), diff_rows(e, a)
