"""Comparing a Spark result with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("weather_raw", "yearly_csv_lines", "weather_messages")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple(
        (0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
        for v in row
    )


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, rel: float = 1e-9, ordered: bool = False):
    """Spark rows equal the SQL rows (as multisets unless ``ordered``)."""
    names, expected = duck(folder, sql)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert [n.lower() for n in spark_df.columns] == [n.lower() for n in names]
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
