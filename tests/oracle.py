"""Compare a Spark result with an independent DuckDB statement over the same files."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("fact_view", "dim_user", "dim_title", "dim_device", "dim_date", "submissions")
INCOMING = ("incoming_view", "incoming_user", "incoming_title", "incoming_device", "incoming_date")


def duck_rows(folder: str, sql: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _key(row):
    return tuple((v is None, "" if v is None else str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False, tables=TABLES):
    cols, expected = duck_rows(folder, sql, tables)
    actual_rows = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    actual = normalise(tuple(r) for r in actual_rows)
    expected = normalise(expected)
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert a == e, (a, e)
