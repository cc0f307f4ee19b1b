"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("purchases", "points", "purchase_lines", "point_lines")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Runs ``sql`` in DuckDB with the tables of ``data_dir`` as views; returns columns and rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _normalise(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple):
    key = []
    for v in row:
        if v is None:
            key.append((1, "", 0))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            key.append((0, "num", round(float(v), 6)))
        else:
            key.append((0, type(v).__name__, v))
    return tuple(key)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def spark_rows(spark_df) -> tuple[list[str], list[tuple]]:
    return spark_df.columns, [tuple(r) for r in spark_df.collect()]


def assert_same(got: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]],
                ordered: bool = False, rel: float = 1e-9) -> None:
    """Columns are equal and rows agree as multisets (or in order), floats within ``rel``."""
    g_cols, g_rows = got
    e_cols, e_rows = expected
    assert list(g_cols) == list(e_cols), (g_cols, e_cols)
    g = [tuple(_normalise(v) for v in r) for r in g_rows]
    e = [tuple(_normalise(v) for v in r) for r in e_rows]
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    for i, (a, b) in enumerate(zip(g, e)):
        for x, y in zip(a, b):
            assert _close(x, y, rel), f"row {i}: {a} != {b}"


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False, rel: float = 1e-9) -> None:
    """The Spark DataFrame returns what ``sql`` returns in DuckDB over the same tables."""
    assert_same(spark_rows(spark_df), duckdb_rows(sql, data_dir), ordered=ordered, rel=rel)
