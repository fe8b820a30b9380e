"""Compare a Spark result with DuckDB's answer to the reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime as _dt
import math

import duckdb

TABLES = ("radon_readings", "town_populations", "storey_census", "canton_floor_2004", "town_merges")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, [tuple(r) for r in cursor.fetchall()]


def _norm(value):
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else value
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, _dt.datetime):
        return value.date()
    return value


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else v)
                 if not isinstance(v, tuple) else (False, "t", str(v)) for v in row)


def assert_same_rows(spark_rows, expected_rows, *, rel: float = 1e-9, abs_: float = 1e-9):
    """Equal as multisets, with doubles compared to a relative and absolute tolerance."""
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b, rel, abs_) for a, b in zip(g, w)), (
            f"row {g} != expected {w}"
        )
