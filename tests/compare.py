"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "catalogue", "place_countries", "city_pairs", "seat_rows", "calendar_events", "event_requests",
    "public_holidays", "suburbs", "towns", "forecast_payloads", "atm_sites", "diet_trials",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, float(f"{v:.{digits}g}"))
    if hasattr(v, "isoformat"):
        return (1, v.isoformat())
    if hasattr(v, "asDict"):  # a struct, which DuckDB returns as a dict
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x, digits) for x in v))
    if isinstance(v, dict):
        return (1, tuple(sorted((k, _norm(x, digits)) for k, x in v.items())))
    return (1, v)


def rows_of_spark(df, digits=9):
    return sorted(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_duck(con, sql, digits=9):
    return sorted(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, digits=9):
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
