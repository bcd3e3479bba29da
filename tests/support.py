"""Shared helpers for the tests: table folders, DuckDB views and row-set comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Iterable, Sequence

import duckdb

TABLES = ("food_orders", "grocery_orders", "food_sync_target", "grocery_sync_target", "grocery_cancellations", "sync_runs")


def data_dir(scale: str) -> str:
    """The table folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the order tables of ``tables_dir`` registered as views."""
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(tables_dir, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()
    finally:
        con.close()


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (1, f"{value:.6e}")
    if isinstance(value, (dt.datetime, dt.date)):
        return (1, value.isoformat())
    return (1, str(value))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def row_set_difference(
    got: Iterable[Sequence], expected: Iterable[Sequence], rel: float = 1e-9, limit: int = 5
) -> list[str]:
    """Describe how two row multisets differ (empty when equal, floats compared with ``rel``)."""
    a = sorted((tuple(r) for r in got), key=lambda r: [_key(v) for v in r])
    b = sorted((tuple(r) for r in expected), key=lambda r: [_key(v) for v in r])
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: got {len(a)}, expected {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_same(u, v, rel) for u, v in zip(x, y)):
            problems.append(f"got {x}\n   expected {y}")
            if len(problems) >= limit:
                break
    return problems
