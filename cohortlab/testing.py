"""Helpers to compare query results as multisets of rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

TABLES = (
    "conditions",
    "patients",
    "encounters",
    "observations",
    "medications",
    "condition_codes",
    "condition_lines",
    "condition_deliveries",
)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row: Sequence) -> tuple:
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def normalise(rows: Iterable[Sequence]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff_rows(got: Iterable[Sequence], want: Iterable[Sequence]) -> list[str]:
    """Human-readable differences between two multisets of rows (empty when they agree)."""
    g, w = normalise(got), normalise(want)
    problems = []
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        if not close(a, b):
            problems.append(f"got {a}\n    want {b}")
            if len(problems) > 5:
                break
    return problems


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over the Parquet tables of ``folder`` registered as views."""
    import os

    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
