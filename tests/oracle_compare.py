"""Compare a Spark result with reference DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

LINE_TABLES = ("follow_lines", "small_graph_lines", "link_lines", "title_lines")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in LINE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel_tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=1e-300)
    return a == b


def same_rows(got: list[tuple], want: list[tuple], rel_tol: float = 1e-9) -> str | None:
    """None when both are the same multiset of rows, else a short description."""
    if len(got) != len(want):
        return f"row counts differ: {len(got)} != {len(want)}"
    g = sorted((_norm(r) for r in got), key=_key)
    w = sorted((_norm(r) for r in want), key=_key)
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y, rel_tol) for x, y in zip(a, b)):
            return f"first difference: {a} != {b}"
    return None
