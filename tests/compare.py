"""Row comparison helpers for the tests."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ("corpus_lines", "paper_lines", "citation_lines", "title_lines", "count_lines", "input_files")


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(actual, expected, float_tol: float = 1e-9):
    a, e = normalized(actual), normalized(expected)
    if a == e:
        return
    if float_tol and len(a) == len(e) and sum(a.values()) == sum(e.values()):
        left = sorted(a.elements(), key=repr)
        right = sorted(e.elements(), key=repr)
        if all(_close(x, y, float_tol) for x, y in zip(left, right)):
            return
    missing = list((e - a).items())[:5]
    extra = list((a - e).items())[:5]
    raise AssertionError(
        f"rows differ: {sum(a.values())} actual vs {sum(e.values())} expected; "
        f"missing {missing}; unexpected {extra}"
    )


def _close(x, y, tol):
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=tol * 1e3, abs_tol=tol):
                return False
        elif u != v:
            return False
    return True
