"""Result comparison helpers: Spark rows against DuckDB rows or plain tuples."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "sale_records", "expense_entries", "stock_products", "stock_events", "blog_users", "blog_posts",
    "blog_comments", "post_hits", "shop_users", "shop_products", "shop_events", "account_events",
    "customer", "part", "events", "nation", "orders", "lineitem",
]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", repr(x) if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float) or (rel > 1e-9 and isinstance(a, int) and isinstance(b, int)):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def assert_same_rows(actual, expected, rel=1e-9, tolerances=None):
    """Multiset equality, with relative tolerance for floats.

    ``tolerances`` maps a column index to its own relative tolerance.
    """
    tolerances = tolerances or {}
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for i, (x, y) in enumerate(zip(ra, re_)):
            assert _close(x, y, tolerances.get(i, rel)), f"column {i}: {x!r} != {y!r}\n{ra}\n{re_}"
