"""Compare a Spark result with the same query written in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Context, Decimal

import duckdb

TABLES = ("categories", "products", "stores", "customers", "shop_orders", "order_items", "price_changes", "campaigns", "events")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


#: Holds any decimal(38) value without rounding.
_WIDE = Context(prec=50)


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, Decimal)):
        return ("exact", Decimal(value).normalize(_WIDE))
    if isinstance(value, float):
        return ("n", value)
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _close(a, b, rel: float) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        # Whole numbers and money must be equal; only floats may be off by a little.
        if len(a) == 2 and "n" in (a[0], b[0]) and {a[0], b[0]} <= {"n", "exact"}:
            x, y = float(a[1]), float(b[1])
            return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
        return all(_close(x, y, rel) for x, y in zip(a, b))
    return False


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    if Counter(actual) == Counter(expected):
        return
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    for a, e in zip(a_sorted, e_sorted):
        assert _close(a, e, rel), f"first difference: {a} != {e}"


def assert_matches_sql(df, folder: str, sql: str, rel: float = 1e-9) -> None:
    con = duck(folder)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql), rel)
