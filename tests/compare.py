"""Order-insensitive comparison of Spark results with DuckDB results.

Rows are compared as multisets.  Floating-point values match when they are
close (relative 1e-9), decimals exactly by value, everything else by equality.
"""

from __future__ import annotations

import datetime
import decimal
import math

from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = round(x, 3)
        out.append((x is None, str(type(x)), str(x)))
    return tuple(out)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, float) and isinstance(b, (int, decimal.Decimal)):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, (int, decimal.Decimal)):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def spark_rows(df: DataFrame) -> list[tuple]:
    return rows_of(df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.sql(sql).fetchall())


def assert_rows_equal(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    unmatched = []
    for g, w in zip(got, want):
        if not _same(g, w):
            unmatched.append((g, w))
    if unmatched:
        # Rows may sort differently when a float sits on a rounding boundary;
        # fall back to matching every row against any remaining expected row.
        pool = list(want)
        for g in got:
            for i, w in enumerate(pool):
                if _same(g, w):
                    pool.pop(i)
                    break
            else:
                raise AssertionError(f"row not expected: {g}\nfirst differing pair: {unmatched[0]}")


def assert_same(df: DataFrame, con, sql: str) -> None:
    assert_rows_equal(spark_rows(df), duck_rows(con, sql))
