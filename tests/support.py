"""Helpers for comparing Spark results with plain-SQL statements run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from storelens.schemas import TABLE_NAMES


def data_dir(name: str) -> str:
    """Folder of one test data set under $TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return ("f", float(v))
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("d", Decimal(v))
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    return v


def _key(row):
    def coarse(x):
        if isinstance(x, tuple) and x and x[0] == "f":
            return ("f", float(f"{x[1]:.4g}"))
        return x
    return tuple((x is None, repr(coarse(x))) for x in row)


def _same(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, tuple) and isinstance(y, tuple) and x[:1] == y[:1] == ("f",):
            if not math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(df, con, sql: str, label: str = "") -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    if len(got) != len(want) or not all(_same(a, b) for a, b in zip(got, want)):
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(want)} expected\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )
