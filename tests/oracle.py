"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from tagflow.schemas import TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return ("n", float(v)) if isinstance(v, decimal.Decimal) else ("n", v)
    if isinstance(v, float):
        return ("n", None) if math.isnan(v) else ("n", round(v, 6))
    if v is None:
        return ("", None)
    return ("s", str(v))


def rows_of_spark(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql):
    return sorted(tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall())


def assert_same(df, con, sql):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
