"""Comparison of Spark results with SQL statements run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLES = ("connection_log", "dim_location", "dim_platform", "dim_device", "dim_date", "fact_usage", "device_feed")


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    def one(x):
        if isinstance(x, tuple):
            return (False, "tuple", tuple(one(y) for y in x))
        return (x is None, str(type(x)), x if x is not None else 0)

    return tuple(one(x) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def assert_matches_sql(df, data_dir: str, sql: str, ordered: bool = False):
    cols, expected = duck(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of(df)
    expected = [tuple(norm(v) for v in r) for r in expected]
    if not ordered:
        got = sorted(got, key=sort_key)
        expected = sorted(expected, key=sort_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
