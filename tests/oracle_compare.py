"""Run a job and its DuckDB statement over the same folder and compare rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

from tidings.plans import oracle


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(data_dir: str, name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{data_dir}/{f}'")
    return con.execute(oracle.load(name)).fetchall()


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_matches(spark_rows, duck_rows):
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a != b:
        only_spark = set(a) - set(b)
        only_duck = set(b) - set(a)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only in Spark: {list(only_spark)[:3]}; only in DuckDB: {list(only_duck)[:3]}"
        )
