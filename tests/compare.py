"""Helpers that compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def normalise(rows, places: int = 6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df, columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def assert_same(df, con, sql: str, places: int = 6):
    columns = df.columns
    expected = con.execute(sql).fetchall()
    got = spark_rows(df, columns)
    a, b = normalise(got, places), normalise(expected, places)
    if a != b:
        only_spark = [r for r in a if r not in b][:5]
        only_sql = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{len(a)} spark rows vs {len(b)} SQL rows; spark only: {only_spark}; SQL only: {only_sql}"
        )
