"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SQL_DIR = Path(__file__).resolve().parent.parent / "rarewatch" / "plans" / "sql"


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalised_spark(df: DataFrame, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def normalised_duck(con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(v, digits) for v in r) for r in res.fetchall()), key=_key)


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> None:
    cols, expected = normalised_duck(con, sql, digits)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = normalised_spark(df, digits)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
