"""Multiset comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", (v - EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.{digits}g}")
    return v


def spark_rows(df: DataFrame, digits: int = 10) -> Counter:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    ts_idx = [i for i, f in enumerate(df.schema.fields)
              if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]
    out = Counter()
    for r in rows:
        vals = list(r)
        for i in ts_idx:
            vals[i] = None if vals[i] is None else ("ts", vals[i])
        out[tuple(_norm(v, digits) if not (isinstance(v, tuple)) else v for v in vals)] += 1
    return out


def duck_rows(con, sql: str, digits: int = 10) -> Counter:
    out = Counter()
    for r in con.execute(sql).fetchall():
        out[tuple(_norm(v, digits) for v in r)] += 1
    return out


def assert_same(df: DataFrame, base: str, sql: str, digits: int = 10) -> None:
    got = spark_rows(df, digits)
    want = duck_rows(duck(base), sql, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
