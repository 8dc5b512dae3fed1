"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import duckdb
import pandas as pd
from pyspark.sql import functions as F

TABLES = ["sensor_readings", "log_lines", "change_rows", "append_rows", "json_rows", "long_values"]
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def connect(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{base_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    return connect(base_dir).execute(sql).df()


def _norm_value(v) -> tuple:
    """A value with its kind. Integers stay exact, and null is not NaN."""
    if v is None:
        return ("null",)
    if isinstance(v, Decimal):
        v = int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("i", int(v)) if v.is_integer() and abs(v) < 2**53 else ("f", v)
    if isinstance(v, (bool, int)):
        return ("i", int(v))
    if isinstance(v, datetime):
        v = v.astimezone(timezone.utc) if v.tzinfo else v.replace(tzinfo=timezone.utc)
        return ("t", (v - EPOCH) // timedelta(microseconds=1))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    return ("s", str(v))


def _sort_key(row: tuple) -> str:
    return repr(tuple((x[0], float(f"{x[1]:.7g}")) if x[0] == "f" else x for x in row))


def _sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(map(_norm_value, r)) for r in rows), key=_sort_key)


def assert_same_rows(spark_df, base_dir: str, sql: str, float_tol: float = 1e-6) -> int:
    """Assert the Spark result equals the DuckDB result as a multiset of rows."""
    # Timestamps are read as microseconds, whatever the machine's own time zone is.
    plain = spark_df.select(*[F.col(c).cast("timestamp_ntz").alias(c) if kind == "timestamp" else F.col(c)
                              for c, kind in spark_df.dtypes])
    want = connect(base_dir).execute(sql)
    assert plain.columns == [d[0] for d in want.description]
    g, w = _sorted_rows(plain.collect()), _sorted_rows(want.fetchall())
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, float_tol)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return len(g)


def _close(a: tuple, b: tuple, tol: float) -> bool:
    for x, y in zip(a, b):
        if x == y:
            continue
        if x[0] == "f" and y[0] in ("f", "i"):
            if abs(x[1] - y[1]) <= tol * max(1.0, abs(y[1])):
                continue
        if x[0] == "i" and y[0] == "f" and abs(x[1] - y[1]) <= tol * max(1.0, abs(y[1])):
            continue
        return False
    return True
