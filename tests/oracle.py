"""Compare a Spark result with rows computed by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ["rx_prescriber_drug", "rx_landing_lines", "rx_landing_files", "hospital_measure_feed"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "is_integer") and not isinstance(v, (int, float)):
        return float(f"{float(v):.{digits}g}")
    return v


def normalise(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, con, sql: str, digits: int = 10) -> None:
    got = normalise(spark_rows(spark_df), digits)
    want = normalise(duck_rows(con, sql), digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
