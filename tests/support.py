"""Helpers shared by the tests: DuckDB views over the test tables and multiset comparison."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime

import duckdb

RAW_TABLES = ("listing_snapshots", "calendar_snapshots", "neighbourhood_lists", "snapshot_manifest", "landed_files")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, columns=None):
    a, b = as_multiset(spark_rows), as_multiset(duck_rows)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"results differ ({sum(a.values())} vs {sum(b.values())} rows)\nonly spark: {only_a}\nonly sql: {only_b}")
