"""Compare a Spark result with the same question asked of DuckDB.

The feeds are registered in DuckDB as views named after their tables; the
two results are compared as multisets of rows, with a tolerance for
floating-point sums.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

FEEDS = ("purchase_rows", "customer_rows", "profile_lines", "web_orders", "customer", "nation", "lineitem", "orders", "part")


def duck(feeds_dir: str):
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feeds_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(feeds_dir: str, sql: str):
    return [tuple(_norm(v) for v in r) for r in duck(feeds_dir).execute(sql).fetchall()]


def assert_same_rows(got, want, label=""):
    g, w = Counter(got), Counter(want)
    if g == w:
        return
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    raise AssertionError(f"{label}: {len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}")
