"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ["crawl_items", "raw_places", "clean_places", "indicator_pages", "indicator_obs",
          "hdi_file", "customer", "orders", "nation"]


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
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return json.dumps({k: _norm(x, digits) for k, x in v.items()}, sort_keys=True)
    if hasattr(v, "asDict"):
        return json.dumps({k: _norm(x, digits) for k, x in v.asDict().items()}, sort_keys=True)
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x, digits) for x in v])
    return v


def spark_rows(df, digits: int = 12) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def duck_rows(con, sql: str, digits: int = 12) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in con.execute(sql).fetchall())


def _close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b))
    return a == b


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else "", v if isinstance(v, float) else 0.0)
                 for v in row)


def _same_within_tolerance(got: Counter, want: Counter) -> bool:
    a = sorted(got.elements(), key=_sort_key)
    b = sorted(want.elements(), key=_sort_key)
    return len(a) == len(b) and all(
        len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(a, b))


def assert_same(df, con, sql: str, digits: int = 12) -> None:
    got, want = spark_rows(df, digits), duck_rows(con, sql, digits)
    if got != want and not _same_within_tolerance(got, want):
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())}, sql {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}")
