"""Comparing query results from Spark with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

TABLES = ["rides", "zone_features", "films", "film_ratings", "appliance_reviews", "appliance_meta", "venues"]


def duckdb_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    from pyspark.sql import Row

    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    return v


def _key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, round(v, 4))
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))
    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) and math.isnan(b):
                return True
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Human-readable differences between two row multisets (empty when equal)."""
    a = sorted((tuple(norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(norm(v) for v in r) for r in duck_rows), key=_key)
    out = []
    if len(a) != len(b):
        out.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if not _close(x, y):
            out.append(f"spark {x}\n      duck  {y}")
            if len(out) >= limit:
                break
    return out
