"""Shared helpers for the test suite: result normalisation and DuckDB runs."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

SOURCE_TABLES = ("txn_raw", "customer_updates", "customer_dim", "product_ref", "lineitem", "orders", "events")


def data_dir() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 test tables."""
    return Path(os.environ["TEST_DATA_DIR"])


def norm_value(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def norm_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(norm_value(v, digits) for v in r) for r in rows)


def duckdb_rows(sql: str, folder: str | Path):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        p = Path(folder) / f"{name}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def diff_summary(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
