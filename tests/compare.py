"""Order-insensitive comparison of query results with exact decimals."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "order_snapshot", "snapshot_feed", "so_header", "so_line", "customer_master", "item_master", "control_totals",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (np.integer, int)):
        return format(Decimal(int(v)).normalize(), "f")
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, (float, np.floating)):
        return "0" if v == 0 else f"{float(v):.9g}"
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat()
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows) -> list[tuple]:
    """Normalized, sorted tuples from Spark Rows or DuckDB fetchall() tuples."""
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def diff_rows(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only {len(list((ca - cb).elements()))}: {only_a}\nsql-only {len(list((cb - ca).elements()))}: {only_b}"
