"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["purchase_lines", "product_master", "customer_master", "upload_rows"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``data_dir`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.3f}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b and a.time() == dt.time(0)
    return a == b


def mismatches(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two result multisets (rows as tuples), at most ``limit``."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    out = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            out.append(f"spark {x}\n   sql {y}")
            if len(out) >= limit:
                break
    return out
