"""Test helpers: the test-data folder and comparison of Spark results with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


TABLES = [
    "customer_base", "purchase_transaction", "province_ref", "forename_ref", "people",
    "member_feed_a", "member_feed_b", "station_readings", "customer_orders", "book_lines",
    "call_records",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.4g}"))
        else:
            out.append((2, repr(v)))
    return out


def assert_same_rows(spark_rows, sql_rows, rel=1e-9, abs_tol=1e-6):
    """Equal multisets of rows; floats compared with a tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    b = sorted([tuple(_norm(v) for v in r) for r in sql_rows], key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, (float, int)) and not isinstance(w, bool):
                assert math.isclose(u, float(w), rel_tol=rel, abs_tol=abs_tol), (x, y)
            else:
                assert u == w, (x, y)
