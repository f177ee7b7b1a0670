"""Helpers that compare a Spark result with reference SQL run on DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "bat_listings", "cnb_listings", "live_auctions", "listing_pages", "sitemaps", "index_pages", "social_rules",
    "make_origins",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{base}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q").fetchall()
    return [tuple(_norm(v) for v in r) for r in res]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def same_rows(got, want, rel=1e-6, abs_=1e-6):
    """Multisets of rows equal, floats within tolerance.  Returns a message or None."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{a} != {b}"
                    continue
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                    return f"{a} != {b}"
            elif x != y:
                return f"{a} != {b}"
    return None
