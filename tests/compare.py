"""Order-free comparison of query results, with a tolerance for doubles."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("collections", "codebooks", "point_vectors", "wide_points", "vector_feed",
          "point_classes", "label_store")


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return float(f"{f:.{digits}g}")
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return [tuple(r) for r in rel.fetchall()]


def mismatch(got: list[tuple], want: list[tuple], digits: int = 9) -> str | None:
    """None when both hold the same rows; otherwise a short description."""
    if len(got) != len(want):
        return f"row counts differ: got {len(got)}, want {len(want)}"
    a = Counter(tuple(_canon(v, digits) for v in r) for r in got)
    b = Counter(tuple(_canon(v, digits) for v in r) for r in want)
    if a == b:
        return None
    extra, missing = a - b, b - a
    # Rows that differ only in the last digits of a double still count as equal.
    loose_a = Counter(tuple(_canon(v, digits - 3) for v in r) for r in extra.elements())
    loose_b = Counter(tuple(_canon(v, digits - 3) for v in r) for r in missing.elements())
    if loose_a == loose_b:
        return None
    return (f"{sum(extra.values())} rows differ; e.g. got {list(extra)[:3]} "
            f"want {list(missing)[:3]}")
