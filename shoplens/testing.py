"""Helpers to compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime
import math

import pandas as pd

# Tables a statement may read, each registered as a DuckDB view of its Parquet file.
TABLES = ["shop_events", "event_lines", "cart_requests", "held_out_purchases"]


def duckdb_frame(sql: str, base_dir: str, time_zone: str = "UTC") -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the folder's tables registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir.rstrip('/')}/{name}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    """A comparable form: None for all nulls, floats rounded, times as naive UTC text."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, list) or getattr(v, "ndim", 0):
        return tuple(map(_norm_value, v))
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalised_rows(frame: pd.DataFrame) -> list[tuple]:
    """Rows as tuples of comparable values, sorted, floats rounded to 6 places."""
    rows = [tuple(_norm_value(v) for v in row) for row in frame.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def frames_match(spark_frame: pd.DataFrame, duck_frame: pd.DataFrame) -> tuple[bool, str]:
    """Whether two frames hold the same columns and the same multiset of rows."""
    if list(spark_frame.columns) != list(duck_frame.columns):
        return False, f"columns differ: {list(spark_frame.columns)} vs {list(duck_frame.columns)}"
    a, b = normalised_rows(spark_frame), normalised_rows(duck_frame)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first differing row: {x} vs {y}"
    return True, f"{len(a)} rows match"
