"""Row counts that also work on pre-aggregated input.

Plans count rows with these helpers. On raw events a row counts 1; on a
pre-aggregated frame carrying a ``_rows`` column (see :func:`pre_aggregate`) each
row counts its ``_rows``. A report can therefore scan the event log once, reduce it
to a compact aggregate, and derive every count from that aggregate exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column holding how many raw rows a pre-aggregated row stands for.
ROWS = "_rows"


def _weight(df: DataFrame | None) -> Column | None:
    return F.col(ROWS) if df is not None and ROWS in df.columns else None


def row_count(df: DataFrame | None = None) -> Column:
    """Number of (raw) rows in a group, as a bigint."""
    w = _weight(df)
    return F.count(F.lit(1)) if w is None else F.sum(w).cast("bigint")


def type_count(event_type: str, df: DataFrame | None = None, column: str = "event_type") -> Column:
    """Number of (raw) rows whose event type equals ``event_type`` (0 when none)."""
    w = _weight(df)
    match = F.col(column) == F.lit(event_type)
    if w is None:
        return F.count_if(match).cast("bigint")
    return F.coalesce(F.sum(F.when(match, w)), F.lit(0)).cast("bigint")


def type_counts(types: Sequence[str], suffix: str = "_count", df: DataFrame | None = None, column: str = "event_type") -> list[Column]:
    """One conditional count per type, named '<type><suffix>'."""
    return [type_count(t, df, column).alias(f"{t}{suffix}") for t in types]


def pre_aggregate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce rows to one per distinct key tuple with its row count in ``_rows``."""
    return df.groupBy(*keys).agg(row_count(df).alias(ROWS))
