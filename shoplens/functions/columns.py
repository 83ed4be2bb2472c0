"""Native column expressions for the derived event fields.

All of them stay inside whole-stage code generation; none ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from shoplens.schema import EMPTY, PURCHASE, UNKNOWN


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _named_or_fallback(part: Column, code: Column, brand: Column) -> Column:
    """Use the code's part; a missing code falls back to the brand, then to 'unknown'."""
    missing_code = code.isNull() | (code == F.lit(EMPTY))
    missing_brand = brand.isNull() | (brand == F.lit(EMPTY))
    return (
        F.when(~missing_code, part)
        .when(~missing_brand, brand)
        .otherwise(F.lit(UNKNOWN))
    )


def category_of(code: str | Column = "category_code", brand: str | Column = "brand") -> Column:
    """Top-level category: the text before the first '.', else the brand, else 'unknown'."""
    code, brand = _as_col(code), _as_col(brand)
    return _named_or_fallback(F.substring_index(code, ".", 1), code, brand)


def product_of(code: str | Column = "category_code", brand: str | Column = "brand") -> Column:
    """Product name: the text after the last '.', else the brand, else 'unknown'."""
    code, brand = _as_col(code), _as_col(brand)
    return _named_or_fallback(F.substring_index(code, ".", -1), code, brand)


def day_text(ts: str | Column = "event_time") -> Column:
    """Two-digit day of month in the session time zone (UTC for shoplens jobs)."""
    return F.date_format(_as_col(ts), "dd")


def hour_text(ts: str | Column = "event_time") -> Column:
    """Two-digit hour of day in the session time zone."""
    return F.date_format(_as_col(ts), "HH")


def weekday_of(ts: str | Column = "event_time") -> Column:
    """Weekday number, 0 = Monday to 6 = Sunday."""
    return F.weekday(_as_col(ts))


def purchase_label(event_type: str | Column = "event_type") -> Column:
    """1 for a purchase row, 0 for anything else including a null type."""
    return F.coalesce((_as_col(event_type) == F.lit(PURCHASE)).cast("int"), F.lit(0))


def miss_rate(purchases: str | Column, carts: str | Column) -> Column:
    """Cart abandonment percent: (1 - purchases / carts) * 100; null when either is null or carts is 0."""
    return (F.lit(1.0) - F.try_divide(_as_col(purchases).cast("double"), _as_col(carts).cast("double"))) * F.lit(100.0)


def share_percent(value: str | Column) -> Column:
    """Each row's percent of the column total over the whole (small, final) result."""
    v = _as_col(value)
    return F.lit(100.0) * v / F.sum(v).over(Window.partitionBy())
