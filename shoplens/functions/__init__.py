"""Column expressions: native Spark replacements for per-row rules."""

from shoplens.functions.columns import (
    category_of,
    day_text,
    hour_text,
    miss_rate,
    product_of,
    purchase_label,
    share_percent,
    weekday_of,
)

__all__ = [
    "category_of",
    "day_text",
    "hour_text",
    "miss_rate",
    "product_of",
    "purchase_label",
    "share_percent",
    "weekday_of",
]
