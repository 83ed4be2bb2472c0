"""Cleaning and enrichment every analysis starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import category_of, day_text, hour_text, product_of
from shoplens.schema import EMPTY, EVENT_COLUMNS


def fill_empty(df: DataFrame) -> DataFrame:
    """Replace a null category code or brand with the marker 'empty'."""
    return df.withColumns(
        {
            "category_code": F.coalesce(F.col("category_code"), F.lit(EMPTY)),
            "brand": F.coalesce(F.col("brand"), F.lit(EMPTY)),
        }
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Drop rows without an event type and mark missing codes and brands as 'empty'.

    Repeated rows stay; no other value is changed.
    """
    return fill_empty(events.filter(F.col("event_type").isNotNull()).select(*EVENT_COLUMNS))


def add_names(df: DataFrame) -> DataFrame:
    """Add the top-level ``category`` and the ``product`` name derived from the code."""
    return df.withColumns({"category": category_of(), "product": product_of()})


def enriched_events(events: DataFrame) -> DataFrame:
    """Clean events with category, product, two-digit Day and Hour; the code column dropped."""
    return (
        add_names(clean_events(events))
        .withColumns({"Day": day_text(), "Hour": hour_text()})
        .drop("category_code")
    )
