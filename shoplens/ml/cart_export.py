"""Cart rows with their encoded features, for tools that train or score outside Spark.

The vocabulary is exact and is exported beside the rows, so any slot can be read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import weekday_of
from shoplens.ml.features import feature_vocabulary
from shoplens.operators.stored_order import broadcast_if_small
from shoplens.plans.prepare import enriched_events
from shoplens.schema import CART

# The one-hot vector's blocks, in order. Each has one spare place at its end for unseen values.
BLOCKS = ["category", "brand", "product", "event_type"]


def cart_rows(events: DataFrame) -> DataFrame:
    """Every cart row of a session, with the number of all rows of that session."""
    in_session = events.filter(F.col("user_session").isNotNull())
    sizes = in_session.groupBy("user_session").agg(F.count(F.lit(1)).alias("count"))
    return enriched_events(in_session.filter(F.col("event_type") == CART)).join(sizes, "user_session")


def vocabulary(rows: DataFrame) -> DataFrame:
    """(feature, value, frequency, index): most rows first, ties by text."""
    return feature_vocabulary(rows, BLOCKS)


def encoded(rows: DataFrame, words: DataFrame) -> DataFrame:
    """The rows with each value's index and ``slots``, the places of the ones in the one-hot vector."""
    sizes = {r.feature: r["count"] for r in words.groupBy("feature").count().collect()}
    slots, start = [], 0
    for c in BLOCKS:
        known = words.filter(F.col("feature") == c).select(F.col("value").alias(c), F.col("index").alias(f"{c}_idx"))
        rows = rows.join(broadcast_if_small(known, sizes.get(c, 0)), c)
        slots.append(F.col(f"{c}_idx") + F.lit(start))
        start += sizes.get(c, 0) + 1
    return rows.select(
        "user_id", "user_session", "product_id", "event_time", "price", "count", weekday_of().alias("week"),
        *[f"{c}_idx" for c in BLOCKS], F.array(*slots).alias("slots"),
    )
