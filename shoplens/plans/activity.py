"""Activity weighted by a user's cart and purchase rows.

By definition every event is paired with every cart or purchase row of the same
user. The same numbers come from weighting each row by the user's cart-and-purchase
count w(u): aggregate rows per user first, join the per-user weights, then sum.
Nothing grows with the square of a heavy user's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.schema import CART, PURCHASE


def buyer_weights(enriched: DataFrame) -> DataFrame:
    """w(u): number of the user's cart and purchase rows, for users with at least one."""
    return (
        enriched.filter(F.col("event_type").isin(CART, PURCHASE))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_w"))
    )


def _weighted_sum(enriched: DataFrame, key: str) -> DataFrame:
    rows = enriched.groupBy(key, "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        rows.join(buyer_weights(enriched), "user_id")
        .groupBy(key)
        .agg(F.sum(F.col("_n") * F.col("_w")).cast("bigint").alias("count"))
    )


def buyer_activity_counts(enriched: DataFrame) -> DataFrame:
    """Per event type: rows of buying users, each weighted by the user's w(u)."""
    return _weighted_sum(enriched, "event_type")


def activity_per_session_training(enriched: DataFrame) -> DataFrame:
    """Per session: its rows times the user's w(u), as the training features count them."""
    return _weighted_sum(enriched, "user_session")


def activity_per_session_scoring(events: DataFrame) -> DataFrame:
    """Per session: its cart and purchase rows, as the scoring application counts them."""
    return (
        events.filter(F.col("event_type").isin(CART, PURCHASE))
        .groupBy("user_session")
        .agg(F.count(F.lit(1)).alias("count"))
    )
