"""Live counters over a stream of shop events.

Each function takes a streaming ``DataFrame`` of events and returns the streaming
aggregate; :func:`run_to_sink` runs it in update mode into an update log, and the
final values are the newest row per key. Every row counts, however late it arrives. Pass
``lateness`` to let state older than that behind the newest event expire, where rows
later still may be dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.counting import type_counts
from shoplens.schema import CART, FUNNEL_STAGES, PURCHASE
from shoplens.streaming.sinks import update_sink, write_batch

APPROX_RSD = 0.01


def _bounded(stream: DataFrame, lateness: str | None) -> DataFrame:
    return stream.withWatermark("event_time", lateness) if lateness else stream


def funnel_counts(stream: DataFrame) -> DataFrame:
    """Running row counts of the three funnel types (three keys of state)."""
    return (
        stream.filter(F.col("event_type").isin(*FUNNEL_STAGES))
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def hourly_counts(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """View, cart and purchase counts per one-hour event-time window."""
    return (
        _bounded(stream.filter(F.col("event_type").isin(*FUNNEL_STAGES)), lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(*type_counts(FUNNEL_STAGES))
        .select(F.col("window.start").alias("window_start"), "view_count", "cart_count", "purchase_count")
    )


def session_activity(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Running cart and purchase rows per session and event-time day.

    Keying by the day window lets the watermark expire state of past days, so the
    state store holds a few days of sessions instead of every session ever seen.
    A session's count is the sum over its day windows (see :func:`session_totals`);
    null sessions form one group.
    """
    return (
        _bounded(stream.filter(F.col("event_type").isin(CART, PURCHASE)), lateness)
        .groupBy("user_session", F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select("user_session", F.col("window.start").alias("window_start"), "count")
    )


def session_totals(latest: DataFrame) -> DataFrame:
    """Per session, the sum of its latest per-day counts."""
    return latest.groupBy("user_session").agg(F.sum("count").cast("bigint").alias("count"))


def daily_visitors(stream: DataFrame, lateness: str | None = None, rsd: float = APPROX_RSD) -> DataFrame:
    """Sketch estimate of distinct users per UTC day window."""
    return (
        _bounded(stream.filter(F.col("event_type").isNotNull()), lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("visitors"))
        .select(F.to_date(F.col("window.start")).alias("day"), "visitors")
    )


def start_partial_counts(
    stream: DataFrame, count: Callable[[DataFrame], DataFrame], path: str, checkpoint: str, available_now: bool = True
):
    """Count each micro-batch by itself and keep its counts at ``path``; returns the ``StreamingQuery``.

    Nothing is held between batches, however many keys there are or how late a row comes. The
    counts of a key are summed on reading, and a replayed batch replaces its own.
    """
    writer = stream.writeStream.foreachBatch(lambda rows, batch: write_batch(count(rows), batch, path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_sink(aggregate: DataFrame, path: str, checkpoint: str, output_mode: str = "update", available_now: bool = True):
    """Run a streaming result into an update log at ``path``; returns the ``StreamingQuery``."""
    writer = (
        aggregate.writeStream.outputMode(output_mode)
        .foreachBatch(update_sink(path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
