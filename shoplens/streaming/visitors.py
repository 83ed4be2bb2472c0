"""Distinct visitors of any period, from one small summary per day and batch of events.

Summaries are mergeable sketches: those of several days or batches unite into the summary of
all their visitors, in which nobody counts twice. New events only add new summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.streaming.sinks import write_batch

# 2**14 registers of one byte a sketch: a standard error of about 0.8 %.
PRECISION = 14


def add_summaries(events: DataFrame, batch_id: int, path: str) -> None:
    """Summarise one batch of events day by day; a replayed batch replaces its summaries."""
    typed = events.filter(F.col("event_type").isNotNull())
    sketches = typed.groupBy(F.to_date("event_time").alias("day")).agg(F.hll_sketch_agg("user_id", F.lit(PRECISION)).alias("visitors"))
    write_batch(sketches, batch_id, path)


def start_summaries(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Keep the summaries at ``path`` up to date while ``stream`` arrives; returns the ``StreamingQuery``."""
    writer = stream.writeStream.foreachBatch(lambda rows, batch: add_summaries(rows, batch, path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def visitors_by_period(summaries: DataFrame) -> DataFrame:
    """Estimated distinct visitors from every day to every later one, single days included.

    A period is the one that ends a day earlier united with one more day, so that each takes
    one step. Days are few however long the log is.
    """
    days = summaries.groupBy("day").agg(F.hll_union_agg("visitors").alias("visitors"))
    known = F.array(*[F.lit(r.day) for r in days.select("day").collect()]).cast("array<date>")
    starts = days.select("day", "visitors", F.explode(F.filter(known, lambda d: d <= F.col("day"))).alias("first_day"))
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    united = starts.withColumn("united", F.hll_union_agg("visitors").over(so_far))
    return united.select("first_day", F.col("day").alias("last_day"), F.hll_sketch_estimate("united").alias("visitors"))
