"""Drop re-sent copies from an event stream by comparing each batch with the stored days it touches.

The stream keeps no state: the written table is the memory of what has been seen. A copy is
found however late it comes, and a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.schema import EVENT_COLUMNS
from shoplens.sinks.day_table import add_missing


def start_dedup(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Keep the event table at ``path`` free of copies while ``stream`` arrives; returns the ``StreamingQuery``."""
    writer = stream.select(*EVENT_COLUMNS).writeStream.foreachBatch(lambda rows, _: add_missing(rows, path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
