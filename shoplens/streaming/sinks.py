"""Idempotent micro-batch sinks and readers of their latest state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, replacing a replayed batch."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """All rows written so far (optionally only of batches before ``before``); None if nothing yet."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    return df if before is None else df.filter(F.col(BATCH) < F.lit(before))


def latest_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key in an update-mode log (highest batch id wins)."""
    values = [c for c in updates.columns if c not in set(keys) | {BATCH}]
    newest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return updates.groupBy(*keys).agg(newest).select(*keys, "_v.*")


def update_sink(path: str):
    """A ``foreachBatch`` function appending each batch's updated rows to ``path``."""

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, batch_id, path)

    return sink
