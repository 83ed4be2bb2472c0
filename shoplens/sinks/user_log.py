"""A copy of the event log arranged by shopper, so that a lookup opens only the files of its shoppers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shoplens.schema import EVENT_COLUMNS, EVENT_SCHEMA

# Folders the shoppers are dealt over. A lookup of one reads one of them.
GROUPS = 256


def write_by_user(events: DataFrame, path: str) -> str:
    """Write the log at ``path``, which must not exist yet, shopper by shopper.

    A group takes as many files as its rows need, so one very busy shopper fills files, not a task.
    """
    rows = events.select(*EVENT_COLUMNS).withColumn("user_group", F.pmod("user_id", F.lit(GROUPS)).cast("int"))
    rows.hint("rebalance", "user_group").sortWithinPartitions("user_group", "user_id").write.partitionBy("user_group").parquet(path)
    return path


def read_users(spark: SparkSession, path: str, user_ids: Iterable[int]) -> DataFrame:
    """All events of the given shoppers from a log written by :func:`write_by_user`."""
    ids = list(user_ids)
    rows = spark.read.schema(StructType(EVENT_SCHEMA.fields + [StructField("user_group", IntegerType())])).parquet(path)
    return rows.filter(F.col("user_group").isin([i % GROUPS for i in ids]) & F.col("user_id").isin(ids)).select(*EVENT_COLUMNS)
