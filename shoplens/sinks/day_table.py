"""Tables that are added to again and again without ever holding a row twice.

The table itself is the record of what it holds: new rows are compared with the stored rows
of their own days, and only those it lacks are appended. No list of keys grows in memory, a
row may arrive any number of days late, and a run that was cut off is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from shoplens.operators.stored_order import broadcast_if_small

DAY = "day"
PRINTS = ["_print_a", "_print_b"]
FILE_ROWS = 1_000_000  # of a day, written together


def read_days(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table's rows with their ``day``; no rows where it has not been written yet."""
    full = StructType(schema.fields + [StructField(DAY, DateType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def _fingerprint(columns: list[str]) -> dict[str, Column]:
    """128 bits that tell rows apart by all columns; which columns are null counts, as a hash passes nulls over."""
    nulls = [F.col(c).isNull() for c in columns]
    return {name: F.xxhash64(F.lit(seed), *columns, *nulls) for seed, name in enumerate(PRINTS)}


def distinct_by_day(rows: DataFrame, sizes: dict[dt.date | None, int]) -> DataFrame:
    """Distinct rows, laid out for writing by one shuffle; ``rows`` have their fingerprint, ``sizes`` the rows of each day.

    A day gets as many files as its rows need, however uneven the days are. Copies of a row
    have one fingerprint, so they meet in the same part of their day.
    """
    parts = F.lit(1)
    for day, n in sizes.items():
        if n > FILE_ROWS:
            parts = F.when(F.col(DAY).eqNullSafe(F.lit(day)), -(-n // FILE_ROWS)).otherwise(parts)
    return rows.withColumn("_part", F.pmod(PRINTS[0], parts)).drop(*PRINTS).repartition(DAY, "_part").distinct().drop("_part")


def add_missing(rows: DataFrame, path: str, time: str = "event_time") -> None:
    """Append the distinct rows that the table at ``path`` lacks, each to the UTC day of ``time``.

    Rows are equal when all columns are, null equal to null. Stored days without new rows
    are neither read nor written; when nothing is new, no file changes. Whole rows are
    shuffled once, to where their day is written; stored ones only as fingerprints.
    """
    dated = rows.withColumn(DAY, F.to_date(time))
    sizes = {day: n for day, n in dated.groupBy(DAY).count().collect()}
    held = read_days(rows.sparkSession, path, rows.schema)
    held = held.filter(F.col(DAY).isin([d for d in sizes if d]) | (F.col(DAY).isNull() if None in sizes else F.lit(False)))
    new = dated.withColumns(_fingerprint(rows.columns))
    again = None
    if not held.isEmpty():
        again = new.select(*PRINTS).join(held.select(*[c.alias(n) for n, c in _fingerprint(rows.columns).items()]), PRINTS, "left_semi").persist()
        new = new.join(broadcast_if_small(again, again.count()), PRINTS, "left_anti")
    (
        distinct_by_day(new, sizes)
        .write.mode("append")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        .partitionBy(DAY)
        .parquet(path)
    )
    if again is not None:
        again.unpersist()
