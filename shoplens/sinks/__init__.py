"""Writers for exported tables: CSV folders with a header, Parquet folders, saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Timestamp layout of written CSV files: the export layout with microseconds kept
# ("2024-10-01 07:12:55.123456 UTC" in a UTC session).
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS z"

# With these, text comes back as it was: spaces, quotes, line breaks, empty text and null.
CSV_OPTIONS = {
    "header": True,
    "timestampFormat": CSV_TIME_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
    "nullValue": "\\N",
}
# Quoted line breaks keep a CSV file from being split, so files are kept small.
CSV_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as a CSV folder with a header; fails if ``path`` exists.

    ``single_file`` merges the output into one part file, keeping the row order of
    a sorted ``df``; use it only for bounded outputs such as samples.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS).option("maxRecordsPerFile", 0 if single_file else CSV_ROWS_PER_FILE).csv(path)
    return path


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv`, value for value."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", True).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet folder; fails if ``path`` exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
