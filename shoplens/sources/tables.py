"""Load event tables from Parquet or CSV with declared schemas (no inference pass)."""

from __future__ import annotations

import csv
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplens.schema import EVENT_SCHEMA, SCORING_SCHEMA, TABLE_SCHEMAS

# Layout of event_time in the shop's CSV exports; fractional seconds are optional.
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS] z"
HEADER_READERS = 16


def table_path(base_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables.

    Tables with a known layout are read with their declared schema, so no file footer
    is opened to infer it and a file of another layout fails at once.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files at ``path`` by their own header. Only each file's first line is read; empty files are left out."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def header(uri: str) -> tuple[str, tuple[str, ...]]:
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        stream = file.getFileSystem(conf).open(file)
        try:
            codec = codecs.getCodec(file)
            opened = codec.createInputStream(stream) if codec else stream
            line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(opened, "UTF-8")).readLine()
        finally:
            stream.close()
        return file.toString(), tuple(next(csv.reader([(line or "").lstrip("\ufeff")]), ()))

    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        for file, columns in pool.map(header, sorted(spark.read.text(path).inputFiles())):
            if columns:
                found.setdefault(columns, []).append(file)
    return found


def read_events_csv(spark: SparkSession, path: str, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Read exported event CSV files with a header, using the declared schema.

    Files of one folder may have different headers: columns are found by name in each file,
    and one that only some files have is null in the others. A leftover pandas index column
    (``Unnamed: 0`` or ``index``) is dropped. Times are read in the export layout
    'YYYY-MM-DD HH:MM:SS UTC'. Samples written by :func:`shoplens.sinks.write_csv` are read as well.
    """
    groups = [_read_alike(spark, files, list(header), schema) for header, files in _files_by_header(spark, path).items()]
    if not groups:
        return spark.createDataFrame([], schema)
    rows = groups[0]
    for more in groups[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    return rows.select(*[c for c in schema.fieldNames() if c in rows.columns])


def _read_alike(spark: SparkSession, files: list[str], header: list[str], schema: StructType) -> DataFrame:
    """The rows of CSV files that all have this header."""
    extra = [c for c in header if c not in schema.fieldNames()]
    fields = {f.name: f for f in schema.fields}
    read_schema = StructType([fields.get(c, StructField(c, StringType())) for c in header])
    df = (
        spark.read.option("header", True)
        .option("timestampFormat", EXPORT_TIME_FORMAT)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("nullValue", "\\N")  # as written by write_csv; fields left empty are null too
        .option("enforceSchema", False)  # a file with another header is an error, not a silent shift
        .schema(read_schema)
        .csv(files)
    )
    return df.drop(*extra)


def read_events(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Read an event log stored as Parquet or as exported CSV."""
    if fmt == "csv":
        return read_events_csv(spark, path, schema)
    return spark.read.parquet(path)


def read_scoring_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an uploaded scoring file (events plus the for_prediction flag)."""
    return read_events_csv(spark, path, SCORING_SCHEMA)


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add the file path and the row's index inside its Parquet file.

    Together they give the order in which rows were stored, which Spark's split
    planning does not keep on its own.
    """
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def read_stream(
    spark: SparkSession, path: str, files_per_trigger: int = 64, schema: StructType | str | None = None
) -> DataFrame:
    """A Parquet table as a file stream, ``files_per_trigger`` files per micro-batch.

    A table folder is streamed as is; a single Parquet file is streamed by watching
    its folder for that file name only. Pass ``schema`` when the folder may still be
    empty (for events, :data:`shoplens.schema.EVENT_SCHEMA`); otherwise it is read
    from the files present.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
