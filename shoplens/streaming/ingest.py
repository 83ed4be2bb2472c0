"""Continuous ingest of delivered export files into the typed event table.

Each micro-batch of export lines is made distinct per (file, line), stripped of lines
that earlier batches wrote, parsed, and written as partitions of the same batch id:
typed rows, quarantined lines, and the header lines that say how a file is laid out.
Which batches hold lines of a file is written down too, so a batch is compared with those
batches only, and a new file with none. Lines that arrive before their file's header are
put aside once, and join the batch that brings the header. A restart
replays an unfinished batch with the same id and replaces its partitions, so nothing is
lost or doubled, however the lines of a file are spread over batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException
from pyspark.sql import functions as F

from shoplens.sources.event_lines import LINE_COLUMNS, TYPED_COLUMNS, classify_lines, distinct_lines, lines_from_files
from shoplens.schema import EVENT_SCHEMA, LINE_SCHEMA
from shoplens.streaming.sinks import BATCH, read_batches, write_batch

# Typed rows of the ingested event table: the line's key, then the nine event columns.
TYPED_SCHEMA = StructType(LINE_SCHEMA.fields[:2] + EVENT_SCHEMA.fields)


@dataclass(frozen=True)
class IngestPaths:
    """Folders of the typed event table, the quarantine and the manifest of header lines."""

    events: str
    rejects: str
    manifest: str

    @classmethod
    def under(cls, root: str) -> IngestPaths:
        root = root.rstrip("/")
        return cls(f"{root}/events", f"{root}/rejects", f"{root}/manifest")

    @property
    def waiting(self) -> str:
        return f"{self.manifest}-waiting"

    @property
    def files(self) -> str:
        return f"{self.manifest}-files"


def ingest_batch(lines: DataFrame, batch_id: int, paths: IngestPaths) -> None:
    """Ingest one micro-batch of export lines (the ``foreachBatch`` body).

    The batch's new distinct lines are kept (memory, then disk) for the three writes;
    counting their header rows sizes the per-file lookup before it is broadcast.
    """
    spark = lines.sparkSession
    lines = lines.select(*LINE_COLUMNS)
    waiting = read_batches(spark, paths.waiting, before=batch_id)
    if waiting is not None:
        headed = lines.filter(F.col("line_no") == 1).select("file_name")
        lines = lines.unionByName(waiting.select(*LINE_COLUMNS).join(headed, "file_name", "left_semi"))
    new = distinct_lines(lines)
    arrived = lines.select("file_name").distinct()
    earlier = read_batches(spark, paths.files, before=batch_id)
    batches = [] if earlier is None else [r[0] for r in earlier.join(arrived, "file_name", "left_semi").select(BATCH).distinct().collect()]
    for path in (paths.events, paths.rejects) if batches else ():
        done = read_batches(spark, path, before=batch_id)
        if done is not None:
            done = done.filter(F.col(BATCH).isin(batches)).select("file_name", "line_no")
            new = new.join(done, ["file_name", "line_no"], "left_anti")
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        headers = new.filter(F.col("line_no") == 1)
        seen = read_batches(spark, paths.manifest, before=batch_id)
        if seen is not None:
            seen = seen.select(*LINE_COLUMNS).join(arrived, "file_name", "left_semi")
            headers = distinct_lines(headers.unionByName(seen))
        ready = new.filter(F.col("line_no") != 1).join(headers.select("file_name"), "file_name", "left_semi")
        early = new.filter(F.col("line_no") != 1).join(headers.select("file_name"), "file_name", "left_anti")
        classified = classify_lines(ready.unionByName(headers), headers.count())
        write_batch(classified.filter(F.col("_good")).select(*TYPED_COLUMNS), batch_id, paths.events)
        write_batch(classified.filter(~F.col("_good")).select(*LINE_COLUMNS), batch_id, paths.rejects)
        write_batch(early, batch_id, paths.waiting)
        write_batch(new.filter(F.col("line_no") == 1), batch_id, paths.manifest)
        write_batch(new.select("file_name").distinct(), batch_id, paths.files)
    finally:
        new.unpersist()


def ingest_headless(spark: SparkSession, paths: IngestPaths) -> None:
    """Ingest the lines whose header never came, as lines of the standard layout.

    For runs that end: no further batch may follow.
    """
    lines = read_batches(spark, paths.waiting)
    if lines is None:
        return
    last = lines.agg(F.max(BATCH)).first()[0]
    lines = distinct_lines(lines)
    for path in (paths.events, paths.rejects):
        done = read_batches(spark, path)
        if done is not None:
            lines = lines.join(done.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
            last = max(last or 0, done.agg(F.max(BATCH)).first()[0] or 0)
    classified = classify_lines(lines.persist(StorageLevel.MEMORY_AND_DISK))
    write_batch(classified.filter(F.col("_good")).select(*TYPED_COLUMNS), (last or 0) + 1, paths.events)
    write_batch(classified.filter(~F.col("_good")).select(*LINE_COLUMNS), (last or 0) + 1, paths.rejects)


def start_ingest(lines_stream: DataFrame, paths: IngestPaths, checkpoint: str, available_now: bool = True):
    """Start the ingest query over a stream of export lines; returns the ``StreamingQuery``."""
    writer = (
        lines_stream.writeStream.foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, paths))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_csv_ingest(
    spark: SparkSession,
    landing: str,
    paths: IngestPaths,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int = 100,
):
    """Ingest raw CSV export files as they land in ``landing`` (any depth of folders).

    Files are read whole and split into numbered lines, named relative to ``landing``,
    then go through the same exactly-once batches as :func:`start_ingest`.
    """
    files = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(landing)
    )
    return start_ingest(lines_from_files(files, root=landing), paths, checkpoint, available_now)


def _written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows written under ``path`` with the declared schema, without the batch column.

    Empty when no batch has written anything yet.
    """
    full = StructType(schema.fields + [StructField(BATCH, LongType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException:
        df = spark.createDataFrame([], full)
    return df.drop(BATCH)


def ingested_events(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The typed event table written so far."""
    return _written(spark, paths.events, TYPED_SCHEMA)


def quarantined_lines(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The quarantined lines written so far."""
    return _written(spark, paths.rejects, LINE_SCHEMA)
