"""Streaming jobs: export-file ingest and live counters, each run until caught up.

Every job starts its streaming query with an ``availableNow`` trigger (process all
data present, in micro-batches, then stop), under a new checkpoint folder below the
session's shared folder, and returns the final state read back from its sink. Run
with a processing-time trigger and a fixed checkpoint, the same queries keep the
results current as files arrive and resume after a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.plans.metrics import funnel_from_counts
from shoplens.schema import EVENT_COLUMNS, EVENT_SCHEMA, TABLE_SCHEMAS
from shoplens.session import run_dir, use_utc
from shoplens.sinks.day_table import read_days
from shoplens.sources.tables import read_stream, table_path
from shoplens.streaming import counters, visitors
from shoplens.streaming.dedup import start_dedup
from shoplens.streaming.ingest import IngestPaths, ingest_headless, ingested_events, quarantined_lines, start_ingest
from shoplens.streaming.sinks import BATCH, latest_per_key, read_batches
from shoplens.streaming.visitors import start_summaries

# Files read per micro-batch, in arrival order. Each batch pays a fixed cost (planning,
# state-store commits), so batches take many files.
FILES_PER_TRIGGER = 64


def _stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_stream(spark, table_path(base_dir, name), FILES_PER_TRIGGER, TABLE_SCHEMAS.get(name))


def _ingest(spark: SparkSession, base_dir: str) -> IngestPaths:
    root = run_dir(spark, "ingest")
    paths = IngestPaths.under(root)
    start_ingest(_stream(spark, base_dir, "event_lines"), paths, f"{root}/_checkpoint").awaitTermination()
    ingest_headless(spark, paths)
    return paths


def ingest_event_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed events of the delivered export lines, each (file, line) once."""
    return ingested_events(spark, _ingest(spark, base_dir))


def event_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined export lines: non-empty data lines that do not parse."""
    return quarantined_lines(spark, _ingest(spark, base_dir))


def streaming_ingest_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed event table as the continuous ingest leaves it once caught up."""
    return ingested_events(spark, _ingest(spark, base_dir))


def _run(spark: SparkSession, aggregate: DataFrame, name: str, output_mode: str = "update") -> DataFrame:
    root = run_dir(spark, f"streams/{name}")
    query = counters.run_to_sink(aggregate, f"{root}/out", f"{root}/_checkpoint", output_mode)
    query.awaitTermination()
    out = read_batches(spark, f"{root}/out")
    if out is None:
        return spark.createDataFrame([], StructType(aggregate.schema.fields + [StructField(BATCH, LongType())]))
    return out


def _partial_counts(spark: SparkSession, base_dir: str, count: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """The counts of every micro-batch of the event stream, to be summed per key."""
    root, stream = run_dir(spark, f"streams/{name}"), _stream(spark, base_dir, "shop_events")
    counters.start_partial_counts(stream, count, f"{root}/counts", f"{root}/_checkpoint").awaitTermination()
    written = read_batches(spark, f"{root}/counts")
    return count(spark.createDataFrame([], stream.schema)) if written is None else written.drop(BATCH)


def streaming_event_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel counts kept by a running aggregate over the event stream."""
    updates = _run(spark, counters.funnel_counts(_stream(spark, base_dir, "shop_events")), "funnel")
    return funnel_from_counts(latest_per_key(updates, ["event_type"]))


def streaming_hourly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per event-time hour window, late rows included."""
    counts = _partial_counts(spark, base_dir, counters.hourly_counts, "hourly")
    return counts.groupBy("window_start").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("view_count", "cart_count", "purchase_count")])


def streaming_session_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart and purchase rows per session, kept up to date."""
    return counters.session_totals(_partial_counts(spark, base_dir, counters.session_activity, "sessions"))


def streaming_dedup_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event stream with exact repeats removed."""
    root = run_dir(spark, "streams/dedup")
    start_dedup(_stream(spark, base_dir, "shop_events"), f"{root}/events", f"{root}/_checkpoint").awaitTermination()
    return read_days(spark, f"{root}/events", EVENT_SCHEMA).select(*EVENT_COLUMNS)


def streaming_approx_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimate of distinct visitors per day, kept up to date."""
    updates = _run(spark, counters.daily_visitors(_stream(spark, base_dir, "shop_events")), "visitors")
    return latest_per_key(updates, ["day"])


def visitors_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct visitors of every period of days, answered from daily summaries."""
    root = run_dir(spark, "streams/visitor_summaries")
    start_summaries(_stream(spark, base_dir, "shop_events"), f"{root}/days", f"{root}/_checkpoint").awaitTermination()
    summaries = read_batches(spark, f"{root}/days")
    if summaries is None:
        return spark.createDataFrame([], "first_day date, last_day date, visitors bigint")
    return visitors.visitors_by_period(summaries)


# DuckDB statements of the final streaming results (the batch answers they converge to).
STREAMING_HOURLY_ACTIVITY_SQL = """
SELECT date_trunc('hour', timezone('UTC', event_time)) AS window_start,
       count(*) FILTER (WHERE event_type = 'view') AS view_count,
       count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM shop_events WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY 1"""

STREAMING_DEDUP_EVENTS_SQL = """
SELECT DISTINCT timezone('UTC', event_time) AS event_time, event_type, product_id, category_id, category_code,
       brand, price, user_id, user_session
FROM shop_events"""


# DuckDB statement of the export-line rules: typed good lines and quarantined bad lines.
EVENT_LINES_CLASSIFIED_CTE = r"""
lines AS (SELECT DISTINCT file_name, line_no, line FROM event_lines),
headers AS (SELECT file_name, starts_with(line, 'Unnamed: 0') AS indexed FROM lines WHERE line_no = 1),
data AS (
    SELECT l.file_name, l.line_no, l.line, regexp_replace(l.line, '\r+$', '') AS t, coalesce(h.indexed, false) AS indexed
    FROM lines l LEFT JOIN headers h USING (file_name)
    WHERE l.line_no <> 1
),
split AS (
    SELECT *, regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS a FROM data WHERE t <> ''
),
fields AS (
    SELECT file_name, line_no, line,
           array_to_string(a, ',') = t AND len(a) = CASE WHEN indexed THEN 10 ELSE 9 END AS shaped,
           list_transform(CASE WHEN indexed THEN a[2:] ELSE a END,
                          lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:len(x) - 1], '""', '"') ELSE x END) AS v
    FROM split
),
typed AS (
    SELECT file_name, line_no, line, shaped,
           CASE WHEN regexp_matches(v[1], '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$')
                THEN try_strptime(v[1], '%Y-%m-%d %H:%M:%S UTC') END AS event_time,
           nullif(v[2], '') AS event_type,
           CASE WHEN regexp_matches(v[3], '^[+-]?\d+$') THEN try_cast(v[3] AS BIGINT) END AS product_id,
           CASE WHEN regexp_matches(v[4], '^[+-]?\d+$') THEN try_cast(v[4] AS BIGINT) END AS category_id,
           nullif(v[5], '') AS category_code,
           nullif(v[6], '') AS brand,
           CASE WHEN regexp_matches(v[7], '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN try_cast(v[7] AS DOUBLE) END AS price,
           CASE WHEN regexp_matches(v[8], '^[+-]?\d+$') THEN try_cast(v[8] AS BIGINT) END AS user_id,
           nullif(v[9], '') AS user_session
    FROM fields
),
classified AS (
    SELECT *, coalesce(shaped AND event_time IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL
                       AND price IS NOT NULL AND user_id IS NOT NULL, false) AS good
    FROM typed
)"""

INGEST_EVENT_FILES_SQL = f"""
WITH {EVENT_LINES_CLASSIFIED_CTE}
SELECT file_name, line_no, event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session
FROM classified WHERE good"""

EVENT_LINE_REJECTS_SQL = f"WITH {EVENT_LINES_CLASSIFIED_CTE} SELECT file_name, line_no, line FROM classified WHERE NOT good"
