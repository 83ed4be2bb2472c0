"""Streaming counters over several micro-batches equal the batch answers."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.jobs import streams
from shoplens.plans import metrics
from shoplens.plans.metrics import funnel_from_counts
from shoplens.streaming import counters
from shoplens.streaming.sinks import BATCH, latest_per_key, read_batches
from shoplens.testing import frames_match

PARTS = 6


@pytest.fixture(scope="module")
def landing(sf001, tmp_path_factory):
    """The log cut in stored order into files that arrive one per micro-batch."""
    folder = str(tmp_path_factory.mktemp("landing"))
    table = pq.read_table(f"{sf001}/shop_events.parquet")
    step = -(-table.num_rows // PARTS)
    for i in range(PARTS):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def _run(spark, landing, scratch, build, output_mode="update"):
    schema = spark.read.parquet(landing).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    out = os.path.join(scratch, "out")
    query = counters.run_to_sink(build(stream), out, os.path.join(scratch, "cp"), output_mode)
    query.awaitTermination()
    assert query.lastProgress is not None
    log = read_batches(spark, out)
    assert log.select(BATCH).distinct().count() > 1
    return log


def test_hourly_windows_count_late_rows(spark, landing, scratch):
    log = _run(spark, landing, scratch, counters.hourly_counts)
    got = latest_per_key(log, ["window_start"])
    batch = metrics.day_hour_activity(spark.read.parquet(landing)).select(
        F.to_timestamp(F.format_string("%s %02d:00:00", F.col("date").cast("string"), F.col("hour"))).alias(
            "window_start"
        ),
        "view_count",
        "cart_count",
        "purchase_count",
    )
    ok, message = frames_match(got.toPandas(), batch.toPandas())
    assert ok, message


def test_funnel_and_session_activity(spark, landing, scratch):
    events = spark.read.parquet(landing)
    funnel = funnel_from_counts(latest_per_key(_run(spark, landing, scratch + "/f", counters.funnel_counts), ["event_type"]))
    ok, message = frames_match(funnel.toPandas(), metrics.event_funnel(events).toPandas())
    assert ok, message
    from shoplens.plans.activity import activity_per_session_scoring

    log = _run(spark, landing, scratch + "/s", counters.session_activity)
    sessions = counters.session_totals(latest_per_key(log, ["user_session", "window_start"]))
    ok, message = frames_match(sessions.toPandas(), activity_per_session_scoring(events).toPandas())
    assert ok, message


def test_dedup_keeps_one_of_each_exact_repeat(spark, landing, scratch):
    from shoplens.schema import EVENT_SCHEMA
    from shoplens.sinks.day_table import read_days
    from shoplens.streaming.dedup import start_dedup

    events = spark.read.parquet(landing)
    stream = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    start_dedup(stream, f"{scratch}/events", f"{scratch}/checkpoint").awaitTermination()
    out = read_days(spark, f"{scratch}/events", EVENT_SCHEMA).drop("day")
    ok, message = frames_match(out.toPandas(), events.distinct().toPandas())
    assert ok, message
    assert out.count() < events.count()


def test_daily_visitor_sketch_within_five_percent(spark, landing, scratch):
    got = {r.day: r.visitors for r in latest_per_key(_run(spark, landing, scratch, counters.daily_visitors), ["day"]).collect()}
    events = spark.read.parquet(landing).filter(F.col("event_type").isNotNull())
    exact = {r[0]: r[1] for r in events.groupBy(F.to_date("event_time")).agg(F.countDistinct("user_id")).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, day


def test_jobs_lose_nothing_when_every_file_spans_the_month(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(streams, "FILES_PER_TRIGGER", 2)
    for name in ("shop_events", "event_lines"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.repartition(4).write.parquet(f"{scratch}/{name}.parquet")
    for job in (
        streams.streaming_hourly_activity, streams.streaming_session_activity, streams.streaming_dedup_events,
        streams.streaming_approx_visitors, streams.ingest_event_files, streams.event_line_rejects,
    ):
        ok, message = frames_match(job(spark, scratch).toPandas(), job(spark, sf0001).toPandas())
        assert ok, f"{job.__name__}: {message}"


def test_jobs_on_an_empty_log(spark, scratch):
    import pyarrow as pa

    from shoplens.jobs import streams
    from shoplens.schema import EVENT_SCHEMA

    table = pa.Table.from_pylist([], schema=spark.createDataFrame([], EVENT_SCHEMA).toArrow().schema)
    pq.write_table(table, os.path.join(scratch, "shop_events.parquet"))
    assert streams.streaming_hourly_activity(spark, scratch).count() == 0
    assert streams.streaming_session_activity(spark, scratch).count() == 0
    funnel = {r.stage: r.events for r in streams.streaming_event_funnel(spark, scratch).collect()}
    assert funnel == {"view": 0, "cart": 0, "purchase": 0}
