"""Positions, running maxima and the row-order queries against brute-force versions."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from shoplens.jobs import histories
from shoplens.operators.stored_order import running_max_before, with_position
from shoplens.plans import metrics
from shoplens.testing import frames_match


def _duck(sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).df()


def test_late_arrivals_match_a_running_max_over_stored_rows(spark, sf001):
    got = histories.late_arrivals(spark, sf001).toPandas()
    want = _duck(f"""
        WITH r AS (SELECT *, file_row_number + 1 AS position
                   FROM read_parquet('{sf001}/shop_events.parquet', file_row_number = true)),
        m AS (SELECT *, max(event_time) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
              FROM r)
        SELECT position, event_time, (epoch_us(mx) - epoch_us(event_time)) // 1000000 AS lateness_seconds,
               user_id, event_type
        FROM m WHERE epoch_us(mx) - epoch_us(event_time) > 3600000000""")
    ok, message = frames_match(got, want)
    assert ok, message
    assert len(got) > 0


def test_write_subset_keeps_stored_order(spark, sf001):
    got = histories.write_subset(spark, sf001).toPandas()
    want = _duck(f"""SELECT * EXCLUDE (file_row_number)
                     FROM read_parquet('{sf001}/shop_events.parquet', file_row_number = true)
                     WHERE file_row_number < {histories.SUBSET_ROWS} ORDER BY file_row_number""")
    assert len(got) == histories.SUBSET_ROWS
    assert list(got["user_id"]) == list(want["user_id"])
    assert list(got["event_time"]) == list(pd.to_datetime(want["event_time"]).dt.tz_localize(None))


def _write_parts(folder, parts):
    for i, values in enumerate(parts):
        table = pa.table({"v": pa.array(values, pa.int64())})
        pq.write_table(table, os.path.join(folder, f"part-{i:03d}.parquet"))


def test_positions_and_running_max_span_files_and_blocks(spark, scratch):
    parts = [[5, 1, 9], [2], [], [7, 3, 11, 4, 0]]
    _write_parts(scratch, parts)
    df = with_position(spark.read.parquet(scratch))
    got = running_max_before(df, "v", "before", block_rows=2).select("position", "v", "before").orderBy("position")
    flat = [v for p in parts for v in p]
    want = [(i + 1, v, max(flat[:i]) if i else None) for i, v in enumerate(flat)]
    assert [tuple(r) for r in got.collect()] == want


def test_first_rows_spans_files(spark, scratch):
    parts = [[5, 1], [2, 8, 6]]
    _write_parts(scratch, parts)
    df = with_position(spark.read.parquet(scratch)).filter("position <= 3").orderBy("position").select("v")
    assert [r.v for r in df.collect()] == [5, 1, 2]


def test_late_rows_found_across_files(spark, scratch):
    t = dt.datetime(2024, 10, 1, 12)
    rows = [(t, 1), (t + dt.timedelta(hours=5), 2), (t + dt.timedelta(hours=1), 3), (t + dt.timedelta(hours=4), 4)]
    for i, chunk in enumerate([rows[:2], rows[2:]]):
        pd.DataFrame(chunk, columns=["event_time", "user_id"]).assign(event_type="view").to_parquet(
            os.path.join(scratch, f"part-{i}.parquet"), coerce_timestamps="us", allow_truncated_timestamps=True
        )
    got = metrics.late_arrivals(spark.read.parquet(scratch)).orderBy("position").collect()
    assert [(r.position, r.lateness_seconds, r.user_id) for r in got] == [(3, 4 * 3600, 3)]


def test_first_rows_reads_leading_files_in_order(spark, scratch):
    base = dt.datetime(2024, 10, 1)
    sizes = [2, 0, 3, 4]
    uid = 0
    for i, size in enumerate(sizes):
        rows = []
        for _ in range(size):
            uid += 1
            rows.append((base - dt.timedelta(minutes=uid), "view", 1, 2, None, None, 1.0, uid, "s"))
        frame = pd.DataFrame(rows, columns=metrics.EVENT_COLUMNS).astype({"category_code": "string", "brand": "string"})
        frame.to_parquet(os.path.join(scratch, f"part-{i}.parquet"), coerce_timestamps="us", allow_truncated_timestamps=True)
    events = spark.read.parquet(scratch)
    assert [r.user_id for r in metrics.first_rows(events, 4).collect()] == [1, 2, 3, 4]
    assert [r.user_id for r in metrics.first_rows(events, 100).collect()] == list(range(1, 10))


def test_large_side_tables_are_joined_without_broadcast(spark, scratch, monkeypatch):
    from shoplens.operators import stored_order

    _write_parts(scratch, [[5, 1, 9], [2], [7, 3, 11, 4, 0]])
    monkeypatch.setattr(stored_order, "MAX_BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = with_position(spark.read.parquet(scratch))
        got = running_max_before(df, "v", "before", block_rows=2, total_rows=9).orderBy("position")
        plan = got._jdf.queryExecution().executedPlan().toString()
        flat = [5, 1, 9, 2, 7, 3, 11, 4, 0]
        assert [r.before for r in got.collect()] == [None] + [max(flat[:i]) for i in range(1, 9)]
        assert "BroadcastExchange" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_first_rows_without_file_pruning(spark, scratch, monkeypatch):
    monkeypatch.setattr(metrics, "MAX_PRUNED_FILES", 0)
    test_first_rows_reads_leading_files_in_order(spark, scratch)


def test_written_sample_reads_back_exactly(spark, sf001):
    import glob

    from shoplens.session import shared_dir
    from shoplens.sources.tables import read_events_csv

    histories.write_subset(spark, sf001)
    folders = sorted(glob.glob(f"{shared_dir(spark)}/write_subset/*"), key=os.path.getmtime)
    back = read_events_csv(spark, folders[-1]).toPandas()
    want = histories.write_subset(spark, sf001).toPandas()
    ok, message = frames_match(back, want)
    assert ok, message
    assert len(back) == histories.SUBSET_ROWS


def test_part_files_follow_their_number(spark, scratch):
    for name, value in (("part-99999-a", 1), ("part-100000-b", 2), ("part-100001-a", 3)):
        pq.write_table(pa.table({"v": pa.array([value], pa.int64())}), os.path.join(scratch, f"{name}.parquet"))
    rows = with_position(spark.read.parquet(scratch)).orderBy("position").collect()
    assert [(r.position, r.v) for r in rows] == [(1, 1), (2, 2), (3, 3)]
