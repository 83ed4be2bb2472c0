"""Export-line parsing rules, the quarantine split, and ingest across restarts."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplens.sources.event_lines import LINE_COLUMNS, parse_event_lines
from shoplens.streaming.ingest import IngestPaths, ingested_events, quarantined_lines, start_ingest

HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
GOOD = "2024-10-01 07:12:55 UTC,view,7232399,2100583457662416455,auto.seat,ixtriti,77.50,400000125,s-1"

# Export lines made up for this test, one per rule: good ones and each kind of bad one.
PLAIN_FILE = [
    HEADER,
    GOOD,
    GOOD.replace("ixtriti", "").replace("auto.seat", ""),
    GOOD.replace("ixtriti", '"saqu, ltd"'),
    GOOD.replace("ixtriti", '"say ""hi"""'),
    GOOD + "\r",
    "",
    GOOD.replace("77.50", "N/A"),
    GOOD.replace("400000125", "user-400000125"),
    GOOD.replace("2024-10-01 07:12:55 UTC", "10/01/2024 07:12:55"),
    GOOD.replace("2100583457662416455", "920834719744321076831"),
    "2024-10-01 07:12:55 UTC,view,7232399,2100583457662416455,auto.seat",
    GOOD + ",extra",
    GOOD.replace("2024-10-01", "2024-02-30"),
]
INDEXED_FILE = ["Unnamed: 0," + HEADER, "17," + GOOD, GOOD, "18," + GOOD.replace("77.50", "")]


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_each_rule(spark):
    files = [("a.csv", PLAIN_FILE), ("b.csv", INDEXED_FILE), ("a.csv", PLAIN_FILE)]
    good, bad = parse_event_lines(_lines(spark, files))
    good_keys = sorted((r.file_name, r.line_no) for r in good.collect())
    assert good_keys == [("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("a.csv", 5), ("a.csv", 6), ("b.csv", 2)]
    assert sorted((r.file_name, r.line_no) for r in bad.collect()) == (
        [("a.csv", n) for n in range(8, 15)] + [("b.csv", 3), ("b.csv", 4)]
    )
    rows = {r.line_no: r for r in good.filter(F.col("file_name") == "a.csv").collect()}
    assert rows[2].category_id == 2100583457662416455 and rows[2].price == 77.5
    assert str(rows[2].event_time) == "2024-10-01 07:12:55"
    assert rows[3].brand is None and rows[3].category_code is None
    assert rows[4].brand == "saqu, ltd"
    assert rows[5].brand == 'say "hi"'
    assert rows[6].user_session == "s-1"


def test_every_data_line_lands_on_exactly_one_side(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/event_lines.parquet")
    good, bad = parse_event_lines(lines)
    data = (
        lines.select(*LINE_COLUMNS)
        .dropDuplicates(["file_name", "line_no"])
        .filter((F.col("line_no") != 1) & (F.regexp_replace("line", "\r$", "") != ""))
    )
    keys = ["file_name", "line_no"]
    assert good.count() + bad.count() == data.count()
    assert good.select(*keys).join(bad.select(*keys), keys).count() == 0
    assert good.select(*keys).distinct().count() == good.count()


def _delivery(folder, name, files):
    rows = [(f, i + 1, line) for f, lines in files for i, line in enumerate(lines)]
    table = pa.table(
        {
            "file_name": pa.array([r[0] for r in rows]),
            "line_no": pa.array([r[1] for r in rows], pa.int64()),
            "line": pa.array([r[2] for r in rows]),
        }
    )
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    stamp = 1_700_000_000 + len(os.listdir(folder))
    os.utime(path, (stamp, stamp))


def test_restart_resumes_and_redelivery_adds_nothing(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    paths = IngestPaths.under(out)
    checkpoint = os.path.join(scratch, "checkpoint")

    def run():
        stream = spark.readStream.schema("file_name string, line_no bigint, line string").option(
            "maxFilesPerTrigger", 1
        ).parquet(landing)
        start_ingest(stream, paths, checkpoint).awaitTermination()

    _delivery(landing, "d1.parquet", [("a.csv", PLAIN_FILE)])
    run()
    first = ingested_events(spark, paths).count()
    assert first == 5
    _delivery(landing, "d2.parquet", [("b.csv", INDEXED_FILE), ("a.csv", PLAIN_FILE)])
    _delivery(landing, "d3.parquet", [("a.csv", PLAIN_FILE)])
    run()
    events = ingested_events(spark, paths)
    assert events.count() == 6
    assert events.select("file_name", "line_no").distinct().count() == 6
    assert quarantined_lines(spark, paths).count() == 9
    run()
    assert ingested_events(spark, paths).count() == 6


def _random_rows(seed, n):
    """Event rows made up for this test, with awkward text: commas, quotes, accents."""
    import datetime as dt
    import random

    rng = random.Random(seed)
    alphabet = 'abcXYZ ,"é–ñ.'
    def text():
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8)))
    rows = []
    for _ in range(n):
        ts = dt.datetime(2024, 10, 1) + dt.timedelta(seconds=rng.randint(0, 31 * 86400 - 1))
        rows.append(
            (
                ts.strftime("%Y-%m-%d %H:%M:%S UTC"),
                rng.choice(["view", "cart", "purchase", ""]),
                str(rng.choice([0, 1, -5, 2**63 - 1, -(2**63), rng.randint(1, 10**12)])),
                str(rng.randint(10**18, 2**63 - 1)),
                text(),
                text(),
                rng.choice(["0", "0.5", "12.", "3.25", ".75", str(rng.randint(0, 10**6))]),
                str(rng.randint(1, 10**9)),
                text(),
            )
        )
    return rows


def test_csv_written_rows_parse_back_exactly(spark):
    import csv
    import io

    rows = _random_rows(7, 400)
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    lines = [HEADER] + buffer.getvalue().split("\n")[:-1]
    good, bad = parse_event_lines(_lines(spark, [("r.csv", lines)]))
    assert bad.count() == 0
    got = {r.line_no: r for r in good.collect()}
    assert len(got) == len(rows)
    for i, row in enumerate(rows):
        parsed = got[i + 2]
        assert str(parsed.event_time) == row[0][:19]
        assert (parsed.event_type or "") == row[1]
        assert (parsed.product_id, parsed.category_id, parsed.user_id) == (int(row[2]), int(row[3]), int(row[7]))
        assert (parsed.category_code or "", parsed.brand or "", parsed.user_session or "") == (row[4], row[5], row[8])
        assert parsed.price == float(row[6])


def test_corrupted_rows_are_quarantined(spark):
    rows = _random_rows(11, 60)
    corruptions = [
        lambda r: r[:8],                                   # a field missing
        lambda r: r + ("x",),                              # a field too many
        lambda r: (r[0].replace(" UTC", ""),) + r[1:],     # time without zone
        lambda r: r[:2] + ("12a",) + r[3:],                # id not a number
        lambda r: r[:3] + ("99999999999999999999",) + r[4:],  # id beyond 64 bits
        lambda r: r[:6] + ("N/A",) + r[7:],                # price not a number
        lambda r: r[:6] + ("",) + r[7:],                   # price missing
    ]
    import csv
    import io

    broken = [corruptions[i % len(corruptions)](row) for i, row in enumerate(rows)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(broken)
    lines = [HEADER] + buffer.getvalue().split("\n")[:-1]
    good, bad = parse_event_lines(_lines(spark, [("c.csv", lines)]))
    assert good.count() == 0 and bad.count() == len(rows)


def test_csv_landing_folder_ingests_each_file_once(spark, scratch):
    from shoplens.streaming.ingest import start_csv_ingest

    landing = os.path.join(scratch, "landing")
    out = IngestPaths.under(os.path.join(scratch, "out"))
    checkpoint = os.path.join(scratch, "checkpoint")
    os.makedirs(os.path.join(landing, "2024-10-01"))
    with open(os.path.join(landing, "2024-10-01", "a.csv"), "w", newline="") as f:
        f.write("\r\n".join(PLAIN_FILE) + "\r\n")
    start_csv_ingest(spark, landing, out, checkpoint).awaitTermination()
    events = ingested_events(spark, out)
    assert events.count() == 5
    assert {r.file_name for r in events.select("file_name").distinct().collect()} == {"2024-10-01/a.csv"}
    os.makedirs(os.path.join(landing, "2024-10-02"))
    with open(os.path.join(landing, "2024-10-02", "b.csv"), "w") as f:
        f.write("\n".join(INDEXED_FILE) + "\n")
    start_csv_ingest(spark, landing, out, checkpoint).awaitTermination()
    start_csv_ingest(spark, landing, out, checkpoint).awaitTermination()
    assert ingested_events(spark, out).count() == 6
    assert quarantined_lines(spark, out).count() == 9
