"""Reading exported CSV files and raw export files."""

import csv
import os

from pyspark.sql import functions as F

from shoplens.plans.prepare import enriched_events
from shoplens.schema import EVENT_COLUMNS
from shoplens.sinks import read_written_csv, write_csv
from shoplens.sources.event_lines import lines_from_files, parse_event_lines
from shoplens.sources.tables import read_events_csv, read_scoring_csv

# Rows of an export made up for this test; the first column is a leftover row index.
EXPORT = """Unnamed: 0,event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
0,2031-05-06 00:07:08 UTC,cart,71,8100000000000000123,garden.tools.rake,oakleaf,19.75,901,visit-one
1,2031-05-07 02:30:00 UTC,view,72,8100000000000000123,,,3.5,902,visit-two
"""


def test_export_csv_reads_with_declared_schema(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w") as f:
        f.write(EXPORT)
    df = read_events_csv(spark, path)
    assert df.columns == [
        "event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id",
        "user_session",
    ]
    assert dict(df.dtypes)["category_id"] == "bigint"
    rows = enriched_events(df).orderBy("event_time").collect()
    assert [(r.Day, r.Hour, r.category, r.product) for r in rows] == [
        ("06", "00", "garden", "rake"), ("07", "02", "unknown", "unknown")
    ]
    assert rows[0].category_id == 8100000000000000123


def test_scoring_csv_keeps_flag(spark, scratch):
    path = os.path.join(scratch, "requests.csv")
    with open(path, "w") as f:
        f.write("event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session,for_prediction\n")
        f.write("2019-10-01 00:00:00 UTC,cart,1,2,a.b,x,1.0,3,s,1\n")
    row = read_scoring_csv(spark, path).first()
    assert row.for_prediction == 1 and row.user_id == 3


def test_raw_export_files_become_numbered_lines(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write(EXPORT.replace("\n", "\r\n") + "\r\n")
    lines = lines_from_files(spark.read.text(folder, wholetext=True))
    assert lines.count() == 4
    assert lines.filter(F.col("line_no") == 1).first().line.startswith("Unnamed: 0")
    good, bad = parse_event_lines(lines)
    assert good.count() == 2 and bad.count() == 0
    assert {r.line_no for r in good.collect()} == {2, 3}


def test_written_csv_comes_back_value_for_value(spark, scratch):
    # Awkward text made up for this test.
    texts = [" padded ", 'say "hi"', "two\nlines", "", None, "a,b", "\\"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    path = write_csv(df, os.path.join(scratch, "texts"))
    assert [r.text for r in read_written_csv(spark, path, df.schema).orderBy("id").collect()] == texts


def test_folder_with_different_headers_is_read_by_column_name(spark, scratch):
    folder = os.path.join(scratch, "mixed folder")
    os.makedirs(folder)
    plain = "\n".join(line.split(",", 1)[1] for line in EXPORT.splitlines())
    columns = list(zip(*csv.reader(plain.splitlines())))
    turned = "\n".join(",".join(row) for row in zip(*reversed(columns[:-1])))  # other order, the last column missing
    for name, content in (("a.csv", EXPORT), ("b.csv", plain), ("c.csv", turned), ("d.csv", "")):
        with open(os.path.join(folder, name), "w") as f:
            f.write(content)
    rows = read_events_csv(spark, folder)
    whole = [tuple(r) for r in read_events_csv(spark, os.path.join(folder, "b.csv")).collect()]
    assert rows.columns == EVENT_COLUMNS
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, rows.collect()), key=key) == sorted(2 * whole + [(*r[:-1], None) for r in whole], key=key)
