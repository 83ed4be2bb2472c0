"""Product jobs, uploaded exports, day tables and visitor summaries on rows worked out by hand."""

import datetime as dt
import os
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shoplens.jobs import first_runs, models, streams, uploads
from shoplens.ml import cart_export
from shoplens.plans import histories, products
from shoplens.schema import EVENT_SCHEMA
from shoplens.sinks import day_table
from shoplens.sinks.day_table import add_missing, read_days
from shoplens.sinks.user_log import GROUPS
from shoplens.sources.event_lines import read_numbered_lines
from shoplens.streaming.visitors import add_summaries, visitors_by_period

START = dt.datetime(2024, 10, 1)  # a Tuesday


def _event(minute=0, kind="cart", product=1, code="a.x", brand="b", price=1.0, user=1, session="s", category=10):
    return (START + dt.timedelta(minutes=minute), kind, product, category, code, brand, price, user, session)


def _events(spark, *rows):
    return spark.createDataFrame(list(rows), EVENT_SCHEMA)


def test_pairs_of_small_and_very_large_baskets(spark):
    rng = random.Random(3)
    sets = {f"s{i}": set(rng.sample(range(40), rng.randrange(6))) for i in range(60)} | {"large": set(range(150)), "one": {7}}
    rows = spark.createDataFrame([(s, p) for s, basket in sets.items() for p in basket], "user_session string, product_id long")
    together = Counter(pair for basket in sets.values() for pair in combinations(sorted(basket), 2))
    sold, visits = Counter(p for basket in sets.values() for p in basket), sum(map(bool, sets.values()))
    expected = {(*pair, n, sold[pair[0]], sold[pair[1]]) for pair, n in together.items()}
    for block in (16, 256):  # the large basket in ten blocks, and in one
        found = products.products_bought_together(rows, block).collect()
        assert {tuple(r)[:5] for r in found} == expected and len(found) == len(expected)
        assert all(r.lift == pytest.approx(r.sessions_together * visits / (r.sessions_a * r.sessions_b)) for r in found)


def test_cart_features_with_ties_and_missing_brands(spark):
    rows = _events(
        spark,
        _event(0, brand=None, code=None), _event(0, brand=None, code=None), _event(1, brand="z"), _event(2, brand="k"),
        _event(3, kind="view"), _event(4, kind=None), _event(1440, brand="k", code="c", session="t"), _event(5, session=None),
    )
    carts = cart_export.cart_rows(rows)
    found = {(r.user_session, r.event_time.minute): r for r in cart_export.encoded(carts, cart_export.vocabulary(carts)).collect()}
    # Categories: a and unknown twice each, c once. Brands: empty and k twice, z once. Products: unknown and x twice, c once.
    assert found["s", 0].slots == [1, 4, 8, 12] and found["s", 1].slots == [0, 6, 9, 12]
    assert found["s", 2].slots == [0, 5, 9, 12] and found["t", 0].slots == [2, 5, 10, 12]
    assert (found["s", 0]["count"], found["t", 0]["count"], found["s", 0].week, found["t", 0].week) == (6, 1, 1, 2)


def test_catalogue_takes_the_commonest_values_and_the_last_viewed_price(spark):
    rows = _events(
        spark,
        _event(0, "view", brand="B", price=5.0), _event(1, "cart", brand="b", price=4.0), _event(2, "view", brand=None, price=6.0),
        _event(2, "view", brand=None, price=7.0), _event(3, "view", brand="b", code="a.y", price=0.0), _event(9, None, brand="B", code=None, price=9.0, category=9),
        _event(4, "cart", product=2, brand=None, code=None),
    )
    found = {r.product_id: tuple(r)[1:5] for r in products.product_catalogue(rows).collect()}
    assert found == {1: (10, "a.x", "B", 7.0), 2: (10, None, None, None)}


def test_history_rows_carry_their_weekday(spark):
    rows = _events(spark, _event(0), _event(3 * 1440, session="t"), _event(4, "view"))
    assert sorted(r.week for r in histories.cart_items_shaped(histories.cart_user_histories(rows)).collect()) == [1, 4]
    assert dict(histories.cart_items_shaped(histories.cart_user_histories(rows)).dtypes)["week"] == "int"


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(folder) for f in files}


def test_day_table_holds_each_row_once_and_writes_only_changed_days(spark, scratch):
    path = f"{scratch}/events"
    first = [_event(0), _event(0), _event(0, brand=None), _event(1440), _event(1439, kind=None)]
    add_missing(_events(spark, *first), path)
    before = _files(path)
    add_missing(_events(spark, *reversed(first)), path)
    assert _files(path) == before
    add_missing(_events(spark, _event(1440), _event(1441), _event(0, brand=None)), path)
    changed = {f for f, t in _files(path).items() if before.get(f) != t}
    assert changed and all("day=2024-10-02" in f for f in changed)
    stored = read_days(spark, path, EVENT_SCHEMA).groupBy("day").count().collect()
    assert {(str(r.day), r["count"]) for r in stored} == {("2024-10-01", 3), ("2024-10-02", 2)}


HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"


def _line(minute, kind, user, session, brand="b", price="1.5"):
    return f"{START + dt.timedelta(minutes=minute)} UTC,{kind},1,10,a.x,{brand},{price},{user},{session}"


@pytest.fixture()
def exports(scratch):
    """Two export files made up for these tests; the second has an index column and bad lines."""
    folder = f"{scratch}/uploads"
    os.makedirs(folder)
    plain = [HEADER, _line(0, "view", 1, "s"), _line(1, "cart", 1, "s"), _line(2, "purchase", 1, "s") + "\r\r", _line(3, "cart", 2, ""), ""]
    indexed = ["Unnamed: 0," + HEADER, "0," + _line(1440, "cart", 2, "t", brand=""), "1," + _line(5, "view", 3, "u", price="N/A"), _line(6, "view", 3, "u")]
    for name, lines in (("a.csv", plain), ("b.csv", indexed)):
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write("\n".join(lines) + "\n")
    return folder


def test_report_on_uploaded_files(spark, scratch, exports):
    found = {tuple(r)[:3]: r.value for r in uploads.uploaded_csv_report(spark, scratch, exports).collect()}
    assert found["unique_visitors", "all", "unique_visitors"] == 2
    assert found["event_funnel", "cart", "events"] == 3 and found["event_funnel", "purchase", "percent_of_first"] == 100
    assert found["top_categories_browsed", "a", "browsed_category_count"] == 4
    assert found["daily_purchases", "01", "count"] == 1 and found["hourly_activity", "00", "cart_count"] == 3
    assert len(found) == 1 + 6 + 1 + 1 + 1 + 3
    _, bad = uploads.parsed_lines(spark, scratch, exports)
    assert sorted(r.line_no for r in bad.collect()) == [3, 4]


def test_scores_of_uploaded_files(spark, sf0001, exports, scratch):
    with pytest.raises(FileNotFoundError):
        models.score_users(spark, scratch)
    users = {r.user_id: r for r in first_runs.uploaded_csv_scores(spark, sf0001, uploads=exports).collect()}
    assert {u: (r.carts, r.purchases) for u, r in users.items()} == {1: (1, 1), 2: (1, 0)}
    assert users[1].prediction == "Will Purchase" and users[2].prediction == "Won't Purchase"


def test_merging_twice_changes_nothing(spark, sf0001):
    first = uploads.merge_exports_into_log(spark, sf0001).collect()
    folder = models.kept_dir(spark, "event_table", sf0001)
    before = _files(folder)
    assert sorted(uploads.merge_exports_into_log(spark, sf0001).collect()) == sorted(first)
    assert before and _files(folder) == before


def test_rows_are_shuffled_once_on_their_way_into_a_day_table(spark, monkeypatch):
    monkeypatch.setattr(day_table, "FILE_ROWS", 2)
    rows = _events(spark, *[_event(m) for m in range(6)] * 2, _event(1440))
    dated = rows.withColumn("day", F.to_date("event_time")).withColumns(day_table._fingerprint(rows.columns))
    found = day_table.distinct_by_day(dated, {r.day: r["count"] for r in dated.groupBy("day").count().collect()})
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert found.count() == 7


def test_values_that_change_columns_make_another_row(spark, scratch):
    path = f"{scratch}/swapped"
    for batch in ([_event(code="x", brand=None)], [_event(code=None, brand="x")] * 2, [_event(code="x", brand=None)]):
        add_missing(_events(spark, *batch), path)
    assert sorted((r.category_code or "", r.brand or "") for r in read_days(spark, path, EVENT_SCHEMA).collect()) == [("", "x"), ("x", "")]


def test_lines_of_a_file_read_in_many_splits(spark, scratch):
    lines = {f"{n}.csv": [f"{n} {i} " + "x" * (i % 50) for i in range(3000)] + ["", "end"] for n in ("a", "b")}
    for name, rows in lines.items():
        with open(f"{scratch}/{name}", "w") as file:
            file.write("\n".join(rows) + "\n")
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)
        found = read_numbered_lines(spark, scratch)
        assert found.rdd.getNumPartitions() > 10
        rows = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert rows == [(name, i + 1, line) for name in sorted(lines) for i, line in enumerate(lines[name])]


def test_visitors_of_every_period(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/shop_events.parquet").filter(F.col("event_type").isNotNull())
    halves = rows.randomSplit([0.5, 0.5], 1)
    for batch in (0, 1, 1):  # the last one replayed
        add_summaries(halves[batch], batch, f"{scratch}/days")
    found = visitors_by_period(spark.read.parquet(f"{scratch}/days")).collect()
    seen = {}
    for day, user in rows.select(F.to_date("event_time"), "user_id").distinct().collect():
        seen.setdefault(day, set()).add(user)
    assert {(r.first_day, r.last_day) for r in found} == {(a, b) for a in seen for b in seen if a <= b}
    for r in found:
        exact = len(set().union(*[users for day, users in seen.items() if r.first_day <= day <= r.last_day]))
        assert abs(r.visitors - exact) <= 0.05 * exact, r
    assert streams.visitors_by_period(spark, sf001).count() == len(found)


def test_a_lookup_reads_only_the_files_of_its_shopper(spark, sf0001, scratch):
    from shoplens.jobs import analytics

    copy = f"{scratch}/by_user"
    assert analytics.arrange_log_by_user(spark, sf0001, copy).count() == spark.read.parquet(f"{sf0001}/shop_events.parquet").count()
    user = analytics.user_history_lookup(spark, sf0001).first().user_id
    found = analytics.user_history_lookup(spark, sf0001, user, copy)
    plain = analytics.user_history_lookup(spark, sf0001, user)
    assert found.exceptAll(plain).count() == 0 and plain.exceptAll(found).count() == 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters") :].split("]")[0]
    assert "user_group" in filters and str(user % GROUPS) in filters
