"""Derived fields, fallbacks, ties and thresholds on small rows built here."""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from shoplens.functions.columns import category_of, day_text, hour_text, miss_rate, product_of, weekday_of
from shoplens.operators.ranking import rank_within, top_k
from shoplens.plans import metrics, prepare
from shoplens.schema import EVENT_SCHEMA


# Events below are made up for the tests.
def _event(ts, event_type="view", product_id=1, category_id=2053013555631882655, code="a.b.c", brand="x",
           price=1.0, user_id=1, session="s1"):
    return (ts, event_type, product_id, category_id, code, brand, price, user_id, session)


T0 = dt.datetime(2019, 10, 1, 0, 0, 0)


def test_category_and_product_fallbacks(spark):
    rows = [("a.b.c", "x"), ("a", "x"), (None, "x"), (None, None), ("empty", "empty"), ("a.", "x")]
    df = spark.createDataFrame(rows, "code string, brand string")
    got = df.select(category_of("code", "brand"), product_of("code", "brand")).collect()
    assert [tuple(r) for r in got] == [("a", "c"), ("a", "a"), ("x", "x"), ("unknown", "unknown"),
                                       ("unknown", "unknown"), ("a", "")]


def test_midnight_day_hour_and_weekdays_are_utc(spark):
    df = spark.createDataFrame(
        [(T0,), (dt.datetime(2019, 9, 30, 12),), (dt.datetime(2019, 10, 6, 23, 59, 59),)], "t timestamp"
    )
    got = df.select(day_text("t"), hour_text("t"), weekday_of("t")).collect()
    assert [tuple(r) for r in got] == [("01", "00", 1), ("30", "12", 0), ("06", "23", 6)]


def test_clean_drops_null_types_and_keeps_repeats_and_wide_ids(spark):
    rows = [_event(T0), _event(T0), _event(T0, event_type=None), _event(T0, code=None, brand=None),
            _event(T0, event_type="remove_from_cart")]
    clean = prepare.clean_events(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert len(clean) == 4
    assert {r.category_id for r in clean} == {2053013555631882655}
    assert ("empty", "empty") in {(r.category_code, r.brand) for r in clean}
    assert "remove_from_cart" in {r.event_type for r in clean}


def test_enriched_columns(spark):
    df = prepare.enriched_events(spark.createDataFrame([_event(T0, code=None, brand="kavo")], EVENT_SCHEMA))
    row = df.first()
    assert "category_code" not in df.columns
    assert (row.category, row.product, row.Day, row.Hour) == ("kavo", "kavo", "01", "00")


def test_miss_rate_nulls_and_negative(spark):
    df = spark.createDataFrame([(10, 5), (10, None), (0, 3), (1, 2)], "c long, p long")
    got = [r[0] for r in df.select(miss_rate("p", "c")).collect()]
    assert got[0] == 50.0 and got[1] is None and got[2] is None and got[3] == -100.0


def test_rank_keeps_ties_row_number_cuts(spark):
    df = spark.createDataFrame([("k", f"p{i}", 7) for i in range(6)], "g string, item string, n long")
    assert rank_within(df, ["g"], [F.desc("n")], 5).count() == 6
    assert rank_within(df, ["g"], [F.desc("n"), F.asc("item")], 5, ties=False).count() == 5


def test_top_k_ties_take_lowest_keys(spark):
    df = spark.createDataFrame([(f"c{i:02d}", 3) for i in range(11)], "category string, n long")
    got = [r.category for r in top_k(df, [F.desc("n"), F.asc("category")], 10).collect()]
    assert got == [f"c{i:02d}" for i in range(10)]


def _enriched(spark, rows):
    return prepare.enriched_events(spark.createDataFrame(rows, EVENT_SCHEMA))


def test_funnel_percent_is_null_without_views(spark):
    rows = [_event(T0, "cart"), _event(T0, "purchase"), _event(T0, None)]
    got = {r.stage: (r.stage_order, r.events, r.percent_of_first)
           for r in metrics.event_funnel(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    assert got == {"view": (1, 0, None), "cart": (2, 1, None), "purchase": (3, 1, None)}


def test_hourly_activity_keeps_only_hours_with_views(spark):
    rows = [_event(T0, "view"), _event(T0, "cart"), _event(T0 + dt.timedelta(hours=1), "purchase")]
    got = metrics.hourly_activity(_enriched(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("00", 1, 1, 0)]


def test_distinct_actions_null_equals_null(spark):
    rows = [_event(T0, "cart", session=None), _event(T0, "cart", session=None),
            _event(T0, "cart", price=2.0, session=None)]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    assert metrics.distinct_actions(df, with_price=True).first()["count"] == 2
    assert metrics.distinct_actions(df, with_price=False).first()["count"] == 1


def test_no_python_udf_in_any_plan(spark, sf0001):
    from tests.registry import STATED

    for name, (job, _) in STATED.items():
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_buyer_weights_equal_pairing_every_row_with_each_buy(spark):
    from shoplens.plans.activity import activity_per_session_training, buyer_activity_counts

    rows = [Row(*_event(T0, t, user_id=u, session=s)) for t, u, s in [
        ("view", 1, "a"), ("cart", 1, "a"), ("purchase", 1, "b"), ("view", 1, "b"),
        ("view", 2, "c"), ("cart", 3, "d"), ("cart", 3, "d"), ("view", 3, None),
    ]]
    enriched = _enriched(spark, rows)
    enriched.createOrReplaceTempView("rows_for_pairing")
    paired = spark.sql(
        "SELECT a.event_type, a.user_session FROM rows_for_pairing a "
        "JOIN rows_for_pairing b ON a.user_id = b.user_id AND b.event_type IN ('cart', 'purchase')"
    )
    by_type = {r[0]: r[1] for r in paired.groupBy("event_type").count().collect()}
    by_session = {r[0]: r[1] for r in paired.groupBy("user_session").count().collect()}
    assert {r[0]: r[1] for r in buyer_activity_counts(enriched).collect()} == by_type
    assert {r[0]: r[1] for r in activity_per_session_training(enriched).collect()} == by_session


def test_shuffle_sizing():
    from shoplens.session import shuffle_partitions_for

    assert shuffle_partitions_for(1) == 1
    assert shuffle_partitions_for(128 * 2**20) == 1
    assert shuffle_partitions_for(128 * 2**20 + 1) == 2
    assert shuffle_partitions_for(20 * 2**40) == 163840


def test_cart_to_purchase_latency_pairs_first_cart_with_first_later_purchase(spark):
    from shoplens.plans.metrics import cart_to_purchase_latency

    m = dt.timedelta(minutes=1)
    rows = [
        _event(T0, "cart", product_id=1, session="a"),
        _event(T0 + m, "cart", product_id=1, session="a"),
        _event(T0 + 3 * m, "purchase", product_id=1, session="a"),
        _event(T0 + 9 * m, "purchase", product_id=1, session="a"),
        _event(T0 - m, "purchase", product_id=2, session="a"),
        _event(T0, "cart", product_id=2, session="a"),
        _event(T0, "cart", product_id=3, session="b"),
        _event(T0 + 10 * m, "purchase", product_id=3, session="b"),
        _event(T0, "cart", product_id=4, session="c"),
        _event(T0 + m, "purchase", product_id=4, session="d"),
    ]
    got = cart_to_purchase_latency(_enriched(spark, rows)).collect()
    assert [(r.category, r.bought_carts, r.median_seconds, r.p90_seconds) for r in got] == [("a", 2, 180.0, 600.0)]


def _rule(code, brand, last):
    """The naming rule in plain Python: code part, else brand, else 'unknown'."""
    if code is not None and code != "empty":
        parts = code.split(".")
        return parts[-1] if last else parts[0]
    if brand is not None and brand != "empty":
        return brand
    return "unknown"


def test_native_rules_equal_plain_python_on_random_rows(spark):
    import random

    rng = random.Random(3)
    pieces = ["a", "bb", "", "empty", "Électro", "x y", "."]
    rows = []
    for _ in range(500):
        code = rng.choice([None, "empty", ".".join(rng.choice(pieces) for _ in range(rng.randint(1, 5)))])
        brand = rng.choice([None, "empty", "kavo", "Kavo", ""])
        ts = dt.datetime(2024, 10, 1) + dt.timedelta(seconds=rng.randint(0, 40 * 86400))
        rows.append((code, brand, ts))
    df = spark.createDataFrame(rows, "code string, brand string, t timestamp")
    got = df.select(
        category_of("code", "brand"), product_of("code", "brand"), day_text("t"), hour_text("t"), weekday_of("t")
    ).collect()
    for (code, brand, ts), row in zip(rows, got):
        assert tuple(row) == (
            _rule(code, brand, last=False),
            _rule(code, brand, last=True),
            ts.strftime("%d"),
            ts.strftime("%H"),
            ts.weekday(),
        )
