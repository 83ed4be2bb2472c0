"""Shopper analyses on a few rows with answers worked out by hand."""

import datetime as dt

from shoplens.plans import shoppers
from shoplens.plans.prepare import clean_events, enriched_events
from shoplens.schema import EVENT_COLUMNS

TYPES = "event_time timestamp, event_type string, product_id long, category_id long, category_code string, brand string, price double, user_id long, user_session string"


def log(spark, *rows):
    """Events from (day, hour, type, product, code, brand, price, user, session), in January 2030."""
    full = [(dt.datetime(2030, 1, day, hour), kind, product, 1, code, brand, price, user, session)
            for day, hour, kind, product, code, brand, price, user, session in rows]
    return spark.createDataFrame(full, TYPES).select(*EVENT_COLUMNS)


def test_carts_close_by_purchase_or_removal_in_any_visit(spark):
    found = shoppers.open_carts(log(
        spark,
        (1, 1, "cart", 1, "a.b", "x", 5.0, 1, "s"), (2, 1, "purchase", 1, "a.b", "x", 5.0, 1, "t"),
        (1, 1, "cart", 2, "a.b", "x", 7.0, 1, "s"), (1, 1, "cart", 2, "a.b", "x", 6.0, 1, "s"),
        (1, 1, "cart", 3, "a.b", "x", 1.0, 1, "s"), (1, 1, "remove_from_cart", 3, "a.b", "x", 1.0, 1, "s"),
        (1, 1, "purchase", 4, "a.b", "x", 1.0, 1, "s"), (1, 2, "cart", 4, "a.b", "x", 2.0, 1, None),
    )).orderBy("product_id").collect()
    assert [(r.product_id, r.price) for r in found] == [(2, 6.0), (4, 2.0)]


def test_cart_outcomes_count_earlier_views_across_hours(spark):
    rows = log(
        spark,
        (1, 1, "view", 1, "a.b", "x", 5.0, 1, "s"), (1, 1, "view", 2, "a.b", "x", 5.0, 1, "s"),
        (1, 3, "view", 1, "a.b", "x", 5.0, 1, "s"), (1, 4, "view", 1, "a.b", "x", 5.0, 1, "s"),
        (1, 4, "cart", 1, "a.b", None, 5.0, 1, "s"), (1, 6, "cart", 1, "a.b", "x", 4.0, 1, "s"),
        (1, 7, "purchase", 1, "a.b", "x", 4.0, 1, "s"), (1, 1, "cart", 2, "a.b", "x", 5.0, 1, "s"),
        (1, 0, "purchase", 2, "a.b", "x", 5.0, 1, "s"),
    )
    found = shoppers.cart_outcomes(enriched_events(rows)).orderBy("product_id").collect()
    assert [(r.product_id, r.cart_time.hour, r.price, r.brand, r.views_before, r.bought) for r in found] == [
        (1, 4, 5.0, "empty", 3, 1), (2, 1, 5.0, "x", 0, 0)
    ]


def test_views_before_carts_shuffle_the_rows_once(spark):
    view, cart = "view", "cart"
    rows = log(
        spark,
        (1, 1, view, 1, "a.b", "x", 5.0, None, "s"), (1, 1, view, 1, "a.b", "x", 5.0, None, "s"), (1, 2, view, 2, "a.b", "x", 5.0, None, "s"),
        (1, 2, cart, 2, "a.b", "x", 5.0, None, "s"), (1, 2, cart, 2, "a.b", "x", 5.0, None, "s"), (2, 1, cart, 3, "a.b", "x", 5.0, None, "s"),
        (1, 1, cart, 1, "a.b", "x", 5.0, 7, "s"), (1, 2, view, 1, "a.b", "x", 5.0, 7, "s"), (1, 1, view, 1, "a.b", "x", 5.0, 8, "t"),
    )
    found = shoppers.views_before_carts(rows)
    assert sorted((r.user_id or 0, r.event_time.day, r.event_time.hour, r.views_before) for r in found.collect()) == [(0, 1, 2, 2), (0, 2, 1, 3), (7, 1, 1, 0)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("ReusedExchange") == 1 and plan.count("REPARTITION_BY_COL") == 2  # where it is made and where it is used again


def test_visits_count_in_the_category_of_their_first_view(spark):
    rows = log(
        spark,
        (1, 2, "view", 1, "toys.car", "x", 5.0, 1, "s"), (1, 2, "view", 2, "garden.rake", "x", 5.0, 1, "s"),
        (1, 1, "purchase", 3, "books.novel", "x", 5.0, 1, "s"),
        (1, 1, "view", 2, "garden.rake", "x", 5.0, 2, "t"), (1, 2, "cart", 2, "garden.rake", "x", 5.0, 2, "t"),
        (1, 1, "cart", 2, "garden.rake", "x", 5.0, 3, "u"),
    )
    assert [tuple(r) for r in shoppers.session_funnel_by_entry_category(enriched_events(rows)).collect()] == [
        ("garden", 2, 1, 1, 50.0, 50.0)
    ]


def test_weeks_start_on_monday(spark):
    # 6 and 7 January 2030 are a Sunday and a Monday.
    rows = log(
        spark,
        (6, 23, "purchase", 1, "toys.car", "x", 5.0, 1, "s"), (7, 0, "purchase", 1, "toys.car", "x", 5.0, 1, "s"),
        (7, 1, "purchase", 1, "toys.car", "X", 5.0, 2, "t"), (20, 1, "view", 1, "toys.car", "X", 5.0, 1, "v"),
    )
    old, new = dt.date(2029, 12, 31), dt.date(2030, 1, 7)
    shares = shoppers.brand_weekly_share(enriched_events(rows)).orderBy("week_start", "brand").collect()
    assert [(r.brand, r.week_start, r.purchases, r.category_purchases, r.share_percent) for r in shares] == [
        ("x", old, 1, 1, 100.0), ("X", new, 1, 2, 50.0), ("x", new, 1, 2, 50.0)
    ]
    back = shoppers.weekly_visitor_retention(clean_events(rows)).orderBy("cohort_week", "weeks_later").collect()
    assert [tuple(r) for r in back] == [
        (old, 0, 1, 1, 100.0), (old, 1, 1, 1, 100.0), (old, 2, 1, 1, 100.0), (new, 0, 1, 1, 100.0)
    ]


def test_equal_buyers_share_a_score(spark):
    # Purchases per user: 1, 1, 1, 2, 3.
    rows = [(1, u, "purchase", 1, "a.b", "x", 2.0, u, "s") for u, n in enumerate([1, 1, 1, 2, 3]) for _ in range(n)]
    scored = shoppers.buyer_value_scores(shoppers.buyers(log(spark, *rows))).orderBy("user_id").collect()
    assert [r.frequency_score for r in scored] == [1, 1, 1, 4, 5]
    assert [r.recency_score for r in scored] == [1, 2, 3, 4, 5]
    assert shoppers.buyer_value_scores(shoppers.buyers(log(spark))).count() == 0
