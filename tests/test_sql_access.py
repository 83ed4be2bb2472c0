"""Temp views for Spark SQL users, and jobs run from the command line."""

from shoplens.jobs import analytics, histories
from shoplens.jobs.common import events, register_views
from shoplens.plans import histories as history_plans
from shoplens.testing import frames_match


def test_views_answer_like_the_jobs(spark, sf001):
    names = register_views(spark, sf001)
    assert {"shop_events", "clean_events", "enriched_events"} <= set(names)
    got = spark.sql(
        "SELECT category, count(*) AS purchased_category_count FROM enriched_events "
        "WHERE event_type = 'purchase' AND category <> 'unknown' AND product <> 'unknown' "
        "GROUP BY category ORDER BY purchased_category_count DESC, category LIMIT 10"
    )
    ok, message = frames_match(got.toPandas(), analytics.top_categories_purchased(spark, sf001).toPandas())
    assert ok, message


def test_history_extraction_by_join_equals_by_filter(spark, sf001, monkeypatch):
    by_filter = history_plans.cart_user_histories(events(spark, sf001), 20)
    monkeypatch.setattr(history_plans, "MAX_LISTED_USERS", 0)
    by_join = history_plans.cart_user_histories(events(spark, sf001), 20)
    ok, message = frames_match(by_join.toPandas(), by_filter.toPandas())
    assert ok, message


def test_command_line_runner(spark, sf0001, scratch, capsys):
    import os

    from shoplens.__main__ import main

    main(["analytics.event_funnel", sf0001, "--show", "3"])
    assert "purchase" in capsys.readouterr().out
    out = os.path.join(scratch, "funnel")
    main(["analytics.event_funnel", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == 3
