"""Forecasts: better than simple guesses on the given log, and blind to what comes after the cutoff."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.jobs import forecasts as jobs
from shoplens.ml import forecasts
from shoplens.plans import recommendations
from shoplens.schema import EVENT_SCHEMA

CUTOFF = dt.datetime(2024, 10, 25)


@pytest.fixture(scope="module")
def log(spark, sf001):
    return spark.read.parquet(f"{sf001}/shop_events.parquet")


def test_buyers_are_told_from_others(spark, data_root):
    found = jobs.forecast_next_week_buyers(spark, f"{data_root}/sf0.1")
    users = spark.read.parquet(f"{data_root}/sf0.1/shop_events.parquet").filter(F.col("event_time") < F.lit(CUTOFF)).select("user_id").distinct()
    assert found.count() == users.count() and found.filter("probability NOT BETWEEN 0 AND 1").count() == 0
    assert forecasts.auc(found) > 0.7


def test_demand_beats_repeating_the_last_week(spark, data_root):
    found = jobs.forecast_product_demand(spark, f"{data_root}/sf0.1")
    error, naive = found.agg(F.sum((F.col("expected") - F.col("sold")) ** 2), F.sum((F.col("last_week") - F.col("sold")) ** 2)).first()
    assert error < 0.8 * naive and found.filter("expected < 0").count() == 0


def test_later_rows_change_no_forecast(spark, log):
    early = log.filter(F.col("event_time") < F.lit(CUTOFF))
    whole, cut = forecasts.forecast_demand(log, CUTOFF).drop("sold"), forecasts.forecast_demand(early, CUTOFF).drop("sold")
    assert whole.exceptAll(cut).count() == 0 and cut.exceptAll(whole).count() == 0
    scores = [{r.user_id: r.probability for r in forecasts.forecast_buyers(forecasts.fit_buyers(rows, CUTOFF), rows, CUTOFF).collect()} for rows in (log, early)]
    assert scores[0].keys() == scores[1].keys() and all(scores[0][u] == pytest.approx(scores[1][u], abs=1e-6) for u in scores[0])


def test_copies_and_nulls(spark):
    at = lambda day: dt.datetime(2024, 10, day, 12)
    row = lambda day, kind, product: (at(day), kind, product, 1, None, None, 2.0, 1, None)
    rows = [row(20, "purchase", 1), row(20, "purchase", 1), row(3, "view", 2), row(4, None, 3), row(26, "purchase", 1), row(26, "view", 4)]
    found = {r.product_id: r for r in forecasts.forecast_demand(spark.createDataFrame(rows, EVENT_SCHEMA), CUTOFF).collect()}
    assert {p: (r.last_week, r.sold) for p, r in found.items()} == {1: (1, 1), 2: (0, 0), 3: (0, 0)}


def test_suggestions_follow_past_paths(spark):
    def visit(name, day, *products):
        return [(dt.datetime(2024, 10, day, 12, i), "view", p, 1, None, None, 1.0, 1, name) for i, p in enumerate(products)]

    rows = [r for i in range(30) for r in visit(f"past{i}", 3, 1, 2)] + [r for i in range(40) for r in visit(f"other{i}", 4, 3)]
    rows += visit("new", 26, 1, 2) + visit("short", 26, 1) + visit("strange", 27, 99, 3, 3)
    views = recommendations.visit_views(spark.createDataFrame(rows, EVENT_SCHEMA))
    learned = views.filter(F.col("begun") < F.lit(CUTOFF))
    shown, hidden = recommendations.judged_views(views, CUTOFF)
    assert {(r.user_session, r.product_id) for r in hidden.collect()} == {("new", 2), ("strange", 3)}
    found = recommendations.suggest(shown, recommendations.followers(learned), recommendations.popular(learned)).collect()
    ranks = {(r.user_session, r["rank"]): r.product_id for r in found}
    assert ranks == {("new", 1): 2, ("new", 2): 3, ("new", 3): 1, ("strange", 1): 3, ("strange", 2): 1, ("strange", 3): 2}


def test_views_are_shuffled_once_to_their_visits(spark, log):
    plan = recommendations.visit_views(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_suggestions_beat_the_most_viewed_products(spark, data_root):
    found = jobs.recommend_next_products(spark, f"{data_root}/sf0.1")
    views = recommendations.visit_views(spark.read.parquet(f"{data_root}/sf0.1/shop_events.parquet"))
    _, hidden = recommendations.judged_views(views, CUTOFF)
    best = recommendations.popular(views.filter(F.col("begun") < F.lit(CUTOFF)))
    visits = hidden.select("user_session").distinct().count()
    assert found.count() == 10 * visits == found.select("user_session", "product_id").distinct().count()
    assert found.filter("hit = 1").count() > 1.5 * hidden.filter(F.col("product_id").isin(best)).count()
