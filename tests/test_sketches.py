"""Sketch-based visitor counts stay within 5 % of the exact counts."""

from pyspark.sql import functions as F

from shoplens.jobs import analytics, streams


def _close(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact


def test_approx_unique_visitors(spark, sf001, odd):
    for base in (sf001, odd):
        estimate = analytics.approx_unique_visitors(spark, base).first().unique_visitors
        exact = analytics.unique_visitors(spark, base).first().unique_visitors
        assert _close(estimate, exact)


def test_approx_daily_visitors_batch_and_stream(spark, sf001):
    clean = analytics.clean_events(spark, sf001)
    exact = {r[0]: r[1] for r in clean.groupBy(F.to_date("event_time")).agg(F.countDistinct("user_id")).collect()}
    for job in (analytics.approx_daily_visitors, streams.streaming_approx_visitors):
        got = {r.day: r.visitors for r in job(spark, sf001).collect()}
        assert got.keys() == exact.keys()
        assert all(_close(got[d], n) for d, n in exact.items())


def test_latency_matches_brute_force(spark, sf001):
    import math

    from shoplens.testing import duckdb_frame

    pairs = duckdb_frame(
        f"""
        WITH {analytics.ENRICHED_CTE},
        carts AS (SELECT user_session, product_id, min(event_time) AS t, min(category) AS category
                  FROM enriched WHERE event_type = 'cart' AND user_session IS NOT NULL
                  GROUP BY user_session, product_id),
        bought AS (SELECT c.category, c.user_session, c.product_id, min(e.event_time) - c.t AS d
                   FROM carts c JOIN enriched e
                     ON e.user_session = c.user_session AND e.product_id = c.product_id
                    AND e.event_type = 'purchase' AND e.event_time >= c.t
                   GROUP BY c.category, c.user_session, c.product_id, c.t)
        SELECT category, epoch(d) AS seconds FROM bought""",
        sf001,
    )
    got = {r.category: r for r in analytics.cart_to_purchase_latency(spark, sf001).collect()}
    assert set(got) == set(pairs["category"])
    for category, group in pairs.groupby("category"):
        values = sorted(group["seconds"])
        row = got[category]
        assert row.bought_carts == len(values)
        for p, value in ((0.5, row.median_seconds), (0.9, row.p90_seconds)):
            assert value == values[max(0, math.ceil(p * len(values)) - 1)]
