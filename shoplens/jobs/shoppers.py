"""Shopper jobs: carts left open, what became of carts, returning visitors, buyer value, brand momentum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.jobs.analytics import ENRICHED_CTE
from shoplens.jobs.common import clean, enriched, events
from shoplens.plans import shoppers
from shoplens.session import shared_dir


def brand_weekly_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each brand's share of its category's purchases per week, to follow brand momentum."""
    return shoppers.brand_weekly_share(enriched(spark, base_dir))


BRAND_WEEKLY_SHARE_SQL = f"""
WITH {ENRICHED_CTE},
sold AS (
    SELECT category, brand, CAST(date_trunc('week', event_time) AS DATE) AS week_start, count(*) AS purchases
    FROM enriched WHERE event_type = 'purchase' AND category <> 'unknown' AND product <> 'unknown'
    GROUP BY ALL
)
SELECT s.*, CAST(t.n AS BIGINT) AS category_purchases, 100.0::DOUBLE * purchases / t.n AS share_percent
FROM sold s JOIN (SELECT category, week_start, sum(purchases) AS n FROM sold GROUP BY ALL) t USING (category, week_start)"""


def session_funnel_by_entry_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of visits that cart and that purchase, by the category a visit starts in."""
    return shoppers.session_funnel_by_entry_category(enriched(spark, base_dir))


SESSION_FUNNEL_BY_ENTRY_CATEGORY_SQL = f"""
WITH {ENRICHED_CTE},
entry AS (
    SELECT user_session, category FROM enriched WHERE event_type = 'view' AND user_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_session ORDER BY event_time, category) = 1
)
SELECT category, count(*) AS visits, count(*) FILTER (cart) AS cart_visits, count(*) FILTER (purchase) AS purchase_visits,
       100.0::DOUBLE * cart_visits / visits AS cart_percent, 100.0::DOUBLE * purchase_visits / visits AS purchase_percent
FROM (
    SELECT category,
           user_session IN (SELECT user_session FROM enriched WHERE event_type = 'cart' AND user_session IS NOT NULL) AS cart,
           user_session IN (SELECT user_session FROM enriched WHERE event_type = 'purchase' AND user_session IS NOT NULL) AS purchase
    FROM entry
)
GROUP BY category"""


def open_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products still waiting in shoppers' carts at the end of the log, for reminder mails."""
    return shoppers.open_carts(events(spark, base_dir))


OPEN_CARTS_SQL = """
WITH last AS (
    SELECT * FROM shop_events WHERE event_type IN ('cart', 'purchase', 'remove_from_cart')
    QUALIFY rank() OVER (PARTITION BY user_id, product_id ORDER BY event_time DESC) = 1
)
SELECT user_id, product_id, max(timezone('UTC', event_time)) AS last_cart_time, min(price) AS price
FROM last GROUP BY user_id, product_id HAVING bool_and(event_type = 'cart')"""


def weekly_visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the shoppers first seen in a week, how many come back in each later week."""
    return shoppers.weekly_visitor_retention(clean(spark, base_dir))


WEEKLY_VISITOR_RETENTION_SQL = f"""
WITH {ENRICHED_CTE},
active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM enriched WHERE user_id IS NOT NULL
),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS users, max(cohort_users) AS cohort_users,
       100.0::DOUBLE * count(*) / max(cohort_users) AS retained_percent
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week"""


def cart_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products carted in a visit, with what was known then and whether they were bought later in it."""
    return shoppers.cart_outcomes(enriched(spark, base_dir))


CART_OUTCOMES_SQL = f"""
WITH {ENRICHED_CTE},
visits AS (SELECT * FROM enriched WHERE user_session IS NOT NULL),
first_carts AS (
    SELECT * FROM visits WHERE event_type = 'cart'
    QUALIFY rank() OVER (PARTITION BY user_id, user_session, product_id ORDER BY event_time) = 1
),
carts AS (
    SELECT user_id, user_session, product_id, min(event_time) AS cart_time, min(price) AS price, min(brand) AS brand,
           min(category) AS category, min(product) AS product
    FROM first_carts GROUP BY ALL
)
SELECT c.*,
       (SELECT count(*) FROM visits v WHERE v.event_type = 'view' AND v.user_id IS NOT DISTINCT FROM c.user_id
        AND v.user_session = c.user_session AND v.event_time < c.cart_time) AS views_before,
       CAST(EXISTS (SELECT 1 FROM visits v WHERE v.event_type = 'purchase' AND v.user_id IS NOT DISTINCT FROM c.user_id
        AND v.user_session = c.user_session AND v.product_id IS NOT DISTINCT FROM c.product_id
        AND v.event_time >= c.cart_time) AS INTEGER) AS bought
FROM carts c"""


def buyer_value_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every buyer scored from 1 to 5 on how recently, how often and for how much they bought."""
    shared_dir(spark)
    return shoppers.buyer_value_scores(shoppers.buyers(events(spark, base_dir)).checkpoint())


BUYER_VALUE_SCORES_SQL = """
WITH buyers AS (
    SELECT user_id, max(timezone('UTC', event_time)) AS last_purchase, count(*) AS purchases, round(sum(price), 2) AS spend
    FROM shop_events WHERE event_type = 'purchase' GROUP BY user_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM buyers"""
