"""History extraction jobs and the feature-table exports, with DuckDB statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.jobs.common import events, table
from shoplens.ml import features as feats
from shoplens.plans import histories, metrics
from shoplens.session import run_dir
from shoplens.sinks import write_csv, write_parquet

# Users sampled by the history extractor; rows written by the sample writer.
HISTORY_USERS = histories.DEFAULT_HISTORY_USERS
SUBSET_ROWS = 5000


def cart_user_histories(spark: SparkSession, base_dir: str, n_users: int = HISTORY_USERS) -> DataFrame:
    """Extract the cart-session histories of the first users who carted and write them out."""
    history = histories.cart_user_histories(events(spark, base_dir), n_users)
    path = write_parquet(history, run_dir(spark, "cart_user_histories"))
    return spark.read.parquet(path)


HISTORY_CTE = f"""
chosen AS (
    SELECT DISTINCT user_id FROM shop_events WHERE event_type = 'cart' ORDER BY user_id LIMIT {HISTORY_USERS}
),
cart_sessions AS (
    SELECT DISTINCT user_id, user_session FROM shop_events
    WHERE event_type = 'cart' AND user_session IS NOT NULL AND user_id IN (SELECT user_id FROM chosen)
),
rows AS (
    SELECT e.* FROM shop_events e JOIN cart_sessions s USING (user_id, user_session)
),
history AS (
    SELECT timezone('UTC', event_time) AS event_time, event_type, product_id, category_id,
           coalesce(category_code, 'empty') AS category_code, coalesce(brand, 'empty') AS brand,
           price, user_id, user_session,
           CASE WHEN category_code IS NOT NULL AND category_code <> 'empty' THEN split_part(category_code, '.', 1)
                WHEN brand IS NOT NULL AND brand <> 'empty' THEN brand ELSE 'unknown' END AS category,
           CASE WHEN category_code IS NOT NULL AND category_code <> 'empty' THEN split_part(category_code, '.', -1)
                WHEN brand IS NOT NULL AND brand <> 'empty' THEN brand ELSE 'unknown' END AS product,
           CAST(day(timezone('UTC', event_time)) AS INTEGER) AS day,
           CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour,
           CAST(isodow(timezone('UTC', event_time)) - 1 AS INTEGER) AS weekday,
           coalesce(event_type = 'cart', false) AS needs_prediction,
           count(*) OVER (PARTITION BY user_session) AS count
    FROM rows
)"""

CART_USER_HISTORIES_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"


def history_profile(spark: SparkSession, base_dir: str, n_users: int = HISTORY_USERS) -> DataFrame:
    """Summary of the extracted histories."""
    return histories.history_profile(histories.cart_user_histories(events(spark, base_dir), n_users))


HISTORY_PROFILE_SQL = f"""
WITH {HISTORY_CTE}
SELECT count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT user_session) AS sessions,
       count(*) FILTER (WHERE needs_prediction) AS rows_to_predict,
       count(DISTINCT category) AS categories, count(DISTINCT product) AS products, count(DISTINCT brand) AS brands
FROM history"""


def cart_items_shaped(spark: SparkSession, base_dir: str, n_users: int = HISTORY_USERS) -> DataFrame:
    """Cart rows of the extracted histories in the model's input columns."""
    return histories.cart_items_shaped(histories.cart_user_histories(events(spark, base_dir), n_users))


CART_ITEMS_SHAPED_SQL = f"""
WITH {HISTORY_CTE}
SELECT event_type, brand, price, coalesce(count, 1) AS count, weekday AS week, category, product,
       CAST(0 AS INTEGER) AS is_purchased, product_id, user_id, user_session,
       coalesce(hour, 0) AS hour, coalesce(day, 1) AS day
FROM history WHERE event_type = 'cart'"""


def write_subset(spark: SparkSession, base_dir: str, n: int = SUBSET_ROWS) -> DataFrame:
    """Write the first rows of the log, in stored order, as a CSV sample with a header."""
    subset = metrics.first_rows(events(spark, base_dir), n)
    write_csv(subset, run_dir(spark, "write_subset"), single_file=True)
    return subset


def late_arrivals(spark: SparkSession, base_dir: str, slack_seconds: int = 3600) -> DataFrame:
    """Rows stored after an event more than ``slack_seconds`` newer than their own."""
    return metrics.late_arrivals(events(spark, base_dir), slack_seconds)


def scoring_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagged cart rows of the scoring requests."""
    return feats.scoring_set(table(spark, base_dir, "cart_requests"))


SCORING_SET_SQL = """
SELECT timezone('UTC', event_time) AS event_time, event_type, product_id, category_id, category_code, brand,
       price, user_id, user_session, for_prediction
FROM cart_requests WHERE for_prediction = 1"""


def feature_cardinality_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every categorical feature of the scoring requests has two or more values."""
    return feats.feature_cardinality_check(table(spark, base_dir, "cart_requests"))


FEATURE_CARDINALITY_CHECK_SQL = """
WITH c AS (
    SELECT coalesce(brand, 'empty') AS brand, event_type,
           CASE WHEN category_code IS NOT NULL AND category_code <> 'empty' THEN split_part(category_code, '.', 1)
                WHEN brand IS NOT NULL AND brand <> 'empty' THEN brand ELSE 'unknown' END AS category,
           CASE WHEN category_code IS NOT NULL AND category_code <> 'empty' THEN split_part(category_code, '.', -1)
                WHEN brand IS NOT NULL AND brand <> 'empty' THEN brand ELSE 'unknown' END AS product
    FROM cart_requests WHERE event_type = 'cart'
), d AS (
    SELECT count(DISTINCT category) AS category, count(DISTINCT brand) AS brand,
           count(DISTINCT product) AS product, count(DISTINCT event_type) AS event_type FROM c
)
SELECT 'category' AS feature, category AS distinct_values, category >= 2 AS ok FROM d
UNION ALL SELECT 'brand', brand, brand >= 2 FROM d
UNION ALL SELECT 'product', product, product >= 2 FROM d
UNION ALL SELECT 'event_type', event_type, event_type >= 2 FROM d"""
