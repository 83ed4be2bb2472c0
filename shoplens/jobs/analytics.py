"""Analytics jobs over the shop event log, with DuckDB SQL stating the same results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.jobs.common import clean, enriched, events
from shoplens.plans import abandonment, activity, metrics, rankings, report
from shoplens.schema import EVENT_COLUMNS
from shoplens.session import run_dir, shared_dir
from shoplens.sinks import write_parquet
from shoplens.sinks.user_log import read_users, write_by_user

# Categories need more than this many carts to enter the category abandonment list.
MIN_CATEGORY_CARTS = 100
# Report tables written at the same time.
REPORT_WRITERS = 8
# Category whose brands the brand abandonment analysis studies, and its cart threshold.
BRAND_CATEGORY = "phones"
MIN_BRAND_CARTS = 1


# ---------------------------------------------------------------------------
# Shared SQL: clean and enriched events as DuckDB common table expressions.
# ---------------------------------------------------------------------------

CLEAN_CTE = """
clean AS (
    SELECT timezone('UTC', event_time) AS event_time, event_type, product_id, category_id,
           coalesce(category_code, 'empty') AS category_code,
           coalesce(brand, 'empty') AS brand,
           price, user_id, user_session
    FROM shop_events
    WHERE event_type IS NOT NULL
)"""

ENRICHED_CTE = (
    CLEAN_CTE
    + """,
enriched AS (
    SELECT event_time, event_type, product_id, category_id, brand, price, user_id, user_session,
           CASE WHEN category_code <> 'empty' THEN split_part(category_code, '.', 1)
                WHEN brand <> 'empty' THEN brand ELSE 'unknown' END AS category,
           CASE WHEN category_code <> 'empty' THEN split_part(category_code, '.', -1)
                WHEN brand <> 'empty' THEN brand ELSE 'unknown' END AS product,
           strftime(event_time, '%d') AS "Day",
           strftime(event_time, '%H') AS "Hour"
    FROM clean
)"""
)

KNOWN = "category <> 'unknown' AND product <> 'unknown'"
BROWSE_TYPES = "'view', 'cart'"
PURCHASE_TYPE = "'purchase'"


# ---------------------------------------------------------------------------
# Cleaning and enrichment
# ---------------------------------------------------------------------------


def clean_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events with a type; null category codes and brands read 'empty'."""
    return clean(spark, base_dir)


CLEAN_EVENTS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def enriched_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events with category, product, Day and Hour."""
    return enriched(spark, base_dir)


ENRICHED_EVENTS_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"


# ---------------------------------------------------------------------------
# Counts, visitors, funnel
# ---------------------------------------------------------------------------


def event_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per event type among clean events."""
    return metrics.event_type_counts(clean(spark, base_dir))


EVENT_TYPE_COUNTS_SQL = f"WITH {CLEAN_CTE} SELECT event_type, count(*) AS count FROM clean GROUP BY event_type"


def distinct_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart and purchase actions with repeats (same type, product, price, user, session) removed."""
    return metrics.distinct_actions(events(spark, base_dir), with_price=True)


DISTINCT_ACTIONS_SQL = """
SELECT event_type, count(*) AS count FROM (
    SELECT DISTINCT event_type, product_id, price, user_id, user_session
    FROM shop_events WHERE event_type IN ('cart', 'purchase')
) GROUP BY event_type"""


def distinct_actions_noprice(spark: SparkSession, base_dir: str) -> DataFrame:
    """As distinct_actions, repeats judged without the price."""
    return metrics.distinct_actions(events(spark, base_dir), with_price=False)


DISTINCT_ACTIONS_NOPRICE_SQL = """
SELECT event_type, count(*) AS count FROM (
    SELECT DISTINCT event_type, product_id, user_id, user_session
    FROM shop_events WHERE event_type IN ('cart', 'purchase')
) GROUP BY event_type"""


def unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users among clean events."""
    return metrics.unique_visitors(clean(spark, base_dir))


UNIQUE_VISITORS_SQL = (
    "SELECT count(DISTINCT user_id) AS unique_visitors FROM shop_events WHERE event_type IS NOT NULL"
)


def approx_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimate of distinct users."""
    return metrics.approx_unique_visitors(clean(spark, base_dir))


def approx_daily_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimate of distinct users per UTC date."""
    return metrics.approx_daily_visitors(clean(spark, base_dir))


def event_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """View, cart and purchase counts with percent of views."""
    return metrics.event_funnel(events(spark, base_dir))


EVENT_FUNNEL_SQL = """
WITH c AS (
    SELECT count(*) FILTER (WHERE event_type = 'view') AS v,
           count(*) FILTER (WHERE event_type = 'cart') AS ca,
           count(*) FILTER (WHERE event_type = 'purchase') AS p
    FROM shop_events
)
SELECT stage, CAST(stage_order AS INTEGER) AS stage_order, events,
       CASE WHEN v = 0 THEN NULL ELSE 100.0 * events / v END AS percent_of_first
FROM (
    SELECT 'view' AS stage, 1 AS stage_order, v AS events, v FROM c
    UNION ALL SELECT 'cart', 2, ca, v FROM c
    UNION ALL SELECT 'purchase', 3, p, v FROM c
)"""


# ---------------------------------------------------------------------------
# Lookups
# ---------------------------------------------------------------------------


def busiest_session(clean_rows: DataFrame) -> str | None:
    """The session with the most clean rows (ties: smallest id); one value to the driver."""
    row = (
        clean_rows.filter(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("user_session"))
        .select("user_session")
        .first()
    )
    return None if row is None else row[0]


def busiest_user(rows: DataFrame) -> int | None:
    """The user with the most rows (ties: smallest id); one value to the driver."""
    row = (
        rows.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("user_id"))
        .select("user_id")
        .first()
    )
    return None if row is None else row[0]


def session_journey(spark: SparkSession, base_dir: str, session_id: str | None = None) -> DataFrame:
    """The path through one visit, event by event; by default the busiest visit of the log."""
    rows = enriched(spark, base_dir)
    if session_id is None:
        session_id = busiest_session(clean(spark, base_dir))
    return metrics.session_journey(rows, session_id if session_id is not None else "")


SESSION_JOURNEY_SQL = f"""
WITH {ENRICHED_CTE},
chosen AS (
    SELECT user_session FROM clean WHERE user_session IS NOT NULL
    GROUP BY user_session ORDER BY count(*) DESC, user_session LIMIT 1
)
SELECT event_time, event_type, product_id, category, product, brand, price, user_id
FROM enriched WHERE user_session = (SELECT user_session FROM chosen)
ORDER BY event_time"""


def user_history_lookup(spark: SparkSession, base_dir: str, user_id: int | None = None, by_user: str | None = None) -> DataFrame:
    """Every row of one shopper in time order; by default the busiest shopper.

    ``by_user`` names a copy of the log arranged by shopper (:func:`arrange_log_by_user`),
    of which only the files of this shopper's group are read.
    """
    rows = events(spark, base_dir)
    if user_id is None:
        user_id = busiest_user(rows)
    if by_user is not None and user_id is not None:
        rows = read_users(spark, by_user, [user_id])
    return metrics.user_history_lookup(rows, user_id if user_id is not None else -1)


def arrange_log_by_user(spark: SparkSession, base_dir: str, by_user: str) -> DataFrame:
    """Write a copy of the log arranged by shopper at ``by_user``, for lookups; returns its rows."""
    return spark.read.parquet(write_by_user(events(spark, base_dir), by_user)).select(*EVENT_COLUMNS)


EVENT_COLUMNS_UTC = """timezone('UTC', event_time) AS event_time, event_type, product_id, category_id,
       category_code, brand, price, user_id, user_session"""

USER_HISTORY_LOOKUP_SQL = f"""
SELECT {EVENT_COLUMNS_UTC} FROM shop_events
WHERE user_id = (SELECT user_id FROM shop_events GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
ORDER BY event_time"""


# ---------------------------------------------------------------------------
# Time trends
# ---------------------------------------------------------------------------


def daily_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases per day of month."""
    return metrics.daily_purchases(enriched(spark, base_dir))


DAILY_PURCHASES_SQL = f"""
WITH {ENRICHED_CTE}
SELECT "Day", count(*) AS count FROM enriched WHERE event_type = 'purchase' GROUP BY "Day" ORDER BY "Day" """


def hourly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views, carts and purchases per hour of day."""
    return metrics.hourly_activity(enriched(spark, base_dir))


HOURLY_ACTIVITY_SQL = f"""
WITH {ENRICHED_CTE}
SELECT "Hour",
       count(*) FILTER (WHERE event_type = 'view') AS view_count,
       count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM enriched GROUP BY "Hour" HAVING count(*) FILTER (WHERE event_type = 'view') > 0 ORDER BY "Hour" """


def weekday_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views, carts and purchases per weekday."""
    return metrics.weekday_activity(events(spark, base_dir))


WEEKDAY_ACTIVITY_SQL = """
SELECT CAST(isodow(timezone('UTC', event_time)) - 1 AS INTEGER) AS weekday,
       count(*) FILTER (WHERE event_type = 'view') AS view_count,
       count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM shop_events WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY 1"""


def day_hour_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views, carts and purchases per date and hour."""
    return metrics.day_hour_activity(events(spark, base_dir))


DAY_HOUR_ACTIVITY_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS date,
       CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour,
       count(*) FILTER (WHERE event_type = 'view') AS view_count,
       count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM shop_events WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY 1, 2"""


def product_conversion_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views, carts, purchases and purchases per cart for every product."""
    return metrics.product_conversion_rates(events(spark, base_dir))


PRODUCT_CONVERSION_RATES_SQL = """
SELECT product_id,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CASE WHEN count(*) FILTER (WHERE event_type = 'cart') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE event_type = 'purchase') * 1.0
                 / count(*) FILTER (WHERE event_type = 'cart') END AS purchase_per_cart
FROM shop_events WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY product_id"""


# ---------------------------------------------------------------------------
# Sessions and users
# ---------------------------------------------------------------------------


def session_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, users and time span per session."""
    return metrics.session_sizes(events(spark, base_dir))


SESSION_SIZES_SQL = """
SELECT user_session, count(*) AS events, count(DISTINCT user_id) AS users,
       timezone('UTC', min(event_time)) AS first_event, timezone('UTC', max(event_time)) AS last_event
FROM shop_events WHERE user_session IS NOT NULL GROUP BY user_session"""


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel counts and purchase flag per visit."""
    return metrics.session_summary(events(spark, base_dir))


SESSION_SUMMARY_SQL = """
SELECT user_session, min(user_id) AS user_id,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('view', 'cart', 'purchase')) AS other_events,
       count(*) FILTER (WHERE event_type = 'purchase') > 0 AS purchased,
       timezone('UTC', min(event_time)) AS start_time, timezone('UTC', max(event_time)) AS end_time,
       count(DISTINCT product_id) AS distinct_products
FROM shop_events WHERE user_session IS NOT NULL GROUP BY user_session"""


def user_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity, sessions, spend and time span per shopper."""
    return metrics.user_activity_summary(events(spark, base_dir))


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*) AS events, count(DISTINCT user_session) AS sessions,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0.0) AS purchase_value,
       timezone('UTC', min(event_time)) AS first_event, timezone('UTC', max(event_time)) AS last_event
FROM shop_events GROUP BY user_id"""


def cart_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who carted, with cart rows and cart sessions."""
    return metrics.cart_users(events(spark, base_dir))


CART_USERS_SQL = """
SELECT user_id, count(*) AS cart_rows, count(DISTINCT user_session) AS cart_sessions
FROM shop_events WHERE event_type = 'cart' GROUP BY user_id"""


# ---------------------------------------------------------------------------
# Rankings
# ---------------------------------------------------------------------------


def top_categories_browsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most browsed known categories."""
    return rankings.top_categories_browsed(enriched(spark, base_dir))


TOP_CATEGORIES_BROWSED_SQL = f"""
WITH {ENRICHED_CTE}
SELECT category, count(*) AS browsed_category_count FROM enriched
WHERE event_type IN ('view', 'cart') AND {KNOWN}
GROUP BY category ORDER BY browsed_category_count DESC, category LIMIT 10"""


def top_categories_purchased(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most purchased known categories."""
    return rankings.top_categories_purchased(enriched(spark, base_dir))


TOP_CATEGORIES_PURCHASED_SQL = f"""
WITH {ENRICHED_CTE}
SELECT category, count(*) AS purchased_category_count FROM enriched
WHERE event_type = 'purchase' AND {KNOWN}
GROUP BY category ORDER BY purchased_category_count DESC, category LIMIT 10"""


def cart_counts_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart rows per category and product."""
    return rankings.cart_counts_by_product(enriched(spark, base_dir))


CART_COUNTS_BY_PRODUCT_SQL = f"""
WITH {ENRICHED_CTE}
SELECT category, product, count(*) AS cart_count FROM enriched
WHERE event_type = 'cart' GROUP BY category, product"""


def purchase_counts_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase rows per known category and product."""
    return rankings.purchase_counts_by_product(enriched(spark, base_dir))


PURCHASE_COUNTS_CTE = f"""
purchase_counts AS (
    SELECT category, product, count(*) AS purchase_count FROM enriched
    WHERE event_type = 'purchase' AND {KNOWN} GROUP BY category, product
)"""

PURCHASE_COUNTS_BY_PRODUCT_SQL = f"WITH {ENRICHED_CTE}, {PURCHASE_COUNTS_CTE} SELECT * FROM purchase_counts"


def cart_to_purchase_top20(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty carted products with the most purchases."""
    return rankings.cart_to_purchase_top20(enriched(spark, base_dir))


CART_TO_PURCHASE_TOP20_SQL = f"""
WITH {ENRICHED_CTE}, {PURCHASE_COUNTS_CTE},
cart_counts AS (
    SELECT category, product, count(*) AS cart_count FROM enriched
    WHERE event_type = 'cart' GROUP BY category, product
)
SELECT c.category, c.product, c.cart_count, p.purchase_count
FROM cart_counts c LEFT JOIN purchase_counts p USING (category, product)
ORDER BY p.purchase_count DESC NULLS LAST, c.cart_count DESC, c.category, c.product LIMIT 20"""


def top5_products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, the top five purchased products with ties."""
    return rankings.top5_products_per_category(enriched(spark, base_dir))


TOP5_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {ENRICHED_CTE}, {PURCHASE_COUNTS_CTE}
SELECT * FROM (
    SELECT category, product, purchase_count,
           CAST(rank() OVER (PARTITION BY category ORDER BY purchase_count DESC) AS INTEGER) AS rank
    FROM purchase_counts
) WHERE rank <= 5"""


def top5_brands_browsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, the top five browsed brands with ties."""
    return rankings.top5_brands_browsed(enriched(spark, base_dir))


def _brand_rank_sql(types: str) -> str:
    return f"""
WITH {ENRICHED_CTE}
SELECT * FROM (
    SELECT category, brand, count(*) AS count,
           CAST(rank() OVER (PARTITION BY category ORDER BY count(*) DESC) AS INTEGER) AS rank
    FROM enriched WHERE event_type IN ({types}) AND {KNOWN}
    GROUP BY category, brand
) WHERE rank <= 5"""


TOP5_BRANDS_BROWSED_SQL = _brand_rank_sql(BROWSE_TYPES)


def top5_brands_purchased(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, the top five purchased brands with ties."""
    return rankings.top5_brands_purchased(enriched(spark, base_dir))


TOP5_BRANDS_PURCHASED_SQL = _brand_rank_sql(PURCHASE_TYPE)


def brand_hierarchy_purchased(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treemap data of purchases: ten categories, five brands each."""
    return rankings.brand_hierarchy_purchased(enriched(spark, base_dir))


def _hierarchy_cte(types: str) -> str:
    return f"""
{ENRICHED_CTE},
bc AS (
    SELECT category, brand, count(*) AS count FROM enriched
    WHERE event_type IN ({types}) AND {KNOWN} GROUP BY category, brand
),
tot AS (
    SELECT category, CAST(sum(count) AS BIGINT) AS category_total FROM bc
    GROUP BY category ORDER BY category_total DESC, category LIMIT 10
),
hierarchy AS (
    SELECT category, brand, count, category_total FROM (
        SELECT bc.*, tot.category_total,
               row_number() OVER (PARTITION BY bc.category ORDER BY bc.count DESC, bc.brand) AS n
        FROM bc JOIN tot USING (category)
    ) WHERE n <= 5
)"""


BRAND_HIERARCHY_PURCHASED_SQL = f"WITH {_hierarchy_cte(PURCHASE_TYPE)} SELECT * FROM hierarchy"


def brand_hierarchy_browsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treemap data of browsing: ten categories, five brands each."""
    return rankings.brand_hierarchy_browsed(enriched(spark, base_dir))


BRAND_HIERARCHY_BROWSED_SQL = f"WITH {_hierarchy_cte(BROWSE_TYPES)} SELECT * FROM hierarchy"


def brand_rollup_purchased(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brand, category and grand totals of the purchase treemap."""
    return rankings.brand_rollup_purchased(enriched(spark, base_dir))


BRAND_ROLLUP_PURCHASED_SQL = f"""
WITH {_hierarchy_cte(PURCHASE_TYPE)}
SELECT 'brand' AS level, category, brand, CAST(count AS BIGINT) AS total FROM hierarchy
UNION ALL SELECT 'category', category, NULL, CAST(sum(count) AS BIGINT) FROM hierarchy GROUP BY category
UNION ALL SELECT 'all', NULL, NULL, CAST(sum(count) AS BIGINT) FROM hierarchy HAVING count(*) > 0"""


# ---------------------------------------------------------------------------
# Cart abandonment
# ---------------------------------------------------------------------------


def cart_abandonment_by_category(
    spark: SparkSession, base_dir: str, min_carts: int = MIN_CATEGORY_CARTS
) -> DataFrame:
    """Ten categories with the highest abandonment among those with many carts."""
    return abandonment.cart_abandonment_by_category(enriched(spark, base_dir), min_carts)


CATEGORY_RATES_CTE = f"""
{ENRICHED_CTE},
rates AS (
    SELECT category, cart_count, purchase_count,
           (1 - purchase_count * 1.0 / cart_count) * 100 AS cart_miss_rate
    FROM (
        SELECT category,
               count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
               count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
        FROM enriched GROUP BY category
    ) WHERE cart_count >= 1 AND purchase_count >= 1
),
listed AS (
    SELECT * FROM rates WHERE cart_miss_rate > 0 AND cart_count > {MIN_CATEGORY_CARTS}
    ORDER BY cart_miss_rate DESC, category LIMIT 10
)"""

CART_ABANDONMENT_BY_CATEGORY_SQL = f"WITH {CATEGORY_RATES_CTE} SELECT * FROM listed"


def abandonment_share_by_category(
    spark: SparkSession, base_dir: str, min_carts: int = MIN_CATEGORY_CARTS
) -> DataFrame:
    """Each listed category's share of the summed abandonment rates."""
    return abandonment.abandonment_share_by_category(enriched(spark, base_dir), min_carts)


ABANDONMENT_SHARE_BY_CATEGORY_SQL = f"""
WITH {CATEGORY_RATES_CTE}
SELECT category, cart_miss_rate, 100 * cart_miss_rate / sum(cart_miss_rate) OVER () AS share_percent FROM listed"""


def cart_vs_purchase_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart and purchase counts for every carted category."""
    return abandonment.cart_vs_purchase_by_category(enriched(spark, base_dir))


CART_VS_PURCHASE_BY_CATEGORY_SQL = f"""
WITH {ENRICHED_CTE},
c AS (SELECT category, count(*) AS cart_count FROM enriched WHERE event_type = 'cart' GROUP BY category),
p AS (SELECT category, count(*) AS purchase_count FROM enriched WHERE event_type = 'purchase' GROUP BY category)
SELECT c.category, c.cart_count, p.purchase_count FROM c LEFT JOIN p USING (category)"""


def cart_abandonment_by_brand(
    spark: SparkSession, base_dir: str, category: str = BRAND_CATEGORY, min_carts: int = MIN_BRAND_CARTS
) -> DataFrame:
    """Within the studied category, ten brands with the highest abandonment."""
    return abandonment.cart_abandonment_by_brand(enriched(spark, base_dir), category, min_carts)


BRAND_RATES_CTE = f"""
{ENRICHED_CTE},
c AS (SELECT brand, count(*) AS cart_count FROM enriched
      WHERE category = '{BRAND_CATEGORY}' AND event_type = 'cart' GROUP BY brand),
p AS (SELECT brand, count(*) AS purchase_count FROM enriched
      WHERE category = '{BRAND_CATEGORY}' AND event_type = 'purchase' GROUP BY brand),
listed AS (
    SELECT c.brand, c.cart_count, p.purchase_count,
           (1 - p.purchase_count * 1.0 / c.cart_count) * 100 AS cart_miss_rate_brand
    FROM c LEFT JOIN p USING (brand)
    WHERE (1 - p.purchase_count * 1.0 / c.cart_count) * 100 > 0 AND c.cart_count > {MIN_BRAND_CARTS}
    ORDER BY cart_miss_rate_brand DESC, c.brand LIMIT 10
)"""

CART_ABANDONMENT_BY_BRAND_SQL = f"WITH {BRAND_RATES_CTE} SELECT * FROM listed"


def abandonment_share_by_brand(
    spark: SparkSession, base_dir: str, category: str = BRAND_CATEGORY, min_carts: int = MIN_BRAND_CARTS
) -> DataFrame:
    """Each listed brand's share of the summed brand abandonment rates."""
    return abandonment.abandonment_share_by_brand(enriched(spark, base_dir), category, min_carts)


ABANDONMENT_SHARE_BY_BRAND_SQL = f"""
WITH {BRAND_RATES_CTE}
SELECT brand, cart_miss_rate_brand,
       100 * cart_miss_rate_brand / sum(cart_miss_rate_brand) OVER () AS share_percent FROM listed"""


def brand_abandonment_all_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Abandonment of every brand in every category."""
    return abandonment.brand_abandonment_all_categories(enriched(spark, base_dir))


BRAND_ABANDONMENT_ALL_CATEGORIES_SQL = f"""
WITH {ENRICHED_CTE}
SELECT category, brand, cart_count, purchase_count,
       (1 - purchase_count * 1.0 / cart_count) * 100 AS cart_miss_rate
FROM (
    SELECT category, brand,
           count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
           count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
    FROM enriched GROUP BY category, brand
) WHERE cart_count >= 1"""


# ---------------------------------------------------------------------------
# Buyer activity
# ---------------------------------------------------------------------------


def buyer_activity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-type counts of buyers' rows weighted by their cart and purchase rows."""
    return activity.buyer_activity_counts(enriched(spark, base_dir))


WEIGHTS_CTE = f"""
{ENRICHED_CTE},
w AS (SELECT user_id, count(*) AS w FROM enriched WHERE event_type IN ('cart', 'purchase') GROUP BY user_id)"""

BUYER_ACTIVITY_COUNTS_SQL = f"""
WITH {WEIGHTS_CTE}
SELECT event_type, CAST(sum(w.w) AS BIGINT) AS count FROM enriched JOIN w USING (user_id) GROUP BY event_type"""


def activity_per_session_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session: rows times the user's cart and purchase rows."""
    return activity.activity_per_session_training(enriched(spark, base_dir))


ACTIVITY_PER_SESSION_TRAINING_SQL = f"""
WITH {WEIGHTS_CTE}
SELECT user_session, CAST(sum(w.w) AS BIGINT) AS count FROM enriched JOIN w USING (user_id) GROUP BY user_session"""


def activity_per_session_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session: its cart and purchase rows."""
    return activity.activity_per_session_scoring(events(spark, base_dir))


ACTIVITY_PER_SESSION_SCORING_SQL = """
SELECT user_session, count(*) AS count FROM shop_events
WHERE event_type IN ('cart', 'purchase') GROUP BY user_session"""


# ---------------------------------------------------------------------------
# Whole runs
# ---------------------------------------------------------------------------


def _write_tables(spark: SparkSession, tables: dict[str, DataFrame], name: str) -> DataFrame:
    """Write each table under one run folder; one row per table with its path and rows.

    The tables are independent small jobs over the same checkpointed cubes, so they
    are submitted together from a few threads and Spark runs them side by side.
    """
    root = run_dir(spark, name)

    def write(item: tuple[str, DataFrame]) -> tuple[str, str, int]:
        table_name, df = item
        path = write_parquet(df, f"{root}/{table_name}")
        return table_name, path, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
        written = list(pool.map(write, tables.items()))
    return spark.createDataFrame(written, "table string, path string, rows bigint")


def analytics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole analytics suite and write every result table; one row per table."""
    shared_dir(spark)
    cubes = report.activity_cubes(enriched(spark, base_dir)).checkpoint()
    tables = report.report_tables(cubes, MIN_CATEGORY_CARTS, BRAND_CATEGORY, MIN_BRAND_CARTS)
    return _write_tables(spark, tables, "analytics_report")


def app_analytics_tab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the dashboard's analytics tab and write its tables; one row per table."""
    shared_dir(spark)
    cubes = report.activity_cubes(enriched(spark, base_dir)).checkpoint()
    return _write_tables(spark, report.app_tab_tables(cubes, clean(spark, base_dir)), "app_analytics_tab")


# ---------------------------------------------------------------------------
# Data quality and category trends
# ---------------------------------------------------------------------------


def brand_case_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brand spellings differing only in letter case from another spelling."""
    return metrics.brand_case_variants(clean(spark, base_dir))


BRAND_CASE_VARIANTS_SQL = f"""
WITH {CLEAN_CTE},
per_brand AS (SELECT brand, count(*) AS rows, lower(brand) AS brand_key FROM clean WHERE brand <> 'empty' GROUP BY brand)
SELECT brand_key, brand, rows, spellings FROM (
    SELECT *, count(*) OVER (PARTITION BY brand_key) AS spellings FROM per_brand
) WHERE spellings > 1"""


def category_conversion_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily views, carts, purchases and purchases per cart of every category."""
    return metrics.category_conversion_by_day(enriched(spark, base_dir))


CATEGORY_CONVERSION_BY_DAY_SQL = f"""
WITH {ENRICHED_CTE}
SELECT category, CAST(event_time AS DATE) AS date,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CASE WHEN count(*) FILTER (WHERE event_type = 'cart') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE event_type = 'purchase') * 1.0
                 / count(*) FILTER (WHERE event_type = 'cart') END AS purchase_per_cart
FROM enriched WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY 1, 2"""


def repeat_buyers_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers per category and the share who bought in more than one session."""
    return metrics.repeat_buyers_by_category(enriched(spark, base_dir))


REPEAT_BUYERS_BY_CATEGORY_SQL = f"""
WITH {ENRICHED_CTE},
per_user AS (
    SELECT category, user_id, count(DISTINCT user_session) AS sessions
    FROM enriched WHERE event_type = 'purchase' GROUP BY category, user_id
)
SELECT category, count(*) AS buyers, count(*) FILTER (WHERE sessions >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE sessions >= 2)) * 1.0 / count(*) AS repeat_share
FROM per_user GROUP BY category"""


def cart_to_purchase_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, carts bought later in the session and the median and 90th percentile delay."""
    return metrics.cart_to_purchase_latency(enriched(spark, base_dir))
