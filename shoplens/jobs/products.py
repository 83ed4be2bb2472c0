"""Product jobs: catalogue, pairs bought together, paths between categories, encoded cart features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shoplens.jobs.analytics import ENRICHED_CTE
from shoplens.jobs.common import enriched, events
from shoplens.ml import cart_export
from shoplens.plans import products
from shoplens.session import run_dir

log = logging.getLogger(__name__)


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def product_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the catalogue that the log lacks: category, brand, list price and selling period per product."""
    return _written(spark, products.product_catalogue(events(spark, base_dir)), run_dir(spark, "product_catalogue"))


PRODUCT_CATALOGUE_SQL = """
WITH ids AS (SELECT product_id, category_id AS v FROM shop_events GROUP BY 1, 2
             QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, v) = 1),
codes AS (SELECT product_id, category_code AS v FROM shop_events WHERE v IS NOT NULL GROUP BY 1, 2
          QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, v) = 1),
brands AS (SELECT product_id, brand AS v FROM shop_events WHERE v IS NOT NULL GROUP BY 1, 2
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, v) = 1),
prices AS (SELECT product_id, price AS v FROM shop_events WHERE event_type = 'view' AND price > 0
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, price DESC) = 1),
spans AS (SELECT product_id, min(event_time) AS a, max(event_time) AS b FROM shop_events GROUP BY 1)
SELECT product_id, ids.v AS category_id, codes.v AS category_code, brands.v AS brand, prices.v AS list_price,
       timezone('UTC', a) AS first_seen, timezone('UTC', b) AS last_seen
FROM spans LEFT JOIN ids USING (product_id) LEFT JOIN codes USING (product_id) LEFT JOIN brands USING (product_id)
LEFT JOIN prices USING (product_id)"""


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products bought in the same visit and their lift, for bundles and recommendations."""
    return products.products_bought_together(_written(spark, products.baskets(events(spark, base_dir)), run_dir(spark, "baskets")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_session, product_id FROM shop_events WHERE event_type = 'purchase' AND user_session IS NOT NULL),
sold AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS sessions_together
          FROM b x JOIN b y ON x.user_session = y.user_session AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, sessions_together, s.n AS sessions_a, t.n AS sessions_b,
       sessions_together * (SELECT count(DISTINCT user_session) FROM b)::DOUBLE / (s.n * t.n) AS lift
FROM pairs JOIN sold s ON s.product_id = product_a JOIN sold t ON t.product_id = product_b"""


def category_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which category shoppers turn to next within a visit, to place links and offers."""
    return products.category_transitions(enriched(spark, base_dir))


CATEGORY_TRANSITIONS_SQL = f"""
WITH {ENRICHED_CTE},
steps AS (
    SELECT category AS to_category, lag(category) OVER (PARTITION BY user_session ORDER BY event_time, category) AS from_category
    FROM enriched WHERE event_type = 'view' AND user_session IS NOT NULL
),
moves AS (SELECT from_category, to_category, count(*) AS moves FROM steps WHERE from_category <> to_category GROUP BY 1, 2)
SELECT *, moves::DOUBLE / sum(moves) OVER (PARTITION BY from_category) AS share FROM moves"""


def export_cart_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every cart row with its encoded features, and the vocabulary beside them, as Parquet."""
    root = run_dir(spark, "cart_features")
    rows = cart_export.cart_rows(events(spark, base_dir))
    words = _written(spark, cart_export.vocabulary(rows), f"{root}/vocabulary")
    log.info("writing cart features and their vocabulary below %s", root)
    return _written(spark, cart_export.encoded(rows, words), f"{root}/features")


EXPORT_CART_FEATURES_SQL = f"""
WITH {ENRICHED_CTE},
carts AS (SELECT * FROM enriched WHERE event_type = 'cart' AND user_session IS NOT NULL),
sizes AS (SELECT user_session, count(*) AS count FROM shop_events WHERE user_session IS NOT NULL GROUP BY 1),
category AS (SELECT category, CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS INTEGER) AS category_idx FROM carts GROUP BY 1),
brand AS (SELECT brand, CAST(row_number() OVER (ORDER BY count(*) DESC, brand) - 1 AS INTEGER) AS brand_idx FROM carts GROUP BY 1),
product AS (SELECT product, CAST(row_number() OVER (ORDER BY count(*) DESC, product) - 1 AS INTEGER) AS product_idx FROM carts GROUP BY 1),
n AS (SELECT (SELECT count(*) FROM category) AS c, (SELECT count(*) FROM brand) AS b, (SELECT count(*) FROM product) AS p)
SELECT user_id, user_session, product_id, event_time, price, count, CAST(isodow(event_time) - 1 AS INTEGER) AS week,
       category_idx, brand_idx, product_idx, 0::INTEGER AS event_type_idx,
       [category_idx, c + 1 + brand_idx, c + b + 2 + product_idx, c + b + p + 3]::INTEGER[] AS slots
FROM carts JOIN sizes USING (user_session) JOIN category USING (category) JOIN brand USING (brand) JOIN product USING (product), n"""
