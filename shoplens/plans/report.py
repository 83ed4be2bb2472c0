"""The whole analytics run as one job: one scan of the log, many result tables.

The enriched events are reduced in a single aggregate with two grouping sets:
(event_type, category, product, brand) and (event_type, Day, Hour). Both cubes
together are catalogue-sized plus 31 x 24 x types rows, however long the log is.
Every report table is then an exact plan over those cubes, so the log is read once
instead of once per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.counting import ROWS, row_count
from shoplens.plans import abandonment, metrics, rankings

ITEM_KEYS = ["event_type", "category", "product", "brand"]
TIME_KEYS = ["event_type", "Day", "Hour"]


def activity_cubes(enriched: DataFrame) -> DataFrame:
    """Row counts per item key and per time key, from one scan and one shuffle.

    ``_set`` is 'item' or 'time'; the other set's key columns are null.
    """
    cube = enriched.groupingSets([ITEM_KEYS, TIME_KEYS], *sorted(set(ITEM_KEYS + TIME_KEYS))).agg(
        row_count(enriched).alias(ROWS), F.grouping("Day").alias("_item")
    )
    return cube.withColumn("_set", F.when(F.col("_item") == 1, F.lit("item")).otherwise(F.lit("time"))).drop("_item")


def item_cube(cubes: DataFrame) -> DataFrame:
    """The (event_type, category, product, brand) counts of :func:`activity_cubes`."""
    return cubes.filter(F.col("_set") == "item").select(*ITEM_KEYS, ROWS)


def time_cube(cubes: DataFrame) -> DataFrame:
    """The (event_type, Day, Hour) counts of :func:`activity_cubes`."""
    return cubes.filter(F.col("_set") == "time").select(*TIME_KEYS, ROWS)


def report_tables(
    cubes: DataFrame,
    min_category_carts: int = abandonment.DEFAULT_MIN_CATEGORY_CARTS,
    brand_category: str = abandonment.DEFAULT_BRAND_CATEGORY,
    min_brand_carts: int = abandonment.DEFAULT_MIN_BRAND_CARTS,
) -> dict[str, DataFrame]:
    """Every analytics result table, named, computed from the cubes."""
    items, times = item_cube(cubes), time_cube(cubes)
    return {
        "event_type_counts": metrics.event_type_counts(items),
        "event_funnel": metrics.event_funnel(items),
        "top_categories_browsed": rankings.top_categories_browsed(items),
        "top_categories_purchased": rankings.top_categories_purchased(items),
        "cart_counts_by_product": rankings.cart_counts_by_product(items),
        "purchase_counts_by_product": rankings.purchase_counts_by_product(items),
        "cart_to_purchase_top20": rankings.cart_to_purchase_top20(items),
        "top5_products_per_category": rankings.top5_products_per_category(items),
        "top5_brands_browsed": rankings.top5_brands_browsed(items),
        "top5_brands_purchased": rankings.top5_brands_purchased(items),
        "brand_hierarchy_purchased": rankings.brand_hierarchy_purchased(items),
        "brand_hierarchy_browsed": rankings.brand_hierarchy_browsed(items),
        "brand_rollup_purchased": rankings.brand_rollup_purchased(items),
        "cart_abandonment_by_category": abandonment.cart_abandonment_by_category(items, min_category_carts),
        "cart_vs_purchase_by_category": abandonment.cart_vs_purchase_by_category(items),
        "abandonment_share_by_category": abandonment.abandonment_share_by_category(items, min_category_carts),
        "cart_abandonment_by_brand": abandonment.cart_abandonment_by_brand(items, brand_category, min_brand_carts),
        "abandonment_share_by_brand": abandonment.abandonment_share_by_brand(items, brand_category, min_brand_carts),
        "brand_abandonment_all_categories": abandonment.brand_abandonment_all_categories(items),
        "daily_purchases": metrics.daily_purchases(times),
        "hourly_activity": metrics.hourly_activity(times),
    }


def app_tab_tables(cubes: DataFrame, clean: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's analytics tab: visitors, funnel, top categories, daily and hourly trends.

    The dashboard counts a browse or purchase whenever the category is known, even
    when the product is not.
    """
    items, times = item_cube(cubes), time_cube(cubes)
    return {
        "unique_visitors": metrics.unique_visitors(clean),
        "event_funnel": metrics.event_funnel(items),
        "top_categories_browsed": rankings.top_categories_browsed(items, known_product=False),
        "top_categories_purchased": rankings.top_categories_purchased(items, known_product=False),
        "daily_purchases": metrics.daily_purchases(times),
        "hourly_activity": metrics.hourly_activity(times),
    }
