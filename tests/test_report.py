"""Tables of the whole analytics run equal the stand-alone queries."""

from shoplens.jobs import analytics
from shoplens.testing import frames_match

STANDALONE = {
    "event_type_counts": analytics.event_type_counts,
    "event_funnel": analytics.event_funnel,
    "top_categories_browsed": analytics.top_categories_browsed,
    "top_categories_purchased": analytics.top_categories_purchased,
    "cart_counts_by_product": analytics.cart_counts_by_product,
    "purchase_counts_by_product": analytics.purchase_counts_by_product,
    "cart_to_purchase_top20": analytics.cart_to_purchase_top20,
    "top5_products_per_category": analytics.top5_products_per_category,
    "top5_brands_browsed": analytics.top5_brands_browsed,
    "top5_brands_purchased": analytics.top5_brands_purchased,
    "brand_hierarchy_purchased": analytics.brand_hierarchy_purchased,
    "brand_hierarchy_browsed": analytics.brand_hierarchy_browsed,
    "brand_rollup_purchased": analytics.brand_rollup_purchased,
    "cart_abandonment_by_category": analytics.cart_abandonment_by_category,
    "cart_vs_purchase_by_category": analytics.cart_vs_purchase_by_category,
    "abandonment_share_by_category": analytics.abandonment_share_by_category,
    "cart_abandonment_by_brand": analytics.cart_abandonment_by_brand,
    "abandonment_share_by_brand": analytics.abandonment_share_by_brand,
    "brand_abandonment_all_categories": analytics.brand_abandonment_all_categories,
    "daily_purchases": analytics.daily_purchases,
    "hourly_activity": analytics.hourly_activity,
}


def test_report_tables_equal_standalone_queries(spark, sf001):
    written = {r.table: r for r in analytics.analytics_report(spark, sf001).collect()}
    assert set(written) == set(STANDALONE)
    for name, job in STANDALONE.items():
        got = spark.read.parquet(written[name].path)
        ok, message = frames_match(got.toPandas(), job(spark, sf001).toPandas())
        assert ok, f"{name}: {message}"
        assert written[name].rows == got.count()


def test_app_tab_writes_its_tables(spark, sf001):
    written = {r.table: r.rows for r in analytics.app_analytics_tab(spark, sf001).collect()}
    assert set(written) == {
        "unique_visitors", "event_funnel", "top_categories_browsed", "top_categories_purchased",
        "daily_purchases", "hourly_activity",
    }
    assert written["unique_visitors"] == 1 and written["event_funnel"] == 3
