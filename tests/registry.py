"""Jobs that have a DuckDB statement of their result, by query name."""

from shoplens.jobs import analytics, histories, models, products, shoppers, streams, uploads

STATED = {
    "clean_events": (analytics.clean_events, analytics.CLEAN_EVENTS_SQL),
    "enriched_events": (analytics.enriched_events, analytics.ENRICHED_EVENTS_SQL),
    "event_type_counts": (analytics.event_type_counts, analytics.EVENT_TYPE_COUNTS_SQL),
    "distinct_actions": (analytics.distinct_actions, analytics.DISTINCT_ACTIONS_SQL),
    "distinct_actions_noprice": (analytics.distinct_actions_noprice, analytics.DISTINCT_ACTIONS_NOPRICE_SQL),
    "unique_visitors": (analytics.unique_visitors, analytics.UNIQUE_VISITORS_SQL),
    "session_journey": (analytics.session_journey, analytics.SESSION_JOURNEY_SQL),
    "user_history_lookup": (analytics.user_history_lookup, analytics.USER_HISTORY_LOOKUP_SQL),
    "event_funnel": (analytics.event_funnel, analytics.EVENT_FUNNEL_SQL),
    "daily_purchases": (analytics.daily_purchases, analytics.DAILY_PURCHASES_SQL),
    "hourly_activity": (analytics.hourly_activity, analytics.HOURLY_ACTIVITY_SQL),
    "weekday_activity": (analytics.weekday_activity, analytics.WEEKDAY_ACTIVITY_SQL),
    "day_hour_activity": (analytics.day_hour_activity, analytics.DAY_HOUR_ACTIVITY_SQL),
    "product_conversion_rates": (analytics.product_conversion_rates, analytics.PRODUCT_CONVERSION_RATES_SQL),
    "session_sizes": (analytics.session_sizes, analytics.SESSION_SIZES_SQL),
    "session_summary": (analytics.session_summary, analytics.SESSION_SUMMARY_SQL),
    "user_activity_summary": (analytics.user_activity_summary, analytics.USER_ACTIVITY_SUMMARY_SQL),
    "cart_users": (analytics.cart_users, analytics.CART_USERS_SQL),
    "top_categories_browsed": (analytics.top_categories_browsed, analytics.TOP_CATEGORIES_BROWSED_SQL),
    "top_categories_purchased": (analytics.top_categories_purchased, analytics.TOP_CATEGORIES_PURCHASED_SQL),
    "cart_counts_by_product": (analytics.cart_counts_by_product, analytics.CART_COUNTS_BY_PRODUCT_SQL),
    "purchase_counts_by_product": (analytics.purchase_counts_by_product, analytics.PURCHASE_COUNTS_BY_PRODUCT_SQL),
    "cart_to_purchase_top20": (analytics.cart_to_purchase_top20, analytics.CART_TO_PURCHASE_TOP20_SQL),
    "top5_products_per_category": (analytics.top5_products_per_category, analytics.TOP5_PRODUCTS_PER_CATEGORY_SQL),
    "top5_brands_browsed": (analytics.top5_brands_browsed, analytics.TOP5_BRANDS_BROWSED_SQL),
    "top5_brands_purchased": (analytics.top5_brands_purchased, analytics.TOP5_BRANDS_PURCHASED_SQL),
    "brand_hierarchy_purchased": (analytics.brand_hierarchy_purchased, analytics.BRAND_HIERARCHY_PURCHASED_SQL),
    "brand_hierarchy_browsed": (analytics.brand_hierarchy_browsed, analytics.BRAND_HIERARCHY_BROWSED_SQL),
    "brand_rollup_purchased": (analytics.brand_rollup_purchased, analytics.BRAND_ROLLUP_PURCHASED_SQL),
    "cart_abandonment_by_category": (analytics.cart_abandonment_by_category, analytics.CART_ABANDONMENT_BY_CATEGORY_SQL),
    "cart_vs_purchase_by_category": (analytics.cart_vs_purchase_by_category, analytics.CART_VS_PURCHASE_BY_CATEGORY_SQL),
    "cart_abandonment_by_brand": (analytics.cart_abandonment_by_brand, analytics.CART_ABANDONMENT_BY_BRAND_SQL),
    "abandonment_share_by_category": (analytics.abandonment_share_by_category, analytics.ABANDONMENT_SHARE_BY_CATEGORY_SQL),
    "abandonment_share_by_brand": (analytics.abandonment_share_by_brand, analytics.ABANDONMENT_SHARE_BY_BRAND_SQL),
    "brand_abandonment_all_categories": (
        analytics.brand_abandonment_all_categories,
        analytics.BRAND_ABANDONMENT_ALL_CATEGORIES_SQL,
    ),
    "buyer_activity_counts": (analytics.buyer_activity_counts, analytics.BUYER_ACTIVITY_COUNTS_SQL),
    "activity_per_session_training": (
        analytics.activity_per_session_training,
        analytics.ACTIVITY_PER_SESSION_TRAINING_SQL,
    ),
    "activity_per_session_scoring": (analytics.activity_per_session_scoring, analytics.ACTIVITY_PER_SESSION_SCORING_SQL),
    "cart_user_histories": (histories.cart_user_histories, histories.CART_USER_HISTORIES_SQL),
    "history_profile": (histories.history_profile, histories.HISTORY_PROFILE_SQL),
    "cart_items_shaped": (histories.cart_items_shaped, histories.CART_ITEMS_SHAPED_SQL),
    "scoring_set": (histories.scoring_set, histories.SCORING_SET_SQL),
    "feature_cardinality_check": (histories.feature_cardinality_check, histories.FEATURE_CARDINALITY_CHECK_SQL),
    "streaming_event_funnel": (streams.streaming_event_funnel, analytics.EVENT_FUNNEL_SQL),
    "streaming_session_activity": (streams.streaming_session_activity, analytics.ACTIVITY_PER_SESSION_SCORING_SQL),
    "streaming_hourly_activity": (streams.streaming_hourly_activity, streams.STREAMING_HOURLY_ACTIVITY_SQL),
    "streaming_dedup_events": (streams.streaming_dedup_events, streams.STREAMING_DEDUP_EVENTS_SQL),
    "brand_case_variants": (analytics.brand_case_variants, analytics.BRAND_CASE_VARIANTS_SQL),
    "category_conversion_by_day": (analytics.category_conversion_by_day, analytics.CATEGORY_CONVERSION_BY_DAY_SQL),
    "session_features": (models.session_features, models.SESSION_FEATURES_SQL),
    "features_without_target": (models.features_without_target, models.FEATURES_WITHOUT_TARGET_SQL),
    "feature_vocabulary": (models.feature_vocabulary, models.FEATURE_VOCABULARY_SQL),
    "repeat_buyers_by_category": (analytics.repeat_buyers_by_category, analytics.REPEAT_BUYERS_BY_CATEGORY_SQL),
    "ingest_event_files": (streams.ingest_event_files, streams.INGEST_EVENT_FILES_SQL),
    "event_line_rejects": (streams.event_line_rejects, streams.EVENT_LINE_REJECTS_SQL),
    "streaming_ingest_events": (streams.streaming_ingest_events, streams.INGEST_EVENT_FILES_SQL),
    "uploaded_csv_report": (uploads.uploaded_csv_report, uploads.UPLOADED_CSV_REPORT_SQL),
    "merge_exports_into_log": (uploads.merge_exports_into_log, uploads.MERGE_EXPORTS_INTO_LOG_SQL),
    "product_catalogue": (products.product_catalogue, products.PRODUCT_CATALOGUE_SQL),
    "products_bought_together": (products.products_bought_together, products.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "category_transitions": (products.category_transitions, products.CATEGORY_TRANSITIONS_SQL),
    "export_cart_features": (products.export_cart_features, products.EXPORT_CART_FEATURES_SQL),
    "brand_weekly_share": (shoppers.brand_weekly_share, shoppers.BRAND_WEEKLY_SHARE_SQL),
    "session_funnel_by_entry_category": (
        shoppers.session_funnel_by_entry_category,
        shoppers.SESSION_FUNNEL_BY_ENTRY_CATEGORY_SQL,
    ),
    "open_carts": (shoppers.open_carts, shoppers.OPEN_CARTS_SQL),
    "weekly_visitor_retention": (shoppers.weekly_visitor_retention, shoppers.WEEKLY_VISITOR_RETENTION_SQL),
    "cart_outcomes": (shoppers.cart_outcomes, shoppers.CART_OUTCOMES_SQL),
    "buyer_value_scores": (shoppers.buyer_value_scores, shoppers.BUYER_VALUE_SCORES_SQL),
}
