"""Top categories, products and brands, per-category ranks and treemap hierarchies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.counting import row_count
from shoplens.operators.ranking import rank_within, top_k
from shoplens.schema import CART, PURCHASE, UNKNOWN, VIEW

BROWSE_TYPES = (VIEW, CART)


def _known(df: DataFrame, known_product: bool = True) -> DataFrame:
    known = F.col("category") != F.lit(UNKNOWN)
    if known_product:
        known = known & (F.col("product") != F.lit(UNKNOWN))
    return df.filter(known)


def browsed_known(enriched: DataFrame, known_product: bool = True) -> DataFrame:
    """View and cart rows whose category (and by default product) is known."""
    return _known(enriched.filter(F.col("event_type").isin(*BROWSE_TYPES)), known_product)


def purchased_known(enriched: DataFrame, known_product: bool = True) -> DataFrame:
    """Purchase rows whose category (and by default product) is known."""
    return _known(enriched.filter(F.col("event_type") == PURCHASE), known_product)


def _count_by(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(row_count(df).alias(name))


def top_categories_browsed(enriched: DataFrame, k: int = 10, known_product: bool = True) -> DataFrame:
    """The k categories with the most browse rows, ties by category name.

    ``known_product=False`` keeps rows whose product is unknown (the dashboard's rule).
    """
    counts = _count_by(browsed_known(enriched, known_product), ["category"], "browsed_category_count")
    return top_k(counts, [F.desc("browsed_category_count"), F.asc("category")], k)


def top_categories_purchased(enriched: DataFrame, k: int = 10, known_product: bool = True) -> DataFrame:
    """The k categories with the most purchases, ties by category name."""
    counts = _count_by(purchased_known(enriched, known_product), ["category"], "purchased_category_count")
    return top_k(counts, [F.desc("purchased_category_count"), F.asc("category")], k)


def cart_counts_by_product(enriched: DataFrame) -> DataFrame:
    """Cart rows per (category, product), unknown names included."""
    return _count_by(enriched.filter(F.col("event_type") == CART), ["category", "product"], "cart_count")


def purchase_counts_by_product(enriched: DataFrame) -> DataFrame:
    """Purchase rows per known (category, product)."""
    return _count_by(purchased_known(enriched), ["category", "product"], "purchase_count")


def cart_to_purchase_top20(enriched: DataFrame, k: int = 20) -> DataFrame:
    """Carted products beside their purchase counts, the k with most purchases.

    Both sides are aggregated before the join, so it joins catalogue-sized tables.
    """
    joined = cart_counts_by_product(enriched).join(
        purchase_counts_by_product(enriched), ["category", "product"], "left"
    )
    order = [F.desc_nulls_last("purchase_count"), F.desc("cart_count"), F.asc("category"), F.asc("product")]
    return top_k(joined.select("category", "product", "cart_count", "purchase_count"), order, k)


def top5_products_per_category(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Per category, the products ranked up to k by purchases, ties kept."""
    return rank_within(purchase_counts_by_product(enriched), ["category"], [F.desc("purchase_count")], k)


def _brand_counts(rows: DataFrame) -> DataFrame:
    return _count_by(rows, ["category", "brand"], "count")


def top5_brands_browsed(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Per category, the brands ranked up to k by browse rows, ties kept."""
    return rank_within(_brand_counts(browsed_known(enriched)), ["category"], [F.desc("count")], k)


def top5_brands_purchased(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Per category, the brands ranked up to k by purchases, ties kept."""
    return rank_within(_brand_counts(purchased_known(enriched)), ["category"], [F.desc("count")], k)


def brand_hierarchy(brand_counts: DataFrame, categories: int = 10, brands: int = 5) -> DataFrame:
    """Treemap data: the top categories by total count, each with exactly its top brands.

    Category totals are a catalogue-sized aggregate; the chosen categories (at most
    ``categories`` rows, a proven bound) are broadcast into a semi join.
    """
    totals = brand_counts.groupBy("category").agg(F.sum("count").alias("category_total"))
    top = top_k(totals, [F.desc("category_total"), F.asc("category")], categories)
    kept = brand_counts.join(F.broadcast(top), "category")
    return rank_within(kept, ["category"], [F.desc("count"), F.asc("brand")], brands, ties=False, rank_col="_n").select(
        "category", "brand", "count", "category_total"
    )


def brand_hierarchy_purchased(enriched: DataFrame) -> DataFrame:
    """Top ten purchased categories, five leading brands each, with category totals."""
    return brand_hierarchy(_brand_counts(purchased_known(enriched)))


def brand_hierarchy_browsed(enriched: DataFrame) -> DataFrame:
    """Top ten browsed categories, five leading brands each, with category totals."""
    return brand_hierarchy(_brand_counts(browsed_known(enriched)))


def brand_rollup(hierarchy: DataFrame) -> DataFrame:
    """Sums at each level of a category-to-brand hierarchy: brand, category and all."""
    level: Column = (
        F.when(F.grouping_id() == 0, F.lit("brand")).when(F.grouping_id() == 1, F.lit("category")).otherwise(F.lit("all"))
    )
    return hierarchy.rollup("category", "brand").agg(F.sum("count").cast("bigint").alias("total"), level.alias("level")).select(
        "level", "category", "brand", "total"
    )


def brand_rollup_purchased(enriched: DataFrame) -> DataFrame:
    """Rollup totals of the purchased category-to-brand hierarchy."""
    return brand_rollup(brand_hierarchy_purchased(enriched))


