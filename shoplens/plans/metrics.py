"""Counts, funnel, visitors, time trends and per-session / per-user summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import weekday_of
from shoplens.operators.counting import row_count, type_counts
from shoplens.operators.stored_order import add_position, file_offsets, running_max_before, table_shape
from shoplens.sources.tables import with_stored_order
from shoplens.schema import CART, EVENT_COLUMNS, FUNNEL_STAGES, PURCHASE, VIEW

# Relative standard deviation asked of the HyperLogLog++ sketches (1 %).
APPROX_RSD = 0.01


def event_type_counts(clean: DataFrame) -> DataFrame:
    """Rows per event type of the clean events."""
    return clean.groupBy("event_type").agg(row_count(clean).alias("count"))


def distinct_actions(events: DataFrame, with_price: bool = True) -> DataFrame:
    """Cart and purchase actions per type after dropping repeats.

    Repeats are rows equal in type, product, user and session, and also in price when
    ``with_price`` (null equals null). Counted as distinct key tuples by a two-level
    aggregate, so a heavy user's rows are combined map-side before any shuffle.
    """
    keys = ["event_type", "product_id"] + (["price"] if with_price else []) + ["user_id", "user_session"]
    return (
        events.filter(F.col("event_type").isin(CART, PURCHASE))
        .select(*keys)
        .distinct()
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def unique_visitors(clean: DataFrame) -> DataFrame:
    """Exact number of distinct users among clean events."""
    return clean.agg(F.countDistinct("user_id").alias("unique_visitors"))


def approx_unique_visitors(clean: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct users; one small sketch per partition, merged."""
    return clean.agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("unique_visitors"))


def approx_daily_visitors(clean: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC date."""
    return clean.groupBy(F.to_date("event_time").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("visitors")
    )


def funnel_rows(totals: DataFrame) -> DataFrame:
    """Three stage rows from a one-row frame with a count column per funnel type."""
    stages = F.array(
        *[
            F.struct(F.lit(s).alias("stage"), F.lit(i + 1).alias("stage_order"), F.col(s).alias("events"))
            for i, s in enumerate(FUNNEL_STAGES)
        ]
    )
    return totals.select(F.col(VIEW).alias("_views"), F.explode(stages).alias("s")).select(
        "s.stage",
        "s.stage_order",
        "s.events",
        (F.lit(100.0) * F.col("s.events") / F.nullif(F.col("_views"), F.lit(0))).alias("percent_of_first"),
    )


def event_funnel(events: DataFrame) -> DataFrame:
    """View, cart and purchase counts, each with its percent of the view count.

    One conditional aggregate over the log gives all three counts; the three stage
    rows are then unpivoted from that single row.
    """
    return funnel_rows(events.agg(*type_counts(FUNNEL_STAGES, suffix="", df=events)))


def funnel_from_counts(counts: DataFrame) -> DataFrame:
    """The funnel rows from per-type counts ``(event_type, events)``; a missing type counts 0."""
    totals = counts.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("event_type") == s, F.col("events"))), F.lit(0)).cast("bigint").alias(s)
            for s in FUNNEL_STAGES
        ]
    )
    return funnel_rows(totals)


def daily_purchases(enriched: DataFrame) -> DataFrame:
    """Purchases per two-digit day of month, in day order."""
    return (
        enriched.filter(F.col("event_type") == PURCHASE)
        .groupBy("Day")
        .agg(row_count(enriched).alias("count"))
        .orderBy("Day")
    )


def hourly_activity(enriched: DataFrame) -> DataFrame:
    """Views, carts and purchases per two-digit hour, for hours that have views.

    One conditional aggregate replaces three per-type counts joined on the hour.
    """
    return (
        enriched.groupBy("Hour")
        .agg(*type_counts(FUNNEL_STAGES, df=enriched))
        .filter(F.col("view_count") > 0)
        .orderBy("Hour")
    )


def weekday_activity(events: DataFrame) -> DataFrame:
    """Views, carts and purchases per weekday (0 = Monday)."""
    return (
        events.filter(F.col("event_type").isin(*FUNNEL_STAGES))
        .groupBy(weekday_of().alias("weekday"))
        .agg(*type_counts(FUNNEL_STAGES))
    )


def day_hour_activity(events: DataFrame) -> DataFrame:
    """Views, carts and purchases per UTC date and hour, a heat-map grid."""
    return (
        events.filter(F.col("event_type").isin(*FUNNEL_STAGES))
        .groupBy(F.to_date("event_time").alias("date"), F.hour("event_time").alias("hour"))
        .agg(*type_counts(FUNNEL_STAGES))
    )


def product_conversion_rates(events: DataFrame) -> DataFrame:
    """Per product: views, carts, purchases and purchases per cart (null without carts)."""
    return (
        events.filter(F.col("event_type").isin(*FUNNEL_STAGES))
        .groupBy("product_id")
        .agg(*type_counts(FUNNEL_STAGES, suffix="s"))
        .withColumn("purchase_per_cart", F.try_divide(F.col("purchases").cast("double"), F.col("carts").cast("double")))
    )


def session_sizes(events: DataFrame) -> DataFrame:
    """Rows, users and first/last event time per non-null session, all rows counted."""
    return (
        events.filter(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("user_id").alias("users"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def session_summary(events: DataFrame) -> DataFrame:
    """One row per visit: its user, funnel counts, other rows, purchase flag, time span, products."""
    counts = type_counts(FUNNEL_STAGES, suffix="s")
    return (
        events.filter(F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            F.min("user_id").alias("user_id"),
            *counts,
            F.count_if(F.col("event_type").isNull() | ~F.col("event_type").isin(*FUNNEL_STAGES))
            .cast("bigint")
            .alias("other_events"),
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            F.countDistinct("product_id").alias("distinct_products"),
        )
        .select(
            "user_session",
            "user_id",
            "views",
            "carts",
            "purchases",
            "other_events",
            (F.col("purchases") > 0).alias("purchased"),
            "start_time",
            "end_time",
            "distinct_products",
        )
    )


def user_activity_summary(events: DataFrame) -> DataFrame:
    """One row per shopper: rows, sessions, funnel counts, purchase value and time span."""
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_session").alias("sessions"),
        *type_counts(FUNNEL_STAGES, suffix="s"),
        F.coalesce(F.sum(F.when(F.col("event_type") == PURCHASE, F.col("price"))), F.lit(0.0)).alias("purchase_value"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def cart_users(events: DataFrame) -> DataFrame:
    """Users with at least one cart row: their cart rows and distinct cart sessions."""
    return (
        events.filter(F.col("event_type") == CART)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("cart_rows"), F.countDistinct("user_session").alias("cart_sessions"))
    )


def session_journey(enriched: DataFrame, session_id: str) -> DataFrame:
    """All clean events of one visit in time order (the filter reaches the Parquet scan)."""
    return (
        enriched.filter(F.col("user_session") == F.lit(session_id))
        .select("event_time", "event_type", "product_id", "category", "product", "brand", "price", "user_id")
        .orderBy("event_time")
    )


def user_history_lookup(events: DataFrame, user_id: int) -> DataFrame:
    """All rows of one shopper in time order, across sessions; a range-partitioned sort."""
    return events.filter(F.col("user_id") == F.lit(user_id)).select(*EVENT_COLUMNS).orderBy("event_time")


def late_arrivals(events: DataFrame, slack_seconds: int = 3600) -> DataFrame:
    """Rows stored after an event more than ``slack_seconds`` newer than their own.

    ``events`` must be a Parquet scan: stored order is file path then row index.
    lateness_seconds = newest earlier event_time minus own event_time, rounded down.
    Positions come first, through a broadcast of one row per file, so the one shuffle
    (rows into blocks of positions) carries five narrow columns and no file paths.
    """
    rows = with_stored_order(events).select("_file", "_row", "event_time", "user_id", "event_type")
    offsets = file_offsets(rows)
    files, total = table_shape(offsets)
    positioned = add_position(rows, offsets, files=files).drop("_file", "_row")
    with_max = running_max_before(positioned, "event_time", "_newest_before", total_rows=total)
    lateness_micros = F.unix_micros(F.col("_newest_before").cast("timestamp")) - F.unix_micros(
        F.col("event_time").cast("timestamp")
    )
    return with_max.filter(lateness_micros > F.lit(slack_seconds * 1_000_000)).select(
        "position",
        "event_time",
        F.floor(lateness_micros / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"),
        "user_id",
        "event_type",
    )


# Most leading files named in the scan's file filter; beyond it the scan is not pruned.
MAX_PRUNED_FILES = 10_000


def first_rows(events: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows in stored order, in that order (``events`` a Parquet scan).

    Per-file row counts come from a scan that reads no columns. Only files that
    start before row ``n`` can hold such rows. Where they are at most
    :data:`MAX_PRUNED_FILES`, the scan is pruned to them, so a sample of a huge table
    reads one or a few files; otherwise their offsets stay distributed.
    """
    rows = with_stored_order(events)
    offsets = file_offsets(rows).filter(F.col("_offset") < F.lit(n)).select("_file", "_offset")
    head = rows.filter(F.col("_row") < F.lit(n))
    head_files, files = offsets.limit(MAX_PRUNED_FILES + 1).collect(), None
    if len(head_files) <= MAX_PRUNED_FILES:
        files = len(head_files)
        offsets = events.sparkSession.createDataFrame(head_files, "_file string, _offset bigint")
        head = head.filter(F.col("_file").isin([r[0] for r in head_files]))
    return (
        add_position(head, offsets, files=files)
        .filter(F.col("position") <= F.lit(n))
        .orderBy("position")
        .select(*EVENT_COLUMNS)
    )


def brand_case_variants(clean: DataFrame) -> DataFrame:
    """Brand spellings that share their lower-case form with another spelling.

    One row per spelling: ``brand_key`` (lower case), ``brand`` as stored, ``rows``
    with it and ``spellings`` of the key. Counting happens per brand first, so the
    window runs over the brand list, not over events.
    """
    per_brand = (
        clean.filter(F.col("brand") != F.lit("empty"))
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("brand_key", F.lower("brand"))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("brand_key"))
    return (
        per_brand.withColumn("spellings", spellings)
        .filter(F.col("spellings") > 1)
        .select("brand_key", "brand", "rows", "spellings")
    )


def category_conversion_by_day(enriched: DataFrame) -> DataFrame:
    """Per category and UTC date: views, carts, purchases and purchases per cart."""
    return (
        enriched.filter(F.col("event_type").isin(*FUNNEL_STAGES))
        .groupBy("category", F.to_date("event_time").alias("date"))
        .agg(*type_counts(FUNNEL_STAGES, suffix="s", df=enriched))
        .withColumn("purchase_per_cart", F.try_divide(F.col("purchases").cast("double"), F.col("carts").cast("double")))
    )


def repeat_buyers_by_category(enriched: DataFrame) -> DataFrame:
    """Per category: buyers, buyers who purchased in two or more sessions, and their share.

    Purchases are first reduced to one row per (category, user) with the user's
    purchase sessions, so a heavy buyer adds one row, not all of their purchases.
    """
    per_user = (
        enriched.filter(F.col("event_type") == PURCHASE)
        .groupBy("category", "user_id")
        .agg(F.countDistinct("user_session").alias("_sessions"))
    )
    return (
        per_user.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count_if(F.col("_sessions") >= 2).cast("bigint").alias("repeat_buyers"),
        )
        .withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers"))
    )


# Accuracy of the quantile sketch: rank error at most 1 / LATENCY_ACCURACY of the rows.
LATENCY_ACCURACY = 10_000


def cart_to_purchase_latency(enriched: DataFrame, accuracy: int = LATENCY_ACCURACY) -> DataFrame:
    """Per category: carted products bought later in the same session, and how long it took.

    For each (session, product) the earliest cart row is paired with the earliest
    purchase at or after it; the cart side has one row per key, so the join never
    pairs repeated carts with repeated purchases. Median and 90th percentile seconds
    come from a bounded quantile sketch per category.
    """
    carts = (
        enriched.filter((F.col("event_type") == CART) & F.col("user_session").isNotNull())
        .groupBy("user_session", "product_id")
        .agg(F.min("event_time").alias("_cart_time"), F.min("category").alias("category"))
    )
    buys = enriched.filter((F.col("event_type") == PURCHASE) & F.col("user_session").isNotNull()).select(
        "user_session", "product_id", F.col("event_time").alias("_buy_time")
    )
    paired = (
        carts.join(buys, ["user_session", "product_id"])
        .filter(F.col("_buy_time") >= F.col("_cart_time"))
        .groupBy("user_session", "product_id", "category", "_cart_time")
        .agg(F.min("_buy_time").alias("_buy_time"))
        .withColumn(
            "_seconds",
            (F.unix_micros(F.col("_buy_time")) - F.unix_micros(F.col("_cart_time"))) / F.lit(1_000_000.0),
        )
    )
    return paired.groupBy("category").agg(
        F.count(F.lit(1)).alias("bought_carts"),
        F.percentile_approx("_seconds", 0.5, accuracy).alias("median_seconds"),
        F.percentile_approx("_seconds", 0.9, accuracy).alias("p90_seconds"),
    )
