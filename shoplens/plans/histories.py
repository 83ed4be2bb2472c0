"""Cart-session histories of sampled users, shaped for the cart scorer.

The chosen users (a bounded list of ``n_users`` ids) become one filter, so one plan
pulls every history at once, with no loop over users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import weekday_of
from shoplens.operators.stored_order import broadcast_if_small
from shoplens.plans.prepare import add_names, fill_empty
from shoplens.schema import CART, EVENT_COLUMNS

# Users sampled by the history extractor.
DEFAULT_HISTORY_USERS = 20
# Most user ids written into the scan filter; more are joined instead.
MAX_LISTED_USERS = 10_000

HISTORY_COLUMNS = EVENT_COLUMNS + ["category", "product", "day", "hour", "weekday", "needs_prediction", "count"]


def first_cart_users(events: DataFrame, n_users: int = DEFAULT_HISTORY_USERS) -> DataFrame:
    """The ``n_users`` smallest user ids with a cart row (at most n rows)."""
    return (
        events.filter(F.col("event_type") == CART)
        .select("user_id")
        .distinct()
        .orderBy("user_id")
        .limit(n_users)
    )


def cart_user_histories(events: DataFrame, n_users: int = DEFAULT_HISTORY_USERS) -> DataFrame:
    """All rows of the chosen users' sessions that hold a cart row, with feature columns.

    The chosen ids (at most ``n_users``) are brought to the driver and applied as an
    ``IN`` filter, which reaches the Parquet reader and skips row groups that hold
    none of them; for more than :data:`MAX_LISTED_USERS` ids a semi join is used. ``count`` is the number of output rows in the row's session: an
    aggregate joined back, so a very large session is combined map-side instead of
    held in one window.
    """
    if n_users <= MAX_LISTED_USERS:
        user_ids = [r.user_id for r in first_cart_users(events, n_users).collect()]
        chosen = events.filter(F.col("user_id").isin(user_ids))
    else:
        users = broadcast_if_small(first_cart_users(events, n_users), n_users)
        chosen = events.join(users, "user_id", "left_semi")
    cart_sessions = (
        chosen.filter((F.col("event_type") == CART) & F.col("user_session").isNotNull())
        .select("user_id", "user_session")
        .distinct()
    )
    rows = chosen.join(cart_sessions, ["user_id", "user_session"], "left_semi")
    sizes = rows.groupBy("user_session").agg(F.count(F.lit(1)).alias("count"))
    return (
        add_names(fill_empty(rows.select(*EVENT_COLUMNS)))
        .withColumns(
            {
                "day": F.dayofmonth("event_time"),
                "hour": F.hour("event_time"),
                "weekday": weekday_of(),
                "needs_prediction": F.coalesce(F.col("event_type") == F.lit(CART), F.lit(False)),
            }
        )
        .join(sizes, "user_session")
        .select(*HISTORY_COLUMNS)
    )


def history_profile(history: DataFrame) -> DataFrame:
    """Rows, users, sessions, rows to predict and distinct categories, products, brands."""
    return history.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("user_session").alias("sessions"),
        F.count_if("needs_prediction").cast("bigint").alias("rows_to_predict"),
        F.countDistinct("category").alias("categories"),
        F.countDistinct("product").alias("products"),
        F.countDistinct("brand").alias("brands"),
    )


# Defaults the cart scorer fills in: missing numeric column, missing text column,
# then per-column defaults for nulls.
MISSING_NUMBER = 0.0
MISSING_TEXT = "unknown"
NULL_DEFAULTS = {"count": 1, "week": 0, "hour": 0, "day": 1}

SHAPED_COLUMNS = [
    "event_type",
    "brand",
    "price",
    "count",
    "week",
    "category",
    "product",
    "is_purchased",
    "product_id",
    "user_id",
    "user_session",
    "hour",
    "day",
]
_NUMERIC_INPUTS = {"price", "count", "week", "hour", "day", "product_id", "user_id"}


def ensure_columns(df: DataFrame, columns: list[str], numeric: set[str] = _NUMERIC_INPUTS) -> DataFrame:
    """Add each missing column: 0.0 for a numeric one, 'unknown' for text."""
    missing = {c: F.lit(MISSING_NUMBER if c in numeric else MISSING_TEXT) for c in columns if c not in df.columns}
    return df.withColumns(missing) if missing else df


def cart_items_shaped(history: DataFrame) -> DataFrame:
    """Cart rows of a history file in the model's input columns, defaults filled.

    ``week`` is the row's weekday, as in the model's training rows.
    """
    carts = history.filter(F.col("event_type") == CART)
    if "weekday" in carts.columns:
        carts = carts.withColumn("week", F.col("weekday"))
    carts = ensure_columns(carts, [c for c in SHAPED_COLUMNS if c != "is_purchased"])
    return carts.select(
        "event_type",
        "brand",
        F.col("price").cast("double").alias("price"),
        F.coalesce(F.col("count").cast("bigint"), F.lit(NULL_DEFAULTS["count"]).cast("bigint")).alias("count"),
        F.coalesce(F.col("week").cast("int"), F.lit(NULL_DEFAULTS["week"])).alias("week"),
        "category",
        "product",
        F.lit(0).alias("is_purchased"),
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        "user_session",
        F.coalesce(F.col("hour").cast("int"), F.lit(NULL_DEFAULTS["hour"])).alias("hour"),
        F.coalesce(F.col("day").cast("int"), F.lit(NULL_DEFAULTS["day"])).alias("day"),
    )
