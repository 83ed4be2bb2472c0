"""Feature rows for the purchase model, built as aggregates over the event log.

One row per session that holds a cart or purchase row. The row kept for a session
is its earliest purchase, or its earliest cart row where nothing was bought (ties by
product and price), so a session that bought is labelled as one. It is chosen by a ``min`` over
a struct: a hash aggregate with map-side combining, so a very large session is
never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import purchase_label, weekday_of
from shoplens.plans.activity import activity_per_session_scoring, activity_per_session_training
from shoplens.plans.prepare import add_names, fill_empty
from shoplens.schema import CART, CATEGORICAL_FEATURES, EVENT_COLUMNS, LABEL, PURCHASE, VIEW

FEATURE_COLUMNS = ["event_type", "brand", "price", "count", "week", "category", "product"]
SESSION_FEATURE_COLUMNS = ["user_session"] + FEATURE_COLUMNS + [LABEL]

# Share of sessions put in the training part, and the seed of the split.
TRAIN_FRACTION = 0.7
SPLIT_SEED = 42


def picked_rows(enriched: DataFrame) -> DataFrame:
    """The row ``r`` kept for each session with a cart or purchase."""
    return (
        enriched.filter(F.col("event_type").isin(CART, PURCHASE) & F.col("user_session").isNotNull())
        .groupBy("user_session")
        .agg(
            F.min(
                F.struct((F.col("event_type") != PURCHASE).alias("unsold"), "event_time", "event_type", "product_id", "price", "brand", "category", "product", "user_id")
            ).alias("r")
        )
    )


def _session_rows(enriched: DataFrame, counts: DataFrame) -> DataFrame:
    return picked_rows(enriched).join(counts.filter(F.col("user_session").isNotNull()), "user_session").select(
        "user_session",
        "r.event_type",
        "r.brand",
        "r.price",
        F.col("count").cast("bigint").alias("count"),
        weekday_of("r.event_time").alias("week"),
        "r.category",
        "r.product",
        purchase_label("r.event_type").alias(LABEL),
        "r.user_id",
        "r.product_id",
        "r.event_time",
    )


def session_features(enriched: DataFrame) -> DataFrame:
    """Labelled training rows: one per session, count as training defines it."""
    return _session_rows(enriched, activity_per_session_training(enriched)).select(*SESSION_FEATURE_COLUMNS)


def scoring_rows(events: DataFrame) -> DataFrame:
    """Feature rows of an uploaded event file, count as the scoring app defines it.

    Keeps ``user_id``, ``product_id`` and ``event_time`` to pick each user's latest
    row; rows with a null feature are dropped.
    """
    enriched = add_names(fill_empty(events.filter(F.col("event_type").isNotNull())))
    rows = _session_rows(enriched, activity_per_session_scoring(events))
    return rows.dropna(subset=FEATURE_COLUMNS + ["user_id"])


def features_without_target(features: DataFrame) -> DataFrame:
    """Session feature rows without the label, for an application to score."""
    return features.select(*FEATURE_COLUMNS)


def feature_vocabulary(features: DataFrame, columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Index of each categorical value: frequency descending, then value ascending, from 0.

    This is the order a frequency-ordered string indexer assigns. The window runs
    over the aggregated (catalogue-sized) value counts, not over the rows.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    counts = (
        features.select(pairs.alias("p"))
        .select("p.feature", "p.value")
        .filter(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    order = Window.partitionBy("feature").orderBy(F.desc("frequency"), F.asc("value"))
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("int"))


def split_column(seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION, key: str = "user_session"):
    """'train' or 'test' from a seeded hash of the session id.

    Depends only on the key and the seed, never on labels or features, so the same
    seed always gives the same assignment and a session is never split.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return F.when(bucket < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(features: DataFrame, seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Each session feature row with its part, 'train' or 'test'."""
    return features.select("user_session", split_column(seed, train_fraction).alias("split"))


def feature_cardinality_check(scoring_events: DataFrame) -> DataFrame:
    """Whether each categorical feature of a scoring file's cart rows has two or more values."""
    carts = add_names(fill_empty(scoring_events.filter(F.col("event_type") == CART)))
    counts = carts.agg(*[F.countDistinct(c).alias(c) for c in ["category", "brand", "product", "event_type"]])
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("feature"), F.col(c).alias("distinct_values"))
                for c in ["category", "brand", "product", "event_type"]
            ]
        )
    )
    return counts.select(rows.alias("r")).select(
        "r.feature", "r.distinct_values", (F.col("r.distinct_values") >= 2).alias("ok")
    )


def scoring_set(scoring_events: DataFrame) -> DataFrame:
    """The rows a scoring file asks to score: those flagged ``for_prediction = 1``."""
    return scoring_events.filter(F.col("for_prediction") == 1)


def build_scoring_set(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """A scoring file for the given sessions: cart rows flagged 1, view and purchase rows 0.

    ``sessions`` holds a ``user_session`` column; it is made distinct and joined as a
    semi join, so any number of sessions may be asked for.
    """
    wanted = sessions.select("user_session").distinct()
    rows = events.join(wanted, "user_session", "left_semi").select(*EVENT_COLUMNS)
    carts = rows.filter(F.col("event_type") == CART).withColumn("for_prediction", F.lit(1))
    context = rows.filter(F.col("event_type").isin(VIEW, PURCHASE)).withColumn("for_prediction", F.lit(0))
    return carts.unionByName(context)
