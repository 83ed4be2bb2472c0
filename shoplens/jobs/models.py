"""Purchase-model jobs: features, split, training, saved-model checks and scoring.

The model is saved below the session's shared folder, in a folder named after the
table folder it was trained on. Jobs that score load that model and fail where none has
been saved; :mod:`shoplens.jobs.first_runs` has the same jobs with a training run before them.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.jobs.analytics import WEIGHTS_CTE
from shoplens.jobs.common import enriched, table
from shoplens.ml import carts
from shoplens.ml import features as feats
from shoplens.ml import model as mdl
from shoplens.plans.histories import ensure_columns
from shoplens.plans.prepare import add_names, fill_empty
from shoplens.plans.shoppers import cart_outcomes
from shoplens.schema import CART
from shoplens.session import kept_dir, run_dir, shared_dir, use_utc
from shoplens.sinks import read_written_csv, write_csv
from shoplens.sources.tables import read_scoring_csv

log = logging.getLogger(__name__)


def model_path(spark: SparkSession, base_dir: str, kind: str = "purchase") -> str:
    """Where the model of this kind trained on ``base_dir`` is saved."""
    return kept_dir(spark, f"models/{kind}", base_dir)


def session_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One labelled feature row per session with a cart or purchase."""
    return feats.session_features(enriched(spark, base_dir))


def _checkpointed_features(spark: SparkSession, base_dir: str) -> DataFrame:
    shared_dir(spark)
    return feats.session_features(enriched(spark, base_dir)).checkpoint()


def feature_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index each categorical value gets: frequency descending, then value."""
    return feats.feature_vocabulary(feats.picked_rows(enriched(spark, base_dir)).select("r.*"))


def features_without_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the feature rows without the label as a CSV folder with a header."""
    rows = feats.features_without_target(session_features(spark, base_dir))
    path = write_csv(rows, run_dir(spark, "features_without_target"))
    return read_written_csv(spark, path, rows.schema)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 70/30 split of the session feature rows."""
    return feats.train_test_split(feats.picked_rows(enriched(spark, base_dir)))


def train_purchase_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build features, split by session, fit encoders and forest, save, reload, score the test part."""
    rows = _checkpointed_features(spark, base_dir).withColumn("_split", feats.split_column())
    train = rows.filter(F.col("_split") == "train")
    train_rows = train.count()
    if not train_rows:
        raise ValueError(f"no session with a cart or purchase to train on in {base_dir}")
    path = mdl.save_model(mdl.fit_purchase_model(train), model_path(spark, base_dir))
    judged = mdl.accuracy(mdl.predict(mdl.load_model(path), rows.filter(F.col("_split") == "test")))
    return judged.select(F.lit(train_rows).cast("bigint").alias("train_rows"), F.col("rows").alias("test_rows"), "accuracy")


def saved_model(spark: SparkSession, base_dir: str, kind: str = "purchase") -> PipelineModel:
    """The model of this kind saved for ``base_dir``; an error where none is saved or it cannot be read."""
    path = model_path(spark, base_dir, kind)
    if not is_saved(spark, path):
        raise FileNotFoundError(f"no {kind} model is saved at {path}; run the training job for {base_dir} first")
    return mdl.load_model(path)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at ``path``, on whichever file system it names."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session feature rows encoded by the saved model into the vectors its forest reads."""
    return mdl.feature_vectors(saved_model(spark, base_dir), session_features(spark, base_dir))


def purchase_model_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the saved model on the test sessions."""
    model = saved_model(spark, base_dir)
    rows = session_features(spark, base_dir).filter(feats.split_column() == "test")
    return mdl.accuracy(mdl.predict(model, rows))


def model_save_load_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit a model, save it to a new folder, reload it, and count rows the two score differently."""
    rows = _checkpointed_features(spark, base_dir)
    fitted = mdl.fit_purchase_model(rows.filter(feats.split_column() == "train"))
    copy = mdl.load_model(mdl.save_model(fitted, run_dir(spark, "model_roundtrip")))
    return mdl.prediction_mismatches(fitted, copy, rows)


def _scoring_requests(spark: SparkSession, base_dir: str, requests: str | None) -> DataFrame:
    """The uploaded CSV file ``requests`` where one is named, else the folder's requests."""
    if requests is None:
        return table(spark, base_dir, "cart_requests")
    use_utc(spark)
    return read_scoring_csv(spark, requests)


def _scored_users(spark: SparkSession, base_dir: str, requests: str | None) -> DataFrame:
    model = saved_model(spark, base_dir)
    rows = feats.scoring_rows(_scoring_requests(spark, base_dir, requests))
    return mdl.user_predictions(mdl.predict(model, rows))


def score_users(spark: SparkSession, base_dir: str, requests: str | None = None) -> DataFrame:
    """One purchase label per user of the scoring requests or of an uploaded CSV file."""
    return _scored_users(spark, base_dir, requests)


def user_prediction_summary(spark: SparkSession, base_dir: str, requests: str | None = None) -> DataFrame:
    """Users scored and users predicted to purchase."""
    return mdl.user_prediction_summary(_scored_users(spark, base_dir, requests))


def shape_cart_rows(history: DataFrame) -> DataFrame:
    """Cart rows of a history file with every model input present.

    Names come from the category code and brand when the file lacks them; missing
    numeric inputs are 0.0, then a null count is 1 and a null week 0.
    """
    carts = history.filter(F.col("event_type") == CART)
    if "category" not in carts.columns or "product" not in carts.columns:
        carts = add_names(fill_empty(carts))
    else:
        carts = carts.withColumn("brand", F.coalesce("brand", F.lit("empty")))
    carts = ensure_columns(carts, ["count", "week", "price", "event_type", "brand", "category", "product"])
    return carts.withColumns(
        {
            "count": F.coalesce(F.col("count").cast("double"), F.lit(1.0)),
            "week": F.coalesce(F.col("week").cast("double"), F.lit(0.0)),
        }
    )


SCORED_CART_COLUMNS = ["user_id", "user_session", "product_id", "brand", "category", "product", "price"]


def score_cart_rows(model: PipelineModel, history: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Score each cart row of a history file; adds ``prediction`` and ``will_purchase``."""
    keep = SCORED_CART_COLUMNS + (extra or [])
    return mdl.predict(model, shape_cart_rows(history), keep).withColumn("will_purchase", mdl.yes_no())


def _report_cardinality(requests: DataFrame) -> None:
    for row in feats.feature_cardinality_check(requests).filter(~F.col("ok")).collect():
        log.warning("scoring feature %s has %d distinct values; one-hot parts carry no signal", row[0], row[1])


def score_cart_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every cart row of the scoring requests and write the predictions folder."""
    requests = table(spark, base_dir, "cart_requests")
    _report_cardinality(requests)
    scored = score_cart_rows(saved_model(spark, base_dir), requests)
    path = write_csv(scored, run_dir(spark, "cart_predictions"))
    written = read_written_csv(spark, path, scored.schema)
    summary = mdl.cart_prediction_summary(written).first()
    log.info(
        "scored %d cart rows into %s: %d predicted purchases (%.1f%%)",
        summary["items"], path, summary["predicted_purchases"], summary["percent"],
    )
    return written


def cart_prediction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart rows scored, predicted purchases and their percent."""
    requests = table(spark, base_dir, "cart_requests")
    return mdl.cart_prediction_summary(score_cart_rows(saved_model(spark, base_dir), requests))


def evaluate_cart_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart predictions of the flagged rows judged against the purchases that followed."""
    requests = table(spark, base_dir, "cart_requests")
    scored = score_cart_rows(saved_model(spark, base_dir), requests, extra=["for_prediction"])
    flagged = scored.filter(F.col("for_prediction") == 1)
    return mdl.evaluate_cart_scores(flagged, table(spark, base_dir, "held_out_purchases"))


def train_cart_purchase_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn which carted products get bought in the same visit, save the model, judge it on unseen visits."""
    shared_dir(spark)
    rows = cart_outcomes(enriched(spark, base_dir)).withColumn("_split", feats.split_column()).checkpoint()
    path = mdl.save_model(carts.fit(rows.filter("_split = 'train'")), model_path(spark, base_dir, "carts"))
    return carts.judge(mdl.load_model(path), rows)


def forecast_cart_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each requested cart row is bought, beside what happened; written as Parquet."""
    found = carts.forecast(
        saved_model(spark, base_dir, "carts"), table(spark, base_dir, "cart_requests"), table(spark, base_dir, "held_out_purchases")
    )
    out = run_dir(spark, "cart_forecast")
    found.write.parquet(out)
    written = spark.read.schema(found.schema).parquet(out)
    yes, bought = F.col("will_purchase") == "YES", F.col("bought") == 1
    rows, said, right = written.agg(F.count(F.lit(1)), F.count_if(yes), F.count_if(yes & bought)).first()
    log.info("%d cart rows in %s: %d predicted purchases (%.1f%%), %d true and %d false",
             rows, out, said, 100 * said / max(rows, 1), right, said - right)
    return written


# DuckDB statements of the feature rows: each session keeps its smallest cart or purchase
# row under (time, type, product, price, brand, category, product name, user), the same
# choice the Spark plan makes.
SESSION_FEATURES_CTE = (
    WEIGHTS_CTE
    + """,
session_counts AS (
    SELECT user_session, CAST(sum(w.w) AS BIGINT) AS count FROM enriched JOIN w USING (user_id) GROUP BY user_session
),
picked AS (
    SELECT user_session,
           min({'n': event_type <> 'purchase', 't': event_time, 'e': event_type, 'p': product_id, 'pr': price, 'b': brand,
                'c': category, 'pd': product, 'u': user_id}) AS r
    FROM enriched WHERE event_type IN ('cart', 'purchase') AND user_session IS NOT NULL
    GROUP BY user_session
),
session_features AS (
    SELECT p.user_session, p.r.e AS event_type, p.r.b AS brand, p.r.pr AS price, s.count,
           CAST(isodow(p.r.t) - 1 AS INTEGER) AS week, p.r.c AS category, p.r.pd AS product,
           CAST(p.r.e = 'purchase' AS INTEGER) AS is_purchased
    FROM picked p JOIN session_counts s USING (user_session)
)"""
)

SESSION_FEATURES_SQL = f"WITH {SESSION_FEATURES_CTE} SELECT * FROM session_features"

FEATURES_WITHOUT_TARGET_SQL = (
    f"WITH {SESSION_FEATURES_CTE} SELECT event_type, brand, price, count, week, category, product FROM session_features"
)

FEATURE_VOCABULARY_SQL = f"""
WITH {SESSION_FEATURES_CTE},
pairs AS (
    SELECT 'category' AS feature, category AS value FROM session_features
    UNION ALL SELECT 'event_type', event_type FROM session_features
    UNION ALL SELECT 'brand', brand FROM session_features
    UNION ALL SELECT 'product', product FROM session_features
),
counted AS (SELECT feature, value, count(*) AS frequency FROM pairs WHERE value IS NOT NULL GROUP BY feature, value)
SELECT feature, value, frequency,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY frequency DESC, value) - 1 AS INTEGER) AS index
FROM counted"""
