"""The purchase model: one saved Spark ML pipeline used for training and scoring.

Indexers, one-hot encoders, the assembler and the random forest are fitted together
and saved as a single ``PipelineModel``. Scoring loads that model and never refits
an encoder on scoring data, so vector slots always mean what they meant in training.
Unseen category values map to an all-zero one-hot part.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.ml.forest import WideForestClassifier
from shoplens.schema import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES

# Forest settings: 20 trees of depth at most 5, 32 bins, seed 42; the impurity is always Gini's.
FOREST_PARAMS = {"numTrees": 20, "maxDepth": 5, "maxBins": 32, "seed": 42}
FOREST_TASK_BYTES = 64 << 20  # of encoded rows that one task trains on
ROW_SLOTS = 64  # four-byte slots that an encoded row takes: its filled ones and its part in each tree


def purchase_pipeline(forest_params: dict | None = None, categorical: list[str] | None = None) -> Pipeline:
    """Index and one-hot encode the categorical features, assemble, then a random forest.

    ``categorical`` defaults to category, event type, brand and product. The label is
    derived from the event type, so a model meant to predict purchases before they
    happen should leave ``event_type`` out.
    """
    cats = list(categorical or CATEGORICAL_FEATURES)
    idx = [f"{c}_idx" for c in cats]
    vec = [f"{c}_vec" for c in cats]
    indexer = StringIndexer(inputCols=cats, outputCols=idx, handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=idx, outputCols=vec)
    assembler = VectorAssembler(inputCols=vec + NUMERIC_FEATURES, outputCol="features")
    forest = WideForestClassifier(vec + NUMERIC_FEATURES, **{**FOREST_PARAMS, **(forest_params or {})})
    return Pipeline(stages=[indexer, encoder, assembler, forest])


def with_label(features: DataFrame) -> DataFrame:
    """The 0/1 purchase label as the double column the classifier reads."""
    return features.withColumn("label", F.col(LABEL).cast("double"))


def fit_purchase_model(train: DataFrame, categorical: list[str] | None = None) -> PipelineModel:
    """Fit encoders and forest on the training rows as one model."""
    *encoding, forest = purchase_pipeline(categorical=categorical).getStages()
    encoders = Pipeline(stages=encoding).fit(train)
    rows = encoders.transform(spread_out(with_label(train), ROW_SLOTS))
    return PipelineModel(stages=[*encoders.stages, forest.fit(rows)])


def spread_out(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` over so many partitions that each stays small once a row takes ``width`` slots of four bytes."""
    parts = -(-rows.count() * width * 4 // FOREST_TASK_BYTES)
    return rows if parts <= 1 else rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism))


def save_model(model: PipelineModel, path: str) -> str:
    """Save the model folder, replacing an earlier save at the same path."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a saved purchase model; raises if the folder holds none."""
    return PipelineModel.load(path)


def predict(model: PipelineModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Score rows; keeps the given input columns (default all) plus ``prediction``."""
    cols = keep if keep is not None else rows.columns
    return model.transform(rows).select(*cols, "prediction")


def accuracy(scored: DataFrame) -> DataFrame:
    """rows, correct and accuracy (null without rows) of scored labelled rows."""
    correct = F.count_if(F.col("prediction") == F.col(LABEL).cast("double")).cast("bigint")
    return scored.agg(F.count(F.lit(1)).alias("rows"), correct.alias("correct")).withColumn(
        "accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double"))
    )


def _stage_outputs(model: PipelineModel) -> list[str]:
    """Columns a fitted purchase model adds to the rows it scores."""
    indexer = model.stages[0]
    cats = indexer.getInputCols()
    return (
        [f"{c}_idx" for c in cats]
        + [f"{c}_vec" for c in cats]
        + ["features", "rawPrediction", "probability", "prediction"]
    )


def prediction_mismatches(first: PipelineModel, second: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows scored and rows where the two models disagree, in one pass over ``rows``."""
    a = first.transform(rows).withColumnRenamed("prediction", "_first").drop(
        *[c for c in _stage_outputs(first) if c != "prediction"]
    )
    b = second.transform(a)
    return b.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("_first").eqNullSafe(F.col("prediction"))).cast("bigint").alias("mismatches"),
    )


def user_predictions(scored_rows: DataFrame) -> DataFrame:
    """One label per user from the user's latest scored row (time, then lowest product id)."""
    latest = F.max_by(F.col("prediction"), F.struct(F.col("event_time"), -F.col("product_id")))
    return (
        scored_rows.groupBy("user_id")
        .agg(latest.alias("p"))
        .select(
            "user_id",
            F.when(F.col("p") == 1.0, F.lit("Will Purchase")).otherwise(F.lit("Won't Purchase")).alias("prediction"),
        )
        .orderBy("user_id")
    )


def user_prediction_summary(users: DataFrame) -> DataFrame:
    """Users scored, users predicted to purchase and their percent (2 decimals, 0 without users)."""
    return users.agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("prediction") == "Will Purchase").cast("bigint").alias("will_purchase"),
    ).withColumn(
        "percent_will_purchase",
        F.coalesce(F.round(F.try_divide(F.col("will_purchase") * 100.0, F.col("users").cast("double")), 2), F.lit(0.0)),
    )


def cart_prediction_summary(scored_carts: DataFrame) -> DataFrame:
    """Cart rows scored, predicted purchases and their percent (1 decimal, 0 without rows)."""
    return scored_carts.agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("will_purchase") == "YES").cast("bigint").alias("predicted_purchases"),
    ).withColumn(
        "percent",
        F.coalesce(
            F.round(F.try_divide(F.col("predicted_purchases") * 100.0, F.col("items").cast("double")), 1), F.lit(0.0)
        ),
    )


def yes_no(prediction: str = "prediction"):
    """'YES' for a predicted purchase (1.0), else 'NO'."""
    return F.when(F.col(prediction) == 1.0, F.lit("YES")).otherwise(F.lit("NO"))


def evaluate_cart_scores(scored_requested: DataFrame, purchases: DataFrame) -> DataFrame:
    """Confusion counts and accuracy of cart predictions against purchases that followed.

    A cart row is bought when a later purchase has its user, session and product
    (a missing session matches a missing session); repeated purchases count once,
    as the keys are made distinct before the join.
    """
    keys = ["user_id", "user_session", "product_id"]
    bought = purchases.select(*[F.col(k).alias(f"_b_{k}") for k in keys]).distinct().withColumn("_bought", F.lit(True))
    same = [scored_requested[k].eqNullSafe(bought[f"_b_{k}"]) for k in keys]
    rows = (
        scored_requested.join(bought, same, "left")
        .drop(*[f"_b_{k}" for k in keys])
        .withColumn("_bought", F.coalesce("_bought", F.lit(False)))
    )
    pos = F.col("prediction") == 1.0
    yes = F.col("_bought")
    return rows.agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(yes).cast("bigint").alias("bought"),
        F.count_if(pos & yes).cast("bigint").alias("true_pos"),
        F.count_if(pos & ~yes).cast("bigint").alias("false_pos"),
        F.count_if(~pos & yes).cast("bigint").alias("false_neg"),
        F.count_if(~pos & ~yes).cast("bigint").alias("true_neg"),
    ).withColumn(
        "accuracy",
        F.try_divide((F.col("true_pos") + F.col("true_neg")).cast("double"), F.col("scored").cast("double")),
    )


def encoding_stages(model: PipelineModel) -> PipelineModel:
    """The fitted indexers, encoders and assembler of a purchase model, without the forest."""
    return PipelineModel(stages=model.stages[:-1])


def feature_vectors(model: PipelineModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The numeric vector the forest reads for each row, from the model's own encoders.

    One-hot parts of category, event type, brand and product (in vocabulary order,
    last slot dropped, so an unseen value is all zeros), then count, week and price.
    """
    cols = keep if keep is not None else [c for c in rows.columns if c in ("user_session", LABEL)]
    return encoding_stages(model).transform(rows).select(*cols, "features")


def vectors_as_arrays(vectors: DataFrame, column: str = "features") -> DataFrame:
    """Vectors turned into plain double arrays, for writing to Parquet or CSV-free tools."""
    return vectors.withColumn(column, vector_to_array(F.col(column)))
