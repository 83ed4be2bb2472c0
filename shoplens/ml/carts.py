"""Which carted products get bought: a logistic regression on what is known at cart time.

Inputs are brand, category, product name, price and the visit's earlier views; never the
event type, purchases or anything later. A row is a "yes" when its probability reaches
the share of bought rows in training, which is saved as the model's threshold.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.prepare import add_names, fill_empty
from shoplens.plans.shoppers import views_before_carts

NAMES = ["brand", "category", "product"]
LOGS = "SELECT *, ln(1 + greatest(coalesce(price, 0), 0)) AS _price, ln(1 + views_before) AS _views FROM __THIS__"


def fit(train: DataFrame) -> PipelineModel:
    """Fit encoders and regression on cart outcomes as one model."""
    share = train.agg(F.avg("bought")).first()[0]
    if share is None:
        raise ValueError("no carted product to train on")
    index, vector = [f"_{c}_index" for c in NAMES], [f"_{c}_vector" for c in NAMES]
    stages = [
        SQLTransformer(statement=LOGS),
        StringIndexer(inputCols=NAMES, outputCols=index, handleInvalid="keep"),
        OneHotEncoder(inputCols=index, outputCols=vector),
        VectorAssembler(inputCols=[*vector, "_price", "_views"], outputCol="features"),
        LogisticRegression(labelCol="bought", regParam=0.01, threshold=share),
    ]
    return Pipeline(stages=stages).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``chance``, the probability of a purchase, and ``yes``."""
    scored = model.transform(rows).withColumn("chance", vector_to_array("probability")[1])
    return scored.withColumn("yes", F.col("chance") >= model.stages[-1].getThreshold())


def judge(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Row counts of both parts, and hits, misses and AUC on the rows whose ``_split`` is 'test'."""
    scored = score(model, rows)
    test, bought = F.col("_split") == "test", F.col("bought") == 1
    tests = scored.filter(test)
    both = tests.select("bought").distinct().count() == 2
    auc = BinaryClassificationEvaluator(labelCol="bought", numBins=0).evaluate(tests) if both else None
    return scored.agg(
        F.count_if(~test).alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        F.count_if(bought).alias("bought_rows"),
        F.count_if(test & F.col("yes") & bought).alias("true_pos"),
        F.count_if(test & F.col("yes") & ~bought).alias("false_pos"),
        F.count_if(test & ~F.col("yes") & bought).alias("false_neg"),
        F.count_if(test & ~F.col("yes") & ~bought).alias("true_neg"),
    ).withColumn("auc", F.lit(auc).cast("double"))


def forecast(model: PipelineModel, requests: DataFrame, purchases: DataFrame) -> DataFrame:
    """Score the rows flagged ``for_prediction``; ``purchases`` only fill ``bought``.

    Missing sessions match each other.
    """
    same = lambda *keys: F.expr(" AND ".join(f"a.{k} <=> b.{k}" for k in keys))
    asked = add_names(fill_empty(requests.filter(F.col("for_prediction") == 1)))
    views = views_before_carts(requests).alias("b")
    rows = asked.alias("a").join(views, same("user_id", "user_session", "event_time"), "left")
    rows = rows.select("a.*", F.coalesce("b.views_before", F.lit(0)).alias("views_before"))
    key = ["user_id", "user_session", "product_id"]
    sold = purchases.select(*key).distinct().withColumn("sold", F.lit(1)).alias("b")
    return score(model, rows).alias("a").join(sold, same(*key), "left").select(
        *[f"a.{c}" for c in key],
        "a.event_time",
        F.col("chance").alias("probability"),
        F.when(F.col("yes"), "YES").otherwise("NO").alias("will_purchase"),
        F.coalesce("sold", F.lit(0)).alias("bought"),
    )
