"""Forecasts for the coming week: which shoppers buy, and how often each product sells.

Everything learned or read lies before the cutoff; what happened after it only stands beside
the forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.schema import FUNNEL_STAGES, PURCHASE, VIEW

WEEK = dt.timedelta(days=7)
SPANS = (2, 7, 14)  # days before the cutoff over which a shopper's acts are counted


def _time(at: dt.datetime) -> Column:
    return F.to_timestamp(F.lit(f"{at:%Y-%m-%d %H:%M:%S}"))


def _within(start: dt.datetime, end: dt.datetime) -> Column:
    return (F.col("event_time") >= _time(start)) & (F.col("event_time") < _time(end))


def shopper_features(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per user with a row before the cutoff: what they did lately, and ``bought`` in the week after it."""
    before = F.col("event_time") < _time(cutoff)
    counts = {
        f"{kind}s_{days}": F.log1p(F.count_if(_within(cutoff - dt.timedelta(days=days), cutoff) & (F.col("event_type") == kind)))
        for days in SPANS
        for kind in FUNNEL_STAGES
    }
    idle = F.least((F.unix_timestamp(_time(cutoff)) - F.unix_timestamp(F.max(F.when(before, F.col("event_time"))))) / 86400.0, F.lit(float(SPANS[-1])))
    bought = F.count_if(_within(cutoff, cutoff + WEEK) & (F.col("event_type") == PURCHASE)) > 0
    rows = events.filter(F.col("event_time") < _time(cutoff + WEEK)).groupBy("user_id")
    rows = rows.agg(F.count_if(before).alias("_before"), *[c.alias(n) for n, c in counts.items()], idle.alias("idle_days"), bought.cast("int").alias("bought"))
    return rows.filter("_before > 0").drop("_before")


def fit_buyers(events: DataFrame, cutoff: dt.datetime) -> PipelineModel:
    """Learn from the last full week before the cutoff who buys within a week."""
    rows = shopper_features(events.filter(F.col("event_time") < _time(cutoff)), cutoff - WEEK).withColumn("label", F.col("bought").cast("double"))
    names = [c for c in rows.columns if c not in ("user_id", "bought", "label")]
    stages = [VectorAssembler(inputCols=names, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"), LogisticRegression(regParam=0.01)]
    return Pipeline(stages=stages).fit(rows)


def forecast_buyers(model: PipelineModel, events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """user_id, the probability of buying in the week after the cutoff, and whether it happened."""
    scored = model.transform(shopper_features(events, cutoff))
    return scored.select("user_id", vector_to_array("probability")[1].alias("probability"), "bought")


def auc(forecast: DataFrame) -> float:
    """Share of pairs of a buyer and another in which the buyer has the higher probability."""
    rows = forecast.select("probability", F.col("bought").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0).evaluate(rows)


def forecast_demand(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per product seen before the cutoff: sales of the last week, expected and real sales of the next.

    A product's rate of sales so far is drawn towards the mean of products viewed about as
    often: the further, the more of the spread of rates mere chance explains. So a lucky week
    does not repeat itself, and a product that has not sold yet is expected to sell a little.
    """
    rows = events.filter(F.col("event_time") < _time(cutoff + WEEK)).distinct()
    before, sale = F.col("event_time") < _time(cutoff), F.col("event_type") == PURCHASE
    sales = rows.groupBy("product_id").agg(
        F.count_if(before).alias("seen"),
        F.count_if(before & sale).alias("sales"),
        F.count_if(before & (F.col("event_type") == VIEW)).alias("views"),
        F.count_if(_within(cutoff - WEEK, cutoff) & sale).cast("bigint").alias("last_week"),
        F.count_if(_within(cutoff, cutoff + WEEK) & sale).cast("bigint").alias("sold"),
        F.min(F.when(before, F.col("event_time"))).alias("first"),
    ).filter("seen > 0").withColumn("alike", F.floor(F.log2(F.col("views") + 1)).cast("int"))
    start = F.unix_timestamp(F.min("first"))
    weeks = F.greatest((F.unix_timestamp(_time(cutoff)) - F.lit(sales.agg(start).first()[0])) / WEEK.total_seconds(), F.lit(1.0))
    # One row per power of two of views.
    groups = sales.groupBy("alike").agg(F.avg("sales").alias("mean"), F.coalesce(F.var_pop("sales"), F.lit(0.0)).alias("spread"))
    trust = F.coalesce(F.try_divide(F.greatest(F.col("spread") - F.col("mean"), F.lit(0.0)), F.col("spread")), F.lit(0.0))
    expected = (F.col("mean") + trust * (F.col("sales") - F.col("mean"))) / weeks
    return sales.join(F.broadcast(groups), "alike").select("product_id", "last_week", expected.alias("expected"), "sold")
