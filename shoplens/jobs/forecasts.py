"""Forecast jobs: shoppers to address and products to stock in the coming week."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.jobs.common import events
from shoplens.jobs.models import model_path
from shoplens.ml import forecasts
from shoplens.ml import model as mdl
from shoplens.plans import recommendations
from shoplens.session import run_dir

log = logging.getLogger(__name__)

CUTOFF = "2024-10-25"


def forecast_next_week_buyers(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Probability that each shopper buys in the week from ``cutoff`` (a UTC date) on, beside what happened."""
    day, rows = dt.datetime.fromisoformat(cutoff), events(spark, base_dir)
    path = mdl.save_model(forecasts.fit_buyers(rows, day), model_path(spark, base_dir, "buyers"))
    found = forecasts.forecast_buyers(mdl.load_model(path), rows, day)
    out = run_dir(spark, "buyer_forecast")
    found.write.parquet(out)
    written = spark.read.schema(found.schema).parquet(out)
    log.info("buyers of the week from %s: auc %.3f, written to %s", cutoff, forecasts.auc(written), out)
    return written


def forecast_product_demand(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Expected sales of every product in the week from ``cutoff`` on, beside the last week's and the real ones."""
    return forecasts.forecast_demand(events(spark, base_dir), dt.datetime.fromisoformat(cutoff))


def recommend_next_products(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Ten products for every visit from ``cutoff`` on, by its earlier views; ``hit`` if among its last ones."""
    root, day = run_dir(spark, "recommendations"), dt.datetime.fromisoformat(cutoff)
    recommendations.visit_views(events(spark, base_dir)).write.parquet(f"{root}/views")
    views = spark.read.parquet(f"{root}/views")
    learned = views.filter(F.col("begun") < F.to_timestamp(F.lit(cutoff)))
    recommendations.followers(learned).write.parquet(f"{root}/followers")
    shown, hidden = recommendations.judged_views(views, day)
    found = recommendations.suggest(shown, spark.read.parquet(f"{root}/followers"), recommendations.popular(learned))
    hidden = hidden.select("user_session", "product_id", F.lit(1).alias("hit"))
    found.join(hidden, ["user_session", "product_id"], "left").select("user_session", "rank", "product_id", F.coalesce("hit", F.lit(0)).alias("hit")).write.parquet(f"{root}/suggestions")
    written = spark.read.parquet(f"{root}/suggestions")
    visits, met = written.groupBy("user_session").agg(F.max("hit").alias("hit")).agg(F.count(F.lit(1)), F.sum("hit")).first()
    log.info("%d visits judged, %.1f%% with a hit; learned and suggested products are below %s", visits, 100 * (met or 0) / max(visits, 1), root)
    return written
