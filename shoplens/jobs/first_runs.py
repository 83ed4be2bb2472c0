"""Scoring jobs for table folders that may have no saved model yet.

Each job here trains and saves its model once, where none is saved, and then runs the job of
the same name. A saved model that cannot be read is an error and is left as it is.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shoplens.jobs import models, uploads

log = logging.getLogger(__name__)
Job = Callable[..., DataFrame]


def _after(train: Job, job: Job, kind: str = "purchase") -> Job:
    @wraps(job)
    def run(spark: SparkSession, base_dir: str, **parameters) -> DataFrame:
        path = models.model_path(spark, base_dir, kind)
        if not models.is_saved(spark, path):
            log.info("no model at %s; training one", path)
            train(spark, base_dir).collect()
        return job(spark, base_dir, **parameters)

    return run


feature_vectors = _after(models.train_purchase_model, models.feature_vectors)
purchase_model_accuracy = _after(models.train_purchase_model, models.purchase_model_accuracy)
score_users = _after(models.train_purchase_model, models.score_users)
user_prediction_summary = _after(models.train_purchase_model, models.user_prediction_summary)
score_cart_items = _after(models.train_purchase_model, models.score_cart_items)
cart_prediction_summary = _after(models.train_purchase_model, models.cart_prediction_summary)
evaluate_cart_scores = _after(models.train_purchase_model, models.evaluate_cart_scores)
uploaded_csv_scores = _after(models.train_purchase_model, uploads.uploaded_csv_scores)
forecast_cart_purchases = _after(models.train_cart_purchase_model, models.forecast_cart_purchases, "carts")
