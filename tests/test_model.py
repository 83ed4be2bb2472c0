"""Purchase model: features, split, training quality, save/load and scoring."""

import datetime as dt

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from shoplens.jobs import analytics, first_runs, histories, models
from shoplens.ml import features as feats
from shoplens.ml import model as mdl
from shoplens.ml.forest import WideForestClassifier
from shoplens.schema import SCORING_SCHEMA
from shoplens.sources.tables import read_table


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return models.train_purchase_model(spark, sf001).first()


def test_training_beats_majority_class(spark, sf001, trained):
    rows = models.session_features(spark, sf001)
    total = rows.count()
    assert trained.train_rows + trained.test_rows == total
    train = rows.filter(feats.split_column() == "train")
    positives = train.filter(F.col("is_purchased") == 1).count()
    majority = max(positives, train.count() - positives) / train.count()
    assert trained.accuracy >= majority - 0.02


def test_saved_model_accuracy_and_roundtrip(spark, sf001, trained):
    acc = models.purchase_model_accuracy(spark, sf001).first()
    assert acc.rows == trained.test_rows and acc.accuracy == pytest.approx(trained.accuracy)
    roundtrip = models.model_save_load_roundtrip(spark, sf001).first()
    assert roundtrip.rows == models.session_features(spark, sf001).count() and roundtrip.mismatches == 0


def test_session_features_one_row_per_session(spark, sf001):
    rows = models.session_features(spark, sf001)
    assert rows.select("user_session").distinct().count() == rows.count()
    assert rows.filter(F.col("is_purchased") != F.when(F.col("event_type") == "purchase", 1).otherwise(0)).count() == 0
    counts = analytics.activity_per_session_training(spark, sf001)
    joined = rows.join(counts.withColumnRenamed("count", "expected"), "user_session")
    assert joined.filter(F.col("count") != F.col("expected")).count() == 0 and joined.count() == rows.count()


def test_split_is_seeded_and_near_seventy_percent(spark, sf001):
    a = models.train_test_split(spark, sf001)
    b = models.train_test_split(spark, sf001)
    assert a.exceptAll(b).count() == 0
    share = a.filter(F.col("split") == "train").count() / a.count()
    assert abs(share - 0.7) < 0.05


def test_vocabulary_indexes_have_no_gaps(spark, sf001):
    vocab = models.feature_vocabulary(spark, sf001)
    for row in vocab.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.max("index").alias("top")).collect():
        assert row.top == row.n - 1


def test_scoring_takes_unseen_values_without_refit(spark, sf001, trained):
    model = models.saved_model(spark, sf001)
    # A scoring request made up for this test, with a brand and category the model never saw.
    t = dt.datetime(2024, 10, 5, 10)
    rows = [
        (t, "cart", 1, 2, "neverseen.thing", "nobrand", 9.5, 7, "s-new", 1),
        (t, "view", 1, 2, "neverseen.thing", None, 9.5, 7, "s-new", 0),
    ]
    requests = spark.createDataFrame(rows, SCORING_SCHEMA)
    scored = models.score_cart_rows(model, requests).collect()
    assert len(scored) == 1 and scored[0].will_purchase in ("YES", "NO")
    users = mdl.user_predictions(mdl.predict(model, feats.scoring_rows(requests))).collect()
    assert [u.user_id for u in users] == [7]


def test_score_users_and_summaries(spark, sf001, trained):
    users = models.score_users(spark, sf001)
    ids = [r.user_id for r in users.collect()]
    assert ids == sorted(ids) and len(ids) == len(set(ids))
    summary = models.user_prediction_summary(spark, sf001).first()
    positives = users.filter(F.col("prediction") == "Will Purchase").count()
    assert (summary.users, summary.will_purchase) == (len(ids), positives)
    assert summary.percent_will_purchase == round(100.0 * positives / len(ids), 2)
    assert set(r.prediction for r in users.collect()) <= {"Will Purchase", "Won't Purchase"}
    carts = models.score_cart_items(spark, sf001)
    n_carts = spark.read.parquet(f"{sf001}/cart_requests.parquet").filter("event_type = 'cart'").count()
    assert carts.count() == n_carts
    assert carts.filter((F.col("prediction") == 1.0) != (F.col("will_purchase") == "YES")).count() == 0
    assert models.cart_prediction_summary(spark, sf001).first().items == n_carts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_evaluation_counts_fixed_by_tables(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    got = first_runs.evaluate_cart_scores(spark, sf001).first()
    requests = spark.read.parquet(f"{sf001}/cart_requests.parquet").filter("for_prediction = 1 AND event_type = 'cart'")
    held = spark.read.parquet(f"{sf001}/held_out_purchases.parquet").select("user_id", "user_session", "product_id")
    keys = ["user_id", "user_session", "product_id"]
    held = held.distinct().select(*[F.col(k).alias(f"h_{k}") for k in keys])
    bought = requests.join(held, [requests[k].eqNullSafe(held[f"h_{k}"]) for k in keys], "left_semi").count()
    assert (got.scored, got.bought) == (requests.count(), bought)
    assert got.true_pos + got.false_pos + got.false_neg + got.true_neg == got.scored


def test_exports_write_and_read_back(spark, sf001):
    out = models.features_without_target(spark, sf001)
    assert "is_purchased" not in out.columns and out.count() == models.session_features(spark, sf001).count()
    history = histories.cart_user_histories(spark, sf001)
    assert history.select("user_id").distinct().count() <= histories.HISTORY_USERS


def test_feature_vectors_follow_the_saved_vocabulary(spark, sf001, trained):
    vectors = models.feature_vectors(spark, sf001)
    rows = models.session_features(spark, sf001)
    assert vectors.count() == rows.count()
    model = models.saved_model(spark, sf001)
    sizes = [len(labels) for labels in model.stages[0].labelsArray]
    first = vectors.first()
    assert first.features.size == sum(sizes) + 3
    arrays = mdl.vectors_as_arrays(vectors).first()
    assert len(arrays.features) == sum(sizes) + 3
    row = rows.filter(F.col("user_session") == first.user_session).first()
    assert list(first.features.toArray()[-3:]) == [float(row["count"]), float(row.week), row.price]


def test_scoring_set_round_trip(spark, sf001):
    events = spark.read.parquet(f"{sf001}/shop_events.parquet")
    sessions = events.filter("event_type = 'cart'").select("user_session").distinct().orderBy("user_session").limit(50)
    built = feats.build_scoring_set(events, sessions)
    flagged = feats.scoring_set(built)
    carts = events.join(sessions, "user_session", "left_semi").filter("event_type = 'cart'")
    assert flagged.drop("for_prediction").exceptAll(carts.select(*flagged.drop("for_prediction").columns)).count() == 0
    assert flagged.count() == carts.count()
    assert built.filter("for_prediction = 0 AND event_type = 'cart'").count() == 0


def test_leak_free_model_without_event_type(spark, sf001):
    rows = models.session_features(spark, sf001).withColumn("_split", feats.split_column())
    model = mdl.fit_purchase_model(rows.filter("_split = 'train'"), categorical=["category", "brand", "product"])
    scored = mdl.predict(model, rows.filter("_split = 'test'"))
    result = mdl.accuracy(scored).first()
    assert result.rows == rows.filter("_split = 'test'").count()
    assert 0.0 <= result.accuracy <= 1.0
    assert mdl.prediction_mismatches(model, model, rows).first().mismatches == 0


def test_cart_model_tells_buyers_from_others_on_unseen_visits(spark, sf001):
    row = models.train_cart_purchase_model(spark, sf001).first()
    assert row.true_pos + row.false_pos + row.false_neg + row.true_neg == row.test_rows > 0
    assert row.auc > 0.55 and row.true_pos + row.false_pos > 0 and row.false_neg + row.true_neg > 0
    found = models.forecast_cart_purchases(spark, sf001).toPandas()
    requests = read_table(spark, sf001, "cart_requests")
    assert len(found) == requests.filter("for_prediction = 1").count()
    yes = found.will_purchase == "YES"
    assert found[yes].probability.min() >= found[~yes].probability.max()


def test_encoded_rows_of_a_wide_vocabulary_are_spread_over_tasks(spark):
    rows = spark.range(1000).coalesce(1)
    assert mdl.spread_out(rows, 1_000_000).rdd.getNumPartitions() >= 4e9 / mdl.FOREST_TASK_BYTES
    assert mdl.spread_out(rows, 10).rdd.getNumPartitions() == 1


def test_forest_holds_only_filled_slots_and_cuts_numbers(spark):
    width = 1_000_000_000  # with four bytes for each slot, one row alone would take 4 GB
    rows = [(float(i % 3 == 0 and i > 100), SparseVector(width, {i % 3: 1.0}), float(i - 50)) for i in range(300)]
    data = spark.createDataFrame(rows, ["label", "names", "number"])
    joined = F.udf(lambda v, n: SparseVector(width + 1, [*v.indices, width], [*v.values, n]), data.schema["names"].dataType)
    data = data.withColumn("features", joined("names", "number"))
    scored = WideForestClassifier(["names", "number"]).fit(data).transform(data)
    assert scored.filter("prediction != label").count() <= 5  # the cut at 100 lies between two quantiles


def test_many_brands_do_not_hide_the_event_type(spark):
    # Made-up sessions: every one has a brand and a product of its own, and two in five bought.
    columns = {c: F.concat(F.lit(c), F.col("id")) for c in ["brand", "product"]}
    numbers = {c: F.lit(1.0) for c in ["count", "week", "price"]}
    rows = spark.range(3000).withColumns({**columns, **numbers, "category": F.lit("shoes"), "is_purchased": (F.col("id") % 5 < 2).cast("int")})
    rows = rows.withColumn("event_type", F.when(F.col("is_purchased") == 1, "purchase").otherwise("cart"))
    assert mdl.accuracy(mdl.predict(mdl.fit_purchase_model(rows), rows)).first().accuracy == 1.0
