"""Toxic texts by weak supervision.

Many simple voters, single words and word beginnings that labelled toxic texts favour,
each say "toxic" or nothing. A generative model estimates how often each voter speaks up
in toxic and in clean texts and how far voters repeat one another, which gives every text
a probable label. A linear classifier is trained on those labels and scores all texts.

What reaches the driver is bounded: VOTERS terms, and one row of votes for each of about
TRAINING_TEXTS labelled texts. Null and empty texts have no votes and get the lowest score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import send_package, stored

TRAINING_TEXTS = 20_000
VOTERS = 250
LABEL_TRUST = 0.98
LETTERS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (5, 6, 7)


def terms(text: str | None) -> list[str]:
    """The different words of a text, and their beginnings marked with an asterisk."""
    words = set(LETTERS.findall((text or "").lower()))
    return [*words, *{w[:n] + "*" for n in BEGINNINGS for w in words if len(w) >= n}]


def find_voters(labelled: DataFrame, most: int = VOTERS) -> list[str]:
    """Terms that appear in toxic texts far more often than in clean ones, best first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[label].update(terms(text))
            for label, found in enumerate(seen):
                yield pa.RecordBatch.from_pydict({"term": list(found), "label": [label] * len(found), "n": list(found.values())}, schema=shape)

    shape = pa.schema([("term", pa.string()), ("label", pa.int32()), ("n", pa.int64())])
    send_package(labelled.sparkSession)
    counts = labelled.select("text", "label").mapInArrow(count, "term string, label int, n long")
    both = counts.groupBy("term").agg(*[F.coalesce(F.sum(F.when(F.col("label") == i, F.col("n"))), F.lit(0)).alias(f"n{i}") for i in (0, 1)])
    size = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    odds = F.log((F.col("n1") + 0.5) / (size.get(1, 0) + 1)) - F.log((F.col("n0") + 0.5) / (size.get(0, 0) + 1))
    # Two standard errors below the estimate, so that a few chance hits do not count.
    sure = odds - 2 * F.sqrt(1 / (F.col("n1") + 0.5) + 1 / (F.col("n0") + 0.5))
    best = both.where("n1 >= 3").select("term", (odds * F.sqrt("n1")).alias("weight"), sure.alias("sure")).where("sure > 0 OR weight > 6")
    return [r["term"] for r in best.orderBy(F.desc("weight"), "term").limit(most).collect()]


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, from a texts x voters matrix of 0 and 1.

    Expectation-maximisation from the labels ``start``, which stay in the model as one more
    voter that is right LABEL_TRUST of the time. A voter that repeats others within a
    class counts for less, by the sum of its correlations.
    """
    stated = np.where(start > 0.5, 1, -1) * np.log(LABEL_TRUST / (1 - LABEL_TRUST))
    chance = np.clip(start.astype(float), 0.02, 0.98)
    for _ in range(rounds):
        rates = [((w @ votes) + 0.1) / (w.sum() + 1) for w in (1 - chance, chance)]
        alike = np.zeros((votes.shape[1],) * 2)
        for w, rate in zip((1 - chance, chance), rates):
            off = (votes - rate) * np.sqrt(w)[:, None]
            spread = np.sqrt((off**2).sum(axis=0) + 1e-9)
            alike += (off.T @ off) / np.outer(spread, spread) / 2
        np.fill_diagonal(alike, 0)
        weight = 1 / (1 + np.clip(alike, 0, None).sum(axis=1))
        spoke, silent = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
        prior = np.log(chance.mean() / (1 - chance.mean()))
        chance = 1 / (1 + np.exp(-np.clip(prior + stated + votes @ (weight * spoke) + (1 - votes) @ (weight * silent), -30, 30)))
    return chance


def fit_linear(votes: np.ndarray, target: np.ndarray, steps: int = 400, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on probable labels, by accelerated gradient steps."""
    x = np.c_[votes, np.ones(len(votes))]
    rate = 4 / (np.linalg.norm(x, 2) ** 2 / len(x) + decay)
    w = before = np.zeros(x.shape[1])
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - before)
        slope = x.T @ (1 / (1 + np.exp(-x @ ahead)) - target) / len(x) + decay * np.r_[ahead[:-1], 0]
        before, w = w, ahead - rate * slope
    return w[:-1], float(w[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """(key, score): how likely each text is toxic, 0 to 1, learned from ``labels`` (key, label)."""
    spark = docs.sparkSession
    send_package(spark)
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
    part = min(1.0, training_texts / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64(F.lit(7), "_key"), F.lit(1 << 20)) < int(part * (1 << 20)) + 1)
    labelled = stored(spark, docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(known, "_key"), "labelled-texts")
    voters = find_voters(labelled)
    place = {term: i for i, term in enumerate(voters)}

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            said = [[place[t] for t in terms(x) if t in place] for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(said, pa.list_(pa.int32()))], ["label", "said"])

    rows = labelled.select("text", "label").mapInArrow(cast, "label int, said array<int>").collect()
    votes, truth = np.zeros((len(rows), len(voters))), np.array([r["label"] for r in rows], dtype=float)
    for row, r in zip(votes, rows):
        row[r["said"]] = 1
    if voters and 0 < truth.sum() < len(truth):
        weights, base = fit_linear(votes, label_model(votes, truth))
    else:
        weights, base = np.zeros(len(voters)), -5.0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [base + sum(weights[place[t]] for t in terms(x) if t in place) for x in batch.column(1).to_pylist()]
            chance = 1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance)], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    scored = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(score, f"key {kind}, score double")
    return scored.withColumnRenamed("key", key)
