"""The whole corpus pipeline on a few texts whose fate is worked out by hand."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(words))


def test_documents_kept_dropped_and_changed(spark, scratch):
    # The password is made up for this test.
    texts = {
        1: _prose(1),
        2: _prose(2) + " password = hunter2secret",
        3: _prose(1),  # the same as the first
        4: _prose(4, 400),
        5: _prose(4, 400) + " ending",  # one word more than the fourth
        6: "too short",
        7: "again and again we say " * 20,  # repeats itself
        8: None,
        9: "# $ % & | < > * " * 10 + _prose(9, 20),  # mostly symbols
        10: _prose(10),
    }
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    left = {i: texts[i] for i in (1, 2, 4, 10)} | {2: _prose(2) + " [secret]"}
    digests = {i: hashlib.sha256(t.encode()).hexdigest() for i, t in left.items()}
    times = Counter(r.doc_id for r in found)
    assert set(times) == set(left) and max(times.values()) <= 2
    assert all(r.decoded_sha256 == digests[r.doc_id] and r.n_tokens == len(r.ids) // 4 for r in found)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_every_stage_takes_an_empty_table(spark, scratch, name, stage):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    result = stage(spark, docs, scratch)
    assert result.count() == 0
    assert name == "token ids" or result.columns == docs.columns


def test_a_filtering_stage_keeps_one_of_each_group(spark):
    from shoplens.llm import simhash

    rows = [(3, "a b c d e"), (1, "a b c d e"), (2, "other words stand here today"), (2, "other words stand here today"), (None, "a b c d e"), (5, None), (4, "")]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id int, text string, _key int, fp string")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "a b c d e"), (1, "a b c d e"), (2, "other words stand here today"), (4, "")]
    pairs = simhash.near_duplicates(docs.where(F.col("doc_id").isNotNull())).collect()
    assert {(r.doc_id, r.component_id) for r in pairs} == {(1, 1), (3, 1), (2, 2), (4, 4), (5, 4)}
