"""Choosing documents that read like a target collection, by importance resampling.

A text's features are its runs of one to three consecutive words, hashed into buckets. Two
histograms, of all documents and of the target texts, give each bucket a gain; a document's
weight is the sum over its features. Seeded Gumbel noise on the weights then turns taking
the highest scores into drawing without replacement in proportion to the weights.

Corpora repeat themselves: headers, notices and whole copies. Texts are therefore cut at
their newlines, and the features of each distinct line are computed once, counted as often
as the line occurs. Runs that reach over a line's end are added text by text.

Words are runs of digits, letters a-z and characters beyond ASCII, after lower-casing A-Z.
Null, empty and blank texts have no features and the weight 0. Repeated rows are scored each
by itself; they share their noise, so ties go to the smaller key and then to any of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import send_few_texts, send_package, stored
from shoplens.operators.stored_order import with_position

BUCKETS = 10_000
LEAST_WORDS = 20
COMMON_LINES = 1000  # lines so frequent that there can be no more of them than this

# Bytes of words stay, with A-Z lower-cased; newlines stay; all others part words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() or b == 10 else 32 for b in range(256)).lower()


def buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of every run of one to three words."""
    spaced = [b" " + w for w in words]
    one = list(map(crc32, words))
    two = list(map(crc32, spaced[1:], one))
    three = map(crc32, spaced[2:], two)
    return np.array([*one, *two, *three], np.int64) % BUCKETS


def joints(lines: list[list[bytes]]) -> np.ndarray:
    """The bucket of every run of two or three words that reaches over the end of a line."""
    words = [w for line in lines for w in line]
    starts = set(np.cumsum([len(line) for line in lines]).tolist()) - {0, len(words)}
    runs = {(s - 1, s + 1) for s in starts} | {(s - k, s - k + 3) for s in starts for k in (1, 2)}
    return np.array([crc32(b" ".join(words[a:b])) for a, b in sorted(runs) if a >= 0 and b <= len(words)], np.int64) % BUCKETS


def _lists(values: list[np.ndarray]) -> pa.Array:
    return pa.array(values, pa.list_(pa.int16()))


def _cut(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tables of (key, text) cut into texts (row, key, n_words, buckets of runs over line
    ends, line ids) and distinct lines (line id, occurrences, buckets)."""
    spark = texts.sparkSession
    send_package(spark)
    send_few_texts(spark)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, over, ids = [], [], []
            for text in batch.column("text"):
                raw = (text.as_py() or "").encode().split(b"\n")
                lines = [line.translate(WORD_BYTES).split() for line in raw]
                sizes.append(sum(map(len, lines)))
                over.append(joints(lines).astype(np.int16))
                ids.append([xxhash.xxh3_128_digest(r) for r, line in zip(raw, lines) if line])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("key"), pa.array(sizes, pa.int64()), _lists(over), pa.array(ids, pa.list_(pa.binary()))],
                ["row", "key", "n_words", "buckets", "lines"],
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [line.as_py().encode() for line in batch.column("line")]
            found = [buckets(line.translate(WORD_BYTES).split()).astype(np.int16) for line in raw]
            ids = pa.array(map(xxhash.xxh3_128_digest, raw), pa.binary())
            yield pa.RecordBatch.from_arrays([ids, batch.column("n"), _lists(found)], ["line", "n", "buckets"])

    key = texts.schema["key"].dataType.simpleString()
    whole = texts.withColumn("row", F.monotonically_increasing_id())
    whole = stored(spark, whole.mapInArrow(cut, f"row long, key {key}, n_words long, buckets array<smallint>, lines array<binary>"), "cut-texts")
    lines = texts.select(F.explode(F.split("text", "\n", -1)).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    lines = stored(spark, lines.mapInArrow(count, "line binary, n long, buckets array<smallint>"), "distinct-lines")
    return whole, lines


def _histogram(whole: DataFrame, lines: DataFrame) -> np.ndarray:
    """Features per bucket of all texts; one row per bucket reaches this program."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            held = batch.column("buckets")
            times = np.repeat(batch.column("n").to_numpy(), held.value_lengths().to_numpy())
            # Weighted sums go through doubles, exact for far more lines than a batch holds.
            total += np.bincount(held.flatten().to_numpy(), times, BUCKETS).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    both = lines.select("n", "buckets").unionByName(whole.select(F.lit(1).cast("long").alias("n"), "buckets"))
    found = both.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in found:
        total[bucket] = n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the logarithm of how much likelier the target has it, rounded down."""
    every_source, every_target = float(source.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * every_source / ((s + 1) * every_target))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weigh(rows: DataFrame, gain: np.ndarray) -> DataFrame:
    """The rows with ``weight``, the summed gains, in place of ``buckets``."""
    others = [c for c in rows.columns if c != "buckets"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("buckets")
            total = np.concatenate([[0], np.cumsum(gain[held.flatten().to_numpy()])])
            ends = np.cumsum(held.value_lengths().to_numpy())
            weight = total[ends] - total[ends - held.value_lengths().to_numpy()]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], pa.array(weight.astype(np.int64))], [*others, "weight"])

    fields = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in others)
    return rows.mapInArrow(run, f"{fields}, weight long")


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 5, seed: int = 42) -> DataFrame:
    """Every row's key, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the N texts with at least 20 words, the percent * N // 100 highest scores are drawn and
    ranked from 1; the others' rank is null. ``target`` has its texts in the same column.
    """
    spark = docs.sparkSession
    whole, lines = _cut(docs.select(F.col(key).alias("key"), F.col(text).alias("text")))
    wanted = _histogram(*_cut(target.select(F.lit(0).alias("key"), F.col(text).alias("text"))))
    gain = gains(_histogram(whole, lines), wanted)

    weights = stored(spark, _weigh(lines, gain), "line-weights")
    uses = whole.select("row", F.explode("lines").alias("line"))
    # A line met in more than every thousandth place would gather its uses in one task. There
    # are at most a thousand such lines, and they go to every task instead.
    limit = (weights.agg(F.sum("n")).first()[0] or 0) // COMMON_LINES
    common, rare = (weights.where(c).select("line", "weight") for c in (F.col("n") > limit, F.col("n") <= limit))
    met = uses.join(F.broadcast(common), "line", "left")
    met = met.where("weight IS NOT NULL").select("row", "weight").unionByName(met.where("weight IS NULL").select("row", "line").join(rare, "line").select("row", "weight"))
    # Each text's own row brings its key; the rows of its lines add their weights.
    own = _weigh(whole.select("row", "key", "n_words", "buckets"), gain)
    summed = own.unionByName(met, allowMissingColumns=True).groupBy("row").agg(F.max("key").alias("key"), F.max("n_words").alias("n_words"), F.sum("weight").alias("weight"))

    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    n = F.col("n_words")
    scored = summed.select(
        "key", (n + F.greatest(n - 1, F.lit(0)) + F.greatest(n - 2, F.lit(0))).alias("n_features"), "weight",
        (F.col("weight") + noise).cast("long").alias("score"), (n >= LEAST_WORDS).alias("fit"),
    )
    # Written in order, a row's place in the files is its rank: no task sorts everything.
    ranked = stored(spark, scored.orderBy(F.desc("fit"), F.desc("score"), "key"), "ranked-texts")
    drawn = percent * ranked.where("fit").count() // 100
    place = F.when(F.col("fit") & (F.col("position") <= drawn), F.col("position")).cast("long")
    return with_position(ranked).select(F.col("key").alias(key), "n_features", "weight", "score", place.alias("rank"))
