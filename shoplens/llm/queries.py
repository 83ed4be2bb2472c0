"""The corpus operators applied to a folder of tables, each with its production settings.

Every function takes (spark, base_dir) and returns one row per row of its table, or per
query and rank for the vector search. Vocabulary files come from the folder named by the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import language_model, licenses, mixing, part_codes, quality, resampling, rule_costs, secrets, simhash, tokens, toxicity, urls, vectors
from shoplens.llm.storage import stored
from shoplens.llm.text import crc_remainder
from shoplens.sources.tables import read_table

TOKEN_LIMIT = 512


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", simhash.hexadecimal().alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document, and whether the base and the standard policy keep it."""
    rows = quality.ledger(read_table(spark, base_dir, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.BASE)).alias("base_failed"),
        quality.passes(quality.STANDARD).alias("kept"),
        F.col("failed").alias("failed_rules"),
    )


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    counted = tokens.count_tokens(read_table(spark, base_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    return mixing.mix_counts(read_table(spark, base_dir, "documents")).withColumnRenamed("key", "doc_id")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, by format and by randomness."""
    return secrets.span_report(secrets.find_secrets(read_table(spark, base_dir, "documents")))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's URL judged by rule or by its lexical features."""
    return urls.judge_urls(read_table(spark, base_dir, "pages"))


def token_id_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document and what they decode to, as counts and digests."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    decoded = tokens.decode(tokens.encode(read_table(spark, base_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty best inner products of every twentieth vector with all others."""
    return vectors.top_inner_products(read_table(spark, base_dir, "embeddings"), "vec_id % 20 = 0")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of the training."""
    labels = read_table(spark, base_dir, "labels")
    held_out = crc_remainder(F.col("doc_id"), 4) == 2
    scored = toxicity.score_toxicity(read_table(spark, base_dir, "documents"), labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability under models of nine tenths of the documents."""
    held_out = crc_remainder(F.col("doc_id"), 10) == 0
    scored = language_model.score_texts(read_table(spark, base_dir, "documents"), "crc32(cast(cast(doc_id as string) as binary)) % 10 != 0")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector as eight codebook entries, with its squared error and that of its label."""
    codes, codebooks = part_codes.encode(read_table(spark, base_dir, "embeddings"), keep=["label"])
    codes = stored(spark, codes, "vector-codes")
    errors = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = codes.join(errors, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.license_report(licenses.find_licenses(read_table(spark, base_dir, "documents")))


def target_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much every document reads like the benchmark texts, and which twentieth is drawn."""
    return resampling.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def corpus_rule_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that each quality rule rejects, and those only it rejects, to tune policies."""
    return rule_costs.rule_costs(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "quality_rules"))
