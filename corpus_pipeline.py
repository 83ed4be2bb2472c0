"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, base_dir) and works on all documents its predecessor kept;
its result is written as Parquet and read again as the next stage's ``docs``. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import mixing, quality, secrets, simhash, tokens
from shoplens.llm.queries import vocabulary
from shoplens.llm.storage import stored
from shoplens.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: four-word shingles, four bits."""
    return simhash.without_near_duplicates(docs, shingle=4, distance=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets inside the texts; no document is dropped."""
    clean = secrets.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document may come twice or not at all."""
    return mixing.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document of the mix, with a digest of what they decode to."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    return tokens.decode(tokens.encode(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
