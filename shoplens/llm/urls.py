"""URL filters: fixed allow and block rules, and a learned verdict where no rule fits.

The rules decide every URL they fit; those decisions are also the labels from which
gradient-boosted trees learn to judge the rest by lexical features alone: lengths, depths,
digits, entropy, parameters, and how often the host's last label is blocked in other URLs. No
feature repeats what a rule reads of the path. A fifth of the labelled URLs is held out of the
training, to judge it by. Null URLs and
those without ``://`` have an empty host and path; no rule fits them and the trees
judge their features like any other's.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TRAINING_URLS = 20_000  # about so many different labelled URLs are learned from
FEATURES = (
    "url_length", "host_length", "path_length", "host_depth", "path_depth", "digits", "hyphens",
    "entropy", "parameters", "suffix_share", "suffix_blocked",
)
FOLDS = 5  # of the labelled URLs; the first is held out


@dataclass(frozen=True)
class UrlRule:
    """Fits the host and its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def written(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, shape, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.written)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.written).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _lexical(rows: DataFrame) -> DataFrame:
    """Features of ``url``, ``host`` and ``path`` that need no other row."""
    url = F.coalesce("url", F.lit(""))
    n = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / n
    chars = F.filter(F.array_distinct(F.split(url, "", -1)), lambda c: c != "")
    entropy = F.aggregate(chars, F.lit(0.0), lambda a, c: a - share(c) * F.log2(share(c)))
    return rows.select(
        "*",
        F.length(url).cast("double").alias("url_length"),
        F.length("host").cast("double").alias("host_length"),
        F.length("path").cast("double").alias("path_length"),
        F.regexp_count("host", F.lit("[.]")).cast("double").alias("host_depth"),
        F.regexp_count("path", F.lit("/")).cast("double").alias("path_depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / n).alias("digits"),
        F.regexp_count("host", F.lit("-")).cast("double").alias("hyphens"),
        entropy.alias("entropy"),
        F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double").alias("parameters"),
        F.substring_index("host", ".", -1).alias("suffix"),
        F.pmod(F.xxhash64(F.lit(2), "url"), F.lit(FOLDS)).alias("fold"),
    )


def _with_suffixes(features: DataFrame) -> DataFrame:
    """Add the share of labelled URLs that have the suffix, and how many of those are blocked,
    drawn towards one half. A labelled URL sees only the other folds, never its own label."""
    spark, found = features.sparkSession, ["rows", "blocked"]
    labelled = features.where("label IS NOT NULL AND fold > 0")
    by_fold = labelled.groupBy("suffix", "fold").agg(F.count(F.lit(1)).alias("rows"), F.sum("label").alias("blocked"))
    by_fold = stored(spark, by_fold, "url-suffixes")
    own = by_fold.select("suffix", "fold", *[F.col(c).alias(f"own_{c}") for c in found])
    every = by_fold.groupBy("suffix").agg(*[F.sum(c).alias(c) for c in found])
    total = by_fold.agg(F.sum("rows")).first()[0] or 1
    joined = features.join(every, "suffix", "left").join(own, ["suffix", "fold"], "left").fillna(0, found + [f"own_{c}" for c in found])
    rest = [F.col(c) - F.when(F.col("label").isNotNull(), F.col(f"own_{c}")).otherwise(0) for c in found]
    return joined.withColumns({"suffix_share": rest[0] / total, "suffix_blocked": (rest[1] + 5) / (rest[0] + 10)})


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, key: str = "page_id", url: str = "url", trees: int = 15, depth: int = 4, training_urls: int = TRAINING_URLS) -> DataFrame:
    """Per row: key, host, path, the rule that decided (or null), verdict, the trees' score of
    how likely the URL is blocked, and whether its label was held out of their training.

    Equal URLs are judged once. Of the different URLs with a rule, a stable sample of about
    ``training_urls`` is learned from. Without labels of both kinds, the rest is allowed.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"))
    different = rows.groupBy("url").agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    different = different.select("url", host.alias("host"), path.alias("path"))
    different = different.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    features = stored(
        spark,
        _lexical(different).withColumn("label", F.when(F.col("fits").isNotNull(), (F.col("fits.verdict") == "block").cast("double"))),
        "url-features",
    )
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(_with_suffixes(features))
    labelled = features.where("label IS NOT NULL AND fold > 0")
    counts = labelled.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("blocked")).first()
    block = F.lit(0.0)
    judged = features
    if 0 < counts["blocked"] < counts["n"]:
        part = min(1.0, training_urls / counts["n"])
        sample = labelled.where(F.pmod(F.xxhash64(F.lit(1), "url"), F.lit(1 << 20)) < int(part * (1 << 20)) + 1)
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1).fit(sample.select("features", "label"))
        judged = model.transform(features)
        block = vector_to_array("probability")[1]
    verdict = F.coalesce("fits.verdict", F.when(block >= 0.5, "block").otherwise("allow"))
    judged = stored(
        spark,
        judged.select("url", "host", "path", F.col("fits.rule").alias("rule"), verdict.alias("verdict"), block.alias("block_score"), F.expr("label IS NOT NULL AND fold = 0").alias("held_out")),
        "url-verdicts",
    )
    joined = rows.alias("r").join(judged.withColumnRenamed("url", "_url"), F.expr("r.url <=> _url"))
    return joined.select(F.col("key").alias(key), "host", "path", "rule", "verdict", "block_score", "held_out")
