"""Quality rules as a ledger: each rule is evaluated once, its failure kept as one bit.

:func:`ledger` measures every text and records which rules it fails. Policies are
versioned sets of rules; applying another policy, or asking what a single rule costs,
reads the stored bits and never the texts again.

Null, empty and blank texts have no words; they fail the shortest-text rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import WHITE, words

WINDOW = 5  # words in a repeated passage
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")


@dataclass(frozen=True)
class Rule:
    """A text fails the rule where ``fails`` is true of its measures."""

    name: str
    fails: str


# The order is the order of the bits: append new rules, never reorder.
RULES: tuple[Rule, ...] = (
    Rule("too_few_words", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("symbols", "4 * n_symbols > n_words"),
    Rule("repeated_lines", "n_dup_lines > 3 AND 2 * n_dup_lines > n_lines"),
    Rule("shouting", "2 * n_upper > word_chars"),
)


@dataclass(frozen=True)
class Policy:
    """A text is kept when it fails none of the named rules."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        bits = {rule.name: 1 << i for i, rule in enumerate(rules)}
        return sum(bits[name] for name in self.rules)


BASE = Policy("base", ("too_few_words", "repeated_passages"))
STANDARD = Policy("2", tuple(rule.name for rule in RULES))


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``_repeats``: words inside five-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hash. Texts without a repeated window stop after a
    distinct count; the others sort their windows, so a text of n words costs n log n.
    """

    def window_hash(i: Column) -> Column:
        return F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])

    n = F.size("_words")
    rows = rows.withColumn(
        "_windows",
        F.when(n >= WINDOW, F.transform(F.sequence(F.lit(0), n - WINDOW), window_hash)),
    )
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    rows = rows.withColumn(
        "_sorted",
        F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    rows = rows.withColumn(
        "_starts",
        F.sort_array(
            F.transform(
                F.filter(
                    "_sorted",
                    lambda w, i: F.coalesce(w["h"] == F.get("_sorted", i - 1)["h"], F.lit(False))
                    | F.coalesce(w["h"] == F.get("_sorted", i + 1)["h"], F.lit(False)),
                ),
                lambda w: w["i"],
            )
        ),
    )
    covered = F.transform(
        "_starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - s, F.lit(WINDOW)))
    )
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    return rows.withColumn("_repeats", F.coalesce(total, F.lit(0)).cast("long"))


def ledger(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, the measures of each text, and ``failed``: bit i set if rule i fails."""
    raw = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct(*keep).alias("_row"), raw.alias("_text"), words(raw).alias("_words"))
    rows = _repeated_words(rows)
    joined = F.array_join("_words", "")
    lines = F.filter(F.split("_text", "\n", -1), lambda x: F.btrim(x, F.lit(WHITE)) != "")
    rows = rows.select("_row", "_text", "_words", "_repeats", joined.alias("_joined"), lines.alias("_lines"))
    rows = rows.select(
        "_row",
        F.struct(
            F.size("_words").cast("long").alias("n_words"),
            F.length("_joined").cast("long").alias("word_chars"),
            F.regexp_count("_joined", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.col("_repeats").alias("n_repeat_words"),
            F.size("_lines").cast("long").alias("n_lines"),
            F.regexp_count("_joined", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        ).alias("_m"),
    )
    failed = F.lit(0).cast("long")
    measured = rows.select("_row", "_m.*")
    for i, rule in enumerate(rules):
        failed = failed.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    # The row number, which is never negative, keeps later filters above the measures. Pushed
    # below them, a filter would contain every measure's expression again, many times over.
    failed = F.when(F.monotonically_increasing_id() >= 0, failed)
    return measured.select("_row.*", *MEASURES, failed.alias("failed"))


def passes(policy: Policy, failed: str = "failed", rules: Sequence[Rule] = RULES) -> Column:
    """True where a ledger row fails no rule of the policy."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask(rules)).cast("long")) == 0


def ablation(rows: DataFrame, policies: Sequence[Policy], rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per policy and rule: texts the rule rejects, and texts that only this rule rejects.

    One aggregation by failure bits; everything else reads that handful of rows.
    """
    patterns = rows.groupBy("failed").agg(F.count(F.lit(1)).alias("n"))
    entries = [
        F.struct(
            F.lit(p.version).alias("policy"),
            F.lit(rule.name).alias("rule"),
            F.lit(1 << i).cast("long").alias("bit"),
            F.lit(p.mask(rules)).cast("long").alias("mask"),
        )
        for p in policies
        for i, rule in enumerate(rules)
        if rule.name in p.rules
    ]
    hits = patterns.select("failed", "n", F.explode(F.array(*entries)).alias("e"))
    return hits.groupBy("e.policy", "e.rule").agg(
        F.sum(F.when(F.expr("failed & e.bit") != 0, F.col("n")).otherwise(0)).alias("rejected"),
        F.sum(F.when(F.expr("failed & e.mask") == F.col("e.bit"), F.col("n")).otherwise(0)).alias("only_here"),
    )


def keep_good(docs: DataFrame, policy: Policy = STANDARD, text: str = "text") -> DataFrame:
    """The rows of ``docs``, columns unchanged, whose text passes the policy."""
    boxed = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(text).alias("_body"))
    rows = ledger(boxed, "_body", keep=("_doc",))
    return rows.where(passes(policy)).select("_doc.*")
