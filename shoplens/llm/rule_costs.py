"""What each limit of the text quality policies costs: the documents it rejects, and those only it rejects.

Every text is measured once. The rules it breaks form its pattern; documents are counted per
pattern, and everything else reads those few counts. Null texts count as empty, shares of
nothing are 0, and repeated rows count each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = "[ \t\r\n]+"


def _measures(text: Column, words: Column, lines: Column) -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))
    return {
        "chars": F.length(text).cast("double"),
        "words": F.size(words).cast("double"),
        "mean_word_chars": share(F.length(F.array_join(words, "")), F.size(words)),
        "digit_share": share(F.regexp_count(text, F.lit("[0-9]")), F.length(text)),
        "repeated_word_share": share(F.size(words) - F.size(F.array_distinct(words)), F.size(words)),
        "repeated_line_share": share(F.size(lines) - F.size(F.array_distinct(lines)), F.size(lines)),
    }


def rule_costs(docs: DataFrame, rules: DataFrame, text: str = "text") -> DataFrame:
    """One row per rule: policy_id, rule_id, ``rejected`` and ``rejected_alone``.

    ``rules`` has rule_id, policy_id, measure, min_value and max_value. It is a table of
    settings, a handful of rows per policy, and is read whole where the job starts. A null or
    NaN limit, or a measure that nobody defined, rejects nothing.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # In steps of plain columns, each used several times: Spark then computes each only once.
    rows = docs.select(
        body.alias("body"), F.array_remove(F.split(body, GAP, -1), "").alias("words"), F.array_remove(F.split(body, "\n", -1), "").alias("lines")
    )
    rows = rows.select(*[m.alias(n) for n, m in _measures(*map(F.col, rows.columns)).items()])
    broken = []
    for rule in rules.collect():
        if rule.measure not in rows.columns:
            continue
        value, limit = F.col(rule.measure), lambda x: F.lit(None if x is None or math.isnan(x) else x).cast("double")
        breaks = F.coalesce(value < limit(rule.min_value), F.lit(False)) | F.coalesce(value > limit(rule.max_value), F.lit(False))
        broken.append(F.when(breaks, F.struct(F.lit(rule.policy_id).alias("policy"), F.lit(rule.rule_id).alias("rule"))))
    pattern = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<struct<policy:bigint,rule:bigint>>")
    # The row number, which is never negative, keeps the later filter on patterns above the
    # measures. Pushed below them, it would contain each measure again for every rule.
    pattern = F.when(F.monotonically_increasing_id() >= 0, pattern)
    patterns = rows.select(pattern.alias("broken")).groupBy("broken").agg(F.count(F.lit(1)).alias("n"))
    hits = patterns.select("n", "broken", F.explode("broken").alias("hit"))
    alone = F.size(F.filter("broken", lambda b: b["policy"] == F.col("hit.policy"))) == 1
    costs = hits.groupBy(F.col("hit.rule").alias("rule")).agg(F.sum("n").alias("rejected"), F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("rejected_alone"))
    costs = rules.select("policy_id", "rule_id").join(costs, F.col("rule_id") == F.col("rule"), "left").drop("rule")
    return costs.fillna(0, ["rejected", "rejected_alone"])
