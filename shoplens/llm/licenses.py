"""License scans: which known notices and phrases a text contains, whole or slightly changed.

Every text's word pairs are joined to the pairs of all templates. Each hit votes for the
diagonal text position minus template position: a phrase copied word for word puts all its
votes on one diagonal, and a word added or left out moves the rest of them to a diagonal
nearby. Neighbouring diagonals are merged, and the merged span is checked: enough of the
template's pairs, its telling pair among them, within little more than its length.

Words are runs of digits, letters a-z and characters beyond ASCII, after lower-casing A-Z.
Null, empty and blank texts have no words and no labels. Repeated rows each get their own
result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.text import lower_ascii

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHIFT = 3  # words that a notice may gain or lose in one place
LEAST = 0.75  # of a template's word pairs


@dataclass(frozen=True)
class Phrase:
    """Counts where its words stand consecutively."""

    words: str
    label: str


@dataclass(frozen=True)
class Notice:
    """Counts where most of its word pairs stand in order, ``telling`` among them."""

    words: str
    label: str
    telling: str


PHRASES = (Phrase("cc by", "cc-by"), Phrase("general public license", "gpl"), Phrase("all rights reserved", "reserved"))

# Notices by which works name their license, in the words of the licenses' own instructions.
NOTICES = (
    Notice("licensed under the apache license version 2 0", "apache-2.0", "apache license"),
    Notice("redistribution and use in source and binary forms with or without modification are permitted", "bsd", "binary forms"),
    Notice("licensed under a creative commons attribution 4 0 international license", "cc-by-4.0", "attribution 4"),
    Notice("licensed under cc by 4 0", "cc-by-4.0", "by 4"),
    Notice("licensed under cc by nc 4 0", "cc-by-nc-4.0", "by nc"),
    Notice("licensed under cc by sa 4 0", "cc-by-sa-4.0", "by sa"),
    Notice("this work is licensed under the gnu general public license version 2", "gpl-2.0", "version 2"),
    Notice("this work is licensed under the gnu general public license version 3", "gpl-3.0", "version 3"),
    Notice("released under the mit license", "mit", "mit license"),
    Notice("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit", "hereby granted"),
    Notice("subject to the terms of the mozilla public license v 2 0", "mpl-2.0", "mozilla public"),
    Notice("this is free and unencumbered software released into the public domain", "public-domain", "unencumbered software"),
)


def _pairs(templates: Sequence[Phrase | Notice]) -> Column:
    """One struct for every word pair of every template."""
    rows = []
    for number, t in enumerate(templates):
        words = t.words.split()
        for i, pair in enumerate(map(" ".join, zip(words, words[1:]))):
            values = {"t_pair": pair, "template": number, "at": i, "pairs": len(words) - 1, "telling": pair == getattr(t, "telling", pair)}
            rows.append(F.struct(*[F.lit(v).alias(k) for k, v in values.items()]))
    return F.array(*rows)


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: Sequence[Phrase] = PHRASES, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Per row: key, ``n_words``, ``phrases`` and ``notices``, the places found.

    Both are arrays of structs (start, end, label, share): positions of words, end exclusive,
    and the share of the template's word pairs that was found. Templates have at least two words.
    """
    templates = [*phrases, *notices]
    words = F.array_remove(F.split(lower_ascii(F.coalesce(F.col(text), F.lit(""))), SEPARATORS, -1), "")
    rows = docs.select(F.col(key).alias("key"), words.alias("words")).select(
        F.monotonically_increasing_id().alias("row"), "key", F.size("words").alias("n_words"),
        F.transform("words", lambda w, i: F.concat_ws(" ", w, F.get("words", i + 1))).alias("all"),
    )
    pairs = rows.select("row", "key", "n_words", F.posexplode_outer("all").alias("pos", "pair"))
    # As many rows as the templates have words.
    known = docs.sparkSession.range(1).select(F.inline(_pairs(templates)))
    same = (F.xxhash64("pair") == F.xxhash64("t_pair")) & (F.col("pair") == F.col("t_pair"))
    hits = pairs.join(F.broadcast(known), same, "left").where("template IS NOT NULL OR coalesce(pos, 0) = 0")
    # All that follows is grouped by text, so the hits move once. The first pair's row stays
    # even without a hit and keeps the text in the result.
    votes = (
        hits.repartition("row")
        .groupBy("row", "template", (F.col("pos") - F.col("at")).alias("diagonal"))
        .agg(
            F.first("key").alias("key"), F.first("n_words").alias("n_words"), F.first("pairs").alias("pairs"), F.count(F.lit(1)).alias("votes"),
            F.min("pos").alias("start"), (F.max("pos") + 2).alias("end"), F.max("telling").alias("telling"),
        )
    )
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > SHIFT, F.lit(True)) | (F.col("template") < len(phrases))
    spans = votes.withColumn("span", F.sum(apart.cast("int")).over(order)).groupBy("row", "template", "span").agg(
        F.first("key").alias("key"), F.first("n_words").alias("n_words"), F.first("pairs").alias("pairs"), F.sum("votes").alias("votes"),
        F.min("start").alias("start"), F.max("end").alias("end"), F.max("telling").alias("telling"),
    )
    share = F.least(F.col("votes") / F.col("pairs"), F.lit(1.0))
    is_phrase = F.col("template") < len(phrases)
    label = F.element_at(F.array(*[F.lit(t.label) for t in templates]), F.col("template") + 1)
    found = F.struct("start", "end", label.alias("label"), share.alias("share"))
    near = (share >= LEAST) & F.col("telling") & (F.col("end") - F.col("start") <= F.col("pairs") + 1 + 2 * SHIFT)
    return spans.groupBy("row").agg(
        F.first("key").alias(key), F.first("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_list(F.when(is_phrase & (F.col("votes") == F.col("pairs")), found))).alias("phrases"),
        F.array_sort(F.collect_list(F.when(~is_phrase & near, found))).alias("notices"),
    ).drop("row")


def license_report(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per text: how many phrases it has and where, the labels of phrases and of all finds, and
    a score: the best share of a template's word pairs, 1 for a phrase."""
    written = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    both = F.concat("phrases", "notices")
    return found.select(
        key, "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"), F.array_max("phrases.start").cast("long").alias("last_word"),
        written(F.col("phrases")).alias("base_labels"), written(both).alias("labels"),
        F.coalesce(F.array_max(F.transform(both, lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
