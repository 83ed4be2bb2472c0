"""Vector codes, license scans and resampling against plain versions of their rules."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from shoplens.llm import licenses, part_codes, resampling, rule_costs

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codebooks and codes by comparing every part with every entry."""
    vectors = {i: np.floor(4096 * np.array(v, float)).astype(int).reshape(parts, -1) for i, v in rows if v is not None and np.isfinite(np.array(v, float)).all()}
    ids = sorted(vectors)
    parts_of = np.array([vectors[i] for i in ids])
    book = parts_of[:entries].transpose(1, 0, 2).copy()

    def nearest():
        gaps = ((parts_of[:, :, None] - book[None]) ** 2).sum(-1)
        return gaps.argmin(-1), gaps.min(-1).sum(-1)

    for _ in range(rounds):
        own, _ = nearest()
        for p in range(parts):
            for e in range(book.shape[1]):
                mine = parts_of[own[:, p] == e, p]
                if len(mine):
                    book[p, e] = mine.sum(axis=0) // len(mine)
    own, error = nearest()
    return {i: ("".join(f"{c:02x}" for c in o), int(e)) for i, o, e in zip(ids, own, error)}, book


@pytest.mark.parametrize("size", [5, 700])
def test_vector_codes(spark, size):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(12, 16))
    rows = [(i, (middles[i % 12] + rng.normal(scale=0.2, size=16)).round(2).tolist()) for i in range(size)]
    rows += [(size + i, rows[3][1]) for i in range(200)]  # copies, more than one ball holds
    rows += [(2000, None), (2001, [float("nan")] * 16), (2002, [float("inf")] + [0.0] * 15), (2003, [0.0] * 16)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, row int, error string")
    codes, book = part_codes.encode(table, keep=["row"])
    expected, expected_book = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert (book == expected_book).all()


def test_components_that_are_null_take_no_part(spark):
    table = spark.createDataFrame([(1, [None, 1.0]), (2, [0.5, 1.0]), (3, [0.5]), (None, [0.0, 0.0])], "vec_id long, embedding array<double>")
    codes, _ = part_codes.encode(table, parts=2)
    assert {(r.vec_id, r.code, r.error) for r in codes.collect()} == {(2, "0000", 0), (3, "0001", 0), (None, "0201", 0)}


def test_balls_spare_most_comparisons():
    rng = np.random.default_rng(1)
    middles = rng.normal(scale=4000, size=(16, 8))
    parts = np.array([[m + rng.normal(scale=100, size=8) for m in middles for _ in range(200)]]).astype(np.int64)
    forest = part_codes.Forest.grow(parts)
    _, _, compared, _ = forest.own(parts[:, ::200].copy())
    assert len(compared) < 0.1 * parts.shape[1]


LICENSED = [
    "Text. CC-BY cc by; cc\nBY!  Général Public License, GENERAL public license",
    "all rights all rights reserved",
    "Tail text. Licensed under the Apache License, Version 2.0.",
    "This new work is licensed under the GNU General Public License, version 3.",
    "This work is licensed under the GNU General Public License, version 2",
    "Released under the MIT License.",
    "We walked under the bridge; the license of this car is new, and the version 3 is out.",
    None, "", " \n ", "cc", "cc by" * 3, "cc by " * 5000,
]


def test_licenses(spark):
    rows = [(i, t, "clash", 3) for i, t in enumerate(LICENSED)] + [(2, LICENSED[2], "again", 4)]
    found = licenses.license_report(licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string, row string, pos int")))
    rows = sorted(found.collect(), key=lambda r: r.doc_id)
    assert len(rows) == len(LICENSED) + 1 and rows.pop(2) == rows[2]
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for row, text in zip(rows, LICENSED):
        words = WORD.findall(lower(text))
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
    assert [r.labels for r in rows[:7]] == ["cc-by,gpl", "reserved", "apache-2.0", "gpl,gpl-3.0", "gpl,gpl-2.0", "mit", ""]
    assert rows[2].score == 1 and rows[6].score == 0


def plain_draw(texts, target):
    def features(text):
        words = WORD.findall(lower(text))
        return [crc32(" ".join(words[i : i + k]).encode()) % 10000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]

    source, wanted = Counter(f for t in texts for f in features(t)), Counter(f for t in target for f in features(t))
    total, every = sum(source.values()), sum(wanted.values())
    gain = lambda f: math.floor(1000 * math.log((wanted[f] + 1) * (total + 10000) / ((source[f] + 1) * (every + 10000))))
    rows = []
    for i, t in enumerate(texts):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features(t)))
        rows.append((i, len(features(t)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = sorted((-score, i) for i, _, _, score in rows if len(WORD.findall(lower(texts[i]))) >= 20)
    ranks = {i: r + 1 for r, (_, i) in enumerate(fit[: 5 * len(fit) // 100])}
    return {(*row, ranks.get(row[0])) for row in rows}


def test_resampling(spark):
    rng = np.random.default_rng(9)
    words = np.array(["Sun", "rain", "über", "a1", "the", "river", "日本", "x", "\n", "\n\n", "-", "\r\n", "tea\x85cup"])
    texts = [None, "", "\n", "one\ntwo\n\nthree four\nfive"] + [" ".join(rng.choice(words, rng.integers(90))) for _ in range(300)]
    texts += ["same line of text\n" * 30] * 40 + ["same line of text"] * 40 + ["long " * 30000]
    target = [None, "the river\nthe Sun the rain", "tea for two"]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, line string, row int")
    found = resampling.resample(docs, spark.createDataFrame([(1, t) for t in target], "item_id int, text string"))
    assert {tuple(r) for r in found.collect()} == plain_draw(texts, target)


def test_rule_costs(spark):
    texts = ["a a a b", "one 22\n\none 22\r\nx", None, "", "\x0bword\x0b 1", "a b c d e f", "a b c d e f", "日本 語 1"]
    nan = float("nan")
    rules = [
        (1, 1, "words", 3.0, None), (2, 1, "repeated_word_share", None, 0.2), (3, 1, "digit_share", nan, 0.1), (4, 2, "chars", 1.0, 10.0),
        (5, 2, "unknown", 9.0, 9.0), (6, 2, "repeated_line_share", None, 0.3), (7, 2, "mean_word_chars", 1.5, nan), (8, 2, "words", None, None),
    ]

    def measures(text):
        words, lines = re.findall("[^ \t\r\n]+", text), [x for x in text.split("\n") if x]
        return {
            "chars": len(text), "words": len(words), "mean_word_chars": sum(map(len, words)) / max(len(words), 1),
            "digit_share": len(re.findall("[0-9]", text)) / max(len(text), 1),
            "repeated_word_share": (len(words) - len(set(words))) / max(len(words), 1), "repeated_line_share": (len(lines) - len(set(lines))) / max(len(lines), 1),
        }

    broken = []
    for m in (measures(t or "") for t in texts):
        broken.append({(p, r) for r, p, name, low, high in rules if name in m and (low is not None and m[name] < low or high is not None and m[name] > high)})
    expected = {
        (p, r, sum((p, r) in b for b in broken), sum((p, r) in b and sum(q == p for q, _ in b) == 1 for b in broken)) for r, p, *_ in rules
    }
    limits = spark.createDataFrame(rules, "rule_id long, policy_id long, measure string, min_value double, max_value double")
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, m int")
    assert {tuple(r) for r in rule_costs.rule_costs(docs, limits).collect()} == expected
    assert rule_costs.rule_costs(docs.limit(0), limits).count() == 8 and rule_costs.rule_costs(docs, limits.limit(0)).count() == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.license_report(licenses.find_licenses(docs)).count() == 0
    assert resampling.resample(docs, docs).count() == 0
    codes, book = part_codes.encode(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert codes.count() == 0 and book.size == 0
