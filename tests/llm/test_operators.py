"""Each corpus operator against a plain version of its rules, on small rows with odd ones among them."""

import base64
import hashlib
import math
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import regex
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import bpe, codebook, language_model, mixing, quality, secrets, simhash, tokens, toxicity, urls, vectors
from shoplens.llm.storage import stored
from shoplens.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, n_words int"
VOCABULARIES = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blank, repeated, long, with odd characters and near copies."""
    rng = random.Random(5)
    words = ["Sun", "rain", "über", "don't", "12", "café", "a", "the", "river", "#tag", "x|y", "日本語", " "]
    long = " ".join(rng.choice(words) for _ in range(3000))
    near = [f"word{i}" for i in range(400)]
    rows = [None, "", " \n\t ", "one", "one two three", long, long, long + " end", "a" * 5000, "same line\n" * 12]
    rows += [" ".join(near), " ".join([*near[:200], "other", *near[201:]]), "\x0b<|endoftext|> tail  ", "\n\n  two  spaces"]
    return rows + ["".join(rng.choice(words + [" ", "\n"]) for _ in range(rng.randrange(60))) for _ in range(30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # n_words is here to clash with a column that the quality rules make.
    rows = [(i, t, [None, "a", "b", "c"][i % 4], 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_quality_measures(docs, texts):
    found = {r.doc_id: r for r in quality.ledger(docs).collect()}
    for i, text in enumerate(texts):
        words, places = WORD.findall(text or ""), {}
        for k in range(len(words) - 4):
            places.setdefault(tuple(words[k : k + 5]), []).append(k)
        repeated = {k + j for ks in places.values() if len(ks) > 1 for k in ks for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (found[i].n_words, found[i].n_repeat_words) == (len(words), len(repeated))
        assert found[i].n_dup_lines == len(lines) - len(set(lines))
        assert found[i].word_chars == sum(map(len, words))


def test_quality_filter_agrees_with_ledger_and_keeps_columns(docs):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    expected = quality.ledger(docs).where(quality.passes(quality.STANDARD)).select("doc_id")
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in expected.collect()}


def test_ablation_counts(spark):
    rows = spark.createDataFrame([(0,), (1,), (3,), (2,), (2,)], "failed long")
    found = {r.rule: (r.rejected, r.only_here) for r in quality.ablation(rows, [quality.BASE]).collect()}
    assert found == {"too_few_words": (2, 1), "repeated_passages": (3, 2)}


def test_fingerprints(texts):
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % (1 << 64) == expected


def test_close_pairs_are_all_found_once(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(20)] + [0]
    for v in values[:20]:
        for bits in (1, 3, 4, 5):
            values.append(v ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4}
    assert len(pairs) == len(expected) and {tuple(p) for p in pairs} == expected


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 99), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {99: 99, 100: 99}


def plain_spans(text):
    """Spans of the fixed formats, by their rules."""
    found = []
    for m in re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        found += [(m.start(), 0, f"assign:{m.start()}:{m.end()}")] if len(m[2]) >= 6 else []
    for order, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24)):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [s for _, _, s in sorted(found)]


# Credentials made up for these tests.
TOKEN = "q7Zp0Xk2Vb9LmT4sRw8YhJ3nGd6CfA1e"
KEY_ID = "AKIA" + "Q7" * 8


def test_spans_of_known_formats(spark):
    rng = random.Random(8)
    bits = ["é ", "password", " = ", "hunter2!", "TOKEN:", '"', "api_key=", "apikey'", "abc", KEY_ID, "AKIA", "0123456789abcdef" * 2, "face", "/", " ", "\n", "secret", "日本"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(40))) for _ in range(400)] + [None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in secrets.span_report(secrets.find_secrets(rows)).collect():
        expected = plain_spans(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(row.spans.split(",")) | {""}
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(k) for s in expected) for k in ("assign", "access", "hex")]


def test_secrets_beside_known_formats_are_hidden(spark):
    texts = [
        (1, f"é password = hunter2! then {TOKEN} end thethethethethethethethe"),
        (2, f"id {KEY_ID}/{TOKEN} end"),
        (3, f"{'0123456789abcdef' * 2}{TOKEN}, [secret] $1"),
        (4, "nothing here"),
        (5, None),
    ]
    rows = spark.createDataFrame([(*t, 3) for t in texts], "doc_id int, text string, _rest int")
    clean = secrets.redact(rows)
    assert clean.columns == rows.columns
    found = {r.doc_id: r.text for r in clean.collect()}
    assert found == {
        1: "é [secret]! then [secret] end thethethethethethethethe",
        2: "id [secret] end",
        3: "[secret], [secret] $1",
        4: "nothing here",
        5: None,
    }


def test_random_keys_after_a_key_id_are_hidden(spark):
    rng = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    rows = [(i, f"id {KEY_ID}/{''.join(rng.choices(letters, k=40))} end") for i in range(200)]
    clean = [r.text for r in secrets.redact(spark.createDataFrame(rows, "doc_id int, text string")).collect()]
    assert clean.count("id [secret] end") + clean.count("id [secret]/[secret] end") >= 190


def test_a_text_of_very_many_keys(spark):
    rng = random.Random(2)
    text = " ".join(f"{rng.getrandbits(128):032x}" for _ in range(100_000))
    rows = spark.createDataFrame([(1, text)], "doc_id int, text string")
    found = secrets.find_secrets(rows).select(F.size("spans"), F.element_at("spans", -1)["start"]).first()
    assert tuple(found) == (100_000, 33 * 99_999)
    assert secrets.redact(rows).first().text == " ".join(["[secret]"] * 100_000)


def test_random_keys_of_every_encoding_are_found(spark):
    # Keys and the names around them are made up for this test.
    rng = random.Random(11)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    alphabets = {"hex": "0123456789abcdef", "HEX": "0123456789ABCDEF", "base32": upper + "234567", "base64": upper + upper.lower() + "0123456789+/"}
    names = [
        "usr/local/lib/python3/site-packages", "getElementsByTagNameAndClass2", "internationalization-guide-2024", "order-2024-10-000123-final",
        "MAX_CONNECTIONS_PER_HOST_V2", "images/summer/beach-holiday-03", "customer_account_history_2023", "Donaudampfschifffahrtsgesellschaft",
        "2024-10-01T12-30-45-backup", "docs/tutorials/chapter12/section4",
    ]
    rows = []
    for kind, size in [("hex", 20), ("hex", 23), ("HEX", 20), ("HEX", 40), ("base32", 20), ("base32", 32), ("base64", 20), ("base64", 21), ("base64", 32), ("base64", 40)]:
        for crowded in (False, True):
            for _ in range(100):
                key = "".join(rng.choices(alphabets[kind], k=size))
                rows.append((f"{kind} {size} {crowded}", " ".join([key, *names] if crowded else [key]), size))
    found = secrets.find_secrets(spark.createDataFrame(rows, "name string, text string, size int"), keep=("name", "size"))
    whole = F.exists("spans", lambda s: (s["start"] == 0) & (s["end"] == F.col("size")))
    other = F.exists("spans", lambda s: s["start"] > F.col("size"))
    for row in found.groupBy("name").agg(F.sum(whole.cast("int")).alias("found"), F.sum(other.cast("int")).alias("wrong")).collect():
        assert row.found >= 90 and row.wrong == 0, row


def test_targets_and_routing():
    targets = mixing.source_targets({"a": 10, "b": 100, None: 90})
    assert sum(targets.values()) == pytest.approx(300) and targets["a"] == 20 and targets["b"] == pytest.approx(2 * targets[None], rel=0.2)
    assert mixing.route({("a",): 10, ("a", "b"): 10, ("b",): 2}, {"a": 12, "b": 12}) == {("a",): 12, ("a", "b"): 10, ("b",): 2}


def test_mix_is_near_its_targets(docs):
    rows = mixing.mix_counts(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_counts(docs).collect()))


def test_token_counts_and_ids(docs, texts, scratch):
    library = Tokenizer.from_file(f"{VOCABULARIES}/byte_bpe_50k.json")
    counted = tokens.count_tokens(docs, f"{VOCABULARIES}/byte_bpe_50k.json").collect()
    assert {r.doc_id: r.n_tokens for r in counted} == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    path = f"{VOCABULARIES}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoding = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for row in tokens.decode(tokens.encode(docs, path), path).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_token_ids_of_repeated_keys_over_many_chunks(spark, texts):
    path = f"{VOCABULARIES}/byte_bpe_50k.tiktoken"
    rows = [(i % 3 or None, t) for i, t in enumerate(texts * 3)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(7)
    found = tokens.decode(tokens.encode(docs.checkpoint(), path), path).collect()
    assert Counter((r.doc_id, bytes(r.decoded).decode()) for r in found) == Counter((i, t or "") for i, t in rows)


def test_word_lists_and_coded_texts_are_made_apart(docs):
    rows = docs.select("doc_id", "text").coalesce(1)
    lists, coded = (codebook.code(rows, "text", str.split, lists=x).collect() for x in (True, False))
    assert lists and all(r.bucket is not None for r in lists) and [r.bucket for r in coded] == [None]
    words = [w for r in lists for w in codebook.unpack_words(r.body)[0]]
    bucket = codebook.numbers(codebook.unpack(coded[0].body)[3])
    assert len(words) == len(set(words)) == len(bucket)
    assert Counter(bucket.tolist()) == {r.bucket: len(codebook.unpack_words(r.body)[0]) for r in lists}


def test_words_are_cut_alike_with_and_without_characters_beyond_the_basic_plane(texts):
    split, rng = bpe.splitter(), random.Random(3)
    some = [" ", "  ", "\n", "\x1c", "\x85", "\xa0", "\u2028", "'s", "'", "ll", "é", "½", "٣", "中", "_", "\u0301", "\0", "Z"]
    made = ["".join(rng.choice(some) for _ in range(40)) for _ in range(500)]
    made += ["".join(map(chr, range(i, i + 997))) for i in range(0, 0xD000, 997)]
    for text in [t or "" for t in texts] + made + [t + "𝒳 🙂x𐍈" for t in made]:
        assert split(text) == regex.findall(bpe.SPLIT, text) and "".join(split(text)) == text


def test_short_word_lists_are_encoded_together():
    lists = [(i, [b"a"] * n) for i, n in enumerate([1, 2, 0, tokens.WORDS_TOGETHER, 5])]
    assert list(tokens._in_portions(iter(lists))) == [lists[:4], lists[4:]]
    assert list(tokens._in_portions(iter([]))) == []


def test_vector_search(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(300)] + [(300, None), (301, [float("nan")] * 8), (302, [0.5])]
    rows += [(i, rows[5][1]) for i in range(303, 340)]  # ties
    found = vectors.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0").collect()
    whole = {i: np.floor(64 * np.array(v + [0.0] * (8 - len(v)))) for i, v in rows if v and not np.isnan(v).any()}
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == best


def test_url_rules(spark):
    addresses = ["http://A.example.org/es/1", "http://x.org/en/1", "https://example.org/en/12", "http://s.com/de/1", "http://s.com/fr/?q", "http://s.net/a", "no scheme", None]
    rows = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(list(enumerate(addresses)), "page_id int, url string")).collect()}
    assert [rows[i].rule for i in range(8)] == ["example.org/es/", "org/", "example.org/en/1", "com/de/", "com/fr/", None, None, None]
    assert [rows[i].verdict for i in range(5)] == ["block", "allow", "block", "block", "allow"]
    assert (rows[0].host, rows[4].path, rows[7].host) == ("a.example.org", "/fr/", "")


def test_urls_are_judged_by_their_look(spark):
    # Made-up addresses: the labels follow from rules on the path, the look from length and digits.
    rng = random.Random(4)
    rules = (urls.UrlRule("allow", "net", "/a"), urls.UrlRule("block", "net", "/b"))
    rows = []
    for i in range(3000):
        bad, labelled = i % 2, i % 3
        tail = "".join(rng.choices("0123456789" if bad else "klmnop", k=30 if bad else 8))
        path = ("b" if bad else "a") if labelled else rng.choice("xyz")
        rows.append((i, f"http://h{rng.randrange(50)}.net/{path}/{tail}", "block" if bad else "allow"))
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id int, url string, label string"), rules)
    expected = {i: v for i, _, v in rows}
    found = found.collect()
    assert all(r.verdict == expected[r.page_id] for r in found if r.rule)
    unruled = [r.verdict == expected[r.page_id] for r in found if not r.rule]
    held_out = [(r.block_score >= 0.5) == (r.verdict == "block") for r in found if r.held_out]
    assert len(unruled) == 1000 and sum(unruled) > 980 and len(held_out) > 300 and sum(held_out) > 0.98 * len(held_out)


def test_base_scores_and_held_out_texts(docs, texts):
    rows = {r.doc_id: r for r in language_model.score_texts(docs, "doc_id % 3 != 0").collect()}
    split = [[*(t or "").encode().lower().split(), None] for t in texts]
    seen = Counter(w for i, words in enumerate(split) if i % 3 for w in words)
    total = sum(seen.values())
    for i, words in enumerate(split):
        expected = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words)
        assert rows[i].base_score == pytest.approx(expected) and rows[i].n_known == sum(seen[w] > 0 for w in words)
        assert rows[i].score < 0 and rows[i].train_tokens == total


def scored_by_one_tree(texts, learn):
    """Scores by a single tree, with the grams of every text cut out in plain Python."""

    def cut(text):
        body = language_model.START + b"".join(w + b" " for w in (text or "").encode().lower().split()) + language_model.END
        return [int.from_bytes(body[i - language_model.DEPTH : i + 1], "big") for i in range(language_model.DEPTH, len(body))]

    seen = Counter(g for text, counts in zip(texts, learn) if counts for g in cut(text))
    tree = language_model.ContextTree.learn(np.array(list(seen), np.int64), np.array(list(seen.values())))
    return [tree.log10(np.array(cut(text), np.int64)).sum() for text in texts]


def test_branches_grown_apart_equal_one_tree(spark, monkeypatch):
    rng = random.Random(5)
    words = ["caf\u00e9", "Tree", "trees", "a", "of", "\U0001f600", "x" * 40, "two\x00"]
    texts = [None, "", " \t\n", *[" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(60)]]
    texts += texts[:20]
    # Texts cut into small pieces give the same contexts.
    split = [language_model.split(t) for t in texts]
    found = language_model.count_grams(split, np.ones(len(texts), bool))
    monkeypatch.setattr(language_model, "PIECE", 50)
    for one, other in zip(found, language_model.count_grams(split, np.ones(len(texts), bool))):
        assert (one == other).all()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    score = {r.doc_id: r.score for r in language_model.score_texts(docs, "doc_id % 3 != 0").collect()}
    want = scored_by_one_tree(texts, [i % 3 != 0 for i in range(len(texts))])
    assert [score[i] for i in range(len(texts))] == pytest.approx(want, rel=1e-4)


def test_words_are_numbered_without_an_object_for_each():
    texts = [None, "", " \t\n", "One  two\x00\tone\vTWO caf\u00c9 ", "\r\ntwo\fone", "\x1f \x85\u00a0", "one " * 100_000]
    tracemalloc.start()
    plain = [language_model.plain(t) for t in texts]
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 2 * len(texts[-1])
    words, number, text = language_model.number_words(plain)
    expected = [(i, w) for i, t in enumerate(texts) for w in (t or "").encode().lower().split()]
    assert [(i, words[n]) for i, n in zip(text.tolist(), number.tolist())] == expected and len(set(words)) == len(words)


def test_rare_contexts_are_learned_in_a_large_corpus(spark):
    rows = [(i, "xbce " * 60_000) for i in range(10)] + [(10, "abcd " * 20), (11, "abcd"), (12, "abce")]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id < 11")
    score = {r.doc_id: r.score for r in found.where("doc_id > 10").collect()}
    # After "bc" alone, "e" is 30,000 times as frequent as "d"; after "abc" it never occurs.
    assert score[11] > score[12] + 1


def test_texts_like_the_training_texts_score_above_word_frequencies(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language_model.score_texts(docs, "doc_id % 10 != 0").where("doc_id % 10 = 0")
    total = found.agg(F.sum("score").alias("tree"), F.sum("base_score").alias("words")).first()
    assert total.tree > total.words


def test_next_bytes_add_up_to_one():
    found, n = language_model.count_grams([[b"banana", b"bandana", b"cabana"]], np.ones(1, bool))
    tree = language_model.ContextTree.learn(found, 3 * n)
    for context in (found[3], found[9], 0):
        every = (context & ~255) + np.arange(256)
        assert (10 ** tree.log10(every)).sum() == pytest.approx(1, rel=1e-5)


def test_toxicity_on_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = toxicity.score_toxicity(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id")
    hits = {(r.toxic, r.flagged): r["count"] for r in scored.groupBy("toxic", (F.col("score") >= 0.3).alias("flagged")).count().collect()}
    assert hits[1, True] > 0.75 * (hits[1, True] + hits[1, False]) and hits.get((0, True), 0) < 0.01 * hits[0, False]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    path = f"{VOCABULARIES}/byte_bpe_50k.tiktoken"
    for result in (
        quality.keep_good(none), simhash.near_duplicates(none), secrets.find_secrets(none), mixing.mix_counts(none), mixing.mixed(none),
        tokens.encode(none, path), language_model.score_texts(none, "true"), toxicity.score_toxicity(none, labels),
        vectors.top_inner_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true"),
        urls.judge_urls(spark.createDataFrame([], "page_id long, url string")),
    ):
        assert result.count() == 0


def test_scores_alone_find_their_places_in_the_texts(monkeypatch):
    texts = [language_model.split(t) for t in ("a banana", None, "bandana a a", "a banana")]
    monkeypatch.setattr(language_model, "PIECE", 7)
    monkeypatch.setattr(language_model.Slots, "BITS", 4)  # fewer slots than contexts
    gram, _ = language_model.count_grams(texts, np.ones(len(texts), bool))
    branch = language_model._branch(gram, 4)
    # The score of a context is its last byte, so the score of a text is the sum of its bytes.
    scores = {b: gram[branch == b] & 255 for b in set(branch.tolist())}
    want = [sum(b"".join(w + b" " for w in words) + language_model.END) for words in texts]
    assert language_model.spread_scores(*language_model.lay_out(texts), scores, 4).tolist() == want


def test_shuffles_behind_a_stored_table_leave_the_disk(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = disk.getAllFiles().size()
    rows = stored(spark, spark.range(1000).repartition(7, "id"), "spread", drop_shuffles=True)
    for _ in range(50):  # Spark may delete them a moment later
        if disk.getAllFiles().size() <= before:
            break
        time.sleep(0.1)
    assert disk.getAllFiles().size() <= before and rows.count() == 1000
