"""Token counts and token ids of whole texts with byte-level BPE vocabularies.

Vocabulary files are read once, where the job is started, and sent to the executors:
they are a few megabytes whatever the corpus. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import bpe, codebook
from shoplens.llm.storage import send_few_texts, send_package

KNOWN_WORDS = 500_000  # counts a task remembers before it starts afresh
TOGETHER = 2 << 20  # characters merged together
WORDS_TOGETHER = 10_000  # of the word lists of one bucket


@lru_cache(2)
def _from_json(content: str) -> tuple[bpe.Merges, list[str]]:
    return bpe.from_json(content)


@lru_cache(2)
def _from_ranks(content: bytes) -> bpe.Merges:
    return bpe.from_ranks(content.splitlines())


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, ``n_bytes`` and ``n_tokens`` by the ``tokenizers`` file at ``vocabulary``.

    The file's special strings count as one token where they occur in a text, which is
    how that library reads texts by default; nothing is added at begin or end.
    """
    send_package(docs.sparkSession)
    send_few_texts(docs.sparkSession)
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, special = _from_json(content.value)
        cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        split = regex.compile(bpe.SPLIT).findall
        known: dict[str, int] = {}

        def counts(texts: list[str]) -> list[int]:
            words, tokens = [], []
            for value in texts:
                parts = cut.split(value)
                words.append([w for part in parts for w in split(part)] if len(parts) > 1 else split(value))
                tokens.append(len(parts) - 1)
            fresh = list({w for found in words for w in found if w not in known})
            known.update(zip(fresh, merges.encode([w.encode() for w in fresh])[1].tolist()))
            return [n + sum(map(known.__getitem__, found)) for n, found in zip(tokens, words)]

        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            result, waiting, size = [], [], 0
            for value in texts:
                waiting.append(value)
                size += len(value)
                if size > TOGETHER:
                    result += counts(waiting)
                    waiting, size = [], 0
                    if len(known) > KNOWN_WORDS:
                        known.clear()
            result += counts(waiting)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(result, pa.int64())], ["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)


def _in_portions(lists: Iterator[tuple[int, list[bytes]]]) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Word lists in portions of about WORDS_TOGETHER words: merging a few words takes as many steps as merging thousands."""
    some, size = [], 0
    for chunk, words in lists:
        some.append((chunk, words))
        size += len(words)
        if size >= WORDS_TOGETHER:
            yield some
            some, size = [], 0
    if some:
        yield some


def encode(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key and ``ids``, its token ids as packed little-endian 32-bit integers.

    Every distinct word of the corpus is encoded once, by the rank file at ``ranks``.
    ``docs`` is read twice and must be a stored table, or columns of one.
    """
    with open(ranks, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def reply():
        merges = _from_ranks(content.value)

        def call(bucket: int, lists: Iterator[tuple]) -> Iterator[tuple]:
            known: dict[bytes, bytes] = {}
            for some in _in_portions((chunk, codebook.unpack_words(body)[0]) for chunk, body in lists):
                fresh = list(dict.fromkeys(w for _, words in some for w in words if w not in known))
                ids, sizes = merges.encode(fresh)
                raw, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
                known.update((w, raw[a:b]) for w, a, b in zip(fresh, [0, *ends], ends))
                for chunk, words in some:
                    found = [known[w] for w in words]
                    yield chunk, codebook.pack(np.fromiter(map(len, found), np.int64, len(found)) // 4, np.frombuffer(b"".join(found), "<u4"))

        return call

    def finish(rows, sizes, codes, answers, place):
        parts = [codebook.unpack(a) for a in answers]
        each = np.concatenate([codebook.numbers(p[0]) for p in parts] or [np.zeros(0, np.int64)])
        flat = np.concatenate([codebook.numbers(p[1]) for p in parts] or [np.zeros(0, np.int64)]).astype("<u4")
        starts = np.cumsum(each) - each
        ends = np.cumsum(sizes).tolist()
        ids = [codebook.gather(flat, each, place[codes[a:b]], starts).tobytes() for a, b in zip([0, *ends], ends)]
        return pa.table({"key": rows["key"], "ids": pa.array(ids, pa.binary())})

    split = bpe.splitter()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    answers = codebook.answer(codebook.code(rows, "text", split, lists=True), reply)
    kind = docs.schema[key].dataType.simpleString()
    encoded = codebook.assemble(codebook.code(rows, "text", split, lists=False), answers, finish, f"key {kind}, ids binary")
    return encoded.withColumnRenamed("key", key)


def decode(encoded: DataFrame, ranks: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the bytes of the texts whose packed ids are in column ``ids``.

    A column of that name is replaced.
    """
    encoded = encoded.drop("decoded")
    send_package(encoded.sparkSession)
    with open(ranks, "rb") as file:
        content = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sorted((i, t) for t, i in _from_ranks(content.value).ids.items())
        table = [b""] * (tokens[-1][0] + 1)
        for i, token in tokens:
            table[i] = token
        each = np.fromiter(map(len, table), np.int64, len(table))
        flat, starts = np.frombuffer(b"".join(table), np.uint8), np.cumsum(each) - each
        for batch in batches:
            at = batch.schema.get_field_index(ids)
            texts = [None if x is None else codebook.gather(flat, each, np.frombuffer(x, "<u4"), starts).tobytes() for x in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")
