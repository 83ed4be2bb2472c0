"""Asking a question about every distinct word of a corpus once, and bringing the answers home.

Texts are cut into words and coded chunk by chunk: each word becomes a number into the
chunk's own list of distinct words. Only those lists are shuffled, by a hash bucket of
the word, to where each distinct word is answered once; the answers then meet the coded
texts of their chunk again. A word that fills a third of the corpus is still one entry
per chunk, and no task holds more than one chunk or one bucket of distinct words.
Buckets follow ``spark.sql.shuffle.partitions``, so size that setting for the corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import send_few_texts, send_package

CHUNK_BYTES = 6 << 20  # of text coded together
WORDS = "chunk long, bucket int, body binary"
SHAPE = pa.schema([("chunk", pa.int64()), ("bucket", pa.int32()), ("body", pa.binary())])


def pack(*arrays: np.ndarray | bytes) -> bytes:
    """Arrays of unsigned integers, or bytes, compressed into one value."""
    parts = []
    for a in arrays:
        if not isinstance(a, bytes):
            # Bytes of equal weight lie together: most numbers here are small.
            a = np.ascontiguousarray(a, dtype="<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
        parts += [len(a).to_bytes(8, "little"), a]
    raw = b"".join(parts)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpack(body: bytes) -> list[bytes]:
    raw = pa.decompress(memoryview(body)[8:], int.from_bytes(body[:8], "little"), "zstd", asbytes=True)
    at, parts = 0, []
    while at < len(raw):
        n = int.from_bytes(raw[at : at + 8], "little")
        parts.append(raw[at + 8 : at + 8 + n])
        at += 8 + n
    return parts


def numbers(part: bytes) -> np.ndarray:
    """The integers that :func:`pack` was given."""
    return np.frombuffer(part, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def pack_words(words: list[bytes], *more: np.ndarray) -> bytes:
    return pack(np.fromiter(map(len, words), np.int64, len(words)), b"".join(words), *more)


def unpack_words(body: bytes) -> tuple[list[bytes], list[np.ndarray]]:
    sizes, text, *more = unpack(body)
    ends = np.cumsum(numbers(sizes))
    words = [text[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())] if len(ends) else []
    return words, [numbers(x) for x in more]


def gather(flat: np.ndarray, sizes: np.ndarray, which: np.ndarray, starts: np.ndarray | None = None) -> np.ndarray:
    """Pieces ``which`` of ``flat``, one after another; piece i has ``sizes[i]`` elements."""
    starts = np.cumsum(sizes) - sizes if starts is None else starts
    n = sizes[which]
    return flat[np.repeat(starts[which] - (np.cumsum(n) - n), n) + np.arange(n.sum())]


def _row(chunk: int, bucket: int | None, body: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"chunk": [chunk], "bucket": [bucket], "body": [body]}, schema=SHAPE)


def buckets_of(docs: DataFrame) -> int:
    return 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _buckets(words: Iterable, times: np.ndarray, buckets: int) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The most frequent words first, as small numbers pack best: their order, the words and their buckets."""
    order, known = np.argsort(-times, kind="stable"), list(words)
    words = [w if isinstance(w, bytes) else w.encode() for w in (known[i] for i in order.tolist())]
    return order, words, np.fromiter((zlib.crc32(w) % buckets for w in words), np.int64, len(words))


def code(docs: DataFrame, text: str, split: Callable[[str], list], lists: bool) -> DataFrame:
    """Chunks of texts, (chunk, bucket, body): their word lists, or the texts as numbers into these.

    With ``lists``, each row holds a chunk's distinct words of one bucket. Without, the one
    row of a chunk has no bucket and holds the other columns of ``docs`` and the word
    numbers. Null texts have no words. Both read the texts, which takes no disk, so ``docs``
    must be a plain table scan.
    """
    send_package(docs.sparkSession)
    send_few_texts(docs.sparkSession)
    buckets = buckets_of(docs)
    others = [c for c in docs.columns if c != text]

    def word_lists(texts: list) -> Iterator[tuple]:
        times: Counter = Counter()
        for value in texts:
            times.update(split(value or ""))
        _, words, bucket = _buckets(times, np.fromiter(times.values(), np.int64, len(times)), buckets)
        by_bucket = np.argsort(bucket, kind="stable")
        for part in np.split(by_bucket, np.flatnonzero(np.diff(bucket[by_bucket])) + 1):
            if len(part):
                yield int(bucket[part[0]]), pack_words([words[i] for i in part.tolist()])

    def coded(rows: pa.Table, texts: list) -> bytes:
        numbering: defaultdict = defaultdict(count().__next__)
        found = (split(value or "") for value in texts)
        numbered = [np.fromiter(map(numbering.__getitem__, words), np.int64, len(words)) for words in found]
        sizes = np.fromiter(map(len, numbered), np.int64, len(numbered))
        codes = np.concatenate(numbered)
        order, _, bucket = _buckets(numbering, np.bincount(codes, minlength=len(numbering)), buckets)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as writer:
            writer.write_table(rows)
        return pack(sink.getvalue().to_pybytes(), sizes, rank[codes], bucket)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            table = pa.Table.from_batches([batch])
            sizes = pc.fill_null(pc.binary_length(table[text]), 0).to_numpy()
            part = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
            for at in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
                if len(at):
                    piece = table.slice(int(at[0]), len(at))
                    texts = piece[text].to_pylist()
                    for bucket, body in word_lists(texts) if lists else [(None, coded(piece.select(others), texts))]:
                        yield _row(number, bucket, body)
                    number += 1

    return docs.mapInArrow(run, WORDS)


def one_by_one(call: Callable[[int, int | None, bytes], bytes | None]) -> Callable[[int, Iterator[tuple]], Iterator[tuple]]:
    """For :func:`answer`: a reply that looks at each list alone."""
    return lambda bucket, lists: ((chunk, call(bucket, chunk, body)) for chunk, body in lists)


def answer(rows: DataFrame, reply: Callable[[], Callable[[int, Iterator[tuple]], Iterator[tuple]]], first: DataFrame | None = None) -> DataFrame:
    """Meet all word lists of a bucket in one task, in order of bucket and chunk.

    ``reply()`` starts a task and returns what is called with each bucket and its (chunk,
    body) pairs; it yields pairs of chunk and result, which are returned under the same
    bucket unless the result is None. Rows of ``first`` have a null chunk and come before
    the others of their bucket.
    """
    lists = rows.where("bucket IS NOT NULL")
    lists = lists if first is None else first.select("chunk", "bucket", "body").unionByName(lists)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call = reply()
        found = (tuple(batch.column(i)[row].as_py() for i in (1, 0, 2)) for batch in batches for row in range(batch.num_rows))
        for bucket, group in groupby(found, key=itemgetter(0)):
            for chunk, result in call(bucket, (row[1:] for row in group)):
                if result is not None:
                    yield _row(chunk, bucket, result)

    return lists.repartition("bucket").sortWithinPartitions("bucket", F.col("chunk").asc_nulls_first()).mapInArrow(run, WORDS)


def assemble(coded: DataFrame, answers: DataFrame, finish: Callable[[pa.Table, np.ndarray, np.ndarray, list[bytes], np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Bring the answers of each chunk to its texts.

    ``finish`` gets the other columns of the texts, their numbers of words, all word
    codes, the answers in bucket order, and for each code its place among the answered
    words; it returns the rows of the result.
    """

    def run(group: pa.Table) -> pa.Table:
        replies, texts = [], None
        for bucket, body in zip(group["bucket"].to_pylist(), group["body"]):
            if bucket is None:
                texts = unpack(body.as_py())
            else:
                replies.append((bucket, body.as_py()))
        with pa.ipc.open_stream(texts[0]) as reader:
            rows = reader.read_all()
        sizes, codes, bucket = map(numbers, texts[1:])
        if set(np.unique(bucket).tolist()) != {b for b, _ in replies}:
            raise RuntimeError("texts and word lists differ: the documents were not read alike twice")
        place = np.empty(len(bucket), np.int64)
        place[np.argsort(bucket, kind="stable")] = np.arange(len(bucket))
        return finish(rows, sizes, codes, [b for _, b in sorted(replies, key=lambda r: r[0])], place)

    together = coded.where("bucket IS NULL").unionByName(answers)
    return together.groupBy("chunk").applyInArrow(run, schema)
