"""Log-probabilities of texts under word frequencies and a byte-level context-tree model.

A text is its lower-cased words, each followed by one space, and an end. The context tree
predicts every byte bit by bit from up to DEPTH preceding bytes, which may reach into the
words before. Each node holds a Krichevsky-Trofimov estimate, and weights computed from
the leaves upwards mix the estimates of all depths.

The tree keeps every context of the training texts, so it grows with them. It never lies
in one place: contexts that share their last ROOTS bytes form branches that are grown
apart, and only the few levels above them, bounded by the alphabet, are known to every
task. Texts are handled in chunks. Each chunk sends its distinct words and contexts to
where they are counted once, however often they occur in it, and gets one answer for each.

Null and empty texts consist of the end alone. Repeated keys are scored row by row.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import codebook
from shoplens.llm.storage import send_few_texts, send_package, stored

DEPTH, ROOTS = 6, 3
START, END = b" " * DEPTH, b"\n"
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")
HALF = np.log(0.5)
CHUNK_BYTES = 10 << 20  # of text whose contexts are sent together
PIECE = 1 << 18  # bytes looked at together within a chunk
STEP = 2.0**-16  # to which the score of a byte is rounded on its way


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after moving the argument above 8."""
    shift = np.log(x)
    for i in range(1, 8):
        shift += np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def split(text: str | None) -> list[bytes]:
    """The text's words, for callers that want them one by one."""
    return plain(text).split()


def plain(text: str | None) -> bytes:
    """The text's bytes, with A-Z lower-cased and every white space turned into a space."""
    return (text or "").encode().translate(PLAIN)


def number_words(texts: list[bytes | list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of all texts in order of appearance, the number of every word among them, and its text."""
    laid_out, sizes = lay_out(texts)
    letter = (laid_out != ord(" ")) & (laid_out != ord(END))
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    # The words become an Arrow array as they lie there, without a Python object for each.
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(laid_out[letter])]
    coded = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
    text = np.searchsorted(np.cumsum(sizes) + DEPTH, starts, side="right")
    _, at, letters = coded.dictionary.buffers()
    at, letters = np.frombuffer(at, np.int32, len(coded.dictionary) + 1).tolist(), letters.to_pybytes()
    return [letters[a:b] for a, b in pairwise(at)], coded.indices.to_numpy(), text


def by_bucket(bucket: np.ndarray) -> np.ndarray:
    """The order that brings equal buckets together and keeps it within them."""
    return np.argsort(bucket.astype(np.min_scalar_type(int(bucket.max(initial=0)))), kind="stable")


def lay_out(texts: list[bytes | list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts, each before one space and each text between START and END, behind DEPTH more bytes; and the texts' sizes."""
    space, start = ord(" "), b"\t" * DEPTH  # no plain text holds a tab
    texts = [t if isinstance(t, bytes) else b" ".join(t) for t in texts]  # plain texts, or their words
    raw = np.frombuffer(b"".join([END * DEPTH, *chain.from_iterable((start, t, b" ", END) for t in texts)]), np.uint8)
    kept = raw != space
    kept[1:] |= (raw[:-1] != space) & (raw[:-1] != start[0])
    laid_out = raw[kept]
    laid_out[laid_out == start[0]] = space
    return laid_out, np.diff(np.flatnonzero(laid_out[DEPTH:] == ord(END)), prepend=-1)


def in_text(gram: np.ndarray) -> np.ndarray:
    """Whether the last byte belongs to a text: there, a space never follows a space or an end."""
    last = gram & 0xFFFF
    return (last != 0x2020) & (last != 0x0A20)


def grams(laid_out: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Piece by piece: its place, every byte with its DEPTH predecessors as one integer, and
    whether the byte belongs to a text, not to its START."""
    for at in range(0, len(laid_out) - DEPTH, PIECE):
        text = laid_out[at : at + PIECE + DEPTH].astype(np.int64)
        found = text[DEPTH:].copy()
        for back in range(1, DEPTH + 1):
            found |= text[DEPTH - back : len(text) - back] << (8 * back)
        yield at, found, in_text(found)


def add_up(lists: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams in ascending order with their summed counts, from many such lists."""

    def merge() -> tuple[np.ndarray, np.ndarray]:
        gram = np.concatenate([g for g, _ in held])
        order = np.argsort(gram, kind="stable")
        gram = gram[order]
        first = np.flatnonzero(np.diff(gram, prepend=-1))
        return gram[first], np.add.reduceat(np.concatenate([n for _, n in held])[order], first)

    held, fresh = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    for gram, n in lists:
        held.append((gram, n))
        fresh += len(gram)
        if fresh > max(len(held[0][0]), 4 * PIECE):
            held, fresh = [merge()], 0
    return merge()


class Slots:
    """Most of the distinct grams of a text, each in a slot of its own, so that it is found without sorting.

    Of grams that want the same slot the last one keeps it; :meth:`find` tells which are left out.
    """

    BITS = 22

    def __init__(self, laid_out: np.ndarray):
        self.held = np.full(1 << self.BITS, -1, np.int64)
        for _, found, _ in grams(laid_out):
            self.held[self._slot(found)] = found

    def _slot(self, gram: np.ndarray) -> np.ndarray:
        return (gram * np.int64(-7046029254386353131)) >> (64 - self.BITS) & ((1 << self.BITS) - 1)

    def find(self, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each gram, and whether the gram is the one that lies there."""
        slot = self._slot(gram)
        return slot, self.held[slot] == gram


def count_grams(texts: list[bytes | list[bytes]], learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of ``texts``, and how often each occurs in those to ``learn`` from."""
    laid_out, sizes = lay_out(texts)
    learn = np.repeat(learn, sizes)

    def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys.sort()
        first = np.flatnonzero(np.concatenate([keys[:1] >= 0, keys[1:] != keys[:-1]]))
        gram, n = keys[first] >> 1, np.diff(first, append=len(keys)) * (keys[first] & 1)
        first = np.flatnonzero(np.diff(gram, prepend=-1))
        return gram[first], np.add.reduceat(n, first)

    def lists() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        held = []  # grams, with whether to learn from them as the last bit
        for at, found, inside in grams(laid_out):
            held.append((found << 1 | learn[at : at + len(found)])[inside])
            if len(held) == 16:
                yield distinct(np.concatenate(held))
                held.clear()
        if held:
            yield distinct(np.concatenate(held))

    return add_up(lists())


class ContextTree:
    """The levels of a context tree from depth ``first`` up to depth ``last``.

    ``node`` are nodes at depth ``first``, repeated or not, with the zeros and ones seen
    there and, unless they are leaves, the log-probability ``within`` their children.
    ``above`` holds the same four for the level over the last one.
    """

    def __init__(self, node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, within: np.ndarray | None, first: int, last: int):
        self.levels: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]] = []
        for d in range(first, last - 1, -1):
            keys, place = np.unique(node, return_inverse=True)
            zeros, ones = np.bincount(place, zeros, len(keys)), np.bincount(place, ones, len(keys))
            here = total = _estimate(zeros, ones)
            trust = np.ones(len(keys))
            if within is not None:
                total = np.logaddexp(HALF + here, HALF + np.bincount(place, within, len(keys)))
                trust = np.exp(HALF + here - total)
            self.levels.append((d, keys, (ones + 0.5) / (zeros + ones + 1), trust))
            node, within = ((keys >> 8) & ((1 << 8 * max(d - 1, 0)) - 1)) << 8 | keys & 255, total
        self.above = node, zeros, ones, within

    @classmethod
    def learn(cls, gram: np.ndarray, count: np.ndarray, last: int = 0) -> ContextTree:
        """The levels from the leaves to ``last`` for grams seen ``count`` times."""
        node, bit = cls._nodes(gram[count > 0], DEPTH)
        seen = np.broadcast_to(count[count > 0].astype(float), node.shape)
        return cls(node.ravel(), (seen * (1 - bit)).ravel(), (seen * bit).ravel(), None, DEPTH, last)

    @staticmethod
    def _nodes(gram: np.ndarray, d: int) -> tuple[np.ndarray, np.ndarray]:
        """For each of a byte's eight bits: its node at depth ``d``, and the bit."""
        place = np.arange(8)[:, None]
        byte, context = gram & 255, (gram >> 8) & ((1 << 8 * d) - 1)
        return context << 8 | 1 << place | byte >> (8 - place), byte >> (7 - place) & 1

    def mix(self, gram: np.ndarray, chance: np.ndarray | None = None) -> np.ndarray:
        """For each bit of each gram's last byte the chance of a one, given that of the
        levels below; NaN where no level knows the context."""
        chance = np.full((8, len(gram)), np.nan) if chance is None else chance
        for d, keys, one, trust in self.levels:
            if len(keys):
                node, _ = self._nodes(gram, d)
                at = np.minimum(np.searchsorted(keys, node), len(keys) - 1)
                mixed = np.where(np.isnan(chance), one[at], trust[at] * one[at] + (1 - trust[at]) * chance)
                chance = np.where(keys[at] == node, mixed, chance)
        return chance

    def log10(self, gram: np.ndarray, chance: np.ndarray | None = None) -> np.ndarray:
        """Log-probability of each gram's last byte after the others."""
        chance, (_, bit) = self.mix(gram, chance), self._nodes(gram, 0)
        chance = np.where(np.isnan(chance), 0.5, chance)
        return np.log10(np.where(bit == 1, chance, 1 - chance)).sum(axis=0)


def _pack(gram: np.ndarray, values: np.ndarray | bytes) -> bytes:
    """Ascending grams, as steps from one to the next, and a value for each."""
    step = np.diff(gram, prepend=0)
    return codebook.pack(step & 0xFFFFFFFF, step >> 32, values)


def _unpack(body: bytes) -> tuple[np.ndarray, bytes]:
    low, high, values = codebook.unpack(body)
    return np.cumsum(codebook.numbers(low) | codebook.numbers(high) << 32), values


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows again, with about CHUNK_BYTES of text at a time; no text is divided."""
    held, size = [], 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // CHUNK_BYTES
        for rows in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
            if len(rows):
                held.append(batch.slice(int(rows[0]), len(rows)))
                size += int(sizes[rows].sum())
            if size >= CHUNK_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _word_buckets(words: list[bytes], parts: int) -> np.ndarray:
    return np.fromiter((zlib.crc32(w) % parts for w in words), np.int64, len(words)) + parts


def _branch(gram: np.ndarray, parts: int) -> np.ndarray:
    """The bucket of each gram; grams whose contexts end alike belong to one branch of the tree."""
    root = (gram >> 8) & ((1 << 8 * ROOTS) - 1)
    return (root * 2_654_435_761 >> 16) % parts


def spread_scores(laid_out: np.ndarray, sizes: np.ndarray, scores: dict[int, np.ndarray], parts: int) -> np.ndarray:
    """The summed score of each text, from the scores that each bucket gave to its distinct
    grams of all texts, in ascending order of the grams."""
    slots = Slots(laid_out)
    others = [np.unique(found[~slots.find(found)[1]]) for _, found, _ in grams(laid_out)]
    known = np.concatenate([slots.held[slots.held >= 0], *others])
    del others
    known.sort()
    known = known[(np.diff(known, prepend=-1) > 0) & in_text(known)]
    score = np.empty(len(known), np.int32)
    score[by_bucket(_branch(known, parts))] = np.concatenate([scores[b] for b in sorted(scores)])
    slot, there = slots.find(known)
    at_slot = np.zeros(len(slots.held), np.int32)
    at_slot[slot[there]] = score[there]
    total, ends = np.zeros(len(sizes), np.int64), np.cumsum(sizes)
    for at, found, inside in grams(laid_out):
        slot, there = slots.find(found)
        here = at_slot[slot]
        other = np.flatnonzero(inside & ~there)
        here[other] = score[np.searchsorted(known, found[other])]
        first, last = np.searchsorted(ends, [at, at + len(found) - 1], side="right")
        texts = slice(first, last + 1)
        total[texts] += np.add.reduceat(here * inside, np.maximum(ends[texts] - sizes[texts] - at, 0), dtype=np.int64)
    return total


def _cut(rows: DataFrame, parts: int) -> DataFrame:
    """Chunks of ``rows`` (chunk, bucket, body): without a bucket the rows themselves, with
    one the chunk's distinct grams (buckets below ``parts``) or words (the others) of that
    bucket and their training counts."""
    shape = pa.schema([("chunk", pa.int64()), ("bucket", pa.int32()), ("body", pa.binary())])

    def bodies(table: pa.Table) -> Iterator[tuple[int | None, bytes]]:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))) as writer:
            writer.write_table(table.combine_chunks())
        yield None, sink.getvalue().to_pybytes()
        texts, learn = [plain(t) for t in table["text"].to_pylist()], np.array(table["learn"].to_pylist(), bool)
        words, number, text = number_words(texts)
        times = np.bincount(number[learn[text]], minlength=len(words))
        bucket = _word_buckets(words, parts)
        for part in buckets(bucket):
            yield int(bucket[part[0]]), codebook.pack_words([words[i] for i in part.tolist()], times[part])
        del words, number, text
        gram, n = count_grams(texts, learn)
        bucket = _branch(gram, parts)
        for part in buckets(bucket):
            yield int(bucket[part[0]]), _pack(gram[part], n[part])

    def buckets(bucket: np.ndarray) -> list[np.ndarray]:
        order = by_bucket(bucket)
        return [p for p in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(p)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, table in enumerate(_chunks(batches), TaskContext.get().partitionId() << 32):
            for bucket, body in bodies(table):
                yield pa.RecordBatch.from_pydict({"chunk": [number], "bucket": [bucket], "body": [body]}, schema=shape)

    return stored(rows.sparkSession, rows.mapInArrow(run, codebook.WORDS), "text-chunks")


def _count_words(bodies: pa.ChunkedArray) -> dict[bytes, int]:
    total: dict[bytes, int] = {}
    for body in bodies:
        words, (times,) = codebook.unpack_words(body.as_py())
        for word, n in zip(words, times.tolist()):
            total[word] = total.get(word, 0) + n
    return total


def _learn(cut: DataFrame, parts: int) -> tuple[DataFrame, int, int]:
    """Per bucket one body with the score of each gram or the count of each word; and the
    number of words, all and distinct, in the training texts."""
    spark, sums = cut.sparkSession, ["zeros", "ones", "within"]

    def grow(group: pa.Table) -> pa.Table:
        if group["bucket"][0].as_py() < parts:
            gram, n = add_up((g, codebook.numbers(v)) for g, v in (_unpack(body.as_py()) for body in group["body"]))
            tree = ContextTree.learn(gram, n, ROOTS)
            body, total, distinct = _pack(gram, tree.mix(gram).astype(np.float32).tobytes()), 0, 0
            node, place = np.unique(tree.above[0], return_inverse=True)
            above = [np.bincount(place, x, len(node)) for x in tree.above[1:]]
        else:
            times = _count_words(group["body"])
            n = np.fromiter(times.values(), np.int64, len(times))
            body, total, distinct = codebook.pack(np.fromiter(map(len, times), np.int64, len(times)), b"".join(times), n.tobytes()), n.sum(), (n > 0).sum()
            node, above = np.zeros(0, np.int64), [np.zeros(0)] * 3
        lists = {c: pa.array([x], pa.list_(pa.float64())) for c, x in zip(sums, above)}
        return pa.table({"bucket": group["bucket"].slice(0, 1), "body": [body], "n": [int(total)], "v": [int(distinct)], "node": pa.array([node], pa.list_(pa.int64())), **lists})

    schema = "bucket int, body binary, n long, v long, node array<long>, zeros array<double>, ones array<double>, within array<double>"
    learned = stored(spark, cut.where("bucket IS NOT NULL").groupBy("bucket").applyInArrow(grow, schema), "branches-and-words", drop_shuffles=True)
    above = learned.select(F.inline(F.arrays_zip("node", *sums))).groupBy("node").agg(*[F.sum(c).alias(c) for c in sums]).toArrow()
    top = spark.sparkContext.broadcast(ContextTree(*[above[c].to_numpy() for c in ("node", *sums)], ROOTS - 1, 0))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                body = body.as_py()
                if bucket < parts:
                    gram, chance = _unpack(body)
                    score = top.value.log10(gram, np.frombuffer(chance, np.float32).reshape(8, -1).astype(float))
                    body = _pack(gram, np.rint(-score / STEP))
                yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.array([bucket], pa.int32()), pa.array([body])], ["chunk", "bucket", "body"])

    n, v = learned.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("v"), F.lit(0))).first()
    return learned.select("bucket", "body").mapInArrow(finish, codebook.WORDS), n, v


def score_texts(docs: DataFrame, training: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, n_tokens (words and the end), n_known of them seen in training,
    train_tokens, base_score (smoothed word frequencies) and score (the context tree),
    both log10. The SQL condition ``training`` names the rows to learn from."""
    send_package(docs.sparkSession)
    send_few_texts(docs.sparkSession)
    parts = codebook.buckets_of(docs)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.expr(training), F.lit(False)).alias("learn"), F.col(text).alias("text"))
    cut = _cut(rows, parts)
    learned, n, v = _learn(cut, parts)
    ends = rows.where("learn").count()
    n, v = n + ends, v + (ends > 0)
    unit = float(np.log10(n + 0.1 * (v + 1)))

    def reply():
        grams_known: list[np.ndarray] = []
        words_known: dict[bytes, int] = {}

        def call(bucket: int, chunk: int | None, body: bytes) -> bytes | None:
            if bucket < parts:
                gram, values = _unpack(body)
                if chunk is None:
                    grams_known[:] = gram, codebook.numbers(values)
                    return None
                # The chunk finds its grams and words again in its texts, so only the answers travel.
                return codebook.pack(grams_known[1][np.searchsorted(grams_known[0], gram)])
            words, _ = codebook.unpack_words(body)
            if chunk is None:
                words_known.clear()
                words_known.update(zip(words, np.frombuffer(codebook.unpack(body)[2], np.int64).tolist()))
                return None
            return codebook.pack(np.array([words_known[w] for w in words], np.int64).tobytes())

        return codebook.one_by_one(call)

    def finish(group: pa.Table) -> pa.Table:
        scores, times, table = {}, {}, None
        for bucket, body in zip(group["bucket"].to_pylist(), group["body"]):
            if bucket is None:
                with pa.ipc.open_stream(body.as_py()) as reader:
                    table = reader.read_all()
            elif bucket < parts:
                scores[bucket] = codebook.numbers(codebook.unpack(body.as_py())[0]).astype(np.int32)
            else:
                times[bucket] = np.frombuffer(codebook.unpack(body.as_py())[0], np.int64)
        texts = [plain(t) for t in table["text"].to_pylist()]
        words, number, text = number_words(texts)
        seen = np.zeros(len(words), np.int64)
        if words:
            seen[by_bucket(_word_buckets(words, parts))] = np.concatenate([times[b] for b in sorted(times)])
        n_tokens = np.bincount(text, minlength=len(texts)) + 1
        base = np.bincount(text, np.log10(seen + 0.1)[number], len(texts)) + np.log10(ends + 0.1) - n_tokens * unit
        n_known = np.bincount(text[seen[number] > 0], minlength=len(texts)) + (ends > 0)
        laid_out, sizes = lay_out(texts)
        del texts, words, number, text, seen
        total = spread_scores(laid_out, sizes, scores, parts) * -STEP
        return pa.table({"key": table["key"], "n_tokens": n_tokens, "n_known": n_known, "train_tokens": np.full(len(sizes), n), "base_score": base, "score": total})

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    together = cut.where("bucket IS NULL").unionByName(codebook.answer(cut, reply, first=learned))
    return together.groupBy("chunk").applyInArrow(finish, schema).withColumnRenamed("key", key)
