"""Vectors as short codes: every part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by rounds of assigning all parts and moving each entry to the mean of
its parts. Parts lie in metric trees, built once per block of vectors from the middle out:
anchors gather the points around them, neighbouring anchors are merged upwards into larger
balls, and large anchors are divided again. A ball knows the count and the sum of its
points. Going down a tree, a ball inherits the entries that may own some of its points and
drops those that no longer can; a ball left with one entry is counted whole.

The result is exactly that of comparing every part with every entry. Components are whole
numbers; squared distances must stay below 2**53.

Vectors that are null or hold null or non-finite components take no part. Shorter vectors
count as zero in the missing dimensions. Rows without a key are coded, but start the
codebooks only where rows with keys are too few.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from shoplens.llm.storage import send_package, stored

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
BLOCK = 8192  # vectors whose trees lie in one row
LEAF = 96  # points of a ball that is not divided further


def _length(gaps: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i->...", gaps, gaps))


def anchors(points: np.ndarray, most: int) -> np.ndarray:
    """For every point the number of its nearest anchor, of at most ``most`` anchors.

    Each new anchor is the point farthest from its own. Points nearer to their anchor than
    half its distance to the new one cannot change over and are not looked at.
    """
    owner, chosen = np.zeros(len(points), np.int64), [0]
    reach = _length(points - points[0])
    while len(chosen) < most and reach.max() > 0:
        new = points[reach.argmax()]
        free = np.flatnonzero(reach > _length(points[chosen] - new)[owner] / 2)
        gap = _length(points[free] - new)
        nearer = gap < reach[free]
        chosen.append(int(reach.argmax()))
        owner[free[nearer]], reach[free[nearer]] = len(chosen) - 1, gap[nearer]
    return owner


def _merge(groups: list, points: np.ndarray):
    """One binary tree, as nested pairs, over groups of points: always the two balls next
    to each other whose common ball is smallest."""
    centre = np.array([points[g].mean(axis=0) for g in groups])
    radius = np.array([_length(points[g] - c).max() for g, c in zip(groups, centre)])
    size, trees = np.array([len(g) for g in groups], float), list(groups)
    common = np.full((len(groups), len(groups)), np.inf)

    def compare(i: int) -> None:
        width = np.maximum(_length(centre - centre[i]) + radius + radius[i], 2 * np.maximum(radius, radius[i]))
        width[[t is None for t in trees]] = np.inf
        width[i] = np.inf
        common[i], common[:, i] = width, width

    for i in range(len(groups)):
        compare(i)
    for _ in range(len(groups) - 1):
        i, j = divmod(int(common.argmin()), len(groups))
        radius[i] = common[i, j] / 2
        centre[i] = (size[i] * centre[i] + size[j] * centre[j]) / (size[i] + size[j])
        size[i] += size[j]
        trees[i], trees[j] = (trees[i], trees[j]), None
        common[j], common[:, j] = np.inf, np.inf
        compare(i)
    return next(t for t in trees if t is not None)


def _grow(which: np.ndarray, points: np.ndarray):
    if len(which) <= LEAF:
        return which
    owner = anchors(points[which], int(np.ceil(np.sqrt(len(which)))))
    groups = [which[owner == a] for a in range(owner.max() + 1)]
    groups = [g for g in groups if len(g)]
    if len(groups) == 1:  # all points are equal
        return which
    tree = _merge(groups, points)

    def divide(node):
        return tuple(map(divide, node)) if isinstance(node, tuple) else _grow(node, points)

    return divide(tree)


@dataclass
class Forest:
    """The trees of all parts of a block, in flat arrays.

    Points are laid out part by part so that each ball holds a run of them, from ``start``
    to ``end``; ``order`` says which vector each point belongs to. Leaves have no ``left``.
    """

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    right: np.ndarray
    radius: np.ndarray
    sums: np.ndarray

    @classmethod
    def grow(cls, parts: np.ndarray) -> Forest:
        """From whole numbers of shape (parts, vectors, width). The first nodes are the roots."""
        number, size, width = parts.shape
        order, nodes = [], [None] * number

        def lay(tree, at: int, place: int) -> int:
            if not isinstance(tree, tuple):
                order.append(tree)
                nodes[place] = (at, at + len(tree), -1, -1)
                return at + len(tree)
            left, right = len(nodes), len(nodes) + 1
            nodes.extend([None, None])
            end = lay(tree[1], lay(tree[0], at, left), right)
            nodes[place] = (at, end, left, right)
            return end

        for p in range(number):
            lay(_grow(np.arange(size), parts[p].astype(float)), p * size, p)
        order = np.concatenate(order)
        points = parts[np.repeat(np.arange(number), size), order]
        start, end, left, right = np.array(nodes).T
        total = np.concatenate([np.zeros((1, width), np.int64), np.cumsum(points, axis=0)])
        sums = total[end] - total[start]
        radius = [_length(points[a:b] - s / (b - a)).max() for a, b, s in zip(start, end, sums)]
        return cls(points, order, start, end, left, right, np.array(radius), sums)

    def own(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(balls, their entry, points, their entry): every point is in exactly one of the
        balls owned whole or is one of the points compared one by one."""
        number, k, _ = entries.shape
        size = len(self.points) // number
        apart = _length((entries[:, :, None] - entries[:, None]).astype(float))
        node, may = np.arange(number), np.ones((number, k), bool)
        balls, owners, leaves, lists = [], [], [], []
        while len(node):
            part = self.start[node] // size
            centre = self.sums[node] / (self.end - self.start)[node][:, None]
            gap = np.square(centre[:, None] - entries[part]).sum(axis=2)
            gap[~may] = np.inf
            best = gap.argmin(axis=1)
            lead = gap - gap.min(axis=1)[:, None]
            # An entry is out when the whole ball lies on the best entry's side of the plane
            # between them. Of equal entries the first owns all.
            far = apart[part, best]
            out = lead > 2 * self.radius[node][:, None] * far * (1 + 1e-9) + 1e-6
            may &= ~(out | (far == 0)) | (np.arange(k) == best[:, None])
            whole, leaf = may.sum(axis=1) == 1, self.left[node] < 0
            balls.append(node[whole])
            owners.append(best[whole])
            leaves.append(node[leaf & ~whole])
            lists.append(may[leaf & ~whole])
            inner = node[~leaf & ~whole]
            node, may = np.concatenate([self.left[inner], self.right[inner]]), np.tile(may[~leaf & ~whole], (2, 1))
        leaves, lists = np.concatenate(leaves), np.concatenate(lists)
        sizes = (self.end - self.start)[leaves]
        at = np.repeat(self.start[leaves] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        may, part, points = np.repeat(lists, sizes, axis=0), at // size, self.points[at]
        owner, least = np.zeros(len(at), np.int64), np.full(len(at), np.iinfo(np.int64).max)
        for e in range(k):
            some = np.flatnonzero(may[:, e])
            gap = np.square(points[some] - entries[part[some], e]).sum(axis=1)
            nearer = gap < least[some]
            owner[some[nearer]], least[some[nearer]] = e, gap[nearer]
        return np.concatenate(balls), np.concatenate(owners), at, owner

    def tally(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts and sums of the parts that each entry owns."""
        number, k, width = entries.shape
        size = len(self.points) // number
        counts, sums = np.zeros(number * k, np.int64), np.zeros((number * k, width), np.int64)
        balls, owners, at, owner = self.own(entries)
        place = self.start[balls] // size * k + owners
        np.add.at(counts, place, (self.end - self.start)[balls])
        np.add.at(sums, place, self.sums[balls])
        np.add.at(counts, at // size * k + owner, 1)
        np.add.at(sums, at // size * k + owner, self.points[at])
        return counts.reshape(number, k), sums.reshape(entries.shape)

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers, of shape (vectors, parts), and each vector's squared error."""
        number = len(entries)
        size = len(self.points) // number
        balls, owners, at, owner = self.own(entries)
        laid = np.empty(len(self.points), np.int64)
        for a, b, e in zip(self.start[balls], self.end[balls], owners):
            laid[a:b] = e
        laid[at] = owner
        part = np.repeat(np.arange(number), size)
        gap = np.square(self.points - entries[part, laid]).sum(axis=1)
        found, error = np.empty((size, number), np.uint8), np.zeros(size, np.int64)
        found[self.order, part] = laid
        np.add.at(error, self.order, gap)
        return found, error


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``BLOCK`` rows, but for the last."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK:
            yield pa.concat_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.concat_batches(held)


FIELDS = {
    "points": (LongType(), pa.int64()), "order": (IntegerType(), pa.int32()), "start": (IntegerType(), pa.int32()), "end": (IntegerType(), pa.int32()),
    "left": (IntegerType(), pa.int32()), "right": (IntegerType(), pa.int32()), "radius": (DoubleType(), pa.float64()), "sums": (LongType(), pa.int64()),
}


def _forest(batch: pa.RecordBatch, row: int, width: int) -> Forest:
    read = {name: batch.column(name)[row].values.to_numpy() for name in FIELDS}
    read = {name: a if name == "radius" else a.astype(np.int64) for name, a in read.items()}
    return Forest(**read | {name: read[name].reshape(-1, width) for name in ("points", "sums")})


def encode(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: Sequence[str] = (), parts: int = PARTS,
    entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """(codes, codebooks): per vector its key, the columns ``keep``, ``code`` (two hexadecimal
    digits a part) and ``error``; and the entries, of shape (parts, entries, width).

    A component x counts as floor(scale * x). The vectors of the smallest keys are the first
    entries. Up to 256 entries; fewer where there are fewer vectors.
    """
    spark = vectors.sparkSession
    send_package(spark)
    whole = F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long"))
    fit = F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull() | ~(F.abs(x.cast("double")) < float("inf")))
    names = [key, *keep]
    rows = vectors.where(fit).select(F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(names)]).alias("row"), whole.alias("v"))
    first = rows.orderBy(F.col("row.c0").asc_nulls_last(), "v").limit(entries).select("v").collect()
    width = -(-(rows.agg(F.max(F.size("v"))).first()[0] or 1) // parts)
    book = np.zeros((len(first), parts * width), np.int64)
    for i, r in enumerate(first):
        book[i, : len(r.v)] = r.v
    book = book.reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    result = StructType([StructField(c, vectors.schema[c].dataType) for c in names] + [StructField("code", StringType()), StructField("error", LongType())])
    if not first:
        return spark.createDataFrame([], result), book

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            for at in range(0, batch.num_rows, BLOCK):
                some = batch.slice(at, BLOCK)
                sizes = pa.compute.list_value_length(some.column(1)).to_numpy()
                table = np.zeros((len(sizes), parts * width), np.int64)
                table[np.arange(parts * width) < sizes[:, None]] = some.column(1).flatten().to_numpy()
                forest = Forest.grow(table.reshape(len(sizes), parts, width).transpose(1, 0, 2))
                lists = [pa.array([getattr(forest, n).ravel()], pa.list_(t)) for n, (_, t) in FIELDS.items()]
                held = pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), pa.concat_arrays([some.column(0)]))
                yield pa.RecordBatch.from_arrays([held, *lists], ["rows", *FIELDS])

    trees = StructType([StructField("rows", ArrayType(rows.schema["row"].dataType))] + [StructField(n, ArrayType(t)) for n, (t, _) in FIELDS.items()])
    forests = stored(spark, rows.mapInArrow(grow, trees), "part-trees")

    def tally(book: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(book.shape[:2], np.int64), np.zeros(book.shape, np.int64)
            for batch in batches:
                for row in range(batch.num_rows):
                    more = _forest(batch, row, width).tally(book)
                    counts, sums = counts + more[0], sums + more[1]
            places = np.arange(counts.size)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(counts.ravel()), pa.array(list(sums.reshape(-1, width)))], ["entry", "n", "total"])

        return run

    for _ in range(rounds):
        found = forests.select(*FIELDS).mapInArrow(tally(book), "entry long, n long, total array<long>")
        # One row per entry reaches this program, however many vectors there are.
        totals = [F.sum(F.get("total", F.lit(i))).alias(f"t{i}") for i in range(width)]
        for entry, n, *total in found.groupBy("entry").agg(F.sum("n"), *totals).collect():
            if n:
                book[divmod(entry, len(first))] = [t // n for t in total]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                codes, error = _forest(batch, row, width).codes(book)
                text = codes.tobytes().hex()
                step = 2 * parts
                code = pa.array([text[i : i + step] for i in range(0, len(text), step)], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.column("rows")[row].values.flatten(), code, pa.array(error)], result.names)

    return forests.mapInArrow(write, result), book
