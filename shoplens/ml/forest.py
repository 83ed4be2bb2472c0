"""A random forest for one-hot features of any width: a row costs only the slots that it fills.

With a slot for every brand and product, keeping each slot of each row would make training grow
with rows times vocabulary. Here all trees grow together, level by level: one pass over the rows
counts, for every open node and every slot that it may split on, the rows and labels above each
cut, and each node takes its best cut from these counts.

Nodes draw the inputs that they try, not single slots: among thousands of brands, an input with two
values would hardly ever be drawn.
"""

from __future__ import annotations

import math
import random
from itertools import accumulate

from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import Vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

# Chance that a bootstrap sample holds a row at most 0, 1, 2... times (Poisson with mean 1).
AT_MOST = [sum(math.exp(-1) / math.factorial(i) for i in range(n + 1)) for n in range(9)]


def filled_slots(vector: str) -> Column:
    """Values of a vector column by slot; slots that a sparse vector leaves out are missing."""
    parts = F.unwrap_udt(vector)
    dense = F.sequence(F.lit(0), F.size(parts["values"]) - 1)
    return F.map_from_arrays(F.when(parts["type"] == 0, parts["indices"]).otherwise(dense), parts["values"])


def _value(slot: int) -> str:
    return f"coalesce(try_element_at(_filled, {slot}), 0D)"


def _answer(tree: list | float) -> str:
    """SQL for the leaf that a row with the slots ``_filled`` reaches; inner nodes are [slot, cut, below, above]."""
    if not isinstance(tree, list):
        return f"double('{tree}')"
    slot, cut, below, above = tree
    return f"if({_value(slot)} > double('{cut}'), {_answer(above)}, {_answer(below)})"


class WideForestModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Grown trees; adds ``probability`` of label 1, the mean over the trees, and ``prediction``."""

    trees = Param(Params._dummy(), "trees", "one nested list per tree; leaves are the share of label 1")

    def __init__(self, trees: list | None = None):
        super().__init__()
        if trees is not None:
            self._set(trees=trees)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.getOrDefault(self.trees)
        chance = F.expr(f"({' + '.join(map(_answer, trees))}) / {len(trees)}")
        scored = dataset.withColumn("_filled", filled_slots("features")).withColumn("probability", chance)
        return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double")).drop("_filled")


class WideForestClassifier(Estimator):
    """Grows trees by Gini impurity on ``features`` and a 0/1 ``label``.

    ``inputs`` are the columns assembled into ``features``, in order: one-hot vectors, and numbers, which are
    cut at up to ``maxBins`` - 1 quantiles. Every tree has its own bootstrap sample, and every node tries all
    slots of as many inputs as the square root of their number, drawn anew.
    """

    def __init__(self, inputs: list[str], numTrees: int = 20, maxDepth: int = 5, maxBins: int = 32, seed: int = 42):
        super().__init__()
        self.inputs, self.n_trees, self.depth, self.bins, self.seed = inputs, numTrees, maxDepth, maxBins, seed

    def _fit(self, dataset: DataFrame) -> WideForestModel:
        first = dataset.select(*self.inputs).first()
        if first is None:
            raise ValueError("no row to train on")
        draws = F.array(*[F.rand(self.seed + t) for t in range(self.n_trees)])
        times = F.transform("_draws", lambda u: F.size(F.filter(F.array(*map(F.lit, AT_MOST)), lambda p: p < u)))
        rows = dataset.select(F.col("label").cast("int").alias("label"), filled_slots("features").alias("_filled"), draws.alias("_draws"))
        rows = rows.select("label", "_filled", times.alias("times")).persist()
        try:
            return WideForestModel(self._grow(rows, first))
        finally:
            rows.unpersist()

    def _grow(self, rows: DataFrame, first: Row) -> list:
        starts = [0, *accumulate(x.size if isinstance(x, Vector) else 1 for x in first)][:-1]
        numbers = [start for start, x in zip(starts, first) if not isinstance(x, Vector)]
        # The children of node n are 2n and 2n + 1, so no two nodes of the forest share a number.
        roots = range(self.n_trees, 2 * self.n_trees)
        quantiles = [i / self.bins for i in range(1, self.bins)]
        drawn = [F.col("times")[t] for t in range(self.n_trees)]
        found = rows.agg(
            *[F.percentile_approx(F.expr(_value(s)), quantiles, 10_000) for s in numbers],
            *[F.sum(n) for n in drawn],
            *[F.sum(n * F.col("label")) for n in drawn],
        ).first()
        cuts = {s: sorted(set(found[i])) for i, s in enumerate(numbers)}
        held = dict(zip(roots, zip(found[len(numbers) :], found[len(numbers) + self.n_trees :])))  # rows, rows of label 1
        splits: dict[int, tuple[int, float]] = {}

        def tree(node: int, leaf) -> list | float:
            return [*splits[node], tree(2 * node, leaf), tree(2 * node + 1, leaf)] if node in splits else leaf(node)

        rows = rows.withColumn("spots", _spots(cuts, starts))
        level = list(roots)
        for _ in range(self.depth):
            level = [n for n in level if 0 < held[n][1] < held[n][0]]
            if not level:
                break
            nodes = [_answer(tree(r, lambda n: n if n in level else 0)) for r in roots]
            placed = rows.withColumn("node", F.expr(f"array({', '.join(nodes)})").cast("array<int>"))
            for best in _best_cuts(placed, self._tried(rows, {n: held[n] for n in level})).collect():
                node, slot, above = best["node"], best["slot"], (best["n"], best["yes"])
                splits[node] = slot, cuts[slot][best["bin"] - 1] if slot in cuts else 0.0
                held[2 * node + 1] = above
                held[2 * node] = held[node][0] - above[0], held[node][1] - above[1]
            level = [child for n in level if n in splits for child in (2 * n, 2 * n + 1)]
        return [tree(r, lambda n: held[n][1] / held[n][0] if held[n][0] else 0.5) for r in roots]

    def _tried(self, rows: DataFrame, held: dict[int, tuple[int, int]]) -> DataFrame:
        """The inputs that each open node may split on, beside the node's rows."""
        inputs = range(len(self.inputs))
        size = math.ceil(math.sqrt(len(inputs)))
        drawn = [(n, i, *held[n]) for n in held for i in random.Random(f"{self.seed} {n}").sample(inputs, size)]
        return rows.sparkSession.createDataFrame(drawn, "node int, input int, all_n bigint, all_yes bigint")


def _spots(cuts: dict[int, list[float]], starts: list[int]) -> Column:
    """(input, slot, bin) of every one-hot slot that is set and of every number: the bin is how many cuts lie below it."""
    hot = F.filter(F.map_entries("_filled"), lambda e: ~e["key"].isin(*cuts) & (e["value"] != 0))
    owner = lambda slot: F.size(F.filter(F.array(*map(F.lit, starts)), lambda start: start <= slot)) - 1
    spot = lambda slot, place: F.struct(owner(slot).alias("input"), slot.alias("slot"), place.alias("bin"))
    below = lambda slot: F.size(F.filter(F.array(*map(F.lit, cuts[slot])), lambda c: c < F.expr(_value(slot))))
    numbers = [spot(F.lit(s), below(s)) for s in cuts]
    return F.concat(F.transform(hot, lambda e: spot(e["key"], F.lit(1))), F.array(*numbers))


def _best_cuts(placed: DataFrame, tried: DataFrame) -> DataFrame:
    """The cut of each node that lowers its impurity most, with the rows above it; none where no cut does."""
    counts = (
        placed.select("label", "spots", F.explode(F.arrays_zip("node", "times")).alias("at"))
        .filter("at.node > 0 AND at.times > 0")
        .select("at.node", "at.times", "label", F.inline("spots"))
        .filter("bin > 0")
        .join(F.broadcast(tried), ["node", "input"])
        .groupBy("node", "slot", "bin", "all_n", "all_yes")
        .agg(F.sum("times").alias("n"), F.sum(F.col("times") * F.col("label")).alias("yes"))
    )
    above = Window.partitionBy("node", "slot").orderBy(F.desc("bin"))
    sides = counts.withColumns({"n": F.sum("n").over(above), "yes": F.sum("yes").over(above)}).filter("n < all_n")
    mixed = lambda n, yes: f"({yes}) * ({n} - ({yes})) / ({n})"
    gain = F.expr(f"{mixed('all_n', 'all_yes')} - {mixed('n', 'yes')} - {mixed('(all_n - n)', 'all_yes - yes')}")
    best = F.max_by(F.struct("slot", "bin", "n", "yes"), F.struct("gain", -F.col("slot"), -F.col("bin")))
    return sides.withColumn("gain", gain).filter("gain > 1e-9").groupBy("node").agg(best.alias("b")).select("node", "b.*")
