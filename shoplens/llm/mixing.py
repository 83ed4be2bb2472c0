"""Mixing sources to target weights, with each document repeated a bounded number of times.

Documents are grouped by the set of sources they belong to. A minimum-cost flow routes
the words of those groups to the sources' targets; a second pass over a document costs
more than a first, so nothing is repeated before everything useful was taken once.
Within a group, documents are then chosen by a seeded hash of their id.

What reaches the driver is one row per group. Null sources form a source of their own,
sorted last. Documents without words take part with size 0. Repeated ids share one fate.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.llm.text import word_count

WEIGHTS = (5, 2, 1)
SHARE = 1.5  # words of the mix per word of the corpus
REPEATS = 2
SLOTS = 1024  # equal parts a group is cut into; the finest step of its selection
SEED = 17


def source_targets(sizes: dict, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = REPEATS) -> dict:
    """Words wanted of each source: ``share`` of all words, dealt by the weights that repeat
    over the sources in order (None last), no source above ``most`` times its own size."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(order)}
    left, targets = share * sum(sizes.values()), {}
    while weight:
        unit = left / sum(weight.values())
        full = [s for s, w in weight.items() if w * unit > most * sizes[s]]
        if not full:
            return targets | {s: w * unit for s, w in weight.items()}
        for s in full:
            targets[s] = float(most * sizes[s])
            left = max(0.0, left - targets[s])
            del weight[s]
    return targets


def route(groups: dict[tuple, int], targets: dict, repeats: int = REPEATS) -> dict[tuple, int]:
    """Words to take of each group (a tuple of sources), at least total repetition.

    Successive cheapest paths from groups to sources. The pass number is the price of a
    word, so a path can move words of a shared document between sources before anything
    is repeated.
    """
    taken = dict.fromkeys(groups, 0)
    sent = {(g, s): 0 for g in groups for s in dict.fromkeys(g)}
    wanted = {s: round(t) for s, t in targets.items()}
    members: dict = {}
    for g in groups:
        for s in dict.fromkeys(g):
            members.setdefault(s, []).append(g)
    for price in range(repeats):  # groups in pass `price` have words at that price and no cheaper ones
        for start in groups:
            while (free := (price + 1) * groups[start] - taken[start]) > 0:
                # Breadth first: group -> any of its sources -> a group that sends words there.
                came, queue, end = {start: None}, [start], None
                while queue and end is None:
                    g = queue.pop(0)
                    for s in dict.fromkeys(g):
                        if wanted.get(s, 0) > 0:
                            end = (g, s)
                            break
                        for other in members[s] if len(members[s]) > 1 else ():
                            if other not in came and sent[other, s] > 0:
                                came[other] = (g, s)
                                queue.append(other)
                if end is None:
                    break
                path, g = [(end[0], end[1], 1)], end[0]
                while came[g] is not None:
                    before, s = came[g]
                    path += [(g, s, -1), (before, s, 1)]
                    g = before
                amount = min([free, wanted[end[1]], *(sent[g, s] for g, s, sign in path if sign < 0)])
                for g, s, sign in path:
                    sent[g, s] += sign * amount
                wanted[end[1]] -= amount
                taken[start] += amount
    return taken


def _slot(key: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(SLOTS)).cast("int")


def plan_mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = SEED, **rules) -> tuple[DataFrame, DataFrame]:
    """(sized, quotas): the size and slot of each document, and for each source its size,
    target, whole passes over all its documents, and the slots that get one more pass.

    ``source`` holds one source, or an array of them for documents that several sources share.
    """
    spark = docs.sparkSession
    many = docs.schema[source].dataType.typeName() == "array"
    group = F.array_sort(F.array_distinct(F.coalesce(F.col(source), F.array().cast("array<string>")))) if many else F.array(F.col(source).cast("string"))
    sized = stored(
        spark,
        docs.select(F.col(key).alias("key"), group.alias("group"), word_count(F.col(text)).alias("size"), _slot(key, seed).alias("slot")),
        "mix-sizes",
    )
    slots = sized.groupBy("group", "slot").agg(F.sum("size").alias("size"))
    groups = {tuple(r["group"]): r["size"] for r in sized.groupBy("group").agg(F.sum("size").alias("size")).collect()}
    sizes: dict = {}
    for g, n in groups.items():
        for s in g:
            sizes[s] = sizes.get(s, 0) + n
    targets = source_targets(sizes, **rules)
    taken = route(groups, targets)
    rows = [
        {"group": list(g), "source_size": sizes[g[0]] if g else 0, "target": targets[g[0]] if g else 0.0,
         "passes": taken[g] // n if n else 0, "rest": taken[g] % n if n else 0}
        for g, n in groups.items()
    ]
    kind = pa.schema([("group", pa.list_(pa.string())), ("source_size", pa.int64()), ("target", pa.float64()), ("passes", pa.int64()), ("rest", pa.int64())])
    routed = spark.createDataFrame(pa.Table.from_pylist(rows, schema=kind))
    # A group gives its slots up to `cut`, as many as fit into the words still wanted of it,
    # and the one later slot that fits best into what is then left.
    steps = _with_group(slots, routed.select("group", "rest"))
    steps = steps.withColumn("sum", F.expr("sum(size) OVER (PARTITION BY group ORDER BY slot)"))
    steps = steps.withColumn("full", F.expr("max(if(sum <= rest, named_struct('slot', slot, 'sum', sum), named_struct('slot', -1, 'sum', 0L))) OVER (PARTITION BY group)"))
    left = F.col("rest") - F.col("full.sum")
    extra = F.when(F.col("slot") > F.col("full.slot"), F.struct(F.abs(left - F.col("size")).alias("off"), "slot"))
    best = steps.groupBy("group").agg(F.max("full.slot").alias("cut"), F.min(extra).alias("extra"), F.max(left).alias("left"))
    best = best.select("group", "cut", F.when(F.col("extra.off") < F.col("left"), F.col("extra.slot")).otherwise(-1).alias("extra"))
    cuts = pa.Table.from_pylist(
        [r.asDict() for r in best.collect()],
        schema=pa.schema([("group", pa.list_(pa.string())), ("cut", pa.int32()), ("extra", pa.int32())]),
    )
    return sized, _with_group(routed, spark.createDataFrame(cuts)).drop("rest")


def _with_group(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on ``group``, whose elements may be null."""
    return left.alias("l").join(right.withColumnRenamed("group", "_g"), F.expr("l.group <=> _g")).drop("_g")


def _copies() -> Column:
    return F.col("passes") + F.when((F.col("slot") <= F.col("cut")) | (F.col("slot") == F.col("extra")), 1).otherwise(0)


def mix_counts(docs: DataFrame, **options) -> DataFrame:
    """Per document: key, size, source_size, target, and the words the mix takes of it."""
    sized, quotas = plan_mix(docs, **options)
    return _with_group(sized, quotas).select("key", "size", "source_size", "target", (_copies() * F.col("size")).alias("taken"))


def mixed(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = SEED) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as many times as the mix takes it."""
    _, quotas = plan_mix(docs, key, source, text, seed)
    many = docs.schema[source].dataType.typeName() == "array"
    group = F.array_sort(F.array_distinct(F.coalesce(F.col(source), F.array().cast("array<string>")))) if many else F.array(F.col(source).cast("string"))
    boxed = docs.select(F.struct(*docs.columns).alias("_doc"), group.alias("group"), _slot(key, seed).alias("slot"))
    copies = _with_group(boxed, quotas).withColumn("_n", F.explode(F.array_repeat(F.lit(0), _copies().cast("int"))))
    return copies.select("_doc.*")
