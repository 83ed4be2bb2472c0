"""Exact top-k search by inner product, with MaxScore pruning.

Vectors are rounded to integers. Blocks of queries meet shards of vectors; inside a
shard each query's dimensions are its terms. Those with the largest possible share of the
score are essential: they are summed for every vector. The others are looked up only for
vectors whose partial score plus the best possible rest still beats the query's k-th
score. The shards' results are merged at the end.

Vectors that are null or hold null or non-finite components take no part. Shorter vectors
count as zero in the missing dimensions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import send_package, stored

SCALE, TOP = 64, 20
SHARD, QUERIES, STEP = 8192, 2048, 1024  # vectors a task holds, queries it answers, vectors scored together
ESSENTIAL = 0.75  # of the dimensions


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = column.combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy())
    matrix = np.zeros((len(rows), width))
    matrix[np.repeat(np.arange(len(rows)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = rows.flatten().to_numpy()
    return matrix


def search_shard(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, top: int = TOP) -> tuple:
    """(query, id, score) arrays: the best ``top`` of the shard for each query number."""
    order = np.argsort(ids, kind="stable")  # later vectors lose ties, so only higher scores matter
    vectors, ids = vectors[order], ids[order]
    most = np.maximum(queries * vectors.max(axis=0), queries * vectors.min(axis=0))
    cut = int(np.ceil(ESSENTIAL * queries.shape[1]))
    rank = np.argsort(np.argsort(-most, axis=1, kind="stable"), axis=1, kind="stable")
    essential = np.where(rank < cut, queries, 0)
    others, rest = queries - essential, np.where(rank < cut, 0, most).sum(axis=1)
    q = at = np.zeros(0, np.int64)
    score, least = np.zeros(0), np.full(len(queries), -np.inf)
    for start in range(0, len(vectors), STEP):
        block = vectors[start : start + STEP]
        partial = essential @ block.T
        new_q, new_at = np.nonzero(partial + rest[:, None] > least[:, None])
        full = partial[new_q, new_at]
        for part in range(0, len(new_q), 1 << 17):
            some = slice(part, part + (1 << 17))
            full[some] += np.einsum("ij,ij->i", others[new_q[some]], block[new_at[some]])
        new_at = new_at + start
        keep = (full > least[new_q]) & (ids[new_at] != query_ids[new_q])
        q, at, score = np.r_[q, new_q[keep]], np.r_[at, new_at[keep]], np.r_[score, full[keep]]
        best = np.lexsort((at, -score, q))
        q, at, score = q[best], at[best], score[best]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        q, at, score, place = (x[place < top] for x in (q, at, score, place))
        last = place == top - 1
        least[q[last]] = score[last]
    return q, ids[at], score


def top_inner_products(vectors: DataFrame, is_query: str, key: str = "vec_id", vector: str = "embedding", top: int = TOP, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score) for rows where the SQL condition ``is_query`` holds.

    Scores are exact while they stay below 2**53.
    """
    spark = vectors.sparkSession
    send_package(spark)
    whole = F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    rows = vectors.where(F.col(vector).isNotNull() & F.col(key).isNotNull()).where(~bad)
    rows = stored(spark, rows.select(F.col(key).cast("long").alias("id"), whole.alias("v"), F.expr(is_query).alias("asks")), "whole-vectors")
    sums = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("asks"), 1)), F.max(F.size("v"))).first()
    shards, blocks, width = -(-sums[0] // SHARD) or 1, -(-sums[1] // QUERIES) or 1, sums[2] or 1
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rows.select("id", "v", part(shards).alias("shard"), each(blocks).alias("block"))
    asked = rows.where("asks").select("id", "v", part(blocks).alias("block"), each(shards).alias("shard"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(asked) or not len(held):
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        ids = asked["id"].to_numpy()
        q, found, score = search_shard(_matrix(asked["v"], width), ids, _matrix(held["v"], width), held["id"].to_numpy(), top)
        return pa.table([ids[q], found, score.astype(np.int64)], names=names)

    found = asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
