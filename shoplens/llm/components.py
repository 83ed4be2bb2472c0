"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): every node of ``edges`` (a, b) with the smallest node it can reach.

    Alternates two steps until nothing moves: link the larger neighbours of every node to
    its smallest neighbour, then the smaller ones likewise. The graph shrinks to stars in
    a number of rounds that grows with the logarithm of its size. Nodes are never null.
    """
    spark = edges.sparkSession
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = stored(spark, edges.where("a != b").select(high.alias("u"), low.alias("v")).distinct(), "links")
    before, now = None, _fingerprint(links)
    while now != before:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(spark, both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m")), "link-minima")
        outer = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        outer = stored(spark, outer.distinct(), "links")
        least = stored(spark, outer.groupBy("u").agg(F.min("v").alias("m")), "link-minima")
        inner = outer.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(spark, inner.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, now = now, _fingerprint(links)
    members = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), digest).first())
