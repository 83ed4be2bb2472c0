"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint is cut into so few segments that two fingerprints within the distance
agree in one segment up to a single bit. Each segment is indexed once per bit, with that
bit left out; fingerprints that share such a variant are joined and compared in full.
Equal fingerprints are joined as one, so copies of a text add no pairs.

Null, empty and blank texts have no words and the fingerprint zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.storage import send_few_texts, send_package, stored

SHINGLE, DISTANCE = 4, 4
BITS = 64
TOGETHER = 1 << 16  # shingles hashed before their bits are counted


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Bit i is set where more than half of the text's shingles have it set in their hash."""
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    starts = (ends - sizes + 1)[: max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), TOGETHER):
        span = zip(starts[at : at + TOGETHER], ends[at : at + TOGETHER])
        hashes = np.array([digest(line[a:b], 42) for a, b in span], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(key, fp): the fingerprint of every text as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["key", "fp"])

    send_package(docs.sparkSession)
    send_few_texts(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {docs.schema[key].dataType.simpleString()}, fp long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def close_pairs(fps: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(a, b): all pairs of the distinct longs ``fp`` that differ in at most ``distance`` bits.

    Each pair comes once: from the first segment that fits, at the bit that differs there,
    or at the segment's lowest bit where none does.
    """
    parts = distance // 2 + 1
    edges = [BITS * i // parts for i in range(parts + 1)]
    segments = list(zip(edges, edges[1:]))
    variants = F.array(*[
        F.struct(
            F.lit(bit).cast("long").alias("bit"),
            F.lit(low).alias("low"),
            F.lit((1 << high - low) - 1 - (1 << bit - low)).cast("long").alias("mask"),
        )
        for low, high in segments
        for bit in range(low, high)
    ])
    rows = fps.select("fp", F.explode(variants).alias("v")).select(
        "fp", F.expr("(v.bit << 56) | (shiftrightunsigned(fp, v.low) & v.mask)").alias("variant")
    )
    differ, place = "(a.fp ^ b.fp)", None
    for low, high in reversed(segments):
        here = f"({differ} & {_signed((1 << high) - (1 << low))}L)"
        one = f"if({here} = 0, {_signed(1 << low)}L, {here})"
        place = f"if(bit_count({here}) <= 1, {one}, {place})" if place else one
    # Sizes are estimated before the variants are made, so Spark would broadcast far too many.
    joined = rows.hint("merge").alias("a").join(
        rows.alias("b"),
        F.expr(
            f"a.variant = b.variant AND a.fp < b.fp AND bit_count({differ}) <= {distance} "
            f"AND {place} = shiftleft(1L, cast(shiftrightunsigned(a.variant, 56) AS int))"
        ),
    )
    return joined.select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Per row: key, ``fp``, and ``component_id``, the smallest key that links of close
    fingerprints reach. Rows without a key take part in links but name no component."""
    spark = docs.sparkSession
    rows = stored(spark, fingerprints(docs, key, text, shingle), "fingerprints")
    classes = stored(spark, rows.groupBy("fp").agg(F.min("key").alias("first")), "fingerprint-classes")
    found = connected_components(close_pairs(classes.select("fp"), distance))
    found = stored(spark, found, "fingerprint-components")
    smallest = classes.join(found, F.col("fp") == F.col("node")).groupBy("component").agg(F.min("first").alias("smallest"))
    smallest = stored(spark, smallest, "component-ids")
    linked = found.join(smallest, "component").select("node", "smallest")
    named = classes.join(linked, F.col("fp") == F.col("node"), "left")
    named = stored(spark, named.select(F.col("fp").alias("_fp"), F.coalesce("smallest", "first").alias("component_id")), "class-ids")
    return rows.join(named, F.col("fp") == F.col("_fp")).select(F.col("key").alias(key), "fp", "component_id")


def hexadecimal(fp: str = "fp"):
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fp)), 16, "0")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The rows of ``docs``, columns unchanged, with one document of each group: the smallest key.

    Repeated rows with one key are one document and stay once. Rows without a key stay.
    """
    groups = stored(docs.sparkSession, near_duplicates(docs, key, text, shingle, distance).select(F.col(key).alias("_key"), "component_id"), "near-duplicates")
    groups = groups.where("_key IS NOT NULL")
    dropped = groups.where("_key != component_id").select("_key")
    repeated = groups.where("_key = component_id").groupBy("_key").count().where("count > 1").select("_key")
    gone = stored(docs.sparkSession, dropped.unionByName(repeated), "dropped")
    single = docs.join(gone, docs[key] == gone["_key"], "left_anti")
    return single.unionByName(docs.join(repeated, docs[key] == repeated["_key"], "left_semi").dropDuplicates([key]))
