"""Positions in stored row order and running maxima over that order.

Rows of a Parquet table are ordered by file, then by the row index inside the file.
Files of a folder follow the first number in their name (part-99999 comes before
part-100000). A global position needs the row counts of all earlier files; that is one small
row per file, so the prefix sums run over a table whose size is the file count, not
the row count. Running maxima are split the same way into blocks of positions: a
window inside each block plus the maximum of all earlier blocks. The per-file and
per-block tables are broadcast only after their row counts have been checked against
a limit; beyond it they are joined with a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.tables import with_stored_order

# Rows per block of the running maximum; bounds the rows one window task sorts.
BLOCK_ROWS = 1 << 20
# Largest per-file or per-block table broadcast to every task (about 100 bytes a row).
MAX_BROADCAST_ROWS = 1_000_000


def file_order(path: str = "_file") -> list[Column]:
    """Sort keys of stored files: what stands before the name's first number, that number, the path."""
    name = r"^((?:.*/)?[^/0-9]*)([0-9]*)[^/]*$"
    number = F.regexp_extract(path, name, 2).try_cast("decimal(38,0)")
    return [F.regexp_extract(path, name, 1), number, F.col(path)]


def file_offsets(rows: DataFrame) -> DataFrame:
    """Rows stored before each file, and in it: one row per file, bounded by the file count."""
    files = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(*file_order()).rowsBetween(Window.unboundedPreceding, -1)
    return files.select("_file", "_rows", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))


def table_shape(offsets: DataFrame) -> tuple[int, int]:
    """(files, rows) of a table from its :func:`file_offsets`; a small job over per-file counts."""
    row = offsets.agg(F.count(F.lit(1)), F.coalesce(F.sum("_rows"), F.lit(0))).first()
    return int(row[0]), int(row[1])


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast when its known row count is within the limit.

    Above :data:`MAX_BROADCAST_ROWS` the join falls back to a shuffle join (which
    adaptive execution may still turn into a broadcast once it sees the real size).
    """
    return F.broadcast(df) if rows <= MAX_BROADCAST_ROWS else df


def add_position(
    rows: DataFrame, offsets: DataFrame, position: str = "position", files: int | None = None
) -> DataFrame:
    """Add the 1-based stored position to rows carrying ``_file`` and ``_row``.

    ``offsets`` comes from :func:`file_offsets` over all rows of the table; it has one
    row per file. Pass ``files`` (its row count) to broadcast it when small enough.
    """
    small = offsets.select("_file", "_offset")
    if files is not None:
        small = broadcast_if_small(small, files)
    return (
        rows.join(small, "_file")
        .withColumn(position, F.col("_offset") + F.col("_row") + F.lit(1))
        .drop("_offset")
    )


def with_position(df: DataFrame, position: str = "position") -> DataFrame:
    """Add the 1-based position of each row in stored order (file, row index).

    ``df`` must be a Parquet scan (it reads the hidden ``_metadata`` columns).
    """
    rows = with_stored_order(df)
    offsets = file_offsets(rows)
    files, _ = table_shape(offsets)
    return add_position(rows, offsets, position, files)


def running_max_before(
    df: DataFrame,
    value: str,
    out: str,
    position: str = "position",
    block_rows: int = BLOCK_ROWS,
    total_rows: int | None = None,
) -> DataFrame:
    """Add ``out`` = the maximum of ``value`` over all rows stored before each row.

    ``df`` carries the global ``position`` (see :func:`add_position`). Rows are cut into
    blocks of ``block_rows`` consecutive positions: a window inside each block gives the
    maximum of the earlier rows of the block, and a table with one row per block gives
    the maximum of all earlier blocks (broadcast when ``total_rows`` shows few blocks).
    Only the block number, the position and the columns of ``df`` are shuffled, so
    select just the columns needed before calling. Null for the first stored row.
    """
    blocked = df.withColumn("_block", F.floor((F.col(position) - F.lit(1)) / F.lit(block_rows)))
    block_max = blocked.groupBy("_block").agg(F.max(value).alias("_block_max"))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prior = block_max.select("_block", F.max("_block_max").over(earlier_blocks).alias("_prior_max"))
    if total_rows is not None:
        prior = broadcast_if_small(prior, -(-total_rows // block_rows))
    earlier_rows = Window.partitionBy("_block").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocked.withColumn("_inside_max", F.max(value).over(earlier_rows))
        .join(prior, "_block")
        .withColumn(out, F.greatest("_prior_max", "_inside_max"))
        .drop("_block", "_prior_max", "_inside_max")
    )
