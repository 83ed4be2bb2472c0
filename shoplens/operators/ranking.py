"""Top-k and per-group ranking with deterministic tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows under a total order (planned as TakeOrderedAndProject).

    The order should end in the key columns so that the cut is determined.
    """
    return df.orderBy(*order).limit(k)


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    max_rank: int,
    ties: bool = True,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the leading rows of each group.

    With ``ties=True`` the rank is 1 + rows of the group ranked strictly higher, so
    every row tied at the edge is kept; with ``ties=False`` exactly ``max_rank`` rows
    survive per group, in the given order. Spark pushes the limit below the window
    (WindowGroupLimit), so each group is cut before it is fully sorted.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w)).filter(F.col(rank_col) <= max_rank)
