"""Ordered top-k, globally and per group, with a dense 1-based rank.

Ties are always broken by a key so the answer is deterministic.  A global
top-k is planned as ``TakeOrderedAndProject`` (each task keeps its own k
best, the final merge sees at most k rows per task); a per-group top-k is
a ``row_number`` filter that Spark plans with a ``WindowGroupLimit`` below
the shuffle, so each group ships at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int | None,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with a 1-based rank.

    ``k=None`` ranks every row.  The rank is numbered over the at most k
    rows that survive the limit.
    """
    if k is None:
        return ranked_within(df, [], order, None, rank_col)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def ranked_within(df: DataFrame, partition: list[str | Column],
                  order: list[Column], k: int | None,
                  rank_col: str = "rank") -> DataFrame:
    """Rank rows within each ``partition`` group and keep the first ``k``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(rank_col) <= k)
    return out
