"""Top-k per window, merging ranked lists, and widening a ranked list to one row.

Top-k is ``row_number() <= k`` over a window partitioned by the result window.
Spark plans this as a partial ``WindowGroupLimit`` before the shuffle and a final
one after it, so each task ships at most k rows per window however many keys a
window holds; the sort is exact and ties are broken by the order columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK = "rank"


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = RANK) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def merge_top_k(lists: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
                rank_col: str = RANK) -> DataFrame:
    """Merge several ranked lists per window into one list of the k best entries.

    ``lists`` holds the entries of every list (one row each, any extra list key
    as a column). The merged list is exact when each key sits in one list.
    """
    return top_k(lists.drop(rank_col), partition, order, k, rank_col)


def widen(ranked: DataFrame, window_cols: Sequence[str], k: int,
          fields: Sequence[tuple[str, str, object]], rank_col: str = RANK) -> DataFrame:
    """One row per window from ranked rows: ``prefix_i`` columns for i = 1..k.

    ``fields`` are ``(source column, output prefix, padding)``; missing ranks
    take the padding. The group-by reuses the ranking's partitioning, so this
    adds no shuffle after ``top_k``.
    """
    aggs = []
    for i in range(1, k + 1):
        for src, prefix, pad in fields:
            aggs.append(F.coalesce(F.max(F.when(F.col(rank_col) == i, F.col(src))), F.lit(pad))
                        .alias(f"{prefix}{i}"))
    return ranked.groupBy(*window_cols).agg(*aggs)
