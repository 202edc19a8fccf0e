"""Windowed aggregation: counts and sums per key and tumbling window, and roll-ups.

Every frame produced here carries ``window_start`` (epoch seconds) next to its
keys. Aggregates are plain ``groupBy`` + built-in aggregate expressions, so Spark
adds a partial (map-side) aggregate before each shuffle and a hot key costs one
partial row per task, not one row per input record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentpulse.functions.time import enclosing_window_start, epoch_millis, window_start

WINDOW = "window_start"


def count_per_window(df: DataFrame, time_col: str, size: int, keys: Sequence[str],
                     out: str = "n") -> DataFrame:
    """Rows per (window, key); repeated rows count."""
    return (df.groupBy(window_start(time_col, size).alias(WINDOW), *keys)
              .agg(F.count(F.lit(1)).alias(out)))


def sum_per_window(df: DataFrame, time_col: str, size: int, keys: Sequence[str],
                   values: dict[str, Column]) -> DataFrame:
    """Sum of each value expression per (window, key)."""
    return (df.groupBy(window_start(time_col, size).alias(WINDOW), *keys)
              .agg(*[F.sum(v).alias(name) for name, v in values.items()]))


def rollup(df: DataFrame, size: int, coarse: int, keys: Sequence[str],
           sums: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Roll per-window sums of a finer window up to a coarser one.

    A finer window goes whole to the coarser window holding its last instant,
    which is what chaining finished windows does; for nesting sizes that is the
    window of its start.
    """
    return (df.groupBy(enclosing_window_start(WINDOW, size, coarse).alias(WINDOW), *keys)
              .agg(*[F.sum(c).alias(c) for c in sums], *extra))


def stamp(df: DataFrame, out: str = "ts") -> DataFrame:
    """Add the window start in epoch milliseconds."""
    return df.withColumn(out, epoch_millis(WINDOW))


def collect_map(df: DataFrame, keys: Sequence[str], map_key: str, map_value: str,
                out: str = "entries") -> DataFrame:
    """Collect each group's (key, value) pairs into one map.

    Pairs are first made unique per map key (the last write of a repeated key
    would otherwise make ``map_from_entries`` fail), so the map is bounded by the
    number of distinct map keys in a group.
    """
    unique = df.groupBy(*keys, map_key).agg(F.max(map_value).alias(map_value))
    return unique.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(map_key, map_value))).alias(out))
