"""Slot histograms: direct comments per two-hour slot of the UTC day.

A histogram row holds ``ts`` (its label, epoch ms), the twelve DOUBLE columns
``count_h00 .. count_h22`` and, while it is still being rolled up,
``window_start``. The twelve counts are built in one aggregate with
``count_if``, so no per-slot shuffle or pivot is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentpulse.functions.time import SLOT_SECONDS, SLOTS_PER_DAY, day_slot, enclosing_window_start, epoch_millis, window_start
from commentpulse.operators.windows import WINDOW

SLOT_COLUMNS = [f"count_h{(i * SLOT_SECONDS) // 3600:02d}" for i in range(SLOTS_PER_DAY)]


def slot_histogram(direct: DataFrame, size: int, keys: Sequence[str] = (),
                   time_col: str = "create_date") -> DataFrame:
    """One row per (window, key) with a row: slot counts, labelled by the window start."""
    slot = day_slot(time_col)
    return (direct.groupBy(window_start(time_col, size).alias(WINDOW), *keys)
                  .agg(*[F.count_if(slot == i).cast("double").alias(c)
                         for i, c in enumerate(SLOT_COLUMNS)])
                  .withColumn("ts", epoch_millis(WINDOW)))


def merge_histograms(hist: DataFrame, size: int, coarse: int, keys: Sequence[str] = ()) -> DataFrame:
    """Slot-wise sums into the coarser window; the label is the smallest ``ts`` merged."""
    return (hist.groupBy(enclosing_window_start(WINDOW, size, coarse).alias(WINDOW), *keys)
                .agg(F.min("ts").alias("ts"), *[F.sum(c).alias(c) for c in SLOT_COLUMNS]))


def scale_histogram(hist: DataFrame, factor: float) -> DataFrame:
    """Multiply every slot count by a factor; the label is unchanged."""
    return hist.withColumns({c: F.col(c) * F.lit(float(factor)) for c in SLOT_COLUMNS})


def histogram_columns(keys: Sequence[str] = ()) -> list[str]:
    return [*keys, "ts", *SLOT_COLUMNS]
