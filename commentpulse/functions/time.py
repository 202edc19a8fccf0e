"""Event-time helpers on epoch-second columns.

Comment times arrive as whole epoch seconds (UTC). Windows are tumbling,
aligned to the Unix epoch and half-open, ``[k*w, (k+1)*w)``; weeks therefore
start on Thursday 00:00 UTC. All window arithmetic is integer arithmetic on
the seconds column, so it stays inside whole-stage codegen and never depends
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400
WEEK = 7 * DAY
# The "month" of the multi-window results: thirty days, not a calendar month.
MONTH = 30 * DAY

SLOT_SECONDS = 2 * HOUR
SLOTS_PER_DAY = DAY // SLOT_SECONDS

# Window sizes by their result label.
SIZES = {"1h": HOUR, "24h": DAY, "7d": WEEK, "30d": MONTH}


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(seconds: str | Column, size: int) -> Column:
    """Start, in epoch seconds, of the size-second window holding the instant."""
    s = as_col(seconds)
    return s - F.pmod(s, F.lit(size).cast("bigint"))


def enclosing_window_start(start: str | Column, size: int, coarse: int) -> Column:
    """Coarser window a finished finer window belongs to.

    A finished window carries the time of its last instant, ``end - 1``, so a
    finer window that straddles a coarse boundary goes whole to the later
    coarse window. When sizes nest this is simply the coarse window of the start.
    """
    return window_start(as_col(start) + F.lit(size - 1).cast("bigint"), coarse)


def epoch_millis(seconds: str | Column) -> Column:
    return as_col(seconds) * F.lit(1000).cast("bigint")


def has_window(seconds: str | Column) -> Column:
    """Whether the windows around an instant have a start that fits BIGINT milliseconds."""
    limit = 2 ** 63 // 1000 - 2 * MONTH
    return as_col(seconds).between(-limit, limit)


def event_time(seconds: str | Column) -> Column:
    """The instant ``seconds`` after 1970-01-01 00:00:00 UTC, as a TIMESTAMP; null where none, or no window around it, can hold it."""
    s, limit = as_col(seconds), 2 ** 63 // 1_000_000 - 2 * MONTH
    return F.when(s.between(-limit, limit), F.timestamp_seconds(s))


def day_slot(seconds: str | Column) -> Column:
    """Two-hour slot of the UTC day, 0..11, for any sign of the epoch value."""
    return F.floor(F.pmod(as_col(seconds), F.lit(DAY).cast("bigint")) / SLOT_SECONDS).cast("int")


def epoch_seconds_of(ts: str | Column) -> Column:
    """Whole epoch seconds of a TIMESTAMP column, independent of session zone."""
    return F.floor(F.unix_micros(as_col(ts)) / 1_000_000).cast("bigint")
