"""Small helpers the text operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentpulse.session import shared_dir


def work_folder(spark, name: str) -> str:
    """A new folder name under the session's shared folder."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def type_of(df: DataFrame, column: str) -> str:
    """The SQL type of a column, to declare it in a Python stage's output."""
    return df.schema[column].dataType.simpleString()


LARGE_SHARE = 1000  # a group is large if it holds more than one of so many rows


def join_uneven(rows: DataFrame, groups: DataFrame, key: str | list[str], size: str) -> DataFrame:
    """``rows`` joined with ``groups``, one row for each ``key``, when a few keys may hold most rows.

    ``size`` is a column of ``groups``: how many rows have the key, or more. Fewer than
    ``LARGE_SHARE`` groups can be large, so they are sent to all tasks, and their rows
    stay where they are. The others are joined by a shuffle. Both tables are read twice.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.broadcast(groups.filter(F.col(size) * LARGE_SHARE > total))
    rest = groups.filter(F.col(size) * LARGE_SHARE <= total)
    return rows.join(large, key).unionByName(rows.join(large.select(key), key, "left_anti").join(rest, key))
