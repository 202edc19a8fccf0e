"""Row filters of the comment record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIRECT_TYPE = "comment"
REPLY_TYPE = "userReply"


def is_direct() -> Column:
    """A direct comment by its type; a null or unknown type is not one."""
    return F.coalesce(F.col("comment_type") == F.lit(DIRECT_TYPE), F.lit(False))


def is_top_level() -> Column:
    return F.coalesce(F.col("depth") == 1, F.lit(False))


def is_reply() -> Column:
    return F.coalesce(F.col("depth") > 1, F.lit(False))


def direct_comments(comments: DataFrame) -> DataFrame:
    return comments.filter(is_direct())


def top_level_comments(comments: DataFrame) -> DataFrame:
    return comments.filter(is_top_level())


def replies(comments: DataFrame) -> DataFrame:
    return comments.filter(is_reply())
