"""Weighted likes and replies received per user and window, and the rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentpulse.functions.scoring import hundredths_to_double, likes_tenths, rating_hundredths
from commentpulse.operators.windows import WINDOW, sum_per_window


def window_likes(comments: DataFrame, size: int, time_col: str = "create_date") -> DataFrame:
    """Likes in tenths per (window, user); every user with a row appears."""
    return sum_per_window(comments, time_col, size, ["user_id"], {"likes_tenths": likes_tenths()})


def likes_with_replies(likes: DataFrame, replies: DataFrame) -> DataFrame:
    """Full outer join on (window, user): a missing side counts as zero.

    Both inputs are aggregated on exactly these keys, so the join reuses
    their hash partitioning.
    """
    return (likes.join(replies, [WINDOW, "user_id"], "full_outer")
                 .select(WINDOW, "user_id",
                         F.coalesce("likes_tenths", F.lit(0.0)).alias("likes_tenths"),
                         F.coalesce("replies", F.lit(0).cast("bigint")).alias("replies")))


def with_rating(scores: DataFrame) -> DataFrame:
    return (scores.withColumn("rating_h", rating_hundredths("likes_tenths", "replies"))
                  .withColumn("rating", hundredths_to_double("rating_h")))
