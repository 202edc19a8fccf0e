"""Visits of users: runs of comments without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE = 1800  # seconds
VISIT_ROW = "user_id BIGINT, create_date BIGINT, comment_id BIGINT, article_id STRING"


def user_visits(comments: DataFrame, pause: int = PAUSE) -> DataFrame:
    """``user_id, first_date, last_date, comments, articles``: one row per visit.

    In a visit each comment follows within ``pause`` seconds of the one before.
    Comments and articles count once each; null articles don't count, and rows without
    a user or time belong to no visit. Visits are found from the distinct times of a
    user, so that no task sorts more rows than there are seconds.
    """
    times = comments.select("user_id", "create_date").distinct()
    own = Window.partitionBy("user_id").orderBy("create_date")
    starts = F.coalesce(F.col("create_date") - F.lag("create_date").over(own) > pause, F.lit(True))
    begun = times.withColumn("starts", starts).withColumn(
        "first_date", F.last(F.when(F.col("starts"), F.col("create_date")), ignorenulls=True).over(own)).drop("starts")
    return comments.join(begun, ["user_id", "create_date"]).groupBy("user_id", "first_date").agg(
        F.max("create_date").alias("last_date"), F.countDistinct("comment_id").alias("comments"),
        F.countDistinct("article_id").alias("articles")).select("user_id", "first_date", "last_date", "comments", "articles")
