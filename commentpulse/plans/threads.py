"""Whole discussions: comments joined by replies over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.operators.components import connected_components
from commentpulse.operators.filters import is_reply
from commentpulse.sources.tables import article_comments


def discussion_threads(comments: DataFrame) -> DataFrame:
    """One row per thread: ``thread_id, comments, users, first_date, last_date``.

    A reply links its comment to its parent, even one the table doesn't hold; a
    parent of 0 links nothing. All that links connect, in either direction, is one
    thread, named by its smallest id. Versions of a comment count once, with the
    links of all of them.
    """
    rows = comments.select("comment_id", "user_id", "create_date", "depth", "in_reply_to")
    links = rows.filter(is_reply() & (F.col("in_reply_to") != 0)).select(F.col("comment_id").alias("a"), F.col("in_reply_to").alias("b"))
    threads = connected_components(links).withColumnRenamed("node", "comment_id")
    return (rows.join(threads, "comment_id", "left")
            .groupBy(F.coalesce("root", "comment_id").alias("thread_id"))
            .agg(F.countDistinct("comment_id").alias("comments"), F.countDistinct("user_id").alias("users"),
                 F.min("create_date").alias("first_date"), F.max("create_date").alias("last_date")))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return discussion_threads(article_comments(spark, data_dir))
