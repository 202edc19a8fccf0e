"""One clean history of all comments, from raw messages and landed records."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.operators.filters import is_reply
from commentpulse.plans.jobs import land_messages
from commentpulse.session import shared_dir
from commentpulse.sources.current_table import last_arrivals
from commentpulse.sources.ingest import as_comment_rows
from commentpulse.sources.tables import COMMENT_COLUMNS, article_comments, comment_authors, comment_messages, landed


def with_parent_users(comments: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``parent_user_id`` from ``known (in_reply_to, parent_user_id)``.

    Only replies take part in the join: all other comments name the same parent, 0, and would meet in one task.
    """
    answers = F.coalesce(is_reply(), F.lit(False))
    others = comments.filter(~answers).withColumn("parent_user_id", F.lit(None).cast("bigint"))
    return comments.filter(answers).join(known, "in_reply_to", "left").unionByName(others)


def comment_history(records: DataFrame, authors: DataFrame) -> DataFrame:
    """Each comment's last record with ``records``, ``parent_user_id`` and ``replies``.

    ``records`` is the number of records of the comment. A parent's author is taken from the
    history, else from ``authors (comment_id, user_id)``. ``replies`` counts the comments
    that answer it, also itself.
    """
    counts = records.groupBy("comment_id").agg(F.count("*").alias("records"))
    last = landed(last_arrivals(records).join(counts, "comment_id"), "last-records")
    answers = last.filter(is_reply()).groupBy("in_reply_to").agg(F.count("*").alias("replies"))
    fact = lambda rows, rank: rows.select(F.col("comment_id").alias("parent"), F.struct(F.lit(rank).alias("rank"), "user_id").alias("fact"))
    parents = fact(last, 1).unionByName(fact(authors, 0)).groupBy("parent").agg(F.max("fact").alias("fact"))
    # Looked up once for each comment that is answered, not for each answer.
    known = answers.join(parents, F.col("in_reply_to") == F.col("parent")).select("in_reply_to", F.col("fact.user_id").alias("parent_user_id"))
    return (with_parent_users(last, known)
            .join(answers.withColumnRenamed("in_reply_to", "answered"), F.col("comment_id") == F.col("answered"), "left")
            .select(*COMMENT_COLUMNS, "records", "parent_user_id",
                    F.coalesce("replies", F.lit(0)).cast("bigint").alias("replies")))


def comment_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the messages, set aside those that don't decode, and store the history of all records."""
    landing = f"{shared_dir(spark)}/comment-history-{uuid.uuid4().hex}/messages"
    land_messages(comment_messages(spark, data_dir), landing)
    decoded = spark.read.parquet(landing).filter("status != 'rejected'")
    records = article_comments(spark, data_dir).select(COMMENT_COLUMNS).unionByName(as_comment_rows(decoded))
    return landed(comment_history(records, comment_authors(spark, data_dir)), "comment-history")
