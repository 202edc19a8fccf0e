"""Reading the comment tables.

Tables are Parquet, one folder or file per table name under a data folder.
Reads are lazy; callers select the columns they need and Spark prunes the
scan to them and pushes filters into it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from commentpulse.session import shared_dir

COMMENTS = "article_comments"
MESSAGES = "comment_messages"
AUTHORS = "comment_authors"

# The typed comment record, in the column order of the landed table.
COMMENT_COLUMNS = [
    "comment_id", "article_id", "user_id", "create_date", "approve_date", "comment_type",
    "depth", "in_reply_to", "recommendations", "editors_selection", "article_word_count",
    "section_name", "user_display_name", "user_location", "parent_user_display_name",
    "received_at",
]

COMMENT_SCHEMA = (
    "comment_id BIGINT, article_id STRING, user_id BIGINT, create_date BIGINT, "
    "approve_date BIGINT, comment_type STRING, depth INT, in_reply_to BIGINT, "
    "recommendations BIGINT, editors_selection BOOLEAN, article_word_count BIGINT, "
    "section_name STRING, user_display_name STRING, user_location STRING, "
    "parent_user_display_name STRING, received_at TIMESTAMP"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def article_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COMMENTS)


def comment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MESSAGES)


def comment_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AUTHORS)


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the session's shared folder, and read it back.

    Cuts the lineage: what follows survives lost executors without repeating
    what came before, and several readers share one computation.
    """
    folder = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
