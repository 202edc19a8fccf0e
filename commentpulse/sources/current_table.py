"""The current state of every comment, kept as a table.

Comments arrive more than once: repeated, or sent again with new likes. Every batch
stores the last arrival of each of its comments in a partition of its own, which a
replay replaces, so no batch rewrites the table. :func:`write_current` merges all
batches into a table with one row per comment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.sources.tables import COMMENT_COLUMNS, COMMENT_SCHEMA


def last_arrivals(comments: DataFrame, through: str = COMMENT_COLUMNS[-1]) -> DataFrame:
    """The whole row that arrived last for each ``comment_id``; of several, the greatest, column by column.

    Only the columns up to ``through`` are returned and read; later ones can't change them.
    """
    columns = COMMENT_COLUMNS[:COMMENT_COLUMNS.index(through) + 1]
    row = F.struct(F.col("received_at").alias("arrival"), *columns)
    return comments.groupBy("comment_id").agg(F.max(row).alias("last")).select(*(F.col("last")[c].alias(c) for c in columns))


def add_arrivals(path: str, comments: DataFrame, batch_id: int) -> None:
    """Store a batch of arrivals, replacing what it stored before."""
    last_arrivals(comments).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def write_current(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Write the current row of each comment to the new folder ``target``, and read it."""
    arrivals = spark.read.schema(f"{COMMENT_SCHEMA}, batch BIGINT").parquet(path)
    last_arrivals(arrivals).write.parquet(target)
    return spark.read.schema(COMMENT_SCHEMA).parquet(target)
