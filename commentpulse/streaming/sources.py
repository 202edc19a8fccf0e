"""Streaming sources: comment records and raw messages, from files or Kafka."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.sources.tables import COMMENT_SCHEMA

MESSAGE_SCHEMA = ("message_id BIGINT, topic_partition INT, partition_offset BIGINT, "
                  "received_at TIMESTAMP, message_key STRING, payload STRING")


def comment_file_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Typed comment records landed as Parquet files, read in file order."""
    return (spark.readStream.schema(COMMENT_SCHEMA)
                 .option("maxFilesPerTrigger", files_per_trigger).parquet(folder))


def message_file_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw comment messages landed as Parquet files, read in file order."""
    return (spark.readStream.schema(MESSAGE_SCHEMA)
                 .option("maxFilesPerTrigger", files_per_trigger).parquet(folder))


def kafka_message_stream(spark: SparkSession, servers: str, topic: str,
                         starting_offsets: str = "latest") -> DataFrame:
    """Raw messages from a Kafka topic, in the message table's layout.

    Without a checkpoint the query starts at the latest offset. Needs the
    Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", servers)
                .option("subscribe", topic)
                .option("startingOffsets", starting_offsets).load())
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("message_id"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("partition_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"))
