"""How fast readers answer each other, by newspaper section.

Delays are summed up in one quantile sketch per section and day; weeks and 30 days
merge these, so no window's delays are ever gathered or sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.functions.time import DAY, SIZES, epoch_millis, window_start
from commentpulse.operators.filters import is_reply
from commentpulse.operators.windows import WINDOW
from commentpulse.sources.current_table import last_arrivals
from commentpulse.sources.tables import article_comments, landed

SKETCH_SIZE = 1000  # ranks are right within about 0.3 %


def reply_delays(comments: DataFrame) -> DataFrame:
    """``(create_date, section_name, delay)`` of each reply to another comment that is no newer; one row per comment needed."""
    parents = comments.select(F.col("comment_id").alias("parent"), F.col("create_date").alias("answered"))
    answers = comments.filter(is_reply() & (F.col("in_reply_to") != F.col("comment_id")))
    return (answers.join(parents, (F.col("in_reply_to") == F.col("parent")) & (F.col("answered") <= F.col("create_date")))
            .select("create_date", "section_name", (F.col("create_date") - F.col("answered")).alias("delay")))


def daily_delays(delays: DataFrame) -> DataFrame:
    """``(day, section_name, delays)``: a mergeable summary; null is a section of its own."""
    return delays.groupBy(window_start("create_date", DAY).alias("day"), "section_name").agg(
        F.kll_sketch_agg_bigint("delay", F.lit(SKETCH_SIZE)).alias("delays"))


def delays_by_window(summaries: DataFrame, size: int) -> DataFrame:
    """Number, median and 95th percentile of the delays per window of whole days and section."""
    merged = summaries.groupBy(window_start("day", size).alias(WINDOW), "section_name").agg(
        F.kll_merge_agg_bigint("delays", F.lit(SKETCH_SIZE)).alias("delays"))
    rank = lambda share: F.kll_sketch_get_quantile_bigint("delays", F.lit(share).cast("double"))
    return merged.select(WINDOW, "section_name", F.kll_sketch_get_n_bigint("delays").alias("replies"),
                         rank(0.5).alias("median_delay"), rank(0.95).alias("p95_delay"))


def section_reply_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and slow delays per section and day, week and 30 days, over the current comments."""
    current = landed(last_arrivals(article_comments(spark, data_dir), through="section_name").select(
        "comment_id", "create_date", "depth", "in_reply_to", "section_name"), "current-comments")
    stored = landed(daily_delays(reply_delays(current)), "daily-delays")
    parts = [delays_by_window(stored, SIZES[size]).select(
        F.lit(size).alias("size"), epoch_millis(WINDOW).alias("ts"), "section_name", "replies", "median_delay", "p95_delay")
        for size in ("24h", "7d", "30d")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
