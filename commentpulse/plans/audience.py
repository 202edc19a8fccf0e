"""How many people comment on an article, for any span of days.

Each article and UTC day gets one stored summary of its commenters. Summaries of
several days merge, and a user in more than one of them counts once, so every span of
whole days is answered without the comments themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.functions.time import DAY, SIZES, epoch_millis, window_start
from commentpulse.operators.windows import WINDOW
from commentpulse.sources.tables import article_comments, landed

SKETCH_BITS = 14  # a standard error of 0.8 %; small audiences are counted exactly


def daily_audiences(comments: DataFrame) -> DataFrame:
    """``(day, article_id, people)``: a mergeable summary of who commented; null articles are skipped."""
    return (comments.filter("article_id is not null").groupBy(window_start("create_date", DAY).alias("day"), "article_id")
            .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("people")))


def _merged(summaries: DataFrame, *keys) -> DataFrame:
    return summaries.groupBy(*keys, "article_id").agg(F.hll_sketch_estimate(F.hll_union_agg("people")).alias("commenters"))


def audience_by_window(summaries: DataFrame, size: int) -> DataFrame:
    """Commenters per article and window of ``size`` seconds, a whole number of days."""
    if size % DAY:
        raise ValueError("summaries are kept by whole days")
    return _merged(summaries, window_start("day", size).alias(WINDOW))


def audience_between(summaries: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Commenters per article from one day to another, both included and given by an instant in them (epoch seconds)."""
    return _merged(summaries.filter(F.col("day").between(first_day - first_day % DAY, last_day)))


def article_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commenters per article and day, week and 30 days: ``size, ts, article_id, commenters``."""
    stored = landed(daily_audiences(article_comments(spark, data_dir)), "daily-audiences")
    parts = [audience_by_window(stored, SIZES[size]).select(F.lit(size).alias("size"), epoch_millis(WINDOW).alias("ts"), "article_id", "commenters")
             for size in ("24h", "7d", "30d")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
