"""Articles that suddenly draw far more comments than in their own past week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentpulse.functions.time import HOUR, WEEK, epoch_millis, window_start
from commentpulse.sources.current_table import last_arrivals
from commentpulse.sources.tables import article_comments

LEAST_COMMENTS = 5
TIMES_USUAL = 3


def bursts(comments: DataFrame, least: int = LEAST_COMMENTS, times: int = TIMES_USUAL) -> DataFrame:
    """``article_id, ts, hours, comments, peak, usual``: unbroken runs of busy hours of an article.

    An hour is busy with at least ``least`` comments and ``times`` the article's mean per
    hour over the week before; hours without comments count as zero in it. Comments are
    counted per hour first, so no article has more rows than hours.
    """
    hours = (comments.filter("article_id is not null").groupBy("article_id", window_start("create_date", HOUR).alias("hour"))
             .agg(F.count("*").alias("n")))
    own = Window.partitionBy("article_id").orderBy("hour")
    before = F.coalesce(F.sum("n").over(own.rangeBetween(-WEEK, -HOUR)), F.lit(0))
    busy = hours.withColumn("before", before).filter((F.col("n") >= least) & (F.col("n") * (WEEK // HOUR) >= F.col("before") * times))
    # Within a run the hour and its row number rise together.
    runs = busy.withColumn("run", F.col("hour") - F.row_number().over(own) * HOUR)
    return runs.groupBy("article_id", "run").agg(
        epoch_millis(F.min("hour")).alias("ts"), F.count("*").alias("hours"), F.sum("n").alias("comments"), F.max("n").alias("peak"),
        (F.min_by("before", "hour") / (WEEK // HOUR)).alias("usual")).drop("run")


def comment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts over the current comments, each comment once."""
    return bursts(last_arrivals(article_comments(spark, data_dir), through="create_date"))


COMMENT_BURSTS_SQL = """
WITH current AS (SELECT comment_id, max(row(received_at, article_id, user_id, create_date)) AS r FROM (
                   SELECT comment_id, received_at, coalesce(article_id, '') AS article_id, user_id, create_date FROM article_comments)
                 GROUP BY 1),
h AS (SELECT r[2] AS article_id, r[4] - r[4] % 3600 AS hour, count(*) AS n FROM current WHERE r[2] <> '' GROUP BY 1, 2),
m AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY article_id ORDER BY hour RANGE BETWEEN 604800 PRECEDING AND 3600 PRECEDING), 0) AS before FROM h),
b AS (SELECT *, hour - 3600 * row_number() OVER (PARTITION BY article_id ORDER BY hour) AS run FROM m WHERE n >= 5 AND n * 168 >= 3 * before)
SELECT article_id, (min(hour) * 1000)::BIGINT AS ts, count(*) AS hours, sum(n)::BIGINT AS comments, max(n) AS peak, min_by(before, hour) / 168 AS usual
FROM b GROUP BY article_id, run
"""
