"""Audits of the comment feed: late records, unresolved parents, parent authors,
and the plain record filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.functions.time import DAY, HOUR, window_start
from commentpulse.operators.authors import author_candidates, resolve_parents
from commentpulse.operators.filters import direct_comments, replies, top_level_comments
from commentpulse.operators.watermark import with_arrival_watermark
from commentpulse.operators.windows import WINDOW
from commentpulse.sources.tables import COMMENT_COLUMNS, article_comments, comment_authors


def late_comments(comments: DataFrame, size: int = HOUR) -> DataFrame:
    """Records an in-order, zero-delay stream drops: their window ended at or before
    the watermark they arrived under."""
    seen = with_arrival_watermark(comments.select("comment_id", "create_date", "received_at"))
    end = window_start("create_date", size) + F.lit(size).cast("bigint")
    return seen.filter(end <= F.col("watermark")).select("comment_id", "create_date", "received_at", "watermark")


def late_comment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_comments(article_comments(spark, data_dir))


def unresolved_replies(comments: DataFrame, authors: DataFrame) -> DataFrame:
    """Replies whose parent is unknown ('missing') or only created after the reply's day ('later')."""
    seen = comments.groupBy("comment_id").agg(F.min("create_date").alias("first_seen"))
    snap = authors.select("comment_id", F.lit(True).alias("in_snapshot")).dropDuplicates(["comment_id"])
    known = seen.join(snap, "comment_id", "full_outer").withColumnRenamed("comment_id", "in_reply_to")
    r = replies(comments).select("comment_id", "in_reply_to", "create_date")
    day_end = window_start("create_date", DAY) + F.lit(DAY).cast("bigint")
    j = r.join(known.withColumn("known", F.lit(True)), "in_reply_to", "left")
    reason = (F.when(F.col("known").isNull(), F.lit("missing"))
               .when(F.col("in_snapshot").isNull() & (F.col("first_seen") >= day_end), F.lit("later")))
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
             .select("comment_id", "in_reply_to", "create_date", "reason"))


def unresolved_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    return unresolved_replies(article_comments(spark, data_dir), comment_authors(spark, data_dir))


def parent_authors(comments: DataFrame, authors: DataFrame | None, size: int = DAY, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every reply row with its parent's author as visible by the end of its window, or null, and ``extra`` columns.

    Parents are resolved once per (window, parent) and joined back, so a
    popular parent is looked up once per window, and each reply keeps one row.
    """
    r = replies(comments).select("comment_id", "in_reply_to", window_start("create_date", size).alias(WINDOW), *extra)
    pairs = r.groupBy(WINDOW, F.col("in_reply_to").alias("parent_id")).agg(F.count(F.lit(1)).alias("n"))
    resolved = resolve_parents(pairs, author_candidates(comments, authors), size)
    found = resolved.select(WINDOW, F.col("parent_id").alias("in_reply_to"), F.col("user_id").alias("parent_user_id"))
    return r.join(found, [WINDOW, "in_reply_to"], "left").select("comment_id", "in_reply_to", "parent_user_id", *extra)


def reply_parent_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return parent_authors(article_comments(spark, data_dir), comment_authors(spark, data_dir))


def direct_comment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return direct_comments(article_comments(spark, data_dir)).select(*COMMENT_COLUMNS)


def top_level_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_level_comments(article_comments(spark, data_dir)).select(*COMMENT_COLUMNS)


def reply_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies(article_comments(spark, data_dir)).select(*COMMENT_COLUMNS)


# DuckDB statements of the same results over views named after the tables.

LATE_COMMENTS_SQL = """
WITH inst AS (SELECT epoch_us(received_at) AS us, max(create_date) AS m FROM article_comments GROUP BY 1),
wm AS (SELECT us, max(m) OVER (ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM inst)
SELECT c.comment_id, c.create_date, c.received_at, wm.watermark
FROM article_comments c JOIN wm ON epoch_us(c.received_at) = wm.us
WHERE c.create_date - c.create_date % 3600 + 3600 <= wm.watermark
"""

UNRESOLVED_REPLIES_SQL = """
WITH seen AS (SELECT comment_id, min(create_date) AS first_seen FROM article_comments GROUP BY 1),
snap AS (SELECT DISTINCT comment_id FROM comment_authors),
r AS (SELECT comment_id, in_reply_to, create_date FROM article_comments WHERE depth > 1)
SELECT r.comment_id, r.in_reply_to, r.create_date,
       CASE WHEN s.comment_id IS NULL AND n.comment_id IS NULL THEN 'missing' ELSE 'later' END AS reason
FROM r LEFT JOIN seen s ON s.comment_id = r.in_reply_to LEFT JOIN snap n ON n.comment_id = r.in_reply_to
WHERE (s.comment_id IS NULL AND n.comment_id IS NULL)
   OR (n.comment_id IS NULL AND s.first_seen >= r.create_date - r.create_date % 86400 + 86400)
"""

PARENT_AUTHORS_SQL = """
WITH cand AS (
  SELECT comment_id, create_date AS t, max(user_id) AS u FROM article_comments GROUP BY 1, 2
  UNION ALL SELECT comment_id, -9223372036854775808 AS t, user_id AS u FROM comment_authors),
r AS (SELECT comment_id, in_reply_to, create_date - create_date % 86400 AS w FROM article_comments WHERE depth > 1),
p AS (SELECT DISTINCT w, in_reply_to FROM r),
res AS (SELECT p.w, p.in_reply_to, max(cand.t) AS t FROM p JOIN cand ON cand.comment_id = p.in_reply_to AND cand.t < p.w + 86400 GROUP BY 1, 2),
best AS (SELECT p.w, p.in_reply_to, max(cand.u) AS parent_user_id
         FROM res p JOIN cand ON cand.comment_id = p.in_reply_to AND cand.t = p.t GROUP BY 1, 2)
SELECT r.comment_id, r.in_reply_to, best.parent_user_id FROM r LEFT JOIN best USING (w, in_reply_to)
"""

FILTER_DIRECT_SQL = "SELECT * FROM article_comments WHERE comment_type = 'comment'"
FILTER_TOP_LEVEL_SQL = "SELECT * FROM article_comments WHERE depth = 1"
FILTER_REPLIES_SQL = "SELECT * FROM article_comments WHERE depth > 1"
