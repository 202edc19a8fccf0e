"""Most-commented articles per tumbling window.

Every comment row counts, replies and repeats included; rows without an
article id are skipped. Articles rank by count descending, then article id
ascending (binary order). The multi-window form counts hours once and rolls
the hourly counts up to days and days up to weeks, as finished windows chain;
the single-window form counts a window of any size directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.functions.time import DAY, HOUR, MONTH, WEEK
from commentpulse.operators.ranking import merge_top_k, top_k, widen
from commentpulse.operators.windows import WINDOW, count_per_window, rollup, stamp
from commentpulse.sources.tables import article_comments

TOP_ARTICLES = 3
WIDE_COLUMNS = ["ts"] + [f"{p}{i}" for i in range(1, TOP_ARTICLES + 1) for p in ("artID_", "nCmnt_")]


def article_order():
    """Count descending, then article id ascending."""
    return [F.col("n").desc(), F.col("article_id").asc()]


def counted_rows(comments: DataFrame) -> DataFrame:
    return comments.filter(F.col("article_id").isNotNull()).select("article_id", "create_date")


def article_counts(comments: DataFrame, size: int) -> DataFrame:
    """Rows per (window, article_id), counted directly."""
    return count_per_window(counted_rows(comments), "create_date", size, ["article_id"])


def chained_counts(comments: DataFrame) -> dict[str, DataFrame]:
    """Hourly counts, and their roll-ups to days and weeks."""
    hourly = article_counts(comments, HOUR)
    daily = rollup(hourly, HOUR, DAY, ["article_id"], ["n"])
    weekly = rollup(daily, DAY, WEEK, ["article_id"], ["n"])
    return {"1h": hourly, "24h": daily, "7d": weekly}


def ranked_articles(counts: DataFrame, k: int = TOP_ARTICLES, keys: Sequence[str] = ()) -> DataFrame:
    """The k best articles of each window as rows, ranked apart for each value of ``keys``: window_start, rank, article_id, n."""
    return top_k(counts, [*keys, WINDOW], article_order(), k)


def wide_top_articles(ranked: DataFrame, k: int = TOP_ARTICLES, keys: Sequence[str] = ()) -> DataFrame:
    """One padded row per window: ts, artID_i, nCmnt_i."""
    wide = widen(ranked, [*keys, WINDOW], k, [("article_id", "artID_", ""), ("n", "nCmnt_", 0)])
    return stamp(wide).select(*keys, *WIDE_COLUMNS)


def top_articles_window(comments: DataFrame, size: int) -> DataFrame:
    """Single-window form at any size in seconds: counts of the window itself, ranked and widened."""
    return wide_top_articles(ranked_articles(article_counts(comments, size)))


def top_articles_of(comments: DataFrame, size: str) -> DataFrame:
    """Top articles for one size: '1h', '24h', '7d' roll up; '30d' counts directly."""
    if size == "30d":
        counts = article_counts(comments, MONTH)
    else:
        counts = chained_counts(comments)[size]
    return wide_top_articles(ranked_articles(counts))


def ranked_rows(ranked: DataFrame) -> DataFrame:
    return stamp(ranked).select("ts", F.col("rank").cast("int").alias("rank"), "article_id", "n")


# Queries over the landed comment table.

def top_articles_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_articles_of(article_comments(spark, data_dir), "1h")


def top_articles_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_articles_of(article_comments(spark, data_dir), "24h")


def top_articles_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_articles_of(article_comments(spark, data_dir), "7d")


def top_articles_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_articles_of(article_comments(spark, data_dir), "30d")


def top_articles_6h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three articles per six-hour window (00-06, 06-12, 12-18, 18-24 UTC)."""
    return top_articles_window(article_comments(spark, data_dir), 6 * HOUR)


def hourly_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per article and hour, stamped with the window start (ms)."""
    counts = article_counts(article_comments(spark, data_dir), HOUR)
    return stamp(counts).select("ts", "article_id", "n")


def rolled_up_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts with their daily and weekly roll-ups, in long form by size."""
    levels = chained_counts(article_comments(spark, data_dir))
    parts = [stamp(df).select(F.lit(size).alias("size"), "ts", "article_id", "n")
             for size, df in levels.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n") > 0)


def daily_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most-commented articles of each day as ranked rows."""
    return ranked_rows(ranked_articles(article_counts(article_comments(spark, data_dir), DAY)))


def merged_section_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, each section's top three articles merged into one top three.

    Sections rank their own articles; the day's list keeps the three best
    entries of all section lists (n descending, article id, then section with
    null first). Both steps are partial-limited top-k, so no section's or day's
    full article list is ever gathered.
    """
    comments = article_comments(spark, data_dir)
    counts = count_per_window(
        comments.filter(F.col("article_id").isNotNull()).select("article_id", "section_name", "create_date"),
        "create_date", DAY, ["section_name", "article_id"])
    per_section = top_k(counts, [WINDOW, "section_name"], article_order(), TOP_ARTICLES)
    order = [F.col("n").desc(), F.col("article_id").asc(), F.col("section_name").asc_nulls_first()]
    merged = merge_top_k(per_section, [WINDOW], order, TOP_ARTICLES)
    return stamp(merged).select("ts", F.col("rank").cast("int").alias("rank"), "article_id", "section_name", "n")


# DuckDB statements of the same results over views named after the tables,
# used as independent checks. Counts for nesting sizes equal direct counts.

_WIDE_TOP3 = ", ".join(
    f"coalesce(max(article_id) FILTER (WHERE rk = {i}), '') AS artID_{i}, "
    f"coalesce(max(n) FILTER (WHERE rk = {i}), 0)::BIGINT AS nCmnt_{i}" for i in (1, 2, 3))

TOP_ARTICLES_SQL = """
WITH n AS (
  SELECT create_date - (((create_date % {size}) + {size}) % {size}) AS w, article_id, count(*) AS n
  FROM article_comments WHERE article_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY n DESC, article_id) AS rk FROM n)
SELECT (w * 1000)::BIGINT AS ts, """ + _WIDE_TOP3 + """
FROM r WHERE rk <= 3 GROUP BY w
"""

HOURLY_TOP_ARTICLES_SQL = TOP_ARTICLES_SQL.format(size=HOUR)
DAILY_TOP_ARTICLES_SQL = TOP_ARTICLES_SQL.format(size=DAY)
WEEKLY_TOP_ARTICLES_SQL = TOP_ARTICLES_SQL.format(size=WEEK)
THIRTY_DAY_TOP_ARTICLES_SQL = TOP_ARTICLES_SQL.format(size=MONTH)
SIX_HOUR_TOP_ARTICLES_SQL = TOP_ARTICLES_SQL.format(size=6 * HOUR)

HOURLY_ARTICLE_COUNTS_SQL = """
SELECT ((create_date - create_date % 3600) * 1000)::BIGINT AS ts, article_id, count(*)::BIGINT AS n
FROM article_comments WHERE article_id IS NOT NULL GROUP BY 1, 2
"""

ROLLED_UP_ARTICLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS size, ((create_date - create_date % {size}) * 1000)::BIGINT AS ts, "
    f"article_id, count(*)::BIGINT AS n FROM article_comments WHERE article_id IS NOT NULL GROUP BY 1, 2, 3"
    for label, size in (("1h", HOUR), ("24h", DAY), ("7d", WEEK)))

DAILY_RANKED_ARTICLES_SQL = """
WITH n AS (
  SELECT create_date - create_date % 86400 AS w, article_id, count(*) AS n
  FROM article_comments WHERE article_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY n DESC, article_id) AS rk FROM n)
SELECT (w * 1000)::BIGINT AS ts, rk::INTEGER AS rank, article_id, n::BIGINT AS n FROM r WHERE rk <= 3
"""

MERGED_SECTION_TOP_ARTICLES_SQL = """
WITH n AS (
  SELECT create_date - create_date % 86400 AS w, section_name, article_id, count(*) AS n
  FROM article_comments WHERE article_id IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY w, section_name ORDER BY n DESC, article_id) AS rk FROM n) WHERE rk <= 3),
m AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY n DESC, article_id, section_name NULLS FIRST) AS rk2 FROM s)
SELECT (w * 1000)::BIGINT AS ts, rk2::INTEGER AS rank, article_id, section_name, n::BIGINT AS n FROM m WHERE rk2 <= 3
"""
