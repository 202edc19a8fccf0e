"""Direct comments per two-hour slot of the UTC day.

A direct comment is a row whose type is exactly ``comment``; depth is not
looked at. The multi-window form builds daily histograms and merges them: days
into weeks, then whole weeks into thirty-day windows (a week goes to the
window holding its last instant, so a "30-day" result holds 4 or 5 weeks).
Merged histograms keep the smallest label merged, the first day with a direct
comment, which can precede the window start. The single-window form counts a
window of any size directly and is labelled with the window start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.functions.time import DAY, MONTH, WEEK, day_slot, event_time, window_start
from commentpulse.operators.filters import direct_comments
from commentpulse.operators.histogram import (SLOT_COLUMNS, histogram_columns, merge_histograms,
                                              scale_histogram, slot_histogram)
from commentpulse.operators.windows import WINDOW, collect_map, stamp
from commentpulse.sources.tables import article_comments

HISTOGRAM_COLUMNS = histogram_columns()


def daily_histograms(comments: DataFrame, keys=()) -> DataFrame:
    return slot_histogram(direct_comments(comments), DAY, keys)


def chained_histograms(comments: DataFrame, keys=()) -> dict[str, DataFrame]:
    """Daily histograms and their merges into weeks and whole-week 30-day windows."""
    daily = daily_histograms(comments, keys)
    weekly = merge_histograms(daily, DAY, WEEK, keys)
    monthly = merge_histograms(weekly, WEEK, MONTH, keys)
    return {"24h": daily, "7d": weekly, "30d": monthly}


def exact_histograms(comments: DataFrame, size: int) -> DataFrame:
    return slot_histogram(direct_comments(comments), size)


def comment_histogram_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    return chained_histograms(article_comments(spark, data_dir))["24h"].select(*HISTOGRAM_COLUMNS)


def comment_histogram_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return chained_histograms(article_comments(spark, data_dir))["7d"].select(*HISTOGRAM_COLUMNS)


def comment_histogram_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return chained_histograms(article_comments(spark, data_dir))["30d"].select(*HISTOGRAM_COLUMNS)


def comment_histogram_7d_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_histograms(article_comments(spark, data_dir), WEEK).select(*HISTOGRAM_COLUMNS)


def comment_histogram_30d_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_histograms(article_comments(spark, data_dir), MONTH).select(*HISTOGRAM_COLUMNS)


def daily_slot_map_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the slot-to-count map of direct comments, one row per entry.

    The map has at most twelve entries per day, so collecting it is bounded.
    """
    direct = direct_comments(article_comments(spark, data_dir))
    counts = (direct.groupBy(window_start("create_date", DAY).alias(WINDOW),
                             day_slot("create_date").alias("slot"))
                    .agg(F.count(F.lit(1)).alias("n")))
    maps = collect_map(counts, [WINDOW], "slot", "n")
    entries = stamp(maps).select("ts", F.explode("entries").alias("slot", "n"))
    return entries.select("ts", F.col("slot").cast("int").alias("slot"), "n")


def section_weekly_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly first-active-day histograms, separately for each article section."""
    weekly = chained_histograms(article_comments(spark, data_dir), ["section_name"])["7d"]
    return weekly.select(*histogram_columns(["section_name"]))


def daily_mean_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact weekly histograms scaled by 1/7: mean direct comments per day and slot."""
    weekly = exact_histograms(article_comments(spark, data_dir), WEEK)
    return scale_histogram(weekly, 1.0 / 7.0).select(*HISTOGRAM_COLUMNS)


def comment_time_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment row with its event time and two-hour slot."""
    c = article_comments(spark, data_dir)
    return c.select("comment_id", event_time("create_date").alias("event_time"),
                    day_slot("create_date").alias("slot"))



# DuckDB statements of the same results over views named after the tables.

_SLOT_SUMS = ", ".join(f"sum({c})::DOUBLE AS {c}" for c in SLOT_COLUMNS)
_SLOT_COUNTS = ", ".join(f"(count(*) FILTER (WHERE slot = {i}))::DOUBLE AS {c}" for i, c in enumerate(SLOT_COLUMNS))
_DIRECT = """(SELECT *, ((create_date % 86400 + 86400) % 86400) // 7200 AS slot
              FROM article_comments WHERE comment_type = 'comment')"""

EXACT_HISTOGRAM_SQL = ("SELECT ((create_date - (((create_date % {size}) + {size}) % {size})) * 1000)::BIGINT AS ts, "
                       + _SLOT_COUNTS + " FROM " + _DIRECT + " GROUP BY 1")

DAILY_HISTOGRAM_SQL = EXACT_HISTOGRAM_SQL.format(size=DAY)
WEEKLY_EXACT_HISTOGRAM_SQL = EXACT_HISTOGRAM_SQL.format(size=WEEK)
THIRTY_DAY_EXACT_HISTOGRAM_SQL = EXACT_HISTOGRAM_SQL.format(size=MONTH)

WEEKLY_MERGED_HISTOGRAM_SQL = ("WITH d AS (" + DAILY_HISTOGRAM_SQL + ") SELECT min(ts)::BIGINT AS ts, " + _SLOT_SUMS
                               + " FROM d GROUP BY (ts // 1000) - (ts // 1000) % 604800")

THIRTY_DAY_MERGED_HISTOGRAM_SQL = (
    "WITH d AS (" + DAILY_HISTOGRAM_SQL + "), "
    "wk AS (SELECT (ts // 1000) - (ts // 1000) % 604800 AS ws, min(ts) AS ts, " + _SLOT_SUMS + " FROM d GROUP BY 1) "
    "SELECT min(ts)::BIGINT AS ts, " + _SLOT_SUMS + " FROM wk GROUP BY (ws + 604799) - (ws + 604799) % 2592000")

DAILY_SLOT_ENTRIES_SQL = ("SELECT ((create_date - create_date % 86400) * 1000)::BIGINT AS ts, slot::INTEGER AS slot, "
                          "count(*)::BIGINT AS n FROM " + _DIRECT + " GROUP BY 1, 2")

SECTION_WEEKLY_HISTOGRAM_SQL = (
    "WITH d AS (SELECT section_name, ((create_date - create_date % 86400) * 1000) AS ts, " + _SLOT_COUNTS
    + " FROM " + _DIRECT + " GROUP BY 1, 2) SELECT section_name, min(ts)::BIGINT AS ts, " + _SLOT_SUMS
    + " FROM d GROUP BY section_name, (ts // 1000) - (ts // 1000) % 604800")

DAILY_MEAN_HISTOGRAM_SQL = ("SELECT ts, " + ", ".join(f"{c} * (1.0 / 7.0) AS {c}" for c in SLOT_COLUMNS)
                            + " FROM (" + WEEKLY_EXACT_HISTOGRAM_SQL + ")")

COMMENT_TIME_SLOTS_SQL = """
SELECT comment_id, make_timestamp(create_date * 1000000) AS event_time,
       (((create_date % 86400) + 86400) % 86400 // 7200)::INTEGER AS slot
FROM article_comments
"""
