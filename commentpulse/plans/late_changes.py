"""What late comments change in the published results.

The nine results are computed twice: over all comments, and without those that a
stream with no allowed delay would have dropped. The entries that differ show what
such a stream gets wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.functions.time import DAY, HOUR, window_start
from commentpulse.operators.authors import author_candidates
from commentpulse.operators.watermark import with_arrival_watermark
from commentpulse.plans.jobs import LONG_COLUMNS, compute_results
from commentpulse.sources.tables import article_comments, comment_authors, landed

ENTRY = ["result", "ts", "position"]
_USED = ["comment_id", "article_id", "user_id", "create_date", "comment_type", "depth", "in_reply_to", "recommendations",
         "editors_selection", "received_at"]


def in_order(size: int) -> Column:
    """Whether a record with its ``watermark`` arrived before its window of ``size`` seconds closed."""
    end = window_start("create_date", size) + F.lit(size).cast("bigint")
    return F.coalesce(end > F.col("watermark"), F.lit(True))


def late_changes(comments: DataFrame, authors: DataFrame | None) -> DataFrame:
    """Result entries that differ between all comments and those in order.

    ``item`` and ``value`` come from all comments, ``item_in_order`` and
    ``value_in_order`` from the rest; null where there is no such entry. Articles
    are counted by the hour, everything else by the day, so these are the windows
    a comment can be late for. Late comments still tell who wrote them.
    """
    seen = landed(with_arrival_watermark(comments.select(*_USED)), "arrivals")
    known = author_candidates(seen, authors)
    complete = compute_results(seen, authors, author_facts=known).stored_entries()
    hourly = compute_results(seen.filter(in_order(HOUR)), authors, ("articles",)).stored_entries()
    daily = compute_results(seen.filter(in_order(DAY)), authors, ("histograms", "users"), author_facts=known).stored_entries()
    rest = hourly.unionByName(daily).select(*ENTRY, F.col("item").alias("item_in_order"), F.col("value").alias("value_in_order"))
    same = F.col("item").eqNullSafe(F.col("item_in_order")) & F.col("value").eqNullSafe(F.col("value_in_order"))
    return complete.join(rest, ENTRY, "full_outer").filter(~same).select(*LONG_COLUMNS, "item_in_order", "value_in_order")


def late_drop_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_changes(article_comments(spark, data_dir), comment_authors(spark, data_dir))
