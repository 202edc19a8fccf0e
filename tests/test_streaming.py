"""Streaming pipelines on files the tests write, one file per micro-batch."""

import threading
from pathlib import Path

from pyspark.sql import functions as F

from commentpulse.plans import articles, histograms, users
from commentpulse.streaming import pipelines as P
from commentpulse.streaming.sources import comment_file_stream
from fixture_tables import GOLDEN, comment, write_tables
from stream_files import FileFeed

END = 200 * 86400


def at(t, cid=None):
    """A made-up direct comment on article A at epoch second ``t``."""
    return comment(cid or t, t, "A", 1, 1, 0, 0, False)


def hourly_counts(spark, scratch, batches, delay="0 seconds"):
    feed = FileFeed(spark, f"{scratch}/in")
    for b in batches:
        feed.add([at(t, 1000 * feed.n + i + 1) for i, t in enumerate(b)])
    reports = P.BatchRates()
    spark.streams.addListener(reports)
    q = P.start_window_counts(comment_file_stream(spark, feed.folder), f"{scratch}/out", f"{scratch}/chk", delay)
    q.awaitTermination()
    dropped = {r["batch"]: r["late"] for r in reports.of(q) if r["late"]}
    spark.streams.removeListener(reports)
    got = {r.ts // 1000: r.n for r in spark.read.parquet(f"{scratch}/out").collect()}
    return got, dropped


def test_row_on_the_edge_closes_the_window(spark, scratch):
    got, _ = hourly_counts(spark, scratch, [[10, 3600]])
    assert got == {0: 1}


def test_late_row_in_the_next_batch_still_counts(spark, scratch):
    got, _ = hourly_counts(spark, scratch, [[10, 4000], [20], [END]])
    assert got == {0: 2, 3600: 1}


def test_row_a_batch_later_is_dropped(spark, scratch):
    got, dropped = hourly_counts(spark, scratch, [[10, 4000], [4100], [20, 3700], [END]])
    assert got == {0: 1, 3600: 3}
    assert dropped == {2: 1}


def test_state_takes_no_more_partitions_than_run_at_once(spark, scratch):
    name = "spark.sql.shuffle.partitions"
    before, slots = spark.conf.get(name), spark.sparkContext.defaultParallelism
    spark.conf.set(name, str(3 * slots))
    try:
        got, _ = hourly_counts(spark, scratch, [[10, 4000], [20], [END]])
        assert spark.conf.get(name) == str(3 * slots)
    finally:
        spark.conf.set(name, before)
    assert got == {0: 2, 3600: 1}
    assert len([p for p in Path(f"{scratch}/chk/state/0").iterdir() if p.name.isdigit()]) == slots


def closing(t, cid):
    return comment(cid, t, "closing", 0, 1, 0, 0, False)


def _batch_union(spark, folder, pairs):
    out = None
    for size, fn in pairs:
        df = fn(spark, folder).select(F.lit(size).alias("size"), "*")
        out = df if out is None else out.unionByName(df)
    return sorted(out.collect())


def test_cascades_equal_batch_across_a_restart(spark, scratch):
    folder = write_tables(spark, f"{scratch}/tables", GOLDEN)
    feed = FileFeed(spark, f"{scratch}/in")
    t1, t2 = 100 * 86400 * 200, 100 * 86400 * 400
    runs = {
        "articles": lambda: P.start_article_pipeline(comment_file_stream(spark, feed.folder), f"{scratch}/a",
                                                     f"{scratch}/a-chk", "30 days"),
        "histograms": lambda: P.start_histogram_pipeline(comment_file_stream(spark, feed.folder), f"{scratch}/h",
                                                         f"{scratch}/h-chk", "30 days"),
        "users": lambda: P.start_user_pipeline(comment_file_stream(spark, feed.folder), f"{scratch}/u",
                                               f"{scratch}/u-chk", "30 days"),
    }
    # Arrival order differs from event order: the last comment arrives first,
    # eighteen days early, within the thirty-day delay.
    rows = sorted(GOLDEN, key=lambda c: c["comment_id"])
    feed.add(rows[-1:] + rows[:5])
    for start in runs.values():
        start().awaitTermination()
    feed.add(rows[5:-1])
    feed.add([closing(t1, -1)])
    feed.add([closing(t2, -2)])
    for start in runs.values():
        start().awaitTermination()
    keep = F.col("ts") < F.lit(t1 * 1000)
    got_a = sorted(P.article_results(spark, f"{scratch}/a").filter(keep).collect())
    assert got_a == _batch_union(spark, folder, [("1h", articles.top_articles_1h), ("24h", articles.top_articles_24h),
                                                 ("7d", articles.top_articles_7d)])
    got_h = sorted(P.histogram_results(spark, f"{scratch}/h").filter(keep).collect())
    assert got_h == _batch_union(spark, folder, [("24h", histograms.comment_histogram_24h),
                                                 ("7d", histograms.comment_histogram_7d),
                                                 ("30d", histograms.comment_histogram_30d)])
    got_u = sorted(P.user_results(spark, f"{scratch}/u").filter(keep).collect())
    assert got_u == _batch_union(spark, folder, [("24h", users.top_users_24h), ("7d", users.top_users_7d),
                                                 ("30d", users.top_users_30d)])


def test_closed_days_are_stored_in_one_file_each(spark, scratch):
    feed = FileFeed(spark, f"{scratch}/in")
    feed.add([comment(i + 1, i * 3600, f"A{i}", 1, 1, 0, 0, False) for i in range(72)])
    feed.add([at(END)])
    P.start_article_pipeline(comment_file_stream(spark, feed.folder), f"{scratch}/a", f"{scratch}/chk", "0 seconds").awaitTermination()
    hours = Path(f"{scratch}/a/levels/1h")
    assert {len(list(day.glob("*.parquet"))) for day in hours.glob("*/parent=*")} == {1}
    assert spark.read.parquet(f"{scratch}/a/levels/24h").count() == 72
