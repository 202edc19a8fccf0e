"""Sinks, jobs and the day-by-day upsert."""

import json

from pyspark.sql import functions as F

from commentpulse.plans import  upsert, users
from fixture_tables import GOLDEN, comment, write_tables


def test_daily_upsert_equals_batch_and_replays_change_nothing(spark, scratch):
    rows = GOLDEN + [comment(15, "2018-01-02 13:00:00", "B", 3, 2, 13, 4, False)]
    folder = write_tables(spark, f"{scratch}/tables", rows, authors=[(13, 9)])
    comments = spark.read.parquet(f"{folder}/article_comments.parquet")
    snapshot = spark.read.parquet(f"{folder}/comment_authors.parquet")
    store = f"{scratch}/store"
    got = sorted(upsert.run_daily_upsert(spark, comments, snapshot, store).collect())
    expected = []
    for size, fn in (("24h", users.top_users_24h), ("7d", users.top_users_7d), ("30d", users.top_users_30d)):
        expected += fn(spark, folder).select(F.lit(size).alias("size"), "*").collect()
    assert got == sorted(expected)
    last = max(upsert.slice_days(comments))
    upsert.apply_slice(spark, store, comments.filter(F.col("create_date") >= last), last)
    assert sorted(upsert.read_results(spark, store).collect()) == got


def test_first_run_reads_the_author_index_once(spark, scratch, monkeypatch):
    folder = write_tables(spark, f"{scratch}/tables", GOLDEN)
    reads, read_index = [], upsert.index_table.read_index
    monkeypatch.setattr(upsert.index_table, "read_index", lambda *a: reads.append(a) or read_index(*a))
    upsert.run_daily_upsert(spark, spark.read.parquet(f"{folder}/article_comments.parquet"),
                            spark.read.parquet(f"{folder}/comment_authors.parquet"), f"{scratch}/store")
    assert len(reads) == 1
