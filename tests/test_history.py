"""The history of all comments against plain Python."""

import os

import pytest

from commentpulse.plans.history import comment_history_job


def test_comments_without_a_parent_do_not_meet_in_one_task(spark):
    from pyspark.sql import functions as F
    from commentpulse.plans.history import with_parent_users
    comments = spark.range(0, 8000, 1, 8).select(F.col("id").alias("comment_id"), F.when(F.col("id") % 10 == 0, 2).otherwise(1).alias("depth"),
                                                 F.when(F.col("id") % 10 == 0, F.col("id") + 1).otherwise(0).alias("in_reply_to"))
    known = spark.range(8000).select(F.col("id").alias("in_reply_to"), (F.col("id") * 2).alias("parent_user_id"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = with_parent_users(comments, known).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(rows) == 8000
    assert all(r.parent_user_id == (2 * r.in_reply_to if r.depth > 1 else None) for r in rows)
    tasks = [r.task for r in rows]
    assert max(map(tasks.count, set(tasks))) <= 1000
