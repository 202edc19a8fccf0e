"""Absurd input, repeated work and failed reads. All messages here are made up."""

import json
import os

import pytest
from commentpulse.streaming.sources import MESSAGE_SCHEMA


def messages(spark, payloads):
    return spark.createDataFrame([(i, 0, i, None, None, p) for i, p in enumerate(payloads)], MESSAGE_SCHEMA)


def test_scans_are_pruned(spark, data_root):
    from commentpulse.plans.articles import top_articles_30d
    plan = top_articles_30d(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<article_id:string,create_date:bigint>" in plan and "IsNotNull(article_id)" in plan
    assert "Python" not in plan and "Cartesian" not in plan


def test_times_that_no_timestamp_can_hold(spark):
    """Made-up times in the wrong unit, as a sender may deliver them."""
    from commentpulse.functions.time import event_time
    times = spark.createDataFrame([(0,), (1_650_000_000 * 10 ** 9,), (-2 ** 63,), (2 ** 63 - 1,), (None,)], "t BIGINT")
    assert [r.e is None for r in times.select(event_time("t").alias("e")).collect()] == [False, True, True, True, True]
