"""Recomputing the top-user results one UTC day of comments at a time.

Each daily slice of comments, taken in order, is folded into three stores
under one folder, each partitioned so a slice rewrites only what it touches:

* ``index``: the author index (``sources.index_table``);
* ``scores``: per-user daily scores (likes in tenths, replies received with
  parents visible by the day's end), partitioned by day;
* ``results``: the wide top-ten rows, partitioned by ``size`` and ``ts``.

After a slice, the day's score partition is recomputed from the slice and
the index, and the 24 h, 7 d and whole-week 30 d windows holding that day are
re-ranked from the stored daily scores and overwrite their result partitions.
Every step overwrites partitions with values that depend only on the input, so
replaying a slice changes nothing.

A first run over many days indexes all authors and looks up the parents of all days at
once: a parent counts for a day only if created before its end, so later days change nothing.
Days that share no window don't wait for each other.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.functions.time import DAY, MONTH, WEEK, enclosing_window_start, window_start
from commentpulse.operators.filters import replies
from commentpulse.operators.windows import rollup
from commentpulse.plans import users
from commentpulse.session import shared_dir
from commentpulse.sources import index_table
from commentpulse.sources.tables import article_comments, comment_authors

SLICE_FILES = 8  # tasks that write one day of comments, whatever its share of the table
RESULT_SIZES = ("24h", "7d", "30d")
MONTHS_AT_ONCE = 8  # 30-day windows whose days are folded side by side
SCORES_SCHEMA = "window_start BIGINT, user_id BIGINT, likes_tenths DOUBLE, replies BIGINT, day BIGINT"


def _overwrite(df: DataFrame, path: str, partitions: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partitions).parquet(path))


def month_of(day: int) -> int:
    """Start of the 30-day window that the day's whole week belongs to."""
    last = day - day % WEEK + WEEK - 1
    return last - last % MONTH


def apply_slice(spark: SparkSession, store: str, day_comments: DataFrame, day: int) -> None:
    """Fold the comments created on ``day`` (epoch s of its start) into the store."""
    index_table.add_comments(f"{store}/index", day_comments, f"day-{day}")
    fold_slice(spark, store, day_comments, day, index_table.read_index(spark, f"{store}/index"))


def fold_slice(spark: SparkSession, store: str, day_comments: DataFrame, day: int, facts: DataFrame) -> None:
    """Store the day's scores and rank the windows that hold it; ``facts`` tell the authors of the parents."""
    scores_path, results_path = f"{store}/scores", f"{store}/results"
    daily = users.window_scores(day_comments, None, DAY, "all", "sum", candidates=facts)
    _overwrite(daily.select("window_start", "user_id", "likes_tenths", "replies")
                    .withColumn("day", F.col("window_start")), scores_path, ["day"])
    week, month_start = day - day % WEEK, month_of(day)
    stored = spark.read.schema(SCORES_SCHEMA).parquet(scores_path)
    # The days each touched window is built from: the day, its week, and the
    # whole weeks assigned to the 30-day window. These are filters on the
    # partition column, so only those days' files are read.
    month_days = stored.filter(enclosing_window_start(window_start("day", WEEK), WEEK, MONTH) == F.lit(month_start))
    week_days = stored.filter(window_start("day", WEEK) == F.lit(week))
    day_rows = stored.filter(F.col("day") == F.lit(day))
    cols = ["window_start", "user_id", "likes_tenths", "replies"]
    by_size = {
        "24h": day_rows.select(*cols),
        "7d": rollup(week_days.select(*cols), DAY, WEEK, ["user_id"], ["likes_tenths", "replies"]),
        "30d": rollup(rollup(month_days.select(*cols), DAY, WEEK, ["user_id"], ["likes_tenths", "replies"]),
                            WEEK, MONTH, ["user_id"], ["likes_tenths", "replies"]),
    }
    sized = [scores.select(F.lit(size).alias("size"), *cols) for size, scores in by_size.items()]
    out = users.wide_top_users(users.ranked_users(sized[0].unionByName(sized[1]).unionByName(sized[2]), keys=["size"]), keys=["size"])
    _overwrite(out.withColumn("window", F.col("ts")), results_path, ["size", "window"])


def start_store(spark: SparkSession, store: str, snapshot: DataFrame) -> None:
    index_table.create_index(spark, f"{store}/index", snapshot)


def read_results(spark: SparkSession, store: str) -> DataFrame:
    df = spark.read.parquet(f"{store}/results")
    return df.select("size", *users.WIDE_COLUMNS)


def slice_days(comments: DataFrame) -> list[int]:
    """The UTC days holding comments, in order; one value per day of the span."""
    rows = comments.select(window_start("create_date", DAY).alias("d")).distinct().orderBy("d").collect()
    return [r.d for r in rows]


def parent_facts(comments: DataFrame, facts: DataFrame) -> DataFrame:
    """For each ``day`` of comments, the author fact of every comment answered that day, as visible at its end."""
    answered = replies(comments).select("day", F.col("in_reply_to").alias("comment_id")).distinct()
    best = (answered.join(facts, "comment_id").filter(F.col("create_date") < F.col("day") + F.lit(DAY))
                    .groupBy("day", "comment_id").agg(F.max(F.struct("create_date", "user_id")).alias("b")))
    return best.select("comment_id", "b.create_date", "b.user_id", "day")


def _landed_by_day(rows: DataFrame, path: str) -> DataFrame:
    """Store the rows by day, so that each slice reads only its own partition."""
    (rows.repartition("day", F.pmod(F.xxhash64("comment_id"), F.lit(SLICE_FILES)))
         .write.partitionBy("day").parquet(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_daily_upsert(spark: SparkSession, comments: DataFrame, snapshot: DataFrame, store: str) -> DataFrame:
    start_store(spark, store, snapshot)
    columns = ["comment_id", "create_date", "user_id", "depth", "in_reply_to", "recommendations", "editors_selection"]
    by_day = _landed_by_day(comments.select(*columns, window_start("create_date", DAY).alias("day")), f"{store}/comments")
    index_table.add_comments(f"{store}/index", by_day, "first-run")
    parents = _landed_by_day(parent_facts(by_day, index_table.read_index(spark, f"{store}/index")), f"{store}/parents")
    months: dict[int, list[int]] = {}
    for day in slice_days(by_day):
        months.setdefault(month_of(day), []).append(day)

    def fold(days: list[int]) -> None:
        for day in days:
            of_day = lambda rows: rows.filter(F.col("day") == F.lit(day)).drop("day")
            fold_slice(spark, store, of_day(by_day), day, of_day(parents))

    with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
        list(pool.map(fold, months.values()))
    return read_results(spark, store)


def daily_results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    store = f"{shared_dir(spark)}/daily-upsert-{uuid.uuid4().hex[:12]}"
    return run_daily_upsert(spark, article_comments(spark, data_dir), comment_authors(spark, data_dir), store)
