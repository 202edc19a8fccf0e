"""Who drives the discussion: users ranked by the answers they draw.

An answer counts for more if it comes from an influential user, and for less if that
user answers many. The influence of all users is the solution of a linear system,
found by repeating one join and one sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.plans.audits import parent_authors
from commentpulse.sources.tables import article_comments, comment_authors, landed

DAMPING = 0.85
PRECISION = 1e-4  # largest relative error of a user's influence
STEPS = 4  # steps between stored results


def answers(comments: DataFrame, authors: DataFrame | None) -> DataFrame:
    """``(user_id, answered, n)``: how many comments of one user answer another; answers to oneself are left out."""
    found = parent_authors(comments, authors, extra=("user_id",)).filter("parent_user_id != user_id")
    return found.groupBy("user_id", F.col("parent_user_id").alias("answered")).agg(F.countDistinct("comment_id").alias("n"))


def influence(users: DataFrame, links: DataFrame) -> DataFrame:
    """``user_id, influence, answered_by`` for distinct ``users (user_id)`` and ``links (user_id, answered, n)``.

    A user passes on 85 % of their influence to those they answer, in proportion to ``n``.
    What users who answer nobody would pass on goes to all alike, as do the other 15 %.
    That share is the same for all, so the system is solved for a share of 1 and scaled
    to a mean influence of 1.
    """
    sums = links.groupBy("user_id").agg(F.sum("n").alias("total"))
    shares = landed(links.join(sums, "user_id").select("user_id", "answered", (F.col("n") / F.col("total") * DAMPING).alias("share")), "answer-shares")
    # Only users who are answered differ from 1.
    now = shares.select(F.col("answered").alias("user_id")).distinct().withColumn("x", F.lit(1.0))
    while True:
        for _ in range(STEPS):
            before = now
            passed = shares.join(before, "user_id", "left").withColumn("x", F.coalesce("x", F.lit(1.0)) * F.col("share"))
            now = passed.groupBy(F.col("answered").alias("user_id")).agg((F.sum("x") + 1).alias("x"))
        now = landed(now.join(before.withColumnRenamed("x", "last"), "user_id"), "influence")
        change = now.agg(F.max(F.abs(F.col("x") - F.col("last")) / F.col("x"))).first()[0] or 0.0
        now = now.drop("last")
        if change * DAMPING / (1 - DAMPING) <= PRECISION:
            break
    drawn = links.groupBy(F.col("answered").alias("user_id")).agg(F.count("*").alias("answered_by"))
    found = landed(users.join(now, "user_id", "left").join(drawn, "user_id", "left").select(
        "user_id", F.coalesce("x", F.lit(1.0)).alias("x"), F.coalesce("answered_by", F.lit(0)).cast("bigint").alias("answered_by")), "influence")
    mean = found.agg(F.avg("x")).first()[0]
    return found.select("user_id", (F.col("x") / F.lit(mean)).alias("influence"), "answered_by")


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every user of the comments and of the earlier author index."""
    comments, authors = article_comments(spark, data_dir), comment_authors(spark, data_dir)
    users = comments.select("user_id").union(authors.select("user_id")).distinct()
    return influence(users, landed(answers(comments, authors), "answers"))
