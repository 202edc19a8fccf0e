"""The comment-to-author index and the lookup of a reply's parent author.

The index is a table of author facts ``(comment_id, create_date, user_id)``:
one fact per version of a comment, so a lookup can ask who wrote a comment *as
seen at a given time*. A reply is credited to the author of its direct parent
as visible before the end of the reply's window: among the parent's versions
created before that end, the latest wins, ties to the higher user id; the
earlier snapshot of authors is older than any version. A parent nobody wrote
drops the reply.

Replies are counted per (window, parent) before the join, so a heavily replied
comment contributes one row per window rather than one per reply, and the join
never multiplies reply counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentpulse.functions.time import event_time
from commentpulse.operators.windows import WINDOW, count_per_window

# Creation time given to snapshot entries, older than any comment version.
SNAPSHOT_TIME = -(2 ** 63)


def author_facts(comments: DataFrame) -> DataFrame:
    """One fact per (comment_id, create_date): the higher user id of that version."""
    return (comments.groupBy("comment_id", "create_date")
                    .agg(F.max("user_id").alias("user_id")))


def snapshot_facts(authors: DataFrame) -> DataFrame:
    """Facts of an earlier index snapshot ``(comment_id, user_id)``."""
    return authors.select("comment_id", F.lit(SNAPSHOT_TIME).cast("bigint").alias("create_date"), "user_id")


def author_candidates(comments: DataFrame, snapshot: DataFrame | None) -> DataFrame:
    """Every version of every comment, plus the snapshot, as lookup candidates.

    Not de-duplicated: the lookup keeps the best candidate per (window, parent)
    with a maximum, which repeated candidates cannot change, and skipping the
    de-duplication saves a shuffle of an input-sized table.
    """
    facts = comments.select("comment_id", "create_date", "user_id")
    if snapshot is not None:
        facts = facts.unionByName(snapshot_facts(snapshot))
    return facts


def author_index(comments: DataFrame) -> DataFrame:
    """Latest author of every comment id: latest create_date, then higher user id."""
    best = (comments.groupBy("comment_id")
                    .agg(F.max(F.struct("create_date", "user_id")).alias("b")))
    return best.select("comment_id", F.col("b.user_id").alias("user_id"),
                       event_time("b.create_date").alias("event_time"))


def merge_author_index(comments: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Upsert the authors of ``comments`` into an earlier ``(comment_id, user_id)`` index.

    One shuffle: both sides are unioned and reduced per comment id, the newer
    comments winning over the snapshot entry.
    """
    best = (author_candidates(comments, snapshot)
            .groupBy("comment_id")
            .agg(F.max(F.struct("create_date", "user_id")).alias("b")))
    return best.select("comment_id", F.col("b.user_id").alias("user_id"))


def reply_counts(replies: DataFrame, size: int, time_col: str = "create_date") -> DataFrame:
    """Replies per (window, parent comment id)."""
    return count_per_window(replies.withColumnRenamed("in_reply_to", "parent_id"),
                            time_col, size, ["parent_id"], out="n")


def resolve_parents(counts: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    """Attach the parent's author to each (window, parent_id, n) row; misses drop.

    Visibility is ``create_date < window end``. One output row per input row.
    """
    c = candidates.select(F.col("comment_id").alias("parent_id"),
                          F.col("create_date").alias("parent_time"),
                          F.col("user_id").alias("author"))
    joined = counts.join(c, "parent_id", "inner").filter(
        F.col("parent_time") < F.col(WINDOW) + F.lit(size).cast("bigint"))
    best = (joined.groupBy(WINDOW, "parent_id", "n")
                  .agg(F.max(F.struct("parent_time", "author")).alias("b")))
    return best.select(WINDOW, "parent_id", "n", F.col("b.author").alias("user_id"))


def replies_received(resolved: DataFrame, credit: str = "sum") -> DataFrame:
    """Replies per (window, author).

    ``credit="sum"`` counts every resolved reply. ``"first_parent"`` credits an
    author only with the replies of their lowest-id replied-to comment of the
    window, a repeatable form of crediting whichever parent arrives first.
    """
    g = resolved.groupBy(WINDOW, "user_id")
    if credit == "sum":
        return g.agg(F.sum("n").alias("replies"))
    if credit == "first_parent":
        return g.agg(F.min_by("n", "parent_id").alias("replies"))
    raise ValueError(f"unknown reply credit {credit!r}")
