"""Users rated highest on ``0.3 x weighted likes + 0.7 x replies received``.

Per window and user: likes are the weighted likes of the user's rows; replies
are the replies (depth > 1) whose parent resolves to the user, parents being
visible when created before the end of the reply's window (see
``operators.authors``). Users rank by rating descending, then user id
ascending; the rating is compared exactly in hundredths.

Two forms:

* multi-window (``likes_from="all"``): likes from rows of every depth; daily
  scores, with parents visible by the end of the reply's day, summed into
  weeks, and whole weeks summed into thirty-day windows.
* single-window (``likes_from="top_level"``): likes from depth-1 rows only and
  parents visible by the end of the window itself, for a window of any size.

``credit="first_parent"`` credits a user per window only with the replies to
their lowest-id replied-to comment, a repeatable version of crediting
whichever parent's count arrives first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.functions.scoring import tenths_to_double, weighted
from commentpulse.functions.time import DAY, MONTH, WEEK
from commentpulse.operators.authors import author_candidates, reply_counts, replies_received, resolve_parents
from commentpulse.operators.filters import replies, top_level_comments
from commentpulse.operators.ranking import top_k, widen
from commentpulse.operators.ratings import likes_with_replies, window_likes, with_rating
from commentpulse.operators.windows import WINDOW, rollup, stamp
from commentpulse.sources.tables import article_comments, comment_authors

TOP_USERS = 10
WIDE_COLUMNS = ["ts"] + [f"{p}{i}" for i in range(1, TOP_USERS + 1) for p in ("user_", "rating_")]


def user_order():
    """Rating (exact hundredths) descending, then user id ascending."""
    return [F.col("rating_h").desc(), F.col("user_id").asc()]


def resolved_replies(comments: DataFrame, authors: DataFrame | None, size: int,
                     candidates: DataFrame | None = None) -> DataFrame:
    """(window, parent_id, n, user_id) for every reply count whose parent resolves.

    ``candidates`` are author facts to look parents up in; by default the
    comments' own authors and the ``authors`` snapshot.
    """
    counts = reply_counts(replies(comments), size)
    if candidates is None:
        candidates = author_candidates(comments, authors)
    return resolve_parents(counts, candidates, size)


def window_scores(comments: DataFrame, authors: DataFrame | None, size: int,
                  likes_from: str = "all", credit: str = "sum",
                  candidates: DataFrame | None = None) -> DataFrame:
    """Per (window, user): likes_tenths and replies, users from either side."""
    if likes_from not in ("all", "top_level"):
        raise ValueError(f"unknown likes source {likes_from!r}")
    liked = comments if likes_from == "all" else top_level_comments(comments)
    likes = window_likes(liked, size)
    received = replies_received(resolved_replies(comments, authors, size, candidates), credit)
    return likes_with_replies(likes, received)


def chained_scores(comments: DataFrame, authors: DataFrame | None,
                   credit: str = "sum", candidates: DataFrame | None = None) -> dict[str, DataFrame]:
    """Daily scores and their sums into weeks and whole-week thirty-day windows."""
    daily = window_scores(comments, authors, DAY, "all", credit, candidates)
    weekly = rollup(daily, DAY, WEEK, ["user_id"], ["likes_tenths", "replies"])
    monthly = rollup(weekly, WEEK, MONTH, ["user_id"], ["likes_tenths", "replies"])
    return {"24h": daily, "7d": weekly, "30d": monthly}


def ranked_users(scores: DataFrame, k: int = TOP_USERS, keys: Sequence[str] = ()) -> DataFrame:
    """The best users of each window, ranked apart for each value of ``keys``."""
    return top_k(with_rating(scores), [*keys, WINDOW], user_order(), k)


def wide_top_users(ranked: DataFrame, k: int = TOP_USERS, keys: Sequence[str] = ()) -> DataFrame:
    wide = widen(ranked, [*keys, WINDOW], k, [("user_id", "user_", 0), ("rating", "rating_", 0.0)])
    return stamp(wide).select(*keys, *WIDE_COLUMNS)


def multi_window_top_users(comments: DataFrame, authors: DataFrame | None, size: str,
                           credit: str = "sum") -> DataFrame:
    return wide_top_users(ranked_users(chained_scores(comments, authors, credit)[size]))


def single_window_top_users(comments: DataFrame, authors: DataFrame | None, size: int,
                            credit: str = "sum") -> DataFrame:
    return wide_top_users(ranked_users(window_scores(comments, authors, size, "top_level", credit)))


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return article_comments(spark, data_dir), comment_authors(spark, data_dir)


def top_users_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_window_top_users(*_tables(spark, data_dir), "24h")


def top_users_24h_first_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_window_top_users(*_tables(spark, data_dir), "24h", credit="first_parent")


def top_users_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_window_top_users(*_tables(spark, data_dir), "7d")


def top_users_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_window_top_users(*_tables(spark, data_dir), "30d")


def top_users_24h_top_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return single_window_top_users(*_tables(spark, data_dir), DAY)


def top_users_7d_top_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return single_window_top_users(*_tables(spark, data_dir), WEEK)


def top_users_30d_top_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return single_window_top_users(*_tables(spark, data_dir), MONTH)


def top_users_24h_top_level_first_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    return single_window_top_users(*_tables(spark, data_dir), DAY, credit="first_parent")


# Building blocks of the rating, as their own results.

def weighted_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment row with its likes weighted by the editors' pick bonus."""
    c = article_comments(spark, data_dir)
    return c.select("comment_id", "user_id", weighted().alias("likes"))


def daily_user_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    likes = window_likes(article_comments(spark, data_dir), DAY)
    return stamp(likes).select("ts", "user_id", tenths_to_double("likes_tenths").alias("likes"))


def weekly_user_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = window_likes(article_comments(spark, data_dir), DAY)
    weekly = rollup(daily, DAY, WEEK, ["user_id"], ["likes_tenths"])
    return stamp(weekly).select("ts", "user_id", tenths_to_double("likes_tenths").alias("likes"))


def monthly_user_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = window_likes(article_comments(spark, data_dir), DAY)
    weekly = rollup(daily, DAY, WEEK, ["user_id"], ["likes_tenths"])
    monthly = rollup(weekly, WEEK, MONTH, ["user_id"], ["likes_tenths"])
    return stamp(monthly).select("ts", "user_id", tenths_to_double("likes_tenths").alias("likes"))


def daily_replies_received(spark: SparkSession, data_dir: str) -> DataFrame:
    comments, authors = _tables(spark, data_dir)
    received = replies_received(resolved_replies(comments, authors, DAY))
    return stamp(received).select("ts", "user_id", "replies")


def rolled_up_replies_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily replies received, summed into weeks ('7d') and whole-week 30-day windows ('30d')."""
    comments, authors = _tables(spark, data_dir)
    daily = replies_received(resolved_replies(comments, authors, DAY))
    weekly = rollup(daily, DAY, WEEK, ["user_id"], ["replies"])
    monthly = rollup(weekly, WEEK, MONTH, ["user_id"], ["replies"])
    parts = [stamp(df).select(F.lit(size).alias("size"), "ts", "user_id", "replies")
             for size, df in (("7d", weekly), ("30d", monthly))]
    return parts[0].unionByName(parts[1]).filter(F.col("replies") > 0)


def daily_likes_and_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = window_scores(*_tables(spark, data_dir), DAY)
    return stamp(scores).select("ts", "user_id", tenths_to_double("likes_tenths").alias("likes"), "replies")


def daily_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = with_rating(window_scores(*_tables(spark, data_dir), DAY))
    return stamp(scores).select("ts", "user_id", "rating")


# DuckDB statements of the same results over views named after the tables.
# ``{size}`` is the window of likes and of parent visibility, ``{liked}`` the
# rows likes come from and ``{credit}`` the per-user reply aggregate.

SCORES_SQL = """
WITH cand AS (
  SELECT comment_id, create_date AS t, max(user_id) AS u FROM article_comments GROUP BY 1, 2
  UNION ALL SELECT comment_id, -9223372036854775808 AS t, user_id AS u FROM comment_authors),
rep AS (
  SELECT create_date - create_date % {size} AS w, in_reply_to AS p, count(*) AS n
  FROM article_comments WHERE depth > 1 GROUP BY 1, 2),
res AS (
  SELECT w, p, n, u FROM (
    SELECT rep.w, rep.p, rep.n, cand.u,
           row_number() OVER (PARTITION BY rep.w, rep.p ORDER BY cand.t DESC, cand.u DESC) AS rk
    FROM rep JOIN cand ON cand.comment_id = rep.p AND cand.t < rep.w + {size}) WHERE rk = 1),
recv AS (SELECT w, u AS user_id, {credit} AS replies FROM res GROUP BY 1, 2),
likes AS (
  SELECT create_date - create_date % {size} AS w, user_id,
         sum(recommendations * CASE WHEN editors_selection THEN 11 ELSE 10 END) AS lt
  FROM article_comments WHERE {liked} GROUP BY 1, 2),
scores AS (
  SELECT coalesce(l.w, r.w) AS w, coalesce(l.user_id, r.user_id) AS user_id,
         coalesce(l.lt, 0) AS lt, coalesce(r.replies, 0) AS replies
  FROM likes l FULL OUTER JOIN recv r ON l.w = r.w AND l.user_id = r.user_id)
"""

_WIDE_TOP10 = ", ".join(
    f"coalesce(max(user_id) FILTER (WHERE rk = {i}), 0)::BIGINT AS user_{i}, "
    f"coalesce(max(rh) FILTER (WHERE rk = {i}), 0) / 100.0 AS rating_{i}" for i in range(1, 11))

RANK_SQL = """,
windows AS ({windows}),
ranked AS (
  SELECT w, user_id, 3 * lt + 70 * replies AS rh,
         row_number() OVER (PARTITION BY w ORDER BY 3 * lt + 70 * replies DESC, user_id) AS rk
  FROM windows)
SELECT (w * 1000)::BIGINT AS ts, """ + _WIDE_TOP10 + " FROM ranked WHERE rk <= 10 GROUP BY w"

_DAILY = SCORES_SQL.format(size=DAY, liked="true", credit="sum(n)")
_WEEKS = "SELECT w - w % 604800 AS w, user_id, sum(lt) AS lt, sum(replies) AS replies FROM scores GROUP BY 1, 2"
_MONTHS = ("SELECT (w + 604799) - (w + 604799) % 2592000 AS w, user_id, sum(lt) AS lt, sum(replies) AS replies "
           "FROM (" + _WEEKS + ") GROUP BY 1, 2")

DAILY_TOP_USERS_SQL = _DAILY + RANK_SQL.format(windows="SELECT * FROM scores")
DAILY_TOP_USERS_FIRST_PARENT_SQL = (SCORES_SQL.format(size=DAY, liked="true", credit="arg_min(n, p)")
                                    + RANK_SQL.format(windows="SELECT * FROM scores"))
WEEKLY_TOP_USERS_SQL = _DAILY + RANK_SQL.format(windows=_WEEKS)
THIRTY_DAY_TOP_USERS_SQL = _DAILY + RANK_SQL.format(windows=_MONTHS)


def single_window_top_users_sql(size: int, credit: str = "sum(n)") -> str:
    return SCORES_SQL.format(size=size, liked="depth = 1", credit=credit) + RANK_SQL.format(windows="SELECT * FROM scores")


DAILY_TOP_LEVEL_TOP_USERS_SQL = single_window_top_users_sql(DAY)
WEEKLY_TOP_LEVEL_TOP_USERS_SQL = single_window_top_users_sql(WEEK)
THIRTY_DAY_TOP_LEVEL_TOP_USERS_SQL = single_window_top_users_sql(MONTH)
DAILY_TOP_LEVEL_FIRST_PARENT_TOP_USERS_SQL = single_window_top_users_sql(DAY, "arg_min(n, p)")

WEIGHTED_LIKES_SQL = """
SELECT comment_id, user_id, recommendations::DOUBLE * CASE WHEN editors_selection THEN 1.1::DOUBLE ELSE 1::DOUBLE END AS likes
FROM article_comments
"""

DAILY_USER_LIKES_SQL = _DAILY + "SELECT (w * 1000)::BIGINT AS ts, user_id, lt / 10.0 AS likes FROM likes"
WEEKLY_USER_LIKES_SQL = (_DAILY + "SELECT ((w - w % 604800) * 1000)::BIGINT AS ts, user_id, sum(lt) / 10.0 AS likes "
                         "FROM likes GROUP BY 1, 2")
MONTHLY_USER_LIKES_SQL = (_DAILY + "SELECT (((w + 604799) - (w + 604799) % 2592000) * 1000)::BIGINT AS ts, user_id, "
                          "sum(lt) / 10.0 AS likes FROM (SELECT w - w % 604800 AS w, user_id, sum(lt) AS lt "
                          "FROM likes GROUP BY 1, 2) GROUP BY 1, 2")
DAILY_REPLIES_RECEIVED_SQL = _DAILY + "SELECT (w * 1000)::BIGINT AS ts, user_id, replies::BIGINT AS replies FROM recv"
ROLLED_UP_REPLIES_RECEIVED_SQL = (
    _DAILY + ", wk AS (SELECT w - w % 604800 AS w, user_id, sum(replies) AS replies FROM recv GROUP BY 1, 2) "
    "SELECT '7d' AS size, (w * 1000)::BIGINT AS ts, user_id, replies::BIGINT AS replies FROM wk WHERE replies > 0 "
    "UNION ALL SELECT '30d', (((w + 604799) - (w + 604799) % 2592000) * 1000)::BIGINT, user_id, sum(replies)::BIGINT "
    "FROM wk GROUP BY 1, 2, 3 HAVING sum(replies) > 0")
DAILY_LIKES_AND_REPLIES_SQL = (_DAILY + "SELECT (w * 1000)::BIGINT AS ts, user_id, lt / 10.0 AS likes, "
                               "replies::BIGINT AS replies FROM scores")
DAILY_USER_RATINGS_SQL = (_DAILY + "SELECT (w * 1000)::BIGINT AS ts, user_id, (3 * lt + 70 * replies) / 100.0 AS rating "
                          "FROM scores")
