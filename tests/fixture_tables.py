"""Small comment tables built by the tests, written as Parquet table folders."""

from __future__ import annotations

import calendar
from datetime import datetime, timezone

from commentpulse.sources.tables import COMMENT_COLUMNS, COMMENT_SCHEMA


def epoch(text: str) -> int:
    return calendar.timegm(datetime.strptime(text, "%Y-%m-%d %H:%M:%S").timetuple())


def comment(comment_id, time, article_id, user_id, depth, in_reply_to, recommendations, editors_selection,
            comment_type=None, section_name="World", received_at=None):
    t = epoch(time) if isinstance(time, str) else time
    return {
        "comment_id": comment_id, "article_id": article_id, "user_id": user_id, "create_date": t,
        "approve_date": t + 60, "comment_type": comment_type or ("comment" if depth == 1 else "userReply"),
        "depth": depth, "in_reply_to": in_reply_to, "recommendations": recommendations,
        "editors_selection": editors_selection, "article_word_count": 800, "section_name": section_name,
        "user_display_name": f"u{user_id}", "user_location": None, "parent_user_display_name": None,
        "received_at": datetime.fromtimestamp(received_at if received_at is not None else t + 5, timezone.utc),
    }


# Fourteen comments, made up for the tests, covering window edges, ties, the editors' bonus, replies to
# earlier days, an orphan reply and a week that straddles a 30-day boundary.
GOLDEN = [
    comment(1, "2018-01-01 00:10:00", "A", 1, 1, 0, 10, True),
    comment(2, "2018-01-01 00:20:00", "A", 1, 1, 0, 5, False),
    comment(3, "2018-01-01 00:30:00", "B", 2, 1, 0, 7, False),
    comment(4, "2018-01-01 00:40:00", "C", 3, 1, 0, 0, False),
    comment(5, "2018-01-01 00:59:59", "D", 4, 1, 0, 0, False),
    comment(6, "2018-01-01 01:00:00", "A", 2, 2, 1, 20, False),
    comment(7, "2018-01-01 01:30:00", "A", 3, 2, 1, 0, False),
    comment(8, "2018-01-01 01:59:59", "A", 3, 2, 2, 0, False),
    comment(9, "2018-01-01 02:00:00", "B", 4, 1, 0, 1, False),
    comment(10, "2018-01-01 03:00:00", "A", 4, 3, 6, 0, False),
    comment(11, "2018-01-01 04:00:00", "A", 5, 2, 999, 0, False),
    comment(12, "2018-01-02 12:00:00", "B", 5, 2, 3, 0, False),
    comment(13, "2018-01-18 23:59:59", "E", 1, 1, 0, 10, False),
    comment(14, "2018-01-19 00:00:00", "E", 2, 1, 0, 10, True),
]


def write_tables(spark, folder: str, comments: list[dict], authors: list[tuple[int, int]] = ()) -> str:
    rows = [tuple(c[k] for k in COMMENT_COLUMNS) for c in comments]
    spark.createDataFrame(rows, COMMENT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/article_comments.parquet")
    spark.createDataFrame(list(authors), "comment_id BIGINT, user_id BIGINT").coalesce(1).write.mode(
        "overwrite").parquet(f"{folder}/comment_authors.parquet")
    return folder
