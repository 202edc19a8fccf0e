"""Threads, drop causes, current comments and late changes against plain Python. All comments and messages are made up."""

import json
from collections import defaultdict

import pytest

from commentpulse.plans.late_changes import late_changes
from commentpulse.plans.threads import discussion_threads
from commentpulse.sources import current_table
from commentpulse.sources.tables import COMMENT_COLUMNS, COMMENT_SCHEMA, article_comments
from fixture_tables import GOLDEN, comment, epoch


def table(spark, comments):
    return spark.createDataFrame([tuple(c[k] for k in COMMENT_COLUMNS) for c in comments], COMMENT_SCHEMA)


def plain_threads(rows):
    above = {}

    def top(x):
        while above.setdefault(x, x) != x:
            x = above[x]
        return x

    for r in rows:
        a, b = top(r.comment_id), top(r.comment_id)
        if r.depth is not None and r.depth > 1 and r.in_reply_to:
            b = top(r.in_reply_to)
        above[max(a, b)] = min(a, b)
    threads = defaultdict(list)
    for r in rows:
        threads[top(r.comment_id)].append(r)
    return {(t, len({r.comment_id for r in own}), len({r.user_id for r in own}), min(r.create_date for r in own),
             max(r.create_date for r in own)) for t, own in threads.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_threads_equal_a_plain_union(spark, data_root, name):
    try:
        comments = article_comments(spark, f"{data_root}/{name}")
    except Exception:
        pytest.skip(f"no folder {name}")
    assert {tuple(r) for r in discussion_threads(comments).collect()} == plain_threads(comments.collect())


def test_loops_chains_and_unknown_parents_are_threads(spark):
    reply = lambda i, to, depth=2: comment(i, 1000 + i, "A", i % 3, depth, to, 0, False)
    rows = table(spark, [reply(10, 10), reply(20, 21), reply(21, 20), reply(30, 5), reply(31, 30), reply(40, 0), reply(41, 40, depth=1),
                         *(reply(i + 1, i) for i in range(100, 160)), reply(30, 5)])
    got = {tuple(r) for r in discussion_threads(rows).collect()}
    assert got == plain_threads(rows.collect())
    assert {t: n for t, n, *_ in got} == {10: 1, 20: 2, 5: 2, 40: 1, 41: 1, 100: 60}


def test_current_comments_are_the_last_arrivals(spark, data_root, scratch):
    comments = article_comments(spark, f"{data_root}/sf0.001").select(*COMMENT_COLUMNS)
    lowest_null = lambda r: [(v is not None, v if v is not None else 0) for v in (r.received_at, *r)]
    want = {}
    for r in comments.collect():
        if r.comment_id not in want or lowest_null(r) > lowest_null(want[r.comment_id]):
            want[r.comment_id] = r
    parts = comments.randomSplit([1.0, 1.0, 1.0], seed=4)
    for run in ("once", "replayed"):
        for i, part in enumerate(parts):
            current_table.add_arrivals(f"{scratch}/arrivals", part, i)
        got = current_table.write_current(spark, f"{scratch}/arrivals", f"{scratch}/{run}").collect()
        assert len(got) == len(want) and set(got) == set(want.values())


def test_late_changes_name_the_entries_a_late_comment_changes(spark):
    assert late_changes(table(spark, GOLDEN), None).count() == 0
    # Arrives two hours late: after its hour has closed, within its day.
    late = comment(99, "2018-01-01 00:45:00", "Z", 9, 1, 0, 0, False, received_at=epoch("2018-01-01 02:30:00"))
    got = late_changes(table(spark, [*GOLDEN, late]), None).collect()
    assert {r.result for r in got} <= {"topArticles1h", "topArticles24h", "topArticles7d"}
    assert all(r.item != r.item_in_order or r.value != r.value_in_order for r in got)
    later = comment(98, "2018-01-01 12:00:00", "A", 9, 1, 0, 0, False, received_at=epoch("2018-01-03 02:30:00"))
    got = {(r.result, r.position, r.value, r.value_in_order) for r in late_changes(table(spark, [*GOLDEN, later]), None).collect()}
    assert ("commentsCount24h", 7, 1.0, 0.0) in got
    assert ("topArticles24h", 1, 8.0, 7.0) in got
