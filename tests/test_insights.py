"""Audiences, reply delays and influence against exact plain Python over the same comments."""

import os
from collections import defaultdict

import pytest

from commentpulse.plans import audience, audits, bursts, delays, influence
from commentpulse.sources.current_table import last_arrivals
from commentpulse.sources.tables import COMMENT_COLUMNS, COMMENT_SCHEMA, article_comments, comment_authors
from fixture_tables import comment

DAY, SIZES = 86400, {"24h": 86400, "7d": 7 * 86400, "30d": 30 * 86400}


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    if not os.path.isdir(f"{data_root}/{request.param}"):
        pytest.skip("no such folder")
    return f"{data_root}/{request.param}"


def test_audiences_are_near_the_exact_numbers(spark, data_dir):
    people = defaultdict(set)
    for r in article_comments(spark, data_dir).select("create_date", "article_id", "user_id").collect():
        for size, seconds in SIZES.items():
            if r.article_id is not None:
                people[size, (r.create_date - r.create_date % seconds) * 1000, r.article_id].add(r.user_id)
    got = {(r.size, r.ts, r.article_id): r.commenters for r in audience.article_audience(spark, data_dir).collect()}
    assert set(got) == set(people) and max(map(len, people.values())) > 500
    assert all(abs(got[k] - len(v)) <= max(1, 0.05 * len(v)) for k, v in people.items())


def test_any_span_of_days(spark):
    rows = [(0, "a", 1), (DAY, "a", 1), (DAY + 5, "a", 2), (3 * DAY, "a", 3), (3 * DAY, None, 4), (DAY, "b", 1)]
    stored = audience.daily_audiences(spark.createDataFrame(rows, "create_date BIGINT, article_id STRING, user_id BIGINT"))
    span = lambda a, b: {r.article_id: r.commenters for r in audience.audience_between(stored, a, b).collect()}
    assert span(0, DAY) == {"a": 2, "b": 1} and span(DAY + 99, 9 * DAY) == {"a": 3, "b": 1} and span(2 * DAY, 2 * DAY) == {}


def test_delays_lie_at_their_ranks(spark, data_dir):
    current = {r.comment_id: r for r in last_arrivals(article_comments(spark, data_dir)).collect()}
    want = defaultdict(list)
    for r in current.values():
        parent = current.get(r.in_reply_to)
        if r.depth > 1 and parent is not None and parent is not r and parent.create_date <= r.create_date:
            for size, seconds in SIZES.items():
                want[size, (r.create_date - r.create_date % seconds) * 1000, r.section_name].append(r.create_date - parent.create_date)
    got = {(r.size, r.ts, r.section_name): r for r in delays.section_reply_delay(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, all_delays in want.items():
        n = len(all_delays)
        assert got[key].replies == n
        for value, share in ((got[key].median_delay, 0.5), (got[key].p95_delay, 0.95)):
            assert value in all_delays
            assert sum(d < value for d in all_delays) <= (share + 0.01) * n and sum(d <= value for d in all_delays) >= (share - 0.01) * n


def plain_influence(users, links, rounds=400):
    total, value = defaultdict(int), dict.fromkeys(users, 1.0)
    for (v, _), n in links.items():
        total[v] += n
    for _ in range(rounds):
        idle = sum(x for u, x in value.items() if u not in total) / len(users)
        new = dict.fromkeys(users, 0.15 + 0.85 * idle)
        for (v, u), n in links.items():
            new[u] += 0.85 * value[v] * n / total[v]
        value = new
    return value


def test_influence_equals_a_plain_solution(spark, data_dir):
    comments, authors = article_comments(spark, data_dir), comment_authors(spark, data_dir)
    parents = {(r.comment_id, r.in_reply_to, r.user_id, r.parent_user_id)
               for r in audits.parent_authors(comments, authors, extra=("user_id",)).collect()}
    answered = defaultdict(set)
    for comment_id, _, v, u in parents:
        if u is not None and u != v:
            answered[v, u].add(comment_id)
    links = {k: len(ids) for k, ids in answered.items()}
    users = {r.user_id for r in comments.select("user_id").union(authors.select("user_id")).collect()}
    want = plain_influence(users, links, 100)
    got = influence.user_influence(spark, data_dir).collect()
    assert len(got) == len(users)
    assert all(abs(r.influence - want[r.user_id]) <= 1e-3 * want[r.user_id] and r.influence >= 0.15 for r in got)
    assert sum(r.influence for r in got) == pytest.approx(len(users))
    assert {r.user_id: r.answered_by for r in got if r.answered_by} == {
        u: sum(1 for _, x in links if x == u) for u in {u for _, u in links}}


def test_influence_in_a_loop_and_without_answers(spark):
    users = spark.range(5).withColumnRenamed("id", "user_id")
    links = {(0, 1): 3, (1, 0): 1, (2, 0): 1, (2, 3): 4}
    table = spark.createDataFrame([(*k, n) for k, n in links.items()], "user_id BIGINT, answered BIGINT, n BIGINT")
    got = {r.user_id: r.influence for r in influence.influence(users, table).collect()}
    assert got == pytest.approx(plain_influence(range(5), links), rel=1e-3)
    assert {r.influence for r in influence.influence(users, table.limit(0)).collect()} == {1.0}


def test_planted_bursts(spark):
    """Made-up comments: a steady article, and one that has two busy hours after a quiet week."""
    at = [("steady", h, 6) for h in range(400)] + [("sudden", h, 1) for h in range(200)] + [("sudden", 200, 9), ("sudden", 201, 30), ("sudden", 203, 4)]
    rows = [comment(i, hour * 3600 + k, article, 1, 1, 0, 0, False) for i, (article, hour, k) in
            enumerate((a, h, k) for a, h, n in at for k in range(n))]
    found = bursts.bursts(spark.createDataFrame([tuple(r[c] for c in COMMENT_COLUMNS) for r in rows], COMMENT_SCHEMA)).collect()
    assert {(r.ts // 3_600_000, r.hours, r.comments, r.peak) for r in found if r.article_id == "sudden"} == {(200, 2, 39, 30)}
    assert {r.usual for r in found if r.article_id == "sudden"} == {1.0}
    assert max(r.ts for r in found if r.article_id == "steady") < 168 * 3_600_000
