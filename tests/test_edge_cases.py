"""Hand-worked edge cases: self-replies, repeated ids, late parents, type against depth, empty input."""

import pytest

from commentpulse.plans import articles, audits, histograms, users
from fixture_tables import comment, epoch, write_tables

# Made up for the tests; all on 2018-02-01 unless the time says otherwise.
ROWS = [
    comment(101, "2018-02-01 00:00:00", "X", 10, 1, 0, 5, False),
    comment(102, "2018-02-01 01:00:00", "X", 10, 2, 101, 0, False),              # replies to itself
    comment(103, "2018-02-01 02:00:00", "X", 11, 1, 0, 0, False),                # one id, three versions:
    comment(103, "2018-02-01 02:00:00", "X", 12, 1, 0, 0, False),                # same time, higher user wins
    comment(103, "2018-02-05 12:00:00", "X", 13, 1, 0, 0, False),                # created after the day
    comment(104, "2018-02-01 03:00:00", "X", 14, 2, 103, 0, False),
    comment(105, "2018-02-01 04:00:00", "Y", 15, 2, 106, 0, False),              # parent later, same day
    comment(106, "2018-02-01 05:00:00", "Y", 16, 1, 0, 0, False),
    comment(107, "2018-02-01 06:00:00", "Y", 17, 2, 108, 0, False),              # parent on a later day
    comment(108, "2018-02-02 10:00:00", "Y", 18, 1, 0, 0, False),
    comment(109, "2018-02-01 07:00:00", "Y", 19, 2, 101, 0, False, comment_type="comment"),  # type says direct
]


def ms(day):
    return epoch(f"{day} 00:00:00") * 1000


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")), ROWS)


def ranked_users(df):
    out = {}
    for r in df.collect():
        out[r.ts] = [(r[f"user_{i}"], r[f"rating_{i}"]) for i in range(1, 11) if (r[f"user_{i}"], r[f"rating_{i}"]) != (0, 0.0)]
    return out


def test_top_users_with_self_replies_versions_and_late_parents(spark, edge):
    assert ranked_users(users.top_users_24h(spark, edge)) == {
        ms("2018-02-01"): [(10, 2.9), (12, 0.7), (16, 0.7), (11, 0.0), (14, 0.0), (15, 0.0), (17, 0.0), (19, 0.0)],
        ms("2018-02-02"): [(18, 0.0)],
        ms("2018-02-05"): [(13, 0.0)],
    }


def test_type_decides_direct_comments(spark, edge):
    from commentpulse.operators.histogram import SLOT_COLUMNS
    got = {r.ts: {c: r[c] for c in SLOT_COLUMNS if r[c]} for r in histograms.comment_histogram_24h(spark, edge).collect()}
    assert got == {ms("2018-02-01"): {"count_h00": 1.0, "count_h02": 2.0, "count_h04": 1.0, "count_h06": 1.0},
                   ms("2018-02-02"): {"count_h10": 1.0}, ms("2018-02-05"): {"count_h12": 1.0}}


def test_parent_authors_and_unresolved(spark, edge):
    got = {r.comment_id: r.parent_user_id for r in audits.reply_parent_authors(spark, edge).collect()}
    assert got == {102: 10, 104: 12, 105: 16, 107: None, 109: 10}
    assert [(r.comment_id, r.reason) for r in audits.unresolved_parents(spark, edge).collect()] == [(107, "later")]


def test_empty_tables_give_empty_results(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [])
    for q in (articles.top_articles_1h, articles.top_articles_7d, histograms.comment_histogram_30d,
              users.top_users_24h, users.top_users_30d, users.top_users_7d_top_level, audits.late_comment_audit,
              audits.reply_parent_authors):
        assert q(spark, folder).count() == 0, q.__name__
