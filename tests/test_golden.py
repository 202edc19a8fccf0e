"""Hand-worked results on the fourteen-comment fixture."""

import pytest

from commentpulse.plans import articles, histograms, users
from fixture_tables import GOLDEN, epoch, write_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), GOLDEN)


def ms(day: str, hour: int = 0) -> int:
    return epoch(f"{day} {hour:02d}:00:00") * 1000


def ranked(df, item, value, k):
    out = {}
    for r in df.collect():
        entries = [(r[f"{item}{i}"], r[f"{value}{i}"]) for i in range(1, k + 1)]
        out[r.ts] = [(a, b) for a, b in entries if not (b == 0 and a in ("", 0))]
    return out


def test_top_articles_hourly(spark, golden):
    got = ranked(articles.top_articles_1h(spark, golden), "artID_", "nCmnt_", 3)
    assert got == {
        ms("2018-01-01", 0): [("A", 2), ("B", 1), ("C", 1)],
        ms("2018-01-01", 1): [("A", 3)],
        ms("2018-01-01", 2): [("B", 1)],
        ms("2018-01-01", 3): [("A", 1)],
        ms("2018-01-01", 4): [("A", 1)],
        ms("2018-01-02", 12): [("B", 1)],
        ms("2018-01-18", 23): [("E", 1)],
        ms("2018-01-19", 0): [("E", 1)],
    }


def test_top_articles_daily_and_weekly(spark, golden):
    assert ranked(articles.top_articles_24h(spark, golden), "artID_", "nCmnt_", 3) == {
        ms("2018-01-01"): [("A", 7), ("B", 2), ("C", 1)], ms("2018-01-02"): [("B", 1)],
        ms("2018-01-18"): [("E", 1)], ms("2018-01-19"): [("E", 1)]}
    assert ranked(articles.top_articles_7d(spark, golden), "artID_", "nCmnt_", 3) == {
        ms("2017-12-28"): [("A", 7), ("B", 3), ("C", 1)], ms("2018-01-18"): [("E", 2)]}


def test_padding_is_empty_and_zero(spark, golden):
    row = [r for r in articles.top_articles_1h(spark, golden).collect() if r.ts == ms("2018-01-01", 1)][0]
    assert (row.artID_2, row.nCmnt_2, row.artID_3, row.nCmnt_3) == ("", 0, "", 0)


def slots(df):
    from commentpulse.operators.histogram import SLOT_COLUMNS
    return {r.ts: {c: r[c] for c in SLOT_COLUMNS if r[c]} for r in df.collect()}


def test_histograms_multi_window(spark, golden):
    assert slots(histograms.comment_histogram_24h(spark, golden)) == {
        ms("2018-01-01"): {"count_h00": 5.0, "count_h02": 1.0}, ms("2018-01-18"): {"count_h22": 1.0},
        ms("2018-01-19"): {"count_h00": 1.0}}
    weekly = {ms("2018-01-01"): {"count_h00": 5.0, "count_h02": 1.0},
              ms("2018-01-18"): {"count_h00": 1.0, "count_h22": 1.0}}
    assert slots(histograms.comment_histogram_7d(spark, golden)) == weekly
    assert slots(histograms.comment_histogram_30d(spark, golden)) == weekly


def test_histograms_single_window(spark, golden):
    assert slots(histograms.comment_histogram_7d_exact(spark, golden)) == {
        ms("2017-12-28"): {"count_h00": 5.0, "count_h02": 1.0},
        ms("2018-01-18"): {"count_h00": 1.0, "count_h22": 1.0}}
    assert slots(histograms.comment_histogram_30d_exact(spark, golden)) == {
        ms("2017-12-20"): {"count_h00": 5.0, "count_h02": 1.0, "count_h22": 1.0},
        ms("2018-01-19"): {"count_h00": 1.0}}


def users_of(df):
    return ranked(df, "user_", "rating_", 10)


def test_top_users_multi_window(spark, golden):
    day1 = [(2, 8.8), (1, 6.9), (4, 0.3), (3, 0.0), (5, 0.0)]
    assert users_of(users.top_users_24h(spark, golden)) == {
        ms("2018-01-01"): day1, ms("2018-01-02"): [(2, 0.7), (5, 0.0)],
        ms("2018-01-18"): [(1, 3.0)], ms("2018-01-19"): [(2, 3.3)]}
    first = users_of(users.top_users_24h_first_parent(spark, golden))
    assert first[ms("2018-01-01")] == [(2, 8.8), (1, 6.2), (4, 0.3), (3, 0.0), (5, 0.0)]
    assert users_of(users.top_users_7d(spark, golden)) == {
        ms("2017-12-28"): [(2, 9.5), (1, 6.9), (4, 0.3), (3, 0.0), (5, 0.0)],
        ms("2018-01-18"): [(2, 3.3), (1, 3.0)]}
    assert users_of(users.top_users_30d(spark, golden)) == {
        ms("2017-12-20"): [(2, 9.5), (1, 6.9), (4, 0.3), (3, 0.0), (5, 0.0)],
        ms("2018-01-19"): [(2, 3.3), (1, 3.0)]}


def test_top_users_single_window(spark, golden):
    assert users_of(users.top_users_24h_top_level(spark, golden)) == {
        ms("2018-01-01"): [(1, 6.9), (2, 2.8), (4, 0.3), (3, 0.0)], ms("2018-01-02"): [(2, 0.7)],
        ms("2018-01-18"): [(1, 3.0)], ms("2018-01-19"): [(2, 3.3)]}
    assert users_of(users.top_users_24h_top_level_first_parent(spark, golden))[ms("2018-01-01")] == [
        (1, 6.2), (2, 2.8), (4, 0.3), (3, 0.0)]
    assert users_of(users.top_users_7d_top_level(spark, golden)) == {
        ms("2017-12-28"): [(1, 6.9), (2, 3.5), (4, 0.3), (3, 0.0)], ms("2018-01-18"): [(2, 3.3), (1, 3.0)]}
    assert users_of(users.top_users_30d_top_level(spark, golden)) == {
        ms("2017-12-20"): [(1, 9.9), (2, 3.5), (4, 0.3), (3, 0.0)], ms("2018-01-19"): [(2, 3.3)]}


def test_equal_ratings_compare_equal(spark, golden):
    from commentpulse.plans.users import daily_user_ratings
    ratings = {(r.ts, r.user_id): r.rating for r in daily_user_ratings(spark, golden).collect()}
    assert ratings[(ms("2018-01-01"), 1)] == 6.9
    assert 0.3 * 7 != 0.7 * 3
