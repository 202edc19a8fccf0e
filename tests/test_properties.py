"""Random small comment tables: queries agree with their DuckDB statements."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from commentpulse.plans import articles, histograms, users
from fixture_tables import comment, write_tables
from oracle import assert_same, duckdb_frame

# Made-up comments around a 30-day boundary that falls inside a week (2018-01-19).
BASE = 1516320000 - 20 * 86400

rows = st.lists(st.builds(
    lambda cid, dt, art, user, depth, parent, rec, pick, ctype: {
        **comment(cid, BASE + dt, art, user, depth, parent, rec, pick), "comment_type": ctype},
    st.integers(1, 25), st.integers(0, 40 * 86400), st.sampled_from(["a", "b", "c", "B", " a", None]),
    st.integers(1, 6), st.sampled_from([1, 1, 2, 3]), st.sampled_from([0, 1, 2, 3, 5, 8, 13, 999]),
    st.integers(0, 20), st.booleans(), st.sampled_from(["comment", "userReply", None, "Comment"])),
    min_size=1, max_size=40)
authors = st.lists(st.tuples(st.integers(1, 30), st.integers(1, 6)), max_size=8, unique_by=lambda t: t[0])

CHECKS = [(users.top_users_24h, users.DAILY_TOP_USERS_SQL), (users.top_users_30d, users.THIRTY_DAY_TOP_USERS_SQL),
          (users.top_users_7d_top_level, users.WEEKLY_TOP_LEVEL_TOP_USERS_SQL),
          (articles.top_articles_7d, articles.WEEKLY_TOP_ARTICLES_SQL),
          (histograms.comment_histogram_30d, histograms.THIRTY_DAY_MERGED_HISTOGRAM_SQL)]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, authors)
def test_random_tables_match_duckdb(spark, comments, snapshot):
    folder = write_tables(spark, tempfile.mkdtemp(prefix="commentpulse-prop-"), comments, snapshot)
    for query, sql in CHECKS:
        assert_same(query(spark, folder), duckdb_frame(folder, sql))
