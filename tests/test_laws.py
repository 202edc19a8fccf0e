"""Laws the results obey whatever the data."""

from pyspark.sql import functions as F

from commentpulse.operators.histogram import SLOT_COLUMNS
from commentpulse.plans import articles, audits, histograms, users
from commentpulse.sources.tables import article_comments


def test_slots_sum_to_direct_comments(spark, data_root):
    d = f"{data_root}/sf0.001"
    hist = histograms.comment_histogram_24h(spark, d)
    total = hist.select(sum(F.col(c) for c in SLOT_COLUMNS).alias("t")).agg(F.sum("t")).collect()[0][0]
    direct = audits.direct_comment_rows(spark, d).count()
    assert total == direct


def test_rollups_equal_direct_counts(spark, data_root):
    d = f"{data_root}/sf0.001"
    rolled = articles.rolled_up_article_counts(spark, d)
    c = article_comments(spark, d).filter(F.col("article_id").isNotNull())
    for size, secs in (("24h", 86400), ("7d", 604800)):
        direct = (c.groupBy((F.col("create_date") - F.pmod("create_date", F.lit(secs))).alias("w"), "article_id")
                   .count().select((F.col("w") * 1000).alias("ts"), "article_id", F.col("count").alias("n")))
        got = rolled.filter(F.col("size") == size).drop("size")
        assert sorted(got.collect()) == sorted(direct.collect())


def test_window_counts_sum_to_rows(spark, data_root):
    d = f"{data_root}/sf0.001"
    n = articles.hourly_article_counts(spark, d).agg(F.sum("n")).collect()[0][0]
    assert n == article_comments(spark, d).filter(F.col("article_id").isNotNull()).count()


def test_depth_filters_split_the_rows(spark, data_root):
    d = f"{data_root}/odd"
    top, rep = audits.top_level_rows(spark, d).count(), audits.reply_rows(spark, d).count()
    assert top + rep == article_comments(spark, d).filter(F.col("depth") >= 1).count()


def test_section_merge_equals_plain_top_k_when_sections_are_unique(spark, data_root, scratch):
    # Each article keeps one of its sections, which makes the law apply to the given comments.
    rows = article_comments(spark, f"{data_root}/sf0.001")
    one = rows.groupBy("article_id").agg(F.min("section_name").alias("section_name"))
    rows.drop("section_name").join(one, "article_id").write.parquet(f"{scratch}/article_comments.parquet")
    d = scratch
    merged = articles.merged_section_top_articles(spark, d)
    plain = articles.daily_top_articles(spark, d)
    assert plain.count() > 0
    assert sorted(merged.drop("section_name").collect()) == sorted(plain.collect())


def test_results_do_not_depend_on_partitioning(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    for t in ("article_comments", "comment_authors"):
        (spark.read.parquet(f"{d}/{t}.parquet").repartition(7).sortWithinPartitions(F.rand(3))
              .write.parquet(f"{scratch}/{t}.parquet"))
    for q in (users.top_users_24h, users.top_users_30d, articles.top_articles_1h, histograms.comment_histogram_30d):
        assert sorted(q(spark, d).collect()) == sorted(q(spark, scratch).collect())


def test_weighted_likes_never_below_recommendations(spark, data_root):
    from commentpulse.functions.scoring import likes_tenths, tenths_to_double
    rows = article_comments(spark, f"{data_root}/odd").select(
        "recommendations", tenths_to_double(likes_tenths()).alias("likes"))
    assert rows.filter((F.col("recommendations") >= 0) & (F.col("likes") < F.col("recommendations"))).count() == 0
    assert rows.filter((F.col("recommendations") == 0) & (F.col("likes") != 0.0)).count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark, data_root):
    d = f"{data_root}/sf0.001"
    queries = (users.top_users_24h, histograms.comment_histogram_30d, articles.top_articles_7d)

    def run():
        out = [sorted(q(spark, d).collect()) for q in queries]
        slots = histograms.comment_time_slots(spark, d).select("comment_id", F.unix_micros("event_time"), "slot")
        return out + [sorted(slots.collect())]

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = run()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
