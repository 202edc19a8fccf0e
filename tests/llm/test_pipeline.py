from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_decide(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("score", F.lit("own"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, data_dir).cache()
        assert docs.columns == columns, name
        assert before * 0.5 < docs.count() < before, name
    assert docs.select("doc_id").distinct().count() == docs.count()
    assert docs.filter("n_chars != length(text)").count() == 0


def test_odd_tables(spark, data_root):
    import os
    odd = f"{data_root}/odd"
    data_dir = odd if os.path.isdir(odd) else f"{data_root}/sf0.001"
    sequences = corpus_pipeline.run(spark, data_dir)
    assert sequences.filter("n_tokens > 2048").count() == 0 and sequences.count() > 0


def test_no_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
        assert docs.count() == 0


def test_near_duplicates_that_share_an_id(spark):
    a, b = "one text about a river and its long way to the sea", "quite another text that nobody else has written so far"
    rows = [(3, a), (5, a), (5, b), (5, b), (None, b + " indeed"), (None, a), (7, None)]
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, "doc_id long, text string")
        kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
        assert sorted((r.text or "") for r in kept.collect()) == sorted(["", a, b, b + " indeed"])
