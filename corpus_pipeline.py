"""From raw documents to packed training sequences.

Five stages, each over everything the one before kept: reject low-quality
documents, cut repeated line runs, keep one document of each near-duplicate
group, drop documents that quote benchmark items, and pack the rest.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.llm import contamination, packing, quality, repeated_lines, simhash
from commentpulse.sources.tables import landed

QUALITY_AT_LEAST = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    model = quality.fit_beside_held_out(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    # The score gets a name that no column has, so that all columns pass as they are.
    name = "score_" + "_".join(docs.columns)
    return quality.score(docs, model, name).filter(F.col(name) >= QUALITY_AT_LEAST).drop(name)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of line runs; those of which nothing is left go."""
    columns = docs.columns
    cut = repeated_lines.without_repeated_lines(docs)
    left = cut.filter("removed_lines = 0 or trim(text) != ''")
    if "n_chars" in columns:
        size = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return left.select(columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group, that with the smallest id; rows with equal id and text become one.

    Different texts under one id, or without an id, are told apart by their hash.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    name = "row_" + "_".join(docs.columns)
    kept = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text")).select(F.col("component_id").alias(name)).distinct()
    return docs.withColumn(name, row).join(kept, name, "left_semi").dropDuplicates([name]).select(docs.columns)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return contamination.without_quotes(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of full training length."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_quotes),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    import sys

    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
