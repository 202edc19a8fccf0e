"""Line de-duplication: runs of lines that stand elsewhere before are cut out.

The lines of all documents form one sequence of line ids. Prefix doubling sorts
its suffixes: with every round, ranks that order them by ``n`` lines are paired
into ranks that order them by ``2 n``. Suffixes of equal rank lie side by side in
the suffix array and have that many lines in common, so each rank that occurs
twice names an interval of a known common prefix. Ranks that occur once can't be
part of a longer repetition and are dropped, which leaves less to sort in every
round.

A run is cut out if it has at least ``min_words`` words and an earlier copy that it
doesn't overlap, so that the earliest copy stays whole. It is
enough to look at the shortest such run that begins, and the shortest that ends,
at each line: together they cover every longer one. Their length is bounded by
``min_words``, and so is the number of rounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.llm.frames import join_uneven
from commentpulse.sources.tables import landed

MIN_WORDS = 50
PLACE = ["doc_id", "row_key", "at"]


def _lines(min_words: int):
    """Lines with words of each text: their places, ids, and the shortest runs that begin and end there."""
    def split(batches):
        for batch in batches:
            owner, line, at, ids, ahead, back = [], [], [], [], [], []
            for i, text in enumerate(batch.column(2)):
                words = [(j, x, len(x.split())) for j, x in enumerate((text.as_py() or b"").split(b"\n"))]
                words = [w for w in words if w[2]]
                upto = np.cumsum([0, *(n for _, _, n in words)])
                first, last = np.arange(len(words)), len(words)
                # Lines needed from here on, and lines needed up to here; 0 if there are too few words.
                end = np.searchsorted(upto, upto[:-1] + min_words)
                begin = np.searchsorted(upto, upto[1:] - min_words, "right") - 1
                ahead.append(np.where(end <= last, end - first, 0))
                back.append(np.where(begin >= 0, first - begin + 1, 0))
                owner += [i] * len(words)
                line += [j for j, _, _ in words]
                ids += [xxhash.xxh3_128_digest(x) for _, x, _ in words]
                at.append(first)
            whole = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int32))
            owner = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), batch.column(1).take(owner), whole(at), pa.array(line, pa.int32()),
                 pa.array(ids, pa.binary()), whole(ahead), whole(back)],
                [*PLACE, "line", "id", "ahead", "back"])

    return split


def _ranked(rows: DataFrame, by: list[str]) -> DataFrame:
    """``rows`` whose ``by`` occurs more than once, with their ``rank`` in its order."""
    shared = rows.groupBy(*by).agg(F.count("*").alias("n")).filter("n > 1").orderBy(*by)
    ranks = shared.select(*by, F.monotonically_increasing_id().alias("rank"))
    return landed(rows.join(ranks, by).drop(*by).dropDuplicates(PLACE), "suffix-ranks")  # repeated rows count once


def _paired(rows: DataFrame, ranks: DataFrame, distance) -> DataFrame:
    """``rows`` (with ``rank``) as ``a`` and ``b``: their rank and that of the suffix ``distance`` lines on."""
    later = ranks.select("doc_id", "row_key", F.col("at").alias("next"), F.col("rank").alias("b"))
    return rows.withColumnRenamed("rank", "a").withColumn("next", F.col("at") + distance).join(
        later, ["doc_id", "row_key", "next"]).drop("next")


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines ``(doc_id, row_key, line)`` of ``docs (doc_id, row_key, text)`` that belong to later copies of a run."""
    places = docs.schema["doc_id"].dataType.simpleString()
    lines = docs.select("doc_id", "row_key", F.col("text").cast("binary")).mapInArrow(
        _lines(min_words), f"doc_id {places}, row_key long, at int, line int, id binary, ahead int, back int")
    first = _ranked(lines, ["id"])
    runs = landed(first.select("doc_id", "row_key", F.explode(F.array(
        F.struct("at", F.col("ahead").alias("n")),
        F.struct((F.col("at") - F.col("back") + 1).alias("at"), F.col("back").alias("n")))).alias("run"))
        .select("doc_id", "row_key", "run.*").filter("n > 0").distinct(), "line-runs")
    ranks, size, cut = first.select(*PLACE, "rank"), 1, None
    longest = runs.agg(F.max("n")).first()[0] or 0
    while size <= longest:
        # Two overlapping halves of known rank tell whether runs of up to 2 * size lines are equal.
        mine = runs.filter((F.col("n") >= size) & (F.col("n") < 2 * size)).join(ranks, PLACE)
        named = landed(_paired(mine, ranks, F.col("n") - size), "run-names")
        earliest = landed(named.groupBy("n", "a", "b").agg(F.min(F.struct(*PLACE)).alias("kept"), F.count("*").alias("copies"))
                          .filter("copies > 1"), "earliest-runs")
        in_kept = "doc_id = kept.doc_id and row_key = kept.row_key and at < kept.at + n"
        found = join_uneven(named, earliest, ["n", "a", "b"], "copies").filter(f"not ({in_kept})").select(*PLACE, "n")
        cut = found if cut is None else cut.unionByName(found)
        if 2 * size <= longest:
            ranks = _ranked(_paired(ranks, ranks, F.lit(size)), ["a", "b"])
        size *= 2
    if cut is None:
        return first.select("doc_id", "row_key", "line").limit(0)
    covered = cut.select("doc_id", "row_key", F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("at")).distinct()
    return covered.join(first.select(*PLACE, "line"), PLACE).select("doc_id", "row_key", "line")


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs cut out of ``text``, and ``removed_lines``, their number.

    The earliest copy, by ``doc_id``, stays; lines without words are neither
    counted nor cut. All other columns are kept. Null texts stay null. Rows with
    a null ``doc_id`` are left as they are, and rows that repeat both id and text
    count as one document and are changed alike. A column ``removed_lines`` that
    exists already is replaced.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    # The other columns travel in a struct, whatever their names.
    keyed = docs.select("doc_id", "text", F.struct(*columns).alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    rows = keyed.filter("doc_id is not null and text is not null").select("doc_id", "row_key", "text")
    cuts = later_copies(rows, min_words).groupBy("doc_id", "row_key").agg(F.collect_set("line").alias("cut"))
    lines = F.transform(F.split("text", "\n", -1), lambda x, i: F.struct(i.alias("i"), x.alias("x")))
    kept = F.filter(lines, lambda s: ~F.array_contains("cut", s.i))
    whole = F.col("cut").isNull()
    text = F.when(whole, F.col("text")).otherwise(F.array_join(F.transform(kept, lambda s: s.x), "\n"))
    return keyed.join(cuts, ["doc_id", "row_key"], "left").select(
        *(text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in columns),
        F.when(whole, 0).otherwise(F.size("cut")).alias("removed_lines"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the line runs that an earlier one, or they themselves, had before."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs)
