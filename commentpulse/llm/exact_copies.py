"""Exact copies: a lasting index of text digests, to which new texts are added.

The index holds one row for each distinct text seen so far, bucketed and sorted by
the text's digest. A load of new documents is reduced to its distinct digests; those
that an anti-join with the index leaves over are new and are appended. The join
shuffles the load's digests only: neither texts nor the index move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.llm.frames import join_uneven, type_of, work_folder
from commentpulse.sources.bucketed import BucketedTable
from commentpulse.sources.tables import landed


def text_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, digest, copies)``: the SHA-256 of each text of ``docs (doc_id, text)``, in UTF-8.

    A null text counts as empty. Rows with equal id and text become one; ``copies``
    is their number. A null ``doc_id`` is an id like any other, smaller than all.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col("text").cast("binary"), F.lit(b"")), 256))
    return docs.select("doc_id", digest.alias("digest")).groupBy("doc_id", "digest").agg(F.count("*").alias("copies"))


class DigestIndex:
    """The index in ``folder``: the digest of each text, and the id of the document that keeps it.

    Name the same folder and number of buckets again to go on with an earlier index.
    """

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "bigint", buckets: int = 64):
        self.table = BucketedTable(spark, folder, f"digest BINARY, keep_id {id_type}", "digest", buckets)

    def new_texts(self, digests: DataFrame, load: str) -> DataFrame:
        """``(digest, keep_id)`` of the texts of ``digests (doc_id, digest)`` that no other load holds.

        Of equal texts the document with the largest id stays.
        """
        texts = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        return texts.join(self.table.read(without=load), "digest", "left_anti")

    def add(self, digests: DataFrame, load: str) -> None:
        """Append the new texts of ``digests`` as ``load``; texts known from earlier loads keep their document.

        Each load needs a name of its own. One that was broken off can be added again.
        """
        self.table.write(landed(self.new_texts(digests, load), "new-texts"), load)

    def members(self, digests: DataFrame) -> DataFrame:
        """``digests (doc_id, digest, copies)`` with ``keep_id``, ``kept`` and ``group_size``.

        ``group_size`` is the number of rows of ``digests`` with the text, each repeated
        row included; ``kept`` is true for the document that keeps it. Texts that were
        never added are left out.
        """
        sizes = digests.groupBy("digest").agg(F.sum("copies").alias("group_size"))
        texts = landed(sizes.join(self.table.read(), "digest"), "texts")
        found = join_uneven(digests, texts, "digest", "group_size")
        return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def exact_copies(docs: DataFrame, folder: str, newer_from=None, buckets: int = 64) -> DataFrame:
    """Which documents of ``docs (doc_id, text)`` repeat another's text: ``doc_id, digest, copies, keep_id, group_size, kept``.

    Of equal texts the document with the largest id stays. The documents enter a new
    index in ``folder``: those with an id of at least ``newer_from`` first, then the
    others, of which the index takes only texts it lacks. See :func:`text_digests` for
    nulls and repeated rows.
    """
    digests = landed(text_digests(docs), "digests")
    index = DigestIndex(docs.sparkSession, folder, type_of(docs, "doc_id"), buckets)
    newer = F.coalesce(F.col("doc_id") >= F.lit(newer_from), F.lit(False))
    if newer_from is not None:
        index.add(digests.filter(newer), "newer")
    index.add(digests.filter(~newer), "older")
    return index.members(digests)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one keeps its text and how many have it; the newer half is indexed first."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = exact_copies(docs, work_folder(spark, "digest-index"), middle, buckets)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
