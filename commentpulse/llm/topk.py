"""Exact top-k search by inner product, through histograms of all scores.

Every vector is scored against a block of queries. Instead of moving scores,
tasks count them in bins; the sums tell in which bin each query's k-th best score
lies, and that bin is divided again until it holds one value. A last pass returns
what reaches the k-th score, with ties decided by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentpulse.sources.tables import landed

QUERY_BLOCK = 2048  # queries scored together; bounds what is sent to the tasks
BINS = 2048
CHUNK = 2048  # vectors scored at once in a task


def _matrix(column, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled up with zeros."""
    offsets = column.offsets.to_numpy()
    sizes = np.diff(offsets)
    out = np.zeros((len(column), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]]
    return out


class QueryBlock:
    """Some queries, and the range of scores in which the k-th best of each lies."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.low = np.full(len(ids), np.iinfo(np.int64).min)
        self.span = np.ones(len(ids), np.int64)
        self.left = np.full(len(ids), k)  # still to be found below the range

    def scores(self, batches):
        """(ids, scores by query, whether a score counts) for a few vectors at a time."""
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1), self.vectors.shape[1])
            own = np.pad(self.vectors, ((0, 0), (0, vectors.shape[1] - self.vectors.shape[1])))
            largest = int(np.abs(vectors).max(initial=0)) * int(np.abs(own).max(initial=0)) * vectors.shape[1]
            kind = np.float64 if largest < 2**53 else np.int64  # floats are exact up to there, and faster
            own = own.T.astype(kind)
            for at in range(0, len(ids), CHUNK):
                some = ids[at:at + CHUNK]
                yield some, (vectors[at:at + CHUNK].astype(kind) @ own).astype(np.int64), some[:, None] != self.ids


def _extremes(vectors: DataFrame, block: QueryBlock):
    """Smallest and largest score of each query, and the number of its candidates."""
    def measure(batches):
        n = len(block.ids)
        low, high, count = np.full(n, 2**62), np.full(n, -2**62), np.zeros(n, np.int64)
        for _, scores, counts in block.scores(batches):
            low = np.minimum(low, np.where(counts, scores, 2**62).min(axis=0))
            high = np.maximum(high, np.where(counts, scores, -2**62).max(axis=0))
            count += counts.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.arange(n), low, high, count)], ["q", "low", "high", "n"])

    return vectors.mapInArrow(measure, "q long, low long, high long, n long").groupBy("q").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")).orderBy("q").toPandas()


def _kth_bins(vectors: DataFrame, block: QueryBlock):
    """For each query the bin of its range that holds the k-th best score, and how many lie in bins above."""
    def count(batches):
        n = len(block.ids)
        total, width = np.zeros(n * BINS, np.int64), -(-block.span // BINS)
        for _, scores, counts in block.scores(batches):
            above = scores - block.low
            inside = counts & (above >= 0) & (above < block.span)
            total += np.bincount((above // width + np.arange(n) * BINS)[inside], minlength=n * BINS)
        total = total.reshape(n, BINS)
        above = total[:, ::-1].cumsum(axis=1)[:, ::-1] - total
        # A bin below a task's own k-th best score can't hold the k-th best of all.
        q, b = np.nonzero((total > 0) & (above < block.k))
        yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(b), pa.array(total[q, b])], ["q", "bin", "n"])

    sums = vectors.mapInArrow(count, "q long, bin long, n long").groupBy("q", "bin").agg(F.sum("n").alias("n"))
    left = F.broadcast(vectors.sparkSession.createDataFrame(
        pa.table({"q": np.arange(len(block.ids)), "left": block.left})))  # one row per query of the block
    downwards = Window.partitionBy("q").orderBy(F.desc("bin"))
    reached = sums.withColumn("upto", F.sum("n").over(downwards)).join(left, "q").filter(F.col("upto") >= F.col("left"))
    return reached.groupBy("q").agg(F.max("bin").alias("bin"), F.max_by(F.col("upto") - F.col("n"), "bin").alias("above")).orderBy("q").toPandas()


def _reaching(vectors: DataFrame, block: QueryBlock) -> DataFrame:
    """All candidates above each query's k-th score, and enough of those at it."""
    def select(batches):
        for ids, scores, counts in block.scores(batches):
            q, row = np.nonzero((counts & (scores >= block.low)).T)
            found = scores[row, q]
            order = np.lexsort((ids[row], -found, q))
            q, row, found = q[order], row[order], found[order]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            q, row, found = (x[place < block.k] for x in (q, row, found))  # of equal scores the smallest ids stay
            yield pa.RecordBatch.from_arrays([pa.array(block.ids[q]), pa.array(ids[row]), pa.array(found)],
                                             ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (vectors.mapInArrow(select, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= block.k)
            .select("query_id", "rank", "vec_id", "score"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` best of ``vectors`` for each query: ``query_id, rank, vec_id, score``.

    Both tables hold ``(vec_id BIGINT, vector ARRAY<BIGINT>)``. The score is the
    inner product, which must fit in 64 bits; a shorter vector counts as filled
    up with zeros. Rows with the query's own id are no candidates of it; ties go
    to the smaller id. Rows with a null id, vector or component take no part. A
    query id that is repeated is answered once.
    """
    spark = vectors.sparkSession
    sound = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    vectors = landed(vectors.select("vec_id", "vector").filter(sound), "vectors")
    queries = landed(queries.select("vec_id", "vector").filter(sound).groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    blocks = queries.count() // query_block + 1
    out = None
    for number in range(blocks):
        mine = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).orderBy("vec_id").toArrow().combine_chunks()
        if not mine.num_rows:
            continue
        column = mine["vector"].chunk(0)
        block = QueryBlock(mine["vec_id"].to_numpy(), _matrix(column, 0), k)
        ends = _extremes(vectors, block)
        if ends.empty:
            break
        block.low, block.span = ends["low"].to_numpy(), (ends["high"] - ends["low"]).to_numpy() + 1
        block.left = np.minimum(k, ends["n"].to_numpy())
        found = block.left > 0
        for name in ("ids", "vectors", "low", "span", "left"):
            setattr(block, name, getattr(block, name)[found])
        while (block.span > 1).any():
            bins, width = _kth_bins(vectors, block), -(-block.span // BINS)
            block.low = block.low + bins["bin"].to_numpy() * width
            block.left = block.left - bins["above"].to_numpy()
            block.span = width
        part = landed(_reaching(vectors, block), "best")
        out = part if out is None else out.unionByName(part)
    return out if out is not None else spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest integer inner products for every 50th embedding, over all others."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    vectors = rows.filter(finite).select("vec_id", whole.alias("vector"))
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"), 5)
