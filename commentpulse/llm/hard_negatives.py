"""Hard negatives: for pairs of like items, unlike ones that score nearly as high.

Both searches, for an anchor's positives and for the negatives of each pair, are
threshold joins: find every vector whose inner product with an anchor reaches a
threshold, and lower the threshold until enough are found.

Within a task the vectors form an inverted index by dimension. The last dimensions of
a vector are left out of it as far as their norm alone can't reach the threshold with
any anchor. Partial scores are summed up from the index; what the norms of the
dimensions left out can't lift to the threshold is dropped, and only the rest is scored
in full. No match is lost, whatever the thresholds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentpulse.llm.frames import work_folder
from commentpulse.sources.tables import landed

ANCHOR_BLOCK = 2048  # anchors searched for together; bounds what is sent to the tasks
CHUNK = 1024  # vectors scored at once in a task
POSTINGS = 8  # dimensions summed up together
HELD_ROWS = 500_000
THRESHOLDS = (0.9, 0.5, 0.0, -np.inf)  # shares of the highest possible score, tried one after the other
EXACT = 2 ** 53  # sums of whole numbers below it are exact in floating point


def _tail_norms(vectors: np.ndarray) -> np.ndarray:
    """For each vector and dimension, the norm of that dimension and all after it; a last column of zeros."""
    squares = np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1))))


def matches(vectors: np.ndarray, anchors: np.ndarray, thresholds: np.ndarray):
    """``(vector, anchor, score)`` of all pairs whose inner product reaches the anchor's threshold."""
    if not len(vectors) or not len(anchors):
        return (np.zeros(0, np.int64),) * 3
    order = np.argsort(-(anchors ** 2).sum(axis=0), kind="stable")  # the anchors' large dimensions first
    vectors, anchors = vectors[:, order], anchors[:, order]
    dimensions, tails, anchor_tails = vectors.shape[1], _tail_norms(vectors), _tail_norms(anchors)
    covered = tails * anchor_tails.max(axis=0) < thresholds.min()
    indexed = np.where(covered.any(axis=1), covered.argmax(axis=1), dimensions)
    by_size = np.argsort(-indexed, kind="stable")
    vectors, tails, indexed = vectors[by_size], tails[by_size], indexed[by_size]
    # The vectors with a posting in a dimension now come first.
    postings = np.where(np.arange(dimensions) < indexed[:, None], vectors, 0)
    scores = np.zeros((len(vectors), len(anchors)))
    for at in range(0, dimensions, POSTINGS):
        n = np.count_nonzero(indexed > at)
        scores[:n] += postings[:n, at:at + POSTINGS] @ anchors[:, at:at + POSTINGS].T
    left_out = tails[np.arange(len(vectors)), indexed][:, None] * anchor_tails.T[indexed]
    near = (scores + left_out * (1 + 1e-9) + 1e-6 >= thresholds).any(axis=1)
    scores, rest = scores[near] + (vectors - postings)[near] @ anchors.T, by_size[near]
    row, anchor = np.nonzero(scores >= thresholds)
    return rest[row], anchor, scores[row, anchor].astype(np.int64)


class Windows:
    """For each anchor, ranges of scores in which the ``k`` best vectors are wanted.

    ``low`` and ``high`` have a row for each anchor and a column for each of its ranges.
    ``alike`` tells whether the vectors must have the anchor's label or another.
    """

    def __init__(self, ids, labels, vectors, low, high, k: int, alike: bool):
        self.ids, self.labels, self.vectors, self.k, self.alike = ids, labels, vectors, k, alike
        self.low, self.high = low, high
        self.open = low <= high

    def _best(self, found):
        """The first ``k`` of each range among ``(anchor, range, vec_id, score)``."""
        anchor, slot, ids, score = found
        order = np.lexsort((ids, -score, slot, anchor))
        group = (anchor * self.low.shape[1] + slot)[order]
        order = order[np.arange(len(group)) - np.searchsorted(group, group) < self.k]
        return [x[order] for x in found]

    def found(self, vectors: DataFrame, reach: np.ndarray) -> DataFrame:
        """``(anchor, slot, rank, vec_id, score)``: the best vectors with a score of ``reach`` and more, in open ranges."""
        active = np.nonzero(self.open.any(axis=1))[0]
        reach, high = np.where(self.open, reach, np.inf)[active], self.high[active]
        lowest, own, ids_of, labels_of = reach.min(axis=1), self.vectors[active], self.ids[active], self.labels[active]

        def search(batches):
            held, size = [], 0
            for batch in batches:
                ids, labels = batch.column(0).to_numpy(), batch.column(2).to_numpy()
                rows = batch.column(1).flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
                for at in range(0, len(ids), CHUNK):
                    row, anchor, score = matches(rows[at:at + CHUNK], own, lowest)
                    row += at
                    fits = ((labels[row] == labels_of[anchor]) == self.alike) & (ids[row] != ids_of[anchor])
                    row, anchor, score = row[fits], anchor[fits], score[fits]
                    for slot in range(high.shape[1]):
                        inside = (score <= high[anchor, slot]) & (score >= reach[anchor, slot])
                        a = anchor[inside]
                        held.append(self._best([a, np.full(len(a), slot), ids[row[inside]], score[inside]]))
                        size += len(held[-1][0])
                    if size > HELD_ROWS:
                        held = [self._best([np.concatenate(x) for x in zip(*held)])]
                        size = len(held[0][0])
            if size:
                anchor, *rest = self._best([np.concatenate(x) for x in zip(*held)])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (active[anchor], *rest)], ["anchor", "slot", "vec_id", "score"])

        best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
        return (vectors.select("vec_id", "vector", "label").mapInArrow(search, "anchor long, slot long, vec_id long, score long")
                .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= self.k))

    def fill(self, vectors: DataFrame, highest: np.ndarray):
        """Parts of the result, as thresholds fall from the ``highest`` possible scores and ranges are filled."""
        for share in THRESHOLDS:
            if not self.open.any():
                return
            # Of an infinite share of zero nothing is known.
            reach = np.maximum(self.low, share * highest if np.isfinite(share) else share)
            found = landed(self.found(vectors, reach), "scored")
            full = np.zeros_like(self.open)
            rows = found.filter(F.col("rank") == self.k).select("anchor", "slot").toPandas()  # one for each range at most
            full[rows["anchor"], rows["slot"]] = True
            done = self.open & (full | (reach <= self.low))
            self.open &= ~done
            anchor, slot = np.nonzero(done)
            ended = F.broadcast(vectors.sparkSession.createDataFrame(pa.table({"anchor": anchor, "slot": slot})))
            yield found.join(ended, ["anchor", "slot"], "left_semi")


def _prepared(rows: DataFrame) -> DataFrame:
    sound = "vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)"
    return rows.filter(sound).select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector", F.col("label").cast("bigint").alias("label"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables hold ``(vec_id BIGINT, vector ARRAY<BIGINT>, label)``. A score is the inner
    product with the anchor; higher ones come first, ties by smaller id. An anchor's
    positives are its first ``positives`` other rows of the same label. For each, the first
    ``negatives`` rows of other labels are returned whose score lies between the two
    percentages of the positive's score, or as many as there are.

    Rows with a null id, label, vector or component take no part. Shorter vectors count as
    filled up with zeros. An anchor that is repeated is answered once; repeated vectors are
    rows of their own. Scores must stay below 2**53.
    """
    spark = vectors.sparkSession
    width, largest = _prepared(vectors).unionByName(_prepared(anchors)).agg(
        F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0).cast("bigint"), lambda a, x: F.greatest(a, F.abs(x))))).first()
    width = max(width or 0, 1)
    if (largest or 0) ** 2 * width >= EXACT:
        raise ValueError("scores may reach 2**53")
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector")))
    vectors = landed(_prepared(vectors).withColumn("vector", padded), "vectors")
    anchors = landed(_prepared(anchors).withColumn("vector", padded).groupBy("vec_id").agg(
        F.min(F.struct("label", "vector")).alias("a")).select("vec_id", "a.*"), "anchors")
    squares = F.aggregate("vector", F.lit(0).cast("bigint"), lambda a, x: a + x * x)
    longest = np.sqrt(float(vectors.agg(F.max(squares)).first()[0] or 0))

    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    folder, blocks = work_folder(spark, "hard-negatives"), anchors.count() // anchor_block + 1
    spark.createDataFrame([], schema).write.parquet(folder)
    for number in range(blocks):
        mine = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).orderBy("vec_id").toArrow().combine_chunks()
        if not mine.num_rows:
            continue
        own = mine["vector"].chunk(0).flatten().to_numpy().reshape(-1, width).astype(np.float64)
        block, shape = (mine["vec_id"].to_numpy(), mine["label"].to_numpy(), own), (len(own), 1)
        nearest = Windows(*block, np.full(shape, -np.inf), np.full(shape, np.inf), positives, alike=True)
        ids, scores = np.zeros((len(own), positives), np.int64), np.full((len(own), positives), -1)
        for part in nearest.fill(vectors, _tail_norms(own)[:, :1] * longest):
            rows = part.toPandas()  # ``positives`` rows for each anchor of the block at most
            at = rows["anchor"], rows["rank"] - 1
            ids[at], scores[at] = rows["vec_id"], rows["score"]
        # A score below zero leaves no room between its percentages, like a missing positive.
        low, high = -(-percent[0] * scores // 100), percent[1] * scores // 100
        pairs = spark.createDataFrame(pa.table({
            "anchor": np.repeat(np.arange(len(own)), positives), "slot": np.tile(np.arange(positives), len(own)),
            "anchor_id": np.repeat(block[0], positives), "positive_id": ids.ravel(), "positive_score": scores.ravel()}))
        between = Windows(*block, low.astype(float), np.where(scores < 0, -np.inf, high), negatives, alike=False)
        for part in between.fill(vectors, high):
            part.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(
                F.broadcast(pairs), ["anchor", "slot"]).selectExpr(*spark.read.schema(schema).parquet(folder).columns).write.mode(
                "append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def embedding_negatives(rows: DataFrame) -> DataFrame:
    """Hard negatives for every 50th of ``rows (vec_id, embedding, label)``, in 1/256 of a component.

    Rows with a null label or vector, or a null or non-finite component, take no part.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    vectors = rows.filter(finite).select("vec_id", whole.alias("vector"), "label")
    return hard_negatives(vectors, vectors.filter("vec_id % 50 = 0"))
