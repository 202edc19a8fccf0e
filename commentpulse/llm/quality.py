"""Quality classifier: supervised word and character n-gram embeddings.

A document is the mean of the vectors of all its features: every word, and the
character n-grams of every word between its boundary marks, each hashed to one of
a fixed number of vectors. A word that only repeats the one before it is read as a
repeat mark. The mean counts a few features of no weight in every document, so
that one odd word can't decide about a short text. A softmax layer turns the mean into class
probabilities. Vectors and layer are learned together by stochastic gradient
descent in numpy, on a sample of labelled documents whose size is a parameter.

For scoring, each feature's vector is folded with the layer into one number, so a
word costs one look-up and the model that travels to the tasks is a small array.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.llm.frames import type_of

BUCKETS = 1 << 18
DIMENSION = 8
SAMPLE_DOCS = 8000  # labelled documents to learn from, chosen by a hash of their id
STEPS = 64_000  # gradient steps, one document each
RATE = 0.5
PRIOR = 50  # features of no weight in every document
REPEAT = "\0repeat"
CACHED_WORDS = 150_000


def word_features(word: str) -> list[int]:
    """Buckets of a word and of the 3- and 4-grams of ``<word>``."""
    marked = f"<{word}>"
    grams = [marked, *(marked[i:i + n] for n in (3, 4) for i in range(len(marked) - n + 1))]
    return [zlib.crc32(g.encode("utf-8", "replace")) % BUCKETS for g in grams]


def words_of(text: str | None) -> list[str]:
    """The words between white space, repeats of the word before as ``REPEAT``."""
    words = (text or "").split()
    return [REPEAT if word == before else word for before, word in zip([None, *words], words)]


def document_features(text: str | None, known: dict[str, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their shares of all its features; ``known`` keeps words' buckets between texts."""
    found, times, sizes = [], [], []
    for word, n in Counter(words_of(text)).items():
        if (features := known.get(word)) is None:
            features = known[word] = word_features(word)
        found += features
        times.append(n)
        sizes.append(len(features))
    if len(known) > CACHED_WORDS:
        known.clear()
    counts = np.bincount(np.array(found, np.int64), np.repeat(times, np.array(sizes, np.int64)), BUCKETS)
    ids = np.flatnonzero(counts)
    return ids.astype(np.int32), (counts[ids] / (counts.sum() + PRIOR)).astype(np.float32)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Learn from (buckets, shares, class 0 or 1); return each bucket's folded weight, and the bias last."""
    rng = np.random.default_rng(1)
    vectors = rng.uniform(-1 / DIMENSION, 1 / DIMENSION, (BUCKETS, DIMENSION)).astype(np.float32)
    layer, bias = np.zeros((2, DIMENSION), np.float32), np.zeros(2, np.float32)
    epochs = -(-STEPS // max(1, len(examples)))
    steps = epochs * len(examples)
    for step, i in enumerate(i for _ in range(epochs) for i in rng.permutation(len(examples))):
        ids, shares, label = examples[i]
        own = vectors.take(ids, axis=0)
        mean = shares @ own
        logits = layer @ mean + bias
        p = np.exp(logits - logits.max())
        slope = p / p.sum()
        slope[label] -= 1
        rate = np.float32(RATE * (1 - step / steps))
        back = slope @ layer
        layer -= rate * np.outer(slope, mean)
        bias -= rate * slope
        # Shares are small for long texts; a common factor keeps all texts' steps alike.
        own -= (shares / np.sqrt(shares @ shares + 1e-12))[:, None] * (rate * back)
        vectors[ids] = own
    return np.append(vectors @ (layer[1] - layer[0]), bias[1] - bias[0]).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> np.ndarray:
    """Learn ``labels (doc_id, quality)`` from the texts of ``docs (doc_id, text)``.

    Rows with a null id or label teach nothing, nor do ids labelled both ways.
    Without usable labels every text scores 0.5.
    """
    one_label = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("other")).filter("quality = other")
    chosen = one_label.withColumn("turn", F.xxhash64("doc_id")).orderBy("turn", "doc_id").limit(sample_docs)

    def describe(batches):
        known: dict[str, list[int]] = {}
        for batch in batches:
            found = [document_features(text.as_py(), known) for text in batch.column(1)]
            ids, shares = (pa.array([x.tobytes() for x in c], pa.binary()) for c in (zip(*found) if found else ((), ())))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, shares, batch.column(2)], ["turn", "ids", "shares", "label"])

    def learn(batches):
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        examples = [(np.frombuffer(ids, np.int32), np.frombuffer(shares, np.float32), label) for _, ids, shares, label in rows]
        yield pa.RecordBatch.from_arrays([pa.array([train(examples).tobytes()])], ["model"])

    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("turn", "text", F.col("quality").cast("int"))
    # Many tasks read the texts; one learns from their features.
    features = sample.mapInArrow(describe, "turn long, ids binary, shares binary, label int")
    model = features.repartition(1).mapInArrow(learn, "model binary").collect()  # one array of BUCKETS numbers
    return np.frombuffer(model[0].model, np.float32) if model else np.zeros(BUCKETS + 1, np.float32)


def score(docs: DataFrame, model: np.ndarray, column: str = "score") -> DataFrame:
    """``docs`` with the probability that the whole ``text`` is of class 1.

    A null or empty text has no features: it gets the probability of the bias alone.
    A column that has the new name already is replaced.
    """
    docs = docs.drop(column)

    def scored(batches):
        weights, known = model[:-1].astype(float).tolist(), {}
        bias = float(model[-1])
        for batch in batches:
            out = []
            for text in batch.column("text"):
                total, n = 0.0, 0
                for word in words_of(text.as_py()):
                    if (w := known.get(word)) is None:
                        features = word_features(word)
                        w = known[word] = (sum(weights[f] for f in features), len(features))
                    total += w[0]
                    n += w[1]
                if len(known) > CACHED_WORDS:
                    known.clear()
                out.append(total / (n + PRIOR) + bias)
            chance = 1 / (1 + np.exp(-np.clip(np.array(out, float), -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance, pa.float64())], [*batch.schema.names, column])

    fields = ", ".join(f"`{c}` {type_of(docs, c)}" for c in docs.columns)
    return docs.mapInArrow(scored, f"{fields}, `{column}` double")


def id_share(column: str, parts: int) -> Column:
    """A fixed number from 0 to ``parts - 1`` for each id, to set rows apart."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(parts))


def fit_beside_held_out(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Learn from the labels of four fifths of the ids; the rest stays for measuring."""
    return fit(docs, labels.filter(id_share("doc_id", 5) != 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; held-out rows are those the model never saw a label of."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_beside_held_out(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    slim = score(docs, model).select("doc_id", (F.coalesce(id_share("doc_id", 5), F.lit(1)) == 0).alias("held_out"), "score")
    return slim.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
