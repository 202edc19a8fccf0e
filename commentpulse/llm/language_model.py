"""Language-model scores by context-tree weighting, beside a word-count baseline.

The model predicts each byte of a text from the bytes before it, as eight binary
decisions. For each decision there is a tree of contexts, from none up to
``DEPTH`` bytes. A node estimates its decision from its own counts
(Krichevsky-Trofimov), and the mixture of a node with the nodes below it is
weighted by how well each would have predicted the whole training text. So all
depths have a say, and more data lets longer contexts speak up.

Documents are taken in blocks of similar size, in the order of their ids. Each
block reports the distinct words and byte sequences it holds, with their counts in
training texts; these are summed over the corpus, turned into probabilities, and
sent back to the blocks that hold them. A task needs the entries of one block at a
time, never those of the corpus. Byte sequences are far more than words and travel
as packed arrays, one for each block and group of subtrees. A subtree holds the
sequences that share the three nearest context bytes, however common these are, and
the reports of many blocks are merged in steps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentpulse.llm.frames import type_of
from commentpulse.sources.tables import landed
from commentpulse.llm.quality import id_share
DEPTH = 5  # context bytes; a sequence of up to 7 and the byte after them fits one number
TOP = 3  # context bytes that name the subtrees computed apart
BLOCK_BYTES = 28_000_000  # text bytes of a block, about; one holds twice as many at most, or a single longer text
PART_BYTES = 16_000_000  # text bytes for each group of subtrees; bounds the byte sequences a task builds trees of
SUBTREE_SEQUENCES = 1 << 16  # byte sequences whose trees are built at a time; their eight decisions take many arrays
ROW_SEQUENCES = 1 << 14  # byte sequences stored in one row with their predictions
FLUSH_BYTES = 48_000_000  # text bytes a task holds before it reports a block
MERGED_BLOCKS = 256  # blocks whose reports on a group of subtrees one task merges
ANSWERED_BLOCKS = 1024  # blocks that one task sends a group's predictions to
END_BYTE = 0xFF  # never part of UTF-8; stands before and after each text
END_WORD = b" "  # no word holds a space


# --- byte sequences --------------------------------------------------------

def sequences(texts: list[bytes]) -> np.ndarray:
    """For each byte of the texts and their ends: its context, nearest byte first, then itself, in one number."""
    end = bytes([END_BYTE])
    data = np.frombuffer(end * DEPTH + b"".join(t + end * DEPTH for t in texts), np.uint8)
    # Each text is followed by one end that counts and DEPTH - 1 that only separate.
    counts = np.ones(len(data), bool)
    counts[:DEPTH] = False
    ends = np.cumsum([len(t) + DEPTH for t in texts]) + DEPTH
    for extra in range(1, DEPTH):
        counts[ends - extra] = False
    out = np.zeros(len(data) - DEPTH, np.uint64)
    for back in [*range(1, DEPTH + 1), 0]:
        out = out << np.uint64(8) | data[DEPTH - back:len(data) - back]
    return out[counts[DEPTH:]]


def in_parts(texts: Iterable[bytes], size: int = 1_000_000):
    """The texts in consecutive lists of about ``size`` bytes; bounds what the arrays made of them take."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def summed(tables: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One table of (distinct byte sequences in ascending order, counts) from several."""
    keys, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *(k for k, _ in tables)]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([np.zeros(0), *(n for _, n in tables)]), len(keys)).astype(np.int64)


def summed_in_steps(tables, spare: int = 500_000) -> tuple[np.ndarray, np.ndarray]:
    """``summed`` for tables made one by one; holds twice the entries of the result and ``spare`` more, or a single table, at most."""
    held, size, merged = [], 0, 0
    for table in tables:
        held.append(table)
        size += len(table[0])
        if size > 2 * merged + spare:
            held = [summed(held)]
            size = merged = len(held[0][0])
    return summed(held)


def counted_sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct byte sequences of the texts, and how often each occurs."""
    return summed_in_steps(np.unique(sequences(part), return_counts=True) for part in in_parts(texts))


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, all their lowest bytes first and their highest last: what small numbers leave zero compresses well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending byte sequences, packed by their differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series at x + 8."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(np.prod([x + i for i in range(8)], axis=0))


def estimator(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the KT estimator gives to a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def decisions(byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, bit) of the eight decisions of each byte; a node is a 1 and the bits before it."""
    step = np.arange(8)
    return (1 << step) | (byte[:, None] >> (8 - step)), (byte[:, None] >> (7 - step)) & 1


def without_farthest(names: np.ndarray) -> np.ndarray:
    """Names of nodes, each some context bytes and a decision, without their last context byte."""
    return names >> np.uint64(16) << np.uint64(8) | names & np.uint64(255)


def weigh_subtrees(keys: np.ndarray, counts: np.ndarray):
    """Predictions from contexts of ``TOP`` bytes and more, and what the shorter ones need.

    Returns the probability of each of the eight bits of every sequence, and a
    table of (all but one of these bytes, node, zeros, ones, log probability of all subtrees).
    """
    node, bit = decisions((keys & np.uint64(255)).astype(np.int64))
    node, bit, n = node.ravel().astype(np.uint64), bit.ravel(), np.repeat(counts, 8)
    context = np.repeat(keys >> np.uint64(8), 8)
    below = own = None
    levels = []
    for depth in range(DEPTH, TOP - 1, -1):
        names, first, at = np.unique((context >> np.uint64(8 * (DEPTH - depth))) << np.uint64(8) | node,
                                     return_index=True, return_inverse=True)
        ones = np.bincount(at, n * bit, len(names))
        zeros = np.bincount(at, n, len(names)) - ones
        alone = estimator(zeros, ones)
        if below is None:
            own, weight = alone, np.ones(len(names))
        else:
            inner = np.bincount(at[below[1]], below[0], len(names))  # once for each node of the level below
            own = np.logaddexp(alone, inner) - np.log(2)
            weight = 1 / (1 + np.exp(np.clip(inner - alone, -700, 700)))
        levels.append((weight[at], np.where(bit, ones[at] + 0.5, zeros[at] + 0.5) / (zeros + ones + 1)[at]))
        below = own, first
    p = 0.0
    for weight, alone in levels:
        p = weight * alone + (1 - weight) * p
    roots, at = np.unique(without_farthest(names), return_inverse=True)
    sums = [np.bincount(at, x, len(roots)) for x in (zeros, ones, own)]
    return p.reshape(-1, 8), (roots >> np.uint64(8), roots & np.uint64(255), *sums)


def whole_subtrees(keys: np.ndarray, size: int = SUBTREE_SEQUENCES) -> list[tuple[int, int]]:
    """Spans of the ascending byte sequences with about ``size`` each, or a single larger subtree."""
    subtree = keys >> np.uint64(8 * (DEPTH + 1 - TOP))
    starts = np.append(np.flatnonzero(np.diff(subtree, prepend=~subtree[:1])), len(keys))
    cuts = np.unique(starts[np.searchsorted(starts, np.arange(0, len(keys) + size, size)).clip(max=len(starts) - 1)])
    return list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))


class ShortContexts:
    """The mixture's nodes with fewer than ``TOP`` context bytes, as a sorted table for each number of bytes."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values(["nearest", "node"])
        names = rows["nearest"].to_numpy(np.uint64) << np.uint64(8) | rows["node"].to_numpy(np.uint64)
        zeros, ones, inner = (rows[c].to_numpy(float) for c in ("zeros", "ones", "inner"))
        self.levels = []
        for length in range(TOP - 1, -1, -1):
            alone = estimator(zeros, ones)
            weight = 1 / (1 + np.exp(np.clip(inner - alone, -700, 700)))
            self.levels.append((length, names, weight, (ones + 0.5) / (zeros + ones + 1)))
            own = np.logaddexp(alone, inner) - np.log(2)
            names, at = np.unique(without_farthest(names), return_inverse=True)
            zeros, ones, inner = (np.bincount(at, x, len(names)) for x in (zeros, ones, own))

    def log10(self, keys: np.ndarray, deep: np.ndarray) -> np.ndarray:
        """Log10 probability of each sequence's last byte, given its bits' predictions from longer contexts."""
        node, bit = decisions((keys & np.uint64(255)).astype(np.int64))
        p = deep
        for length, names, weight, one in self.levels:
            nearest = keys >> np.uint64(8) >> np.uint64(8 * (DEPTH - length))
            at = np.searchsorted(names, nearest[:, None] << np.uint64(8) | node.astype(np.uint64))
            p = weight[at] * np.where(bit, one[at], 1 - one[at]) + (1 - weight[at]) * p
        return np.log10(p).sum(axis=1)


# --- the corpus ------------------------------------------------------------

def _in_blocks(rows: DataFrame) -> tuple[DataFrame, int, bool]:
    """``rows (doc_id, text, ..)`` with their ``block``; the bytes of all texts; whether blocks lie scattered over the input.

    Blocks are equal spans of ids, or of hashes if ids aren't whole numbers. Where a span
    holds much more text than others, its rows are dealt to several blocks by hash.
    """
    ids = F.col("doc_id") if isinstance(rows.schema["doc_id"].dataType, T.IntegralType) else F.xxhash64("doc_id")
    place = ids.cast("double")
    sizes = landed(rows.select(place.alias("place"), F.octet_length("text").alias("size"), F.spark_partition_id().alias("input")), "text-sizes")
    whole = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("size"), F.min("place").alias("first"), F.max("place").alias("last"),
                      F.countDistinct("input").alias("inputs")).first()
    width = ((whole.last or 0) - (whole.first or 0) + 1) / (whole.size // BLOCK_BYTES + 1)
    span = lambda place: F.coalesce(F.floor((place - F.lit(whole.first or 0.0)) / F.lit(width)), F.lit(-1)).cast("long")
    spans = (sizes.groupBy(span(F.col("place")).alias("span"), "input").agg(F.sum("size").alias("size"))
             .groupBy("span").agg(F.greatest(F.floor(F.sum("size") / BLOCK_BYTES), F.lit(1)).alias("pieces"), F.count("*").alias("inputs")))
    found = spans.agg(F.coalesce(F.sum("pieces"), F.lit(0)).alias("blocks"), F.coalesce(F.sum(F.col("pieces") * F.col("inputs")), F.lit(0)).alias("parts")).first()
    # Fewer than one row for every two BLOCK_BYTES of text.
    large = F.broadcast(spans.filter("pieces > 1").select("span", "pieces"))
    piece = F.coalesce(F.pmod(F.xxhash64("doc_id", "text"), F.col("pieces")), F.lit(0))
    blocks = rows.withColumn("span", span(place)).join(large, "span", "left").withColumn("block", F.shiftleft("span", 24) + piece)
    return blocks.drop("span", "pieces"), whole.size, found.parts > 2 * (found.blocks + whole.inputs)


class _Holdings:
    """What a task has read of one block."""

    def __init__(self):
        self.words, self.others, self.learn, self.rest, self.size = Counter(), set(), [], [], 0

    def add(self, text: bytes, learned: bool) -> None:
        self.size += len(text) + DEPTH
        tokens = text.split()
        tokens.append(END_WORD)
        if learned:
            self.words.update(tokens)
            self.learn.append(text)
        else:
            self.others.update(tokens)
            self.rest.append(text)

    def report(self, block: int, parts: int):
        columns = ["block", "word", "n", "part", "keys", "counts"]
        unknown = list(self.others.difference(self.words))
        total = len(self.words) + len(unknown)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(total, block), pa.int64()), pa.array([*self.words, *unknown], pa.binary()),
             pa.array([*self.words.values(), *[0] * len(unknown)], pa.int64()), pa.nulls(total, pa.int64()),
             pa.nulls(total, pa.binary()), pa.nulls(total, pa.binary())], columns)
        keys, n = counted_sequences(self.learn)
        unseen = np.setdiff1d(counted_sequences(self.rest)[0], keys, assume_unique=True)
        keys, n = np.append(keys, unseen), np.append(n, np.zeros(len(unseen), np.int64))
        subtree = keys >> np.uint64(8 * (DEPTH + 1 - TOP))
        part = (subtree * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)
        order = np.lexsort((keys, part))
        keys, n, part = keys[order], n[order], part[order]
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(keys)]
        spans = list(zip(cuts, cuts[1:]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(spans), block), pa.int64()), pa.nulls(len(spans), pa.binary()), pa.nulls(len(spans), pa.int64()),
             pa.array(part[cuts[:-1]].astype(np.int64)), pa.array([packed_keys(keys[a:b]) for a, b in spans], pa.binary()),
             pa.array([packed(n[a:b]) for a, b in spans], pa.binary())], columns)


def _inventory(batches, parts: int):
    """Distinct words and byte sequences of each block, with their counts in training texts.

    Byte sequences whose nearest ``TOP`` context bytes are the same go to the same one of ``parts`` groups.
    """
    held, size = {}, 0  # the block read last stands last
    for batch in batches:
        for block, learned, text in zip(*(c.to_pylist() for c in batch.columns)):
            text = (text or b"").lower()
            held[block] = held.pop(block, None) or _Holdings()
            held[block].add(text, learned)
            size += len(text) + DEPTH
            while size > FLUSH_BYTES:
                oldest = next(iter(held))
                size -= held[oldest].size
                yield from held.pop(oldest).report(oldest, parts)
    while held:
        oldest = next(iter(held))
        yield from held.pop(oldest).report(oldest, parts)


def _summed_tables(batches, group: list[str]):
    """``(group, keys, counts)`` for rows of byte sequences and counts in which those of a group follow each other."""
    current, tables, held, merged = None, [], 0, 0
    for batch in batches:
        for *name, keys, counts in zip(*(batch.column(c) for c in (*group, "keys", "counts"))):
            name = [x.as_py() for x in name]
            if name != current:
                if current is not None:
                    yield current, *summed(tables)
                current, tables, held, merged = name, [], 0, 0
            tables.append((unpacked_keys(keys.as_py()), unpacked(counts.as_py())))
            held += len(tables[-1][0])
            if held > 2 * merged + 4_000_000:
                tables = [summed(tables)]
                held = merged = len(tables[0][0])
    if current is not None:
        yield current, *summed(tables)


def _merge(batches):
    """One report on each group of subtrees, in several rows, from those of several blocks."""
    for (part, block), keys, counts in _summed_tables(batches, ["part", "block"]):
        starts = range(0, len(keys), ROW_SEQUENCES)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(starts), part), pa.int64()), pa.array(np.full(len(starts), block), pa.int64()),
             pa.array([packed_keys(keys[a:a + ROW_SEQUENCES]) for a in starts], pa.binary()),
             pa.array([packed(counts[a:a + ROW_SEQUENCES]) for a in starts], pa.binary())], ["part", "block", "keys", "counts"])


def _weigh(batches):
    """Trees of each group of subtrees, from its rows ``(part, keys, counts)`` that follow each other."""
    columns = ["part", "keys", "deep", "nearest", "node", "zeros", "ones", "inner"]
    for (part,), all_keys, all_counts in _summed_tables(batches, ["part"]):
        for first, last in whole_subtrees(all_keys):
            keys = all_keys[first:last]
            deep, (nearest, node, *sums) = weigh_subtrees(keys, all_counts[first:last])
            starts = range(0, len(keys), ROW_SEQUENCES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(starts), part), pa.int64()),
                 pa.array([packed_keys(keys[a:a + ROW_SEQUENCES]) for a in starts], pa.binary()),
                 pa.array([deep[a:a + ROW_SEQUENCES].tobytes() for a in starts], pa.binary()),
                 *(pa.nulls(len(starts), t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()))], columns)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(node), part), pa.int64()), pa.nulls(len(node), pa.binary()), pa.nulls(len(node), pa.binary()),
                 pa.array(nearest.astype(np.int64)), pa.array(node.astype(np.int64)), *map(pa.array, sums)], columns)


def _look_up(batches):
    """``(block, keys, values)`` of each block's rows; the rows with a group's values come before them."""
    current, known, index = None, [], None
    for batch in batches:
        rows = []
        for part, turn, block, keys, values in zip(*(batch.column(c) for c in ("part", "turn", "block", "keys", "values"))):
            if (part.as_py(), turn.as_py()) != current:
                current, known, index = (part.as_py(), turn.as_py()), [], None
            keys = unpacked_keys(keys.as_py())
            if not block.is_valid:
                known.append((keys, np.frombuffer(values.as_py())))
                continue
            if index is None:
                index, value = (np.concatenate(c) for c in zip(*sorted(known, key=lambda k: k[0][0])))
                known = []
            rows.append((block.as_py(), packed_keys(keys), value[np.searchsorted(index, keys)].tobytes()))
        blocks, keys, values = zip(*rows) if rows else ((),) * 3
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(keys, pa.binary()), pa.array(values, pa.binary())],
                                         ["block", "keys", "values"])


def _sequence_scores(inventory: DataFrame) -> DataFrame:
    """``(block, keys, values)``: log10 probability of the last byte of each byte sequence of ``inventory (block, part, keys, counts)``."""
    tables = inventory.select("part", "block", "keys", "counts")
    blocks = reports = inventory.groupBy("part").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    while reports > MERGED_BLOCKS:
        reports = -(-reports // MERGED_BLOCKS)
        tables = landed(tables.withColumn("block", F.pmod(F.xxhash64("block"), F.lit(reports))).repartition("part", "block")
                        .sortWithinPartitions("part", "block").mapInArrow(_merge, "part long, block long, keys binary, counts binary"), "merged-inventory")
    weighed = landed(tables.select("part", "keys", "counts").repartition("part").sortWithinPartitions("part").mapInArrow(
        _weigh, "part long, keys binary, deep binary, nearest long, node long, zeros double, ones double, inner double"), "context-trees")
    # Bounded by the alphabet, not the corpus: at most 256 x 256 x 255 rows, in practice some 100,000.
    short = ShortContexts(weighed.filter("keys is null").groupBy("nearest", "node").agg(
        *(F.sum(c).alias(c) for c in ("zeros", "ones", "inner"))).toPandas())

    def score(batches):
        for batch in batches:
            values = [short.log10(unpacked_keys(keys.as_py()), np.frombuffer(deep.as_py()).reshape(-1, 8)).tobytes()
                      for keys, deep in zip(batch.column("keys"), batch.column("deep"))]
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("keys"), pa.array(values, pa.binary())],
                                             ["part", "keys", "values"])

    scores = weighed.filter("keys is not null").select("part", "keys", "deep").mapInArrow(score, "part long, keys binary, values binary")
    turns = blocks // ANSWERED_BLOCKS + 1
    both = scores.withColumn("turn", F.explode(F.expr(f"sequence(0L, {turns - 1}L)"))).unionByName(
        inventory.select("part", "block", "keys", F.pmod(F.xxhash64("block"), F.lit(turns)).alias("turn")), allowMissingColumns=True)
    return both.repartition("part", "turn").sortWithinPartitions("part", "turn", F.col("block").asc_nulls_first()).mapInArrow(
        _look_up, "block long, keys binary, values binary")


class _BlockScorer:
    """Gathers the entries of one block, then scores its documents."""

    def __init__(self, train_tokens: int, distinct: int):
        self.per_token, self.block = np.log10(train_tokens + distinct + 1), None

    def start(self, block: int) -> None:
        self.block, self.words, self.counts, self.keys, self.values, self.index = block, [], [], [], [], None

    def learn(self, rows: pa.RecordBatch) -> None:
        words = rows.filter(rows.column("word").is_valid())
        self.words.append(words.column("word"))
        self.counts.append(words.column("value").to_numpy())
        sequences = rows.filter(rows.column("keys").is_valid())
        self.keys += [unpacked_keys(k.as_py()) for k in sequences.column("keys")]
        self.values += [np.frombuffer(v.as_py()) for v in sequences.column("values")]

    def score(self, texts: list[bytes]) -> list[np.ndarray]:
        """Number of tokens, known tokens, baseline score, model score and bytes of each text."""
        if self.index is None:
            # A block whose texts lie in several files has some entries twice.
            keys, self.keys = np.concatenate(self.keys), []
            keys, first = np.unique(keys, return_index=True)
            values, self.values = np.concatenate(self.values), []
            self.index, self.value = pd.Index(keys), values[first]
            # An Arrow array: a dict of so many words would take several times the memory.
            self.words, self.counts = pa.chunked_array(self.words).combine_chunks(), np.concatenate(self.counts)
        texts = [t.lower() for t in texts]
        tokens = [t.split() for t in texts]
        lengths = np.array([len(t) + 1 for t in tokens])
        words = pa.array([w for t in tokens for w in (*t, END_WORD)], self.words.type)
        counts = self.counts[pc.index_in(words, self.words).to_numpy()]
        starts = np.cumsum(lengths) - lengths
        values = self.value[self.index.get_indexer(sequences(texts))]
        sizes = np.array([len(t) + 1 for t in texts])
        return [lengths, np.add.reduceat(counts > 0, starts, dtype=np.int64),
                np.add.reduceat(np.log10(counts + 1), starts) - lengths * self.per_token,
                np.add.reduceat(values, np.cumsum(sizes) - sizes), sizes]


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Score every row of ``docs (doc_id, text)`` by a model of the rows where ``learned`` holds.

    Rows: ``doc_id, learned, n_tokens, n_known, train_tokens, base_score, score,
    n_bytes``. ``score`` is the model's log10 probability of the text and its end
    in bytes, A-Z in lower case; ``-score / log10(2) / n_bytes`` is the code length per
    byte. ``base_score`` sums log10((c + 1) / (N + V + 1)) over the text's words and
    one end, with a word's count ``c``, all words ``N`` and distinct words ``V``
    of the training texts; ``n_known`` counts words with ``c > 0``.

    A null text counts as empty. Repeated rows are learned and scored each.
    """
    rows, size, scattered = _in_blocks(docs.select("doc_id", F.coalesce(learned, F.lit(True)).alias("learned"),
                                                   F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")))
    parts = size // PART_BYTES + 1
    texts = rows.select("block", "learned", "text")
    if scattered:  # else each block would be reported by many tasks
        texts = texts.repartition("block").sortWithinPartitions("block")
    inventory = landed(texts.mapInArrow(
        lambda batches: _inventory(batches, parts), "block long, word binary, n long, part long, keys binary, counts binary"), "text-inventory")
    # A word has a row for each block that holds it; all get its count in the corpus.
    same = Window.partitionBy("word")
    words = landed(inventory.filter("word is not null").select(
        "block", "word", (F.row_number().over(same.orderBy("block")) == 1).alias("first"), F.sum("n").over(same).alias("n")), "word-counts")
    size = words.filter("first").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("v")).first()
    entries = words.select("block", "word", F.col("n").cast("double").alias("value")).unionByName(
        _sequence_scores(inventory.filter("word is null")), allowMissingColumns=True)
    scorer_columns = ["block", "is_text", "word", "value", "keys", "values", "doc_id", "learned", "text"]
    both = entries.withColumn("is_text", F.lit(False)).unionByName(
        rows.withColumn("is_text", F.lit(True)), allowMissingColumns=True).select(scorer_columns)
    train_tokens, distinct = size.n, size.v

    def score(batches):
        scorer = _BlockScorer(train_tokens, distinct)
        for batch in batches:
            block, is_text = batch.column("block").to_numpy(), batch.column("is_text").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((np.diff(block) != 0) | (np.diff(is_text.astype(np.int8)) != 0)) + 1), len(block)]
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                if a == b:
                    continue
                if block[a] != scorer.block:
                    scorer.start(block[a])
                if not is_text[a]:
                    scorer.learn(part)
                    continue
                found = [scorer.score(texts) for texts in in_parts(text.as_py() for text in part.column("text"))]
                n_tokens, known, base, own, size = (pa.array(np.concatenate(c)) for c in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("learned"), n_tokens, known,
                     pa.array(np.full(len(part), train_tokens), pa.int64()), base, own, size],
                    ["doc_id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes"])

    # The entries of a block come first, then its texts.
    return both.repartition("block").sortWithinPartitions("block", "is_text").mapInArrow(
        score, f"doc_id {type_of(docs, 'doc_id')}, learned boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double, n_bytes long")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model that has not seen one id in seven."""
    scored = score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), id_share("doc_id", 7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "n_bytes")
