import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from commentpulse.llm import language_model as lm
from commentpulse.llm.quality import id_share

# Made-up texts.
ROWS = [(i, f"the {w} sat on the {x} and the {w} ate" * (i % 3 + 1)) for i, (w, x) in enumerate(
    (w, x) for w in ("cat", "dog", "Gnu", "é") for x in ("mat", "log", "rug"))] + [(90, None), (91, ""), (92, "zq " * 3000), (3, "again")]


def kt(zeros, ones):
    return math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


def brute_model(texts):
    """Context-tree weighting by its definition, one node at a time."""
    counts = {}
    for text in texts:
        data = b"\xff" * lm.DEPTH + text + b"\xff"
        for at in range(lm.DEPTH, len(data)):
            for step in range(8):
                node, bit = (1 << step) | data[at] >> (8 - step), data[at] >> (7 - step) & 1
                for depth in range(lm.DEPTH + 1):
                    counts.setdefault((data[at - depth:at], node), [0, 0])[bit] += 1
    below = {}
    for context, node in counts:
        if context:
            below.setdefault((context[1:], node), []).append((context, node))
    memo = {}

    def weighted(key):
        if key not in memo:
            alone = kt(*counts[key])
            memo[key] = alone if len(key[0]) == lm.DEPTH else np.logaddexp(alone, sum(map(weighted, below[key]))) - math.log(2)
        return memo[key]

    def chance(context, node, bit, depth=0):
        key = context[len(context) - depth:], node
        seen = counts.get(key, [0, 0])
        alone = (seen[bit] + .5) / (sum(seen) + 1)
        if depth == lm.DEPTH:
            return alone
        weight = .5 if key not in counts else 1 / (1 + math.exp(min(700, sum(map(weighted, below[key])) - kt(*seen))))
        return weight * alone + (1 - weight) * chance(context, node, bit, depth + 1)

    def score(text):
        data, total = b"\xff" * lm.DEPTH + text + b"\xff", 0.0
        for at in range(lm.DEPTH, len(data)):
            for step in range(8):
                total += math.log10(chance(data[at - lm.DEPTH:at], (1 << step) | data[at] >> (8 - step), data[at] >> (7 - step) & 1))
        return total

    return score


def test_scores_equal_the_definitions(table):
    docs = table(ROWS, "doc_id long, text string")
    learned = {r[0] for r in docs.filter(id_share("doc_id", 7) != 2).select("doc_id").collect()}
    assert 0 < len(learned) < len({i for i, _ in ROWS})
    texts = [(i, (t or "").encode().lower()) for i, t in ROWS]
    train = Counter(w for i, t in texts if i in learned for w in (*t.split(), b" "))
    total, score = sum(train.values()), brute_model([t for i, t in texts if i in learned])
    want = sorted((i, i in learned, len(t.split()) + 1, sum(train[w] > 0 for w in (*t.split(), b" ")), total,
                   sum(math.log10((train[w] + 1) / (total + len(train) + 1)) for w in (*t.split(), b" ")), score(t)) for i, t in texts)
    got = sorted(map(tuple, lm.score_texts(docs, id_share("doc_id", 7) != 2).drop("n_bytes").collect()))
    assert [r[:5] for r in got] == [r[:5] for r in want]
    np.testing.assert_allclose([r[5:] for r in got], [r[5:] for r in want], rtol=1e-6)


def test_string_ids_and_no_rows(table):
    docs = table([("a", "one two"), (None, "one"), ("b", "two two")], "doc_id string, text string")
    got = lm.score_texts(docs, F.lit(True)).collect()
    assert sorted(r.n_known for r in got) == [2, 3, 3]
    assert lm.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert all(r.n_known == 0 for r in lm.score_texts(docs, F.lit(False)).collect())


def test_log_gamma():
    x = np.array([0.5, 1, 2.5, 100, 1e9])
    np.testing.assert_allclose(lm.log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-8, atol=1e-9)


def test_the_fifth_byte_back_tells_what_follows(table):
    # Made-up texts: what comes after "abcd" depends on the byte before it.
    docs = table([*((i, "1abcdp" if i % 2 else "2abcdq") for i in range(200)), (200, "1abcdp"), (201, "1abcdq")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in lm.score_texts(docs, F.col("doc_id") < 200).collect()}
    assert score[200] > score[201] + 1


def test_subtrees_in_many_groups_give_the_same_scores(table, monkeypatch):
    docs, learned = table(ROWS, "doc_id long, text string"), id_share("doc_id", 7) != 2
    want = sorted(map(tuple, lm.score_texts(docs, learned).collect()))
    monkeypatch.setattr(lm, "PART_BYTES", 500)
    got = sorted(map(tuple, lm.score_texts(docs, learned).collect()))
    np.testing.assert_allclose(got, want, rtol=1e-9)


def test_packed_sequences():
    keys = np.array([0, 1, 300, 2**47, 2**56 - 1], np.uint64)
    assert (lm.unpacked_keys(lm.packed_keys(keys)) == keys).all() and len(lm.unpacked(lm.packed(keys[:0]))) == 0


def test_ids_of_any_kind_make_blocks_of_similar_size(table, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK_BYTES", 2000)
    # Made-up ids: even, far apart, mostly the same, and text.
    for ids in (range(400), [0, *range(10**15, 10**15 + 399)], [7] * 300 + list(range(100)), [f"id{i}" for i in range(400)]):
        docs = table([(i, f"{n} " * 20) for n, i in enumerate(ids)], f"doc_id {'string' if isinstance(ids[0], str) else 'long'}, text string")
        rows, size, _ = lm._in_blocks(docs.select("doc_id", F.col("text").cast("binary")))
        sizes = [r.size for r in rows.groupBy("block").agg(F.sum(F.octet_length("text")).alias("size")).collect()]
        assert sum(sizes) == size and max(sizes) < 8000 and len(sizes) < 40


def test_many_scattered_blocks_give_the_same_scores(table, monkeypatch):
    docs, learned = table(ROWS, "doc_id long, text string"), id_share("doc_id", 7) != 2
    want = sorted(map(tuple, lm.score_texts(docs, learned).collect()))
    for name, value in (("BLOCK_BYTES", 100), ("MERGED_BLOCKS", 2), ("ANSWERED_BLOCKS", 3), ("PART_BYTES", 5000)):
        monkeypatch.setattr(lm, name, value)
    got = sorted(map(tuple, lm.score_texts(docs.repartition(5), learned).collect()))
    np.testing.assert_allclose(got, want, rtol=1e-9)


def test_trees_of_many_sequences_take_little_memory_at_a_time():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 48, 400_000, np.uint64) & np.uint64(0x0F0FFFFFFFFF))  # made-up byte sequences
    counts = np.ones(len(keys), np.int64)
    row = pa.RecordBatch.from_arrays([pa.array([0]), pa.array([lm.packed_keys(keys)]), pa.array([lm.packed(counts)])], ["part", "keys", "counts"])
    found, ones, zeros = 0, 0, 0
    tracemalloc.start()
    for rows in lm._weigh([row]):
        found += sum(len(lm.unpacked_keys(k)) for k in rows.column("keys").drop_null().to_pylist())
        ones, zeros = (n + pc.sum(rows.column(c)).as_py() if rows.column(c).null_count == 0 else n for n, c in ((ones, "ones"), (zeros, "zeros")))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == len(keys) and ones + zeros == 8 * len(keys)
    assert peak < 250_000_000


def test_subtrees_stay_whole():
    keys = np.sort(np.array([7, 7, 7, 1, 1, 5, 9, 9], np.uint64) << np.uint64(24) | np.arange(8, dtype=np.uint64))
    assert lm.whole_subtrees(keys, 3) == [(0, 3), (3, 6), (6, 8)]
    assert lm.whole_subtrees(keys, 1) == [(0, 2), (2, 3), (3, 6), (6, 8)]
    assert lm.whole_subtrees(keys, 100) == [(0, 8)] and lm.whole_subtrees(keys[:0]) == []
