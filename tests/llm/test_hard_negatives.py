import random

import numpy as np

from commentpulse.llm import hard_negatives as hn


def brute(rows, anchors, positives=5, negatives=3, percent=(50, 95)):
    out = set()
    for a, v, label in anchors:
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, w, other in rows if i != a)
        for p, i, _ in [s for s in scored if s[2]][:positives]:
            fits = [s for s in scored if not s[2] and percent[0] * -p <= 100 * -s[0] <= percent[1] * -p][:negatives]
            out |= {(a, i, n + 1, j, -p, -s) for n, (s, j, _) in enumerate(fits)}
    return out


def result(df):
    rows = [(r.anchor_id, r.positive_id, r.rank, r.negative_id, r.positive_score, r.negative_score) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_brute_force(table):
    rng = random.Random(4)
    centres = [[rng.randint(-90, 90) for _ in range(9)] for _ in range(3)]
    rows = [(i, [x + rng.randint(-40, 40) for x in rng.choice(centres)], rng.randint(0, 2)) for i in range(300)]
    rows += [(1000 + i, rows[5][1], i % 2) for i in range(80)]  # copies of one vector
    rows += [(2000, [], 1), (2001, [7], 1), (2002, [0] * 9, 2), (2010, [1, 1], 7), (2020, [0, 0, 0, 0, 0, 0, 0, 0, -5], 0)]
    vectors = table(rows, "vec_id long, vector array<long>, label int")
    want = brute(rows, [r for r in rows if r[0] % 10 == 0])
    assert len(want) > 300
    assert result(hn.hard_negatives(vectors, vectors.filter("vec_id % 10 = 0"))) == want
    few = [r for r in rows if r[0] % 50 == 0]
    got = hn.hard_negatives(vectors, vectors.filter("vec_id % 50 = 0"), 2, 4, (10, 100), anchor_block=3)
    assert result(got) == brute(rows, few, 2, 4, (10, 100))


def test_matches_lose_none_at_any_threshold():
    rng = np.random.default_rng(1)
    vectors, anchors = rng.integers(-50, 50, (200, 12)).astype(float), rng.integers(-50, 50, (30, 12)).astype(float)
    vectors[:50, 4:] = 0
    scores = vectors @ anchors.T
    for share in (0.99, 0.8, 0.5, 0.01):
        thresholds = np.quantile(scores, share, axis=0)
        row, anchor, score = hn.matches(vectors, anchors, thresholds)
        assert set(zip(row, anchor)) == set(zip(*np.nonzero(scores >= thresholds)))
        assert (score == scores[row, anchor]).all()


def test_odd_rows_take_no_part(table):
    good = [(10, [4, 0], 1), (1, [4, 0], 1), (2, [3, 0], 2), (10, [4, 0], 1)]
    bad = [(3, None, 2), (4, [3, None], 2), (None, [3, 0], 2), (5, [3, 0], None)]
    vectors = table(good + bad, "vec_id long, vector array<long>, label int")
    assert result(hn.hard_negatives(vectors, vectors.filter("vec_id = 10"))) == {(10, 1, 1, 2, 16, 12)}
    assert hn.hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_embeddings_in_whole_steps(table):
    rows = [(50, [0.5, 0.1], 1), (1, [0.5, 0.1], 1), (2, [0.4, -0.1], 2), (3, [float("nan"), 1.0], 2), (4, [float("inf"), 1.0], 2), (5, None, 2)]
    got = hn.embedding_negatives(table(rows, "vec_id long, embedding array<float>, label int"))
    assert result(got) == {(50, 1, 1, 2, 128 * 128 + 25 * 25, 128 * 102 - 25 * 26)}
