import random

from commentpulse.llm.topk import top_k


def brute(rows, queries, k):
    out = []
    for q, v in sorted(queries.items()):
        scores = sorted(((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q))[:k]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    return out


def test_equals_brute_force_with_many_ties(spark, table):
    rng = random.Random(3)
    rows = [(i, [rng.randint(-300, 300) for _ in range(6)]) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)] + [(2000, []), (2001, [5]), (2002, [2**40, 1])]
    vectors = table(rows, "vec_id long, vector array<long>")
    queries = vectors.filter("vec_id % 20 = 0")
    for k, block in ((5, 2048), (3, 7)):
        got = sorted(map(tuple, top_k(vectors, queries, k, query_block=block).collect()))
        assert got == brute(rows, {i: v for i, v in rows if i % 20 == 0}, k)


def test_odd_rows_take_no_part(table):
    rows = [(1, [1, 2]), (2, [3, None]), (3, None), (None, [9, 9]), (4, [2, 2]), (1, [1, 2])]
    vectors = table(rows, "vec_id long, vector array<long>")
    assert sorted(map(tuple, top_k(vectors, vectors, 5).collect())) == [(1, 1, 4, 6), (4, 1, 1, 6), (4, 2, 1, 6)]


def test_one_vector_and_none(table):
    one = table([(1, [1])], "vec_id long, vector array<long>")
    assert top_k(one, one, 5).count() == 0
    assert top_k(one.limit(0), one.limit(0), 5).count() == 0
