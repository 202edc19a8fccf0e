import random

import numpy as np
import xxhash

from commentpulse.llm import simhash
from commentpulse.operators.components import connected_components


def brute_components(bits, distance):
    root = list(range(len(bits)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(bits)):
        for j in range(i):
            if ((bits[i] ^ bits[j]) & (2**64 - 1)).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(bits))]


def flipped(rng, x, n):
    for i in rng.sample(range(64), n):
        x ^= 1 << i
    return x


def random_bits(seed):
    rng = random.Random(seed)
    bits = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(400):
        bits.append(flipped(rng, rng.choice(bits), rng.choice([1, 2, 3, 3, 4, 5])))
    return sorted(set(bits))


def components(spark, bits, distance, **options):
    signed = np.array(bits, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(b,) for b in signed], "bits long"), distance, **options)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    groups = {}
    return [groups.setdefault(roots.get(b, b), i) for i, b in enumerate(signed)]


def test_links_connect_what_brute_force_connects(spark):
    for distance in (0, 1, 3):
        bits = random_bits(distance)
        assert components(spark, bits, distance) == brute_components(bits, distance)


def test_large_cells_are_linked_through_hubs(spark):
    bits = random_bits(7)[:150]
    assert components(spark, bits, 3, cell_members=1) == brute_components(bits, 3)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two\tTWO three  three three É".encode()
    words = ["one", "two", "two", "three", "three", "three", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(5)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 5)
    assert simhash.fingerprint(text, 3) == want
    assert simhash.fingerprint(b"One two", 3) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(b" \n", 3) == simhash.fingerprint(None, 3) == 0


def test_groups_of_odd_rows(table):
    long = " ".join(f"word{i}" for i in range(20_000))
    rows = [(5, "the same short text"), (3, "The same  short text"), (3, "The same  short text"), (9, None), (8, ""), (7, long),
            (6, long + " end"), (None, "the same short text"), (1, "something else entirely here")]
    got = simhash.near_duplicates(table(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got if r.doc_id is not None) == [
        (1, 1), (3, 3), (3, 3), (5, 3), (6, 6), (7, 6), (8, 8), (9, 8)]
    assert [r.component_id for r in got if r.doc_id is None] == [3]


def test_empty_table(table):
    assert simhash.near_duplicates(table([], "doc_id long, text string")).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    assert {(r.node, r.root) for r in connected_components(links).collect()} == {(i, 0) for i in range(301)}
