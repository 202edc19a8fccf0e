import hashlib
import random

from commentpulse.llm.exact_copies import DigestIndex, exact_copies, text_digests


def brute(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    out = set()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).digest()
        out |= {(i, digest, ids.count(i), keep, len(ids), i == keep) for i in ids}
    return out


def result(found):
    rows = [(r.doc_id, bytes(r.digest), r.copies, r.keep_id, r.group_size, r.kept) for r in found.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_brute_force(table, scratch):
    rng = random.Random(5)
    texts = ["same", "Same", "same ", "é", "é", "x" * 300_000, "", None, "\u0000", *map(str, range(1200))]
    rows = [(i, rng.choice(texts)) for i in range(1500)] + [(2000 + i, "a very common text") for i in range(700)]
    rows += [(3, "same"), (3, "same"), (3, "other"), (None, "same"), (None, None), (None, "only here"), (None, "only here")]
    docs = table(rows, "doc_id long, text string")
    assert result(exact_copies(docs, f"{scratch}/halves", 900, buckets=3)) == brute(rows)
    assert result(exact_copies(docs, f"{scratch}/whole", buckets=3)) == brute(rows)


def test_text_ids_and_empty_table(table, scratch):
    rows = [("b", "x"), ("a", "x"), ("c", None)]
    docs = table(rows, "doc_id string, text string")
    assert result(exact_copies(docs, f"{scratch}/text-ids", "b", buckets=2)) == brute(rows)
    assert exact_copies(docs.limit(0), f"{scratch}/empty", buckets=2).count() == 0


def test_a_later_session_goes_on_with_the_index(spark, table, scratch):
    first = text_digests(table([(1, "a"), (9, "b")], "doc_id long, text string"))
    DigestIndex(spark, f"{scratch}/index", buckets=2).add(first, "monday")
    later = spark.newSession()
    index = DigestIndex(later, f"{scratch}/index", buckets=2)
    new = text_digests(later.createDataFrame([(20, "b"), (21, "c"), (22, "c")], "doc_id long, text string"))
    for _ in range(2):  # a load that is written again changes nothing
        index.add(new, "tuesday")
        assert sorted(r.keep_id for r in index.table.read().collect()) == [1, 9, 22]
    assert {(r.doc_id, r.keep_id, r.kept) for r in index.members(new).collect()} == {(20, 9, False), (21, 22, False), (22, 22, True)}


def test_the_index_is_joined_where_it_lies(spark, table, scratch):
    index = DigestIndex(spark, f"{scratch}/index", buckets=8)
    docs = text_digests(table([(1, "a")], "doc_id long, text string"))
    index.add(docs, "first")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = index.new_texts(docs, "second")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1  # that of the load's own digests
