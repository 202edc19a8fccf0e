import random

from pyspark.sql import functions as F

from commentpulse.llm import quality


def corpus(n=600):
    """Made-up documents: prose of small words against shouting and symbols."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(n):
        text = " ".join(rng.choices(words, k=rng.randint(20, 80)))
        rows.append((i, text if i % 3 else " ".join(w.upper() + "!!" for w in text.split()), int(i % 3 > 0)))
    return rows


def test_held_out_accuracy(spark, table):
    rows = corpus()
    docs = table([r[:2] for r in rows], "doc_id long, text string")
    labels = table([(r[0], r[2]) for r in rows] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit_beside_held_out(docs, labels)
    scored = quality.score(docs, model).filter(quality.id_share("doc_id", 5) == 0).collect()
    truth = {r[0]: r[2] for r in rows}
    assert len(scored) > 80 and sum((r.score >= 0.5) == truth[r.doc_id] for r in scored) >= 0.97 * len(scored)
    again = quality.fit_beside_held_out(docs.orderBy(F.desc("doc_id")), labels)
    assert (again == model).all()


def test_odd_rows(table):
    docs = table([(1, None), (1, None), (2, ""), (None, "word " * 100_000)], "doc_id long, text string")
    labels = table([(1, 0), (1, 1), (9, 1)], "doc_id long, quality int")  # one id labelled both ways, one without a text
    rows = quality.score(docs, quality.fit(docs, labels)).collect()
    assert [r.score for r in rows] == [0.5] * 4
    assert quality.score(docs.limit(0), quality.fit(docs, labels)).count() == 0
