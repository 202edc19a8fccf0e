import random
import re
from collections import Counter

from commentpulse.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(counts, ratio=10):
    out = {}
    for w, n in counts.items():
        others = [v for v in counts if near(w, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form = best if best is not None and counts[best] >= ratio * n else None
        out[w] = [form, w, n, len(others), counts[form] if form is not None else None]
    for w, row in out.items():
        while out[row[1]][0] is not None:
            row[1] = out[row[1]][0]
    return {(w, *row) for w, row in out.items()}


def result(df):
    rows = [(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def made_up_words(rng, letters, how_many):
    words = {"".join(rng.choices(letters, k=rng.randint(0, 9))) for _ in range(how_many // 3)}
    while len(words) < how_many:
        w = rng.choice(sorted(words))
        at = rng.randint(0, len(w))
        words.add(rng.choice([w[:at] + w[at + 1:], w[:at] + rng.choice(letters) + w[at:], w[:at] + rng.choice(letters) + w[at + 1:]]))
    return {w: rng.choice([1, 1, 2, 2, 20, 20, 300, 4000, 50_000]) for w in words}


def test_equals_brute_force(spark, table):
    rng = random.Random(11)
    for letters in ("ab", "aßÿz\U0001f600日"):
        counts = made_up_words(rng, letters, 500)
        assert result(spelling.spelling_variants(table(list(counts.items()), "word string, n long"))) == brute(counts)


def test_numbers_are_one_for_each_node():
    rng = random.Random(2)
    words = sorted({"".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(3000)})
    ranges = spelling.Ranges([w[:5] for w in words[100::150]])
    assert len(ranges.bounds) > 10
    number, node = {}, {}
    rows = [(ranges.range_of(w), w, w) for w in words]
    places = []
    for place, path, (word,) in ranges.numbered(rows):
        places.append(place)
        for i, x in enumerate(path):
            assert number.setdefault(word[:i], x) == x and node.setdefault(x, word[:i]) == word[:i]
    assert places == sorted(places)


def test_words_of_texts(spark, table):
    text = "Größere größere GRÖßERE! Misspelled, mispelled misspelled\nmisspelled_x 12 short"
    rows = [(text,), (text,), (None,), ("",), ("ab" * 100_000 + " " + "ab" * 100_000 + "b",)] * 2
    docs = table(rows, "text string")
    words = Counter()
    for (t,) in rows:
        words.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    want = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    assert {(r.word, r.n) for r in spelling.word_counts(docs).collect()} == set(want.items())
    got = {r.word: r for r in spelling.document_spellings(docs, ratio=3).collect()}
    assert set(got) == set(want)
    assert (got["mispelled"].form, got["mispelled"].n_near, got["misspelled"].form) == ("misspelled", 1, None)
    assert got["ab" * 100_000].n_near == got["ab" * 100_000 + "b"].n_near == 1


def test_odd_rows(table):
    rows = [("abc", 1), ("abc", 2), (None, 5), ("abd", None), ("abcd", 40), ("", 1), ("x", 9)]
    assert result(spelling.spelling_variants(table(rows, "word string, n int"))) == brute({"abc": 3, "abcd": 40, "": 1, "x": 9})
    assert spelling.spelling_variants(table([], "word string, n long")).count() == 0
