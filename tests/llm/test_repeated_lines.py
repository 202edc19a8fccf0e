import random

from commentpulse.llm.repeated_lines import without_repeated_lines


def brute(docs, min_words):
    """Cut every run of at least ``min_words`` words whose first copy ends before it."""
    places = [(d, [(i, x) for i, x in enumerate(t.split("\n")) if x.split()]) for d, t in sorted(docs)]
    runs, cut = {}, {d: set() for d, _ in docs}
    for d, lines in places:
        for a in range(len(lines)):
            words, run = 0, []
            for b in range(a, len(lines)):
                words += len(lines[b][1].split())
                run.append(lines[b][1])
                if words >= min_words:
                    first, at = runs.setdefault(tuple(run), (d, a))
                    if first != d or a >= at + len(run):
                        cut[d] |= {i for i, _ in lines[a:b + 1]}
    return {d: "\n".join(x for i, x in enumerate(t.split("\n")) if i not in cut[d]) for d, t in docs}


def test_equals_brute_force(table):
    rng = random.Random(2)
    for min_words, kinds in ((5, 6), (9, 3), (1, 12)):
        lines = ["", "  ", *(" ".join(f"w{i}x{j}" for j in range(1 + i % 4)) for i in range(kinds))]
        docs = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 14)))) for i in range(40)]
        got = without_repeated_lines(table(docs, "doc_id long, text string"), min_words)
        assert {r.doc_id: r.text for r in got.collect()} == brute(docs, min_words)


def test_odd_rows(table):
    long = " ".join(["word"] * 60)
    docs = table([(1, long), (2, long + "\nrest"), (2, long + "\nrest"), (3, None), (None, long), (4, ""), (5, (long + "\n") * 3000)],
                 "doc_id long, text string")
    got = without_repeated_lines(docs)
    assert set(docs.columns) <= set(got.columns)
    assert sorted((r.doc_id or 0, r.text, r.removed_lines) for r in got.collect() if r.doc_id != 3) == [
        (0, long, 0), (1, long, 0), (2, "rest", 1), (2, "rest", 1), (4, "", 0), (5, "", 3000)]
    assert [r.text for r in got.filter("doc_id = 3").collect()] == [None]
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_the_first_copy_stays_whole_when_copies_overlap(table):
    line = " ".join(["word"] * 30)
    got = without_repeated_lines(table([(1, "\n".join([line] * 4)), (2, "\n".join([line] * 3))], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {1: f"{line}\n{line}", 2: ""}
