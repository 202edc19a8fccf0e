import random
import time

from hypothesis import given
from hypothesis import strategies as st

from commentpulse.llm.contamination import CHARS_PER_EDIT, Items, best_match, find_quotes, plain, without_quotes

ITEM = "Which of these seven rivers flows into the northern sea, and through how many countries does it pass?"


def fewest_edits(item, text):
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, x in enumerate(item, 1):
            new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (x != c)))
        row = new
        best = min(best, row[-1])
    return best


@given(st.text("abc", min_size=1, max_size=70), st.text("abc", max_size=90))
def test_distance_equals_dynamic_programming(item, text):
    assert best_match(item, text)[0] == fewest_edits(item, text)


def test_edited_quotes_are_found(table):
    rng = random.Random(5)
    budget, rows = len(ITEM) // CHARS_PER_EDIT, []
    for i in range(60):
        quote = list(plain(ITEM))
        for _ in range(i % (budget + 3)):
            at = rng.randrange(len(quote))
            quote[at:at + 1] = rng.choice(["", "#", "##"])[:2]
        rows.append((i, "made up prose before " * 5 + "".join(quote) + " and after"))
    got = {r.doc_id: r for r in find_quotes(table(rows, "doc_id long, text string"), table([(7, ITEM)], "item_id long, text string")).collect()}
    for doc_id, text in rows:
        edits = fewest_edits(plain(ITEM), text)
        assert (doc_id in got) == (edits <= budget)
        if doc_id in got:
            r = got[doc_id]
            assert r.edits == edits == fewest_edits(plain(ITEM), plain(text)[r.start:r.end])


def test_odd_rows(table):
    docs = table([(1, ITEM.upper().replace(" ", "\n ")), (1, ITEM), (None, ITEM), (2, None), (3, ""), (4, "x" * 300_000), (5, ITEM[:50])],
                 "doc_id long, text string")
    items = table([(1, ITEM), (1, ITEM), (2, ITEM), (3, None), (4, ""), (None, "x")], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.item_id) for r in find_quotes(docs, items).collect()) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2)]
    kept = without_quotes(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert without_quotes(docs, items.limit(0)).count() == 7 and find_quotes(docs.limit(0), items).count() == 0


def test_short_items_are_found_as_whole_words(table):
    # Made-up questions and texts.
    docs = table([(1, "They asked: What is  7 + 5? Nobody knew."), (2, "what is 7 + 6?"), (3, "17 + 50"), (4, "so 7 + 5, and 7 + 5"),
                  (5, "a smallcapital city"), (6, "Capital city")], "doc_id long, text string")
    items = table([(1, "What is 7 + 5?"), (2, "7 + 5"), (3, "capital city")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.edits, r.start, r.end) for r in find_quotes(docs, items).collect())
    assert got == [(1, 1, 0, 12, 26), (1, 2, 0, 20, 25), (4, 2, 0, 3, 8), (4, 2, 0, 14, 19), (6, 3, 0, 0, 12)]
    assert sorted(r.doc_id for r in without_quotes(docs, items).collect()) == [2, 3, 5]


def test_a_piece_repeated_in_a_text_costs_little():
    rng = random.Random(8)
    item = "".join(rng.choices("abcdefghij ", k=8000)).replace("  ", "a ").strip()
    quote = item[:3000] + "#" + item[3004:6000] + "##" + item[6000:]
    text = item[4000:4014] * 1000 + quote + item[4000:4014] * 1000
    began = time.perf_counter()
    found = Items([(1, item)]).quotes(text)
    assert time.perf_counter() - began < 5
    assert [(edits, text[start:end]) for _, edits, start, end in found] == [(6, quote)]
