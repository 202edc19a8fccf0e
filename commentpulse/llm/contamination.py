"""Benchmark decontamination: documents that quote test items, even with small changes.

An item may be quoted with up to ``len(item) // CHARS_PER_EDIT`` inserted, deleted
or replaced characters. Cut into one piece more than that budget, it leaves at
least one piece unchanged wherever it is quoted. All pieces are looked up in each
text at once. Of pieces half as long, more than the budget must then stand about where
the item has them; if so, Myers' bit-parallel algorithm computes the edit distance
between the item and the best matching stretch of text. Short items
would match by chance that way; they must be quoted unchanged and as whole words.

Texts are compared in lower case with every run of white space as one space.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.llm.frames import type_of

CHARS_PER_EDIT = 15
SHORTEST_EDITED = 20  # characters; shorter items are found only unchanged and as whole words
BLOCK_CHARS = 8_000_000  # items looked for in one pass; bounds what is sent to the tasks


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def edit_budget(item: str) -> int:
    return len(item) // CHARS_PER_EDIT if len(item) >= SHORTEST_EDITED else 0


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether neither end of ``text[start:end]`` cuts through a word or number."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` consecutive pieces of about equal length, with their places."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """Fewest edits between ``item`` and any stretch of ``text``, and where the first such stretch ends."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    size, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    more, less, edits = size, 0, len(item)  # vertical differences of +1 and -1, as bits
    best, end = edits, 0
    for at, c in enumerate(text, 1):
        same = masks.get(c, 0)
        diagonal = (((same & more) + more) ^ more) | same | less
        right, left = less | ~(diagonal | more) & size, more & diagonal
        edits += bool(right & last) - bool(left & last)
        right, left = right << 1 & size, left << 1 & size  # a match may begin anywhere: no cost in row 0
        more, less = left | ~(diagonal | right) & size, right & diagonal
        if edits < best:
            best, end = edits, at
    return best, end


class Items:
    """Test items and an automaton of all their pieces."""

    def __init__(self, items: list[tuple[object, str]]):
        self.items, where = items, {}
        for k, (_, text) in enumerate(items):
            for at, piece in pieces(text, edit_budget(text)):
                where.setdefault(piece, []).append((k, at))
        self.automaton = ahocorasick.Automaton()
        for piece, places in where.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()
        self.halves = [pieces(text, 2 * edit_budget(text) + 1) for _, text in items]

    def likely(self, k: int, text: str, start: int) -> bool:
        """Whether item ``k`` can stand near ``start`` within its budget.

        An edit changes one of the short pieces at most and moves those behind it by one.
        """
        budget = missing = edit_budget(self.items[k][1])
        for at, piece in self.halves[k]:
            if text.find(piece, max(0, start + at - budget), max(0, start + at + len(piece) + budget)) < 0:
                missing -= 1
                if missing < 0:
                    return False
        return True

    def quotes(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item number, edits, start, end) of each quote in a plain text."""
        if not self.items:
            return []
        found, tried, covered = [], set(), {}
        for last, (size, places) in self.automaton.iter(text):
            for k, at in places:
                start, item = last + 1 - size - at, self.items[k][1]
                if (k, start) in tried or last < covered.get(k, 0):
                    continue
                if len(item) < SHORTEST_EDITED:
                    if whole_words(text, start, last + 1):
                        found.append((k, 0, start, last + 1))
                        covered[k] = last + 1
                    continue
                tried.add((k, start))
                if not self.likely(k, text, start):
                    continue
                budget = edit_budget(item)
                begin = max(0, start - budget)
                edits, end = best_match(item, text[begin:start + len(item) + budget])
                if edits <= budget:
                    _, length = best_match(item[::-1], text[begin:begin + end][::-1])
                    found.append((k, edits, begin + end - length, begin + end))
                    covered[k] = begin + end
        return found


def item_blocks(benchmark: DataFrame):
    """The usable items of ``benchmark (item_id, text)`` as lists of (id, plain text) of bounded size, with the ids' type.

    Null and empty texts are left out, repeated rows taken once.
    """
    items = benchmark.filter("text is not null").select("item_id", "text").distinct()
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    for number in range(blocks):
        some = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number).orderBy("item_id", "text").toArrow()
        plain_items = ((i, plain(x)) for i, x in zip(some["item_id"].to_pylist(), some["text"].to_pylist()))
        yield list(dict.fromkeys(x for x in plain_items if x[1])), some.schema.field("item_id").type


def find_quotes(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Quotes of ``benchmark (item_id, text)`` in ``docs (doc_id, text)``.

    Rows: ``doc_id, item_id, edits, start, end``, the place in the plain text.
    Null and empty texts quote nothing and are not quoted. Items of equal text
    are each reported; repeated rows of an item once. Each repeated document row
    is reported. Items are taken in blocks of bounded size, each looked for in
    all documents.
    """
    out = None
    for block, item_type in item_blocks(benchmark):
        def search(batches, block=block, item_type=item_type):
            items = Items(block)
            for batch in batches:
                rows = [(i, block[k][0], *quote) for i, text in enumerate(batch.column(1))
                        for k, *quote in items.quotes(plain(text.as_py()))]
                owner, item, edits, start, end = zip(*rows) if rows else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(item, item_type), pa.array(edits, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["doc_id", "item_id", "edits", "start", "end"])

        part = docs.select("doc_id", "text").mapInArrow(
            search, f"doc_id {type_of(docs, 'doc_id')}, item_id {type_of(benchmark, 'item_id')}, edits int, start long, end long")
        out = part if out is None else out.unionByName(part)
    return out


def without_quotes(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose ``text`` quotes no item of ``benchmark (item_id, text)``."""
    for block, _ in item_blocks(benchmark):
        def keep(batches, block=block):
            items = Items(block)
            for batch in batches:
                yield batch.filter(pa.array([not items.quotes(plain(t.as_py())) for t in batch.column("text")], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def quoted_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document quotes a benchmark item, with the number of edits."""
    return find_quotes(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
