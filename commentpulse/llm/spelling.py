"""Spelling variants: words that differ by one letter, and the common form behind rare ones.

All words stand in two tries, one of the words and one of the reversed words. Every
trie node has a number, so a place in a word is a pair of numbers: the node of what
stands before it and the node of what stands after it. A word has two kinds of pairs:
*whole* ones for the places between its letters, and *skipping* ones that leave out
one letter. Equal skipping pairs belong to words that differ in one replaced letter;
a skipping pair equal to a whole one, to words that differ in one inserted letter.
A join on the pairs so finds exactly the neighbours, without comparing any words.

The tries are numbered where the sorted words lie. Words are dealt to ranges by
sampled bounds; only nodes on the path of a bound can belong to several ranges, and
these get their numbers beforehand.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentpulse.sources.tables import landed

LETTERS = "A-Za-zÀ-ÿ"
HELD_WORDS = 100_000  # distinct words a task counts before it passes them on
BOUND_LETTERS = 64  # bounds of ranges are cut to this length
SAMPLED = 40  # sampled words for each range
BATCH_ROWS = 100_000
PAIR_COLUMNS = ["before", "after", "id", "n", "kind"]
WHOLE, SKIPS, LAST_SKIPS = range(3)
RANGE_BITS = 40  # a number is that of its range, then so many bits counted within it


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)``: the words of ``docs (text)`` and how often they stand in all texts.

    Words are runs of ``LETTERS``, with A-Z in lower case; a null text has none.
    Shorter and rarer ones are left out.
    """
    run = re.compile(f"[{LETTERS}]{{{max(min_length, 1)},}}")

    def table(held):
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    def count(batches):
        held = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(run.findall((text.as_py() or b"").lower().decode("utf-8", "replace")))
                if len(held) > HELD_WORDS:
                    yield table(held)
                    held = Counter()
        yield table(held)

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _shared(a: str, b: str) -> int:
    """Length of the common prefix."""
    return sum(1 for _ in takewhile(lambda x: x[0] == x[1], zip(a, b)))


class Ranges:
    """Sorted ranges of words, and the numbers of the trie nodes that more than one range can hold.

    If words of two ranges share a prefix, so does each bound between them. A range
    therefore shares nodes with others only on the paths of its own two bounds.
    """

    def __init__(self, bounds: list[str]):
        self.bounds, self.paths, last = sorted(set(bounds)), [], 0
        for i, bound in enumerate(self.bounds):
            path = self.paths[-1][:_shared(self.bounds[i - 1], bound) + 1] if i else [0]
            new = len(bound) + 1 - len(path)
            self.paths.append(path + list(range(last + 1, last + 1 + new)))
            last += new

    def range_of(self, word: str) -> int:
        return bisect_right(self.bounds, word)

    def numbered(self, rows):
        """``(place, nodes, rest)`` for rows ``(range, word, *rest)``, sorted by their first two columns.

        ``nodes`` are the numbers of the nodes from the root to the whole word. Places
        rise in the order of all words.
        """
        here, word, path, nodes, place = None, "", [0], 0, 0
        for at, following, *rest in rows:
            if at != here:
                here, word, path, nodes, place = at, "", [0], 0, 0
            del path[_shared(word, following) + 1:]
            word = following
            for bound in (at - 1, at):
                if 0 <= bound < len(self.bounds):
                    path += self.paths[bound][len(path):_shared(self.bounds[bound], word) + 1]
            first = (at + 1 << RANGE_BITS) + nodes
            nodes += len(word) + 1 - len(path)
            path += range(first, (at + 1 << RANGE_BITS) + nodes)
            yield (at << RANGE_BITS) + place, path.copy(), rest
            place += 1


def _rows(batches):
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _ranges(words: DataFrame, total: int, ranges: int) -> Ranges:
    """Ranges of about equal size, from a sample of bounded size."""
    every = max(1, total // (ranges * SAMPLED))
    sample = words.filter(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select(F.substring("word", 1, BOUND_LETTERS).alias("w"))
    sample = sorted(r.w for r in sample.collect())
    return Ranges(sample[SAMPLED::SAMPLED])


def _number_words(words: DataFrame, ranges: Ranges, back: Ranges) -> DataFrame:
    """``(id, word, n, prefixes, back)``: the path of each word, and the range of the reversed word."""
    def deal(batches):
        for batch in batches:
            at = pa.array([ranges.range_of(w) for w in batch.column(0).to_pylist()], pa.int32())
            yield pa.RecordBatch.from_arrays([at, *batch.columns], ["at", "word", "n"])

    def number(batches):
        out, size = [], 0
        for place, path, (word, n) in ranges.numbered((at, word, word, n) for at, word, n in _rows(batches)):
            out.append((place, word, n, path, back.range_of(word[::-1])))
            size += len(path)
            if size > BATCH_ROWS:
                yield table(out)
                out, size = [], 0
        yield table(out)

    names, types = ["id", "word", "n", "prefixes", "back"], [pa.int64(), pa.string(), pa.int64(), pa.list_(pa.int64()), pa.int32()]

    def table(rows):
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    dealt = words.select("word", "n").mapInArrow(deal, "at int, word string, n long")
    return dealt.repartition("at").sortWithinPartitions("at", "word").mapInArrow(
        number, "id long, word string, n long, prefixes array<long>, back int")


def _pairs(numbered: DataFrame, back: Ranges) -> DataFrame:
    """``(before, after, id, n, kind)`` for every place of every word: ``WHOLE``, ``SKIPS`` or ``LAST_SKIPS``.

    Leaving out any of several equal letters in a row gives the same word; only the last
    of them is of the kind ``LAST_SKIPS``.
    """
    def pair(batches):
        out, size = [], 0
        for _, suffixes, (reverse, word_id, n, prefixes) in back.numbered((at, word, word, *rest) for at, word, *rest in _rows(batches)):
            before, after, length = np.array(prefixes), np.array(suffixes)[::-1], len(reverse)
            letters = np.frombuffer(reverse[::-1].encode("utf-32-le"), np.uint32)
            kind = np.full(2 * length + 1, WHOLE, np.int8)
            kind[:length] = np.where(np.append(letters[1:] != letters[:-1], True)[:length], LAST_SKIPS, SKIPS)
            out.append((np.concatenate([before[:-1], before]), np.concatenate([after[1:], after]),
                        np.full(len(kind), word_id), np.full(len(kind), n), kind))
            size += len(kind)
            if size > BATCH_ROWS:
                yield table(out)
                out, size = [], 0
        if out:
            yield table(out)

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], PAIR_COLUMNS)

    reverse = numbered.select("back", F.reverse("word").alias("reverse"), "id", "n", "prefixes")
    return reverse.repartition("back").sortWithinPartitions("back", "reverse").mapInArrow(
        pair, "before long, after long, id long, n long, kind byte")


def _first(rows: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """The first of ``rows`` in each group; a row after the last where it has none."""
    first = np.full(groups, len(group))
    first[group[rows[::-1]]] = rows[::-1]
    return first


def _near_in_groups(before, after, word, n, kind):
    """``(id, near, n, other)`` for pairs sorted by place, then most frequent word first: how many words
    are near at that place, and the count and id of the first of them."""
    group = np.cumsum(np.append(True, (before[1:] != before[:-1]) | (after[1:] != after[:-1]))) - 1
    shared = np.bincount(group)[group] > 1
    group, word, n, kind = np.unique(group[shared], return_inverse=True)[1], word[shared], n[shared], kind[shared]
    rows, groups = np.arange(len(group)), len(group) and group[-1] + 1
    skips, last = np.nonzero(kind != WHOLE)[0], np.nonzero(kind == LAST_SKIPS)[0]
    top, whole, longer = _first(skips, group, groups), _first(np.nonzero(kind == WHOLE)[0], group, groups), _first(last, group, groups)
    second = _first(skips[skips != top[group[skips]]], group, groups)
    n_skips, n_last = np.bincount(group[skips], minlength=groups), np.bincount(group[last], minlength=groups)
    shorter = np.where(kind == LAST_SKIPS, whole[group], len(rows))
    near = np.where(kind == WHOLE, n_last[group], n_skips[group] - 1 + (shorter < len(rows)))
    best = np.where(kind == WHOLE, longer[group], np.minimum(np.where(top[group] == rows, second[group], top[group]), shorter))
    found = near > 0
    return word[found], near[found], n[best[found]], word[best[found]]


def _neighbours(pairs: DataFrame) -> DataFrame:
    """``(id, n_near, best)``: number of near words, and the count and id of the most frequent one.

    Words that share a pair are summed up together instead of being paired with each
    other. They differ in one letter at one place, so there are no more than letters.
    """
    def summed(columns):
        return pa.RecordBatch.from_arrays([pa.array(c) for c in _near_in_groups(*columns)], ["id", "near", "n", "other"])

    def add_up(batches):
        held = None
        for batch in batches:
            new = [c.to_numpy() for c in batch.columns]
            held = new if held is None else [np.concatenate(c) for c in zip(held, new)]
            # The last place may go on in the next batch.
            ends = np.nonzero((held[0] != held[0][-1:]) | (held[1] != held[1][-1:]))[0]
            if len(ends):
                yield summed([c[:ends[-1] + 1] for c in held])
                held = [c[ends[-1] + 1:] for c in held]
        if held and len(held[0]):
            yield summed(held)

    places = pairs.repartition("before", "after").sortWithinPartitions("before", "after", F.desc("n"), "id")
    return places.mapInArrow(add_up, "id long, near long, n long, other long").groupBy("id").agg(
        F.sum("near").alias("n_near"), F.max(F.struct("n", (-F.col("other")).alias("first"))).alias("best"))


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """``(id, root)`` for ``forms (id, form)``: where following the forms ends, after ``steps`` at most."""
    roots = forms.select("id", F.col("form").alias("root"))
    for _ in range(max(0, math.ceil(math.log2(max(steps, 1))))):  # each round doubles the steps taken
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("further"))
        roots = landed(roots.join(onward, "root", "left").select("id", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``words (word, n)``.

    Two words are near if they differ by one inserted, deleted or replaced code point;
    ``n_near`` is their number. ``form`` is the near word of largest ``n``, the first in
    code-point order of several, if it is at least ``ratio`` (more than 1) times as
    frequent, else null; ``form_n`` is its ``n``. ``root`` is where following the forms
    ends, the word itself without any. Counts of repeated words are added up; rows with a
    null word or count are left out.
    """
    if ratio <= 1:
        raise ValueError("ratio must be more than 1")
    counted = words.filter("word is not null and n is not null").groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    words = landed(counted, "words")
    total, most = words.agg(F.count("*"), F.max("n")).first()
    ranges = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    back = _ranges(words.select(F.reverse("word").alias("word")), total, ranges)
    numbered = landed(_number_words(words, _ranges(words, total, ranges), back), "numbered-words")
    near = numbered.select("id", "word", "n").join(_neighbours(_pairs(numbered, back)), "id", "left")
    common = F.col("best.n") >= F.col("n") * ratio
    near = landed(near.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                              F.when(common, -F.col("best.first")).alias("form_id"),
                              F.when(common, F.col("best.n")).alias("form_n")), "near-words")
    with_form = near.filter("form_id is not null")
    roots = _roots(with_form.select("id", F.col("form_id").alias("form")), int(math.log(max(most or 1, 1), ratio)) + 1)
    texts = near.select(F.col("id").alias("of"), F.col("word").alias("text"))
    named = (with_form.join(roots, "id")
             .join(texts.withColumnRenamed("text", "form"), F.col("form_id") == F.col("of")).drop("of")
             .join(texts.withColumnRenamed("text", "root_word"), F.col("root") == F.col("of")))
    columns = ["n", "n_near", "form_n"]
    return named.select("word", "form", F.col("root_word").alias("root"), *columns).unionByName(
        near.filter("form_id is null").select("word", F.lit(None).cast("string").alias("form"), F.col("word").alias("root"), *columns))


def document_spellings(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Spelling variants among the words of ``docs (text)``."""
    return spelling_variants(word_counts(docs, min_length, min_count), ratio)
