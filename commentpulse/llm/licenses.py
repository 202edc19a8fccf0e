"""License scan: which documents carry which license notices, and where.

Two detectors work on the words of a text (ASCII letters in lower case, digits
and all non-ASCII characters; everything else separates):

* *phrases* such as "mit license" are found wherever their words stand
  consecutively;
* *notices* are found by an exact set-similarity join. Every text is cut into
  blocks (its lines; longer lines into overlapping windows), and a block
  matches a notice when it holds at least ``threshold`` of the notice's
  distinct words, among them all that name a license. If every word it shares with one
  notice is also shared with another, and more, only the other counts. Words are ordered by how many blocks of the whole corpus hold
  them, rarest first, so that a match must share a word within short prefixes;
  length and position filters discard most of the rest before any overlap is
  counted. The filters never lose a match. A notice wrapped over line ends
  matches when as many consecutive words as it has hold that share of it; the
  narrower stretch keeps a line's neighbours from adding chance words.

The notices are an argument, not data: their size is checked, and their index
travels with the tasks.
"""

from __future__ import annotations

import math
from collections import Counter, deque

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.llm.frames import type_of

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening sentences of public license texts and notices, by label.
NOTICES = {
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the "
        "GNU Lesser General Public License",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ],
    "cc-by": ["Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0."],
}

# Words that name a license: a notice with one of them is not found without it.
NAMES = frozenset({"apache", "cc", "creative", "gnu", "lesser", "mit", "mozilla", "nc"})

MAX_NOTICE_WORDS = 1_000_000  # the notices' index is sent to every task

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
# Lower-cases A-Z; turns separators into spaces, except the line end.
_TO_WORDS = bytes(b if b in _WORD_BYTES or b == 10 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def normalized(text: bytes | None) -> bytes:
    return (text or b"").translate(_TO_WORDS)


def windows(words: list[bytes], longest: int):
    """The words, if more than ``2 * longest`` in windows of that many, each starting ``longest`` after the one before.

    Any ``longest`` consecutive words stand together in one of them.
    """
    if words:
        for start in range(0, max(len(words) - longest, 1), longest):
            yield words[start:start + 2 * longest]


def blocks(text: bytes, longest: int):
    """Word lists of the lines of a normalized text; long lines in windows."""
    for line in text.split(b"\n"):
        yield from windows(line.split(), longest)


def phrase_places(text: bytes, words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Indices of the words at which the phrase starts."""
    if any(w not in text for w in phrase):
        return []
    first, n = phrase[0], len(phrase)
    return [i for i, w in enumerate(words) if w == first and words[i:i + n] == phrase]


class NoticeIndex:
    """Notices as word sets in global order, with an index of their prefixes."""

    def __init__(self, notices: dict[str, list[str]], block_counts: dict[bytes, int], threshold: float):
        vocabulary = {w for texts in notices.values() for t in texts for w in normalized(t.encode()).split()}
        order = sorted(vocabulary, key=lambda w: (block_counts.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(order)}
        self.sets, self.prefixes = [], {}
        for label, texts in sorted(notices.items()):
            for text in texts:
                words = normalized(text.encode()).split()
                ranks = sorted({self.rank[w] for w in words})
                if not ranks:
                    continue
                need = max(1, math.ceil(threshold * len(ranks) - 1e-9))
                for place, r in enumerate(ranks[:len(ranks) - need + 1]):
                    self.prefixes.setdefault(r, []).append((len(self.sets), place))
                self.sets.append((label, frozenset(ranks), need, len(words)))
        self.names = frozenset(self.rank[w.encode()] for w in NAMES if w.encode() in self.rank)
        self.prefix_words = frozenset(order[r] for r in self.prefixes)

    def named(self, notice: frozenset[int], held) -> bool:
        """Whether the names in the notice are all held."""
        return all(r in held for r in notice & self.names)

    def matches(self, words: list[bytes]) -> dict[int, frozenset[int]]:
        """For each notice that the block matches, its words that the block holds."""
        if self.prefix_words.isdisjoint(words):
            return {}
        # Words outside all notices can't add to an overlap and are left out.
        ranks = sorted({self.rank[w] for w in words if w in self.rank})
        found, seen = {}, set()
        for at, r in enumerate(ranks):
            for k, place in self.prefixes.get(r, ()):
                _, notice, need, _ = self.sets[k]
                if k in seen or len(ranks) < need or at > len(ranks) - need:
                    continue
                seen.add(k)  # the first common word bounds the overlap
                if 1 + min(len(ranks) - at, len(notice) - place) - 1 < need:
                    continue
                common = notice.intersection(ranks)
                if len(common) >= need and self.named(notice, common):
                    found[k] = common
        return found

    def wrapped(self, k: int, lines: list[list[bytes]], alone: set[int]) -> list[tuple[int, frozenset[int]]]:
        """Where notice ``k`` runs over a line end, outside the lines that match it ``alone``, and its words held there."""
        _, notice, need, size = self.sets[k]
        words = ((number, w) for number, line in enumerate(lines) for w in line)
        near, held, found, begin = deque(), Counter(), [], -size
        for at, (number, word) in enumerate(words):
            if (r := self.rank.get(word)) not in notice:
                continue
            near.append((at, number, r))
            held[r] += 1
            while near[0][0] <= at - size:
                gone = near.popleft()[2]
                held[gone] -= 1
                if not held[gone]:
                    del held[gone]
            start, first, _ = near[0]
            if len(held) < need or first == number or not self.named(notice, held) or any(n in alone for _, n, _ in near):
                continue
            if start >= begin + size:
                found.append((start, frozenset(held)))
                begin = start
            elif len(held) > len(found[-1][1]):  # still the same place
                found[-1] = (begin, frozenset(held))
        return found

    def _labels(self, matched: dict[int, frozenset[int]], others=()) -> list[tuple[str, float]]:
        """(label, share) of the notices matched, without those whose words all belong to a longer match."""
        held = [*matched.values(), *others]
        return [(self.sets[k][0], len(common) / len(self.sets[k][1])) for k, common in matched.items()
                if not any(common < other for other in held)]

    def places(self, text: bytes, longest: int) -> list[list[tuple[str, float]]]:
        """(label, share) of the notices matched, for each block or wrapped place of a normalized text that matches any."""
        lines, found, alone = [line.split() for line in text.split(b"\n")], [], {}
        for number, line in enumerate(lines):
            for block in windows(line, longest):
                if matched := self.matches(block):
                    found.append(self._labels(matched))
                    for k in matched:
                        alone.setdefault(k, set()).add(number)
        if len(lines) > 1:
            near = {k for block in windows(text.split(), longest) for k in self.matches(block)}
            over = [(at, k, held) for k in sorted(near) for at, held in self.wrapped(k, lines, alone.get(k, set()))]
            for at, k, held in over:
                beside = [other for start, _, other in over if abs(start - at) < longest]
                found.append(self._labels({k: held}, beside))
        return [labels for labels in found if labels]


def _longest(notices) -> int:
    sizes = [len(normalized(t.encode()).split()) for texts in notices.values() for t in texts]
    if sum(sizes) > MAX_NOTICE_WORDS:
        raise ValueError(f"the notices hold {sum(sizes)} words; at most {MAX_NOTICE_WORDS} can be sent to the tasks")
    return max(sizes, default=1) or 1


def notice_word_counts(docs: DataFrame, notices: dict[str, list[str]]) -> dict[bytes, int]:
    """For each word of the notices, how many text blocks of the corpus hold it."""
    longest = _longest(notices)
    vocabulary = frozenset(w for ts in notices.values() for t in ts for w in normalized(t.encode()).split())

    def count(batches):
        held = Counter()
        for batch in batches:
            for text in batch.column(0):
                for words in blocks(normalized(text.as_py()), longest):
                    if not vocabulary.isdisjoint(words):
                        held.update(vocabulary.intersection(words))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(held), pa.binary()),
                                          "n": pa.array(list(held.values()), pa.int64())})

    rows = (docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())  # one row per notice word at most
    return {bytes(r.word): r.n for r in rows}


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, phrases: dict[str, str] = PHRASES,
                  threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs (doc_id, text)``; other columns are ignored.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number of phrase
    places and the smallest and largest word index at which one starts (null
    without any); ``base_labels``: labels of the phrases; ``labels``: those and
    the labels of the notices, distinct, sorted and comma-joined; ``score``:
    the largest share of a notice found in one place, 1 where a phrase stands, 0
    without a match; ``notice_blocks``: how many blocks match a notice, and how
    many times one is wrapped over line ends.

    A null text counts as empty: no words, no labels, score 0. Repeated rows
    each get their own result.
    """
    longest = _longest(notices)
    index = NoticeIndex(notices, notice_word_counts(docs, notices), threshold)
    wanted = [(normalized(p.encode()).split(), label) for p, label in phrases.items()]

    def scan(batches):
        for batch in batches:
            out = {k: [] for k in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score",
                                   "notice_blocks")}
            for text in batch.column(1):
                text = normalized(text.as_py())
                words = text.split()
                places, base = [], set()
                for phrase, label in wanted:
                    if at := phrase_places(text, words, phrase):
                        places += at
                        base.add(label)
                matched = index.places(text, longest)
                best = max((share for m in matched for _, share in m), default=0.0)
                row = (len(words), len(places), min(places, default=None), max(places, default=None),
                       ",".join(sorted(base)), ",".join(sorted(base | {label for m in matched for label, _ in m})),
                       1.0 if base else best, len(matched))
                for column, value in zip(out.values(), row):
                    column.append(value)
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(v, t) for v, t in zip(out.values(), types))], ["doc_id", *out])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scan, f"doc_id {type_of(docs, 'doc_id')}, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double, notice_blocks long")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with the places of plain license names."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
