"""Packing: tokenized documents into training windows of equal length.

Every document is tokenized and closed with an end token. Documents longer than
a window are first cut into full windows; the rest of each is one piece. Pieces
are then placed by best-fit decreasing: the longest first, each into the open
window with the least room that still holds it, found in a segment tree indexed
by remaining room.

Only lengths travel to the placement. It runs in groups of bounded size, dealt
by a hash, so that no task ever sees all pieces; each group leaves at most a few
windows partly filled.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.llm.frames import type_of
from commentpulse.sources.tables import landed

WINDOW = 2048
END_TOKEN = 1
GROUP_PIECES = 100_000  # mean pieces placed together; bounds one task's memory
END_OF_TEXT = "<|endoftext|>"  # the vocabulary's special token; its id is the first after the rank file's

# The split pattern that belongs to the byte-level vocabulary.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


# White space as the split pattern's regular expressions know it.
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONGEST_SPACE = 100_000  # longer runs of white space would exhaust the matcher's stack


def vocabulary_file() -> str:
    """Default vocabulary: the byte-level BPE rank file in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoder(ranks: bytes, longest_space: int = LONGEST_SPACE):
    """A function from text to byte-level BPE ids, for the lines (base64 token, rank) of a rank file.

    ``END_OF_TEXT`` in a text becomes the special token it names. A run of more than
    ``longest_space`` white space characters is encoded beside the split pattern,
    with the same result: all of it is one piece, but for a last character that
    has text after it.
    """
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    split = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary
    unsplit = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=table, special_tokens={}).encode_ordinary
    long_run = re.compile(f"{_SPACE}{{{longest_space + 1},}}")

    def ordinary(text: str) -> list[int]:
        ids, at = [], 0
        for run in long_run.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += split(text[at:run.start()]) + unsplit(text[run.start():end])
            at = end
        return ids + split(text[at:])

    def encode(text: str) -> list[int]:
        first, *others = text.split(END_OF_TEXT)
        ids = ordinary(first)
        for part in others:
            ids.append(len(table))
            ids += ordinary(part)
        return ids

    return encode


def token_pieces(docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW,
                 end_token: int = END_TOKEN, id_bytes: int = 4) -> DataFrame:
    """Token ids of ``docs (doc_id, text)``, cut into pieces of at most one window.

    Rows: ``doc_id, start, length, ids, doc_tokens``. ``ids`` holds unsigned
    little-endian token ids of ``id_bytes`` bytes each; ``start`` is the number of the document's
    ids before the piece. A null or empty text gives one piece with the end
    token alone.
    """
    with open(vocabulary or vocabulary_file(), "rb") as f:
        ranks = f.read()  # a few MB; executors need no copy of the file

    def cut(batches):
        encode = encoder(ranks)
        for batch in batches:
            rows, owner, size = [], [], 0
            for i, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_token], dtype=f"<u{id_bytes}")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    rows.append((start, len(piece), piece.tobytes(), len(ids)))
                    owner.append(i)
                    size += len(piece)
                if size > 4_000_000:
                    yield _pieces(batch, owner, rows)
                    rows, owner, size = [], [], 0
            yield _pieces(batch, owner, rows)

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {type_of(docs, 'doc_id')}, start long, length long, ids binary, doc_tokens long")


def _pieces(batch, owner, rows):
    start, length, ids, total = zip(*rows) if rows else ((),) * 4
    return pa.RecordBatch.from_arrays(
        [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
         pa.array(ids, pa.binary()), pa.array(total, pa.int64())], ["doc_id", "start", "length", "ids", "doc_tokens"])


class OpenWindows:
    """Open windows by remaining room; a segment tree finds the tightest fit."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)  # windows below each node; leaf r: windows with room r
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, window_id: int, room: int) -> None:
        if room:
            self.by_room[room].append(window_id)
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room of at least ``length``."""
        node = self.leaves + length
        if not self.count[node]:
            # Up to the first right neighbour that holds a window, then down to its first leaf.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room


def best_fit_decreasing(lengths, window: int) -> tuple[list[int], list[int]]:
    """(window, offset) of each piece, for lengths in descending order."""
    windows, offsets, opened, free = [], [], 0, OpenWindows(window)
    for length in lengths:
        found = free.take(length)
        if found is None:
            found, opened = (opened, window), opened + 1
        at, room = found
        windows.append(at)
        offsets.append(window - room)
        free.put(at, room - length)
    return windows, offsets


def place_pieces(pieces: DataFrame, window: int = WINDOW, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces ``(doc_id, start, length, ...)``.

    ``pieces`` is read twice, so give a stored table. Pieces of a sequence
    follow each other from offset 0 without gaps.
    """
    groups = pieces.count() // group_pieces + 1
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = ", ".join(f"`{c}` {type_of(pieces, c)}" for c in columns) + ", sequence_id long, offset long"

    def place(key, table):
        table = table.select(columns).sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        windows, offsets = best_fit_decreasing(table["length"].to_pylist(), window)
        first = key[0].as_py() << 32
        return (table.append_column("sequence_id", pa.array(np.array(windows, "int64") + first, pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64())))

    # Row numbers of a stored table, not ids, deal the pieces: a repeated id can't fill one group.
    row = F.monotonically_increasing_id()
    dealt = pieces.select(*columns, F.pmod(F.xxhash64(row), F.lit(groups)).alias("piece_group"))
    return dealt.groupBy("piece_group").applyInArrow(place, schema)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW) -> DataFrame:
    """Packed training sequences ``sequence_id, n_tokens, ids, doc_ids``.

    ``ids``: the sequence's token ids, unsigned little-endian, two bytes each if
    the vocabulary allows it and four otherwise; ``doc_ids``: the document of
    each piece, in order.
    """
    with open(vocabulary or vocabulary_file(), "rb") as f:
        id_bytes = 2 if sum(1 for _ in f) < 1 << 16 else 4  # the special token takes one more id
    numbered = token_pieces(docs, vocabulary, window, id_bytes=id_bytes).withColumn("piece_id", F.monotonically_increasing_id())
    pieces = landed(numbered, "token-pieces")
    placed = place_pieces(pieces.select("doc_id", "start", "length", "piece_id"), window)
    part = F.struct("offset", "length", "doc_id", "ids")
    parts = placed.join(pieces.select("piece_id", "ids"), "piece_id").groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(part)).alias("parts"))  # at most one window of tokens
    return parts.select(
        "sequence_id", F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p.length).alias("n_tokens"),
        F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p.ids)), "")).alias("ids"), F.col("parts.doc_id").alias("doc_ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"))
    checked = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return place_pieces(landed(checked, "piece-lengths"))
