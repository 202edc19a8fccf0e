import os
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from commentpulse.llm.packing import best_fit_decreasing, encoder, pack_documents, place_pieces, token_pieces, vocabulary_file

# Made-up texts.
ROWS = [(1, "A short text."), (2, None), (3, ""), (4, "word " * 9000), (5, "déjà vu 你好 🎉"), (5, "déjà vu 你好 🎉"), (None, "no id"),
        *((100 + i, "filler text " * (i % 90)) for i in range(300))]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_pieces_hold_the_tokenizers_ids(table, tokenizer):
    pieces = token_pieces(table([*ROWS, (6, "a <|endoftext|> b")], "doc_id long, text string")).collect()
    for doc_id, text in ((4, ROWS[3][1]), (2, ""), (3, ""), (6, "a <|endoftext|> b")):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert all(p.doc_tokens == len(ids) and p.length <= 2048 for p in own)


@pytest.fixture(scope="module")
def ranks():
    with open(vocabulary_file(), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def cautious(ranks):
    return encoder(ranks, longest_space=2)


@given(text=st.text(st.sampled_from(" \n\t\x1c\x85\u3000ab1."), max_size=40))
def test_long_white_space_gives_the_same_ids(cautious, tokenizer, text):
    assert cautious(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_million_spaces(ranks):
    encode = encoder(ranks)
    assert len(encode("a" + " " * 2_000_000 + "b" + "\n" * 2_000_000)) > 1_000_000


def test_sequences_have_no_gaps_and_little_padding(table):
    pieces = token_pieces(table(ROWS, "doc_id long, text string")).withColumn("crc", F.crc32("ids")).cache()
    placed = place_pieces(pieces, group_pieces=100).collect()
    assert len(placed) == pieces.count()
    by = {}
    for p in placed:
        assert zlib.crc32(p.ids) == p.crc
        by.setdefault(p.sequence_id, []).append(p)
    for own in by.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048
    tokens = sum(p.length for p in placed)
    assert len(by) <= -(-tokens // 2048) + 4  # four groups


def test_sequences_hold_every_token_once(table, tokenizer):
    sequences = pack_documents(table(ROWS, "doc_id long, text string")).collect()
    ids = np.concatenate([np.frombuffer(s.ids, "<u2") for s in sequences])
    want = np.concatenate([[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for _, t in ROWS])
    assert sorted(ids) == sorted(want)
    assert all(s.n_tokens * 2 == len(s.ids) for s in sequences)


def test_empty_table(table):
    assert pack_documents(table([], "doc_id long, text string")).count() == 0


@given(st.lists(st.integers(1, 64), max_size=80))
def test_tightest_window_is_taken(lengths):
    lengths.sort(reverse=True)
    room = []
    for n, at, offset in zip(lengths, *best_fit_decreasing(lengths, 64)):
        fitting = [r for r in room if r >= n]
        if at == len(room):
            assert not fitting
            room.append(64)
        else:
            assert room[at] == min(fitting)
        assert offset == 64 - room[at]
        room[at] -= n


def test_the_special_token_keeps_its_id(ranks, tokenizer):
    encode = encoder(ranks)
    for text in ("a <|endoftext|> b", "<|endoftext|><|endoftext|>", "a  \n<|endoftext|>  b<|endoftext|", "<|endoftext|>"):  # made up
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids
    assert encode("a <|endoftext|> b").count(50256) == 1
