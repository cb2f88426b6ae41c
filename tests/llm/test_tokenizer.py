from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from shoplens.llm import tokenizer


@pytest.fixture(scope="module")
def encoding():
    return tokenizer.load_encoding(tokenizer.default_rank_file())


def test_chunks_do_not_change_the_ids(encoding):
    rnd = random.Random(4)
    parts = ["a", "it's", " ", "  ", "\n", " \n", "\t", "é", "12", "!", " ", "\x1c", "　", "𝒳"]
    for _ in range(3000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 30)))
        cut = [id_ for part in tokenizer.safe_chunks(text, 3) for id_ in encoding.encode_ordinary(part)]
        assert cut == encoding.encode_ordinary(text), repr(text)


def test_long_white_space_does_not_change_the_ids(encoding, monkeypatch):
    rnd = random.Random(8)
    parts = ["a", "'s", "é", "1", "!", "\x1c", "\x85", " ", "\n", "\t", "\r", "　", "\u2028", "\u200b"]
    rank_file = tokenizer.default_rank_file()
    for _ in range(3000):
        text = "".join(rnd.choice(parts) * rnd.choice([1, 1, 2, 7]) for _ in range(rnd.randint(0, 8)))
        pieces = list(tokenizer.split_long_space(text, 3))
        assert "".join(part for part, _ in pieces) == text
        coded = [id_ for part, is_piece in pieces for id_ in tokenizer.load_encoding(
            rank_file, tokenizer._ONE_PIECE if is_piece else tokenizer.SPLIT_PATTERN).encode_ordinary(part)]
        assert coded == encoding.encode_ordinary(text), repr(text)


@pytest.mark.parametrize("white", [" ", "\n"])
def test_white_space_too_long_for_the_library(white):
    rank_file = tokenizer.default_rank_file()
    one = tokenizer.load_encoding(rank_file).encode_ordinary(white * 1000)
    text = "a" + white * 5_000_000 + " b"
    ids = tokenizer.encode_text(rank_file, text)
    assert tokenizer.decode_ids(tokenizer.load_encoding(rank_file), ids) == text.encode()
    assert np.frombuffer(ids, "<u4")[1:400].tolist() == one[:399]


def assert_round_trip(encoding, docs):
    rows = sorted(map(tuple, tokenizer.token_round_trip(docs).collect()), key=repr)
    want = []
    for doc in docs.collect():
        ids = encoding.encode_ordinary(doc.text or "")
        want.append((doc.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256((doc.text or "").encode()).hexdigest()))
    assert rows == sorted(want, key=repr)


def test_documents_survive_the_round_trip(encoding, sample_docs):
    assert_round_trip(encoding, sample_docs)


def test_odd_documents(encoding, odd_docs, no_docs):
    assert_round_trip(encoding, odd_docs)
    assert_round_trip(encoding, no_docs)
