"""Encodings against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from corpus import documents, odd_texts
from trendlens.llm.tokens import SPLIT_PATTERN, Encoder, PrefixEncoding, encoded, read_ranks


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})


def test_encoding_equals_the_library(rank_file, library):
    pick = random.Random(1)
    texts = [t for _, t in odd_texts() if t] + [
        " a", "a ", "a  b", "a \n b", "a\xa0b \xa0c", "x \x1cy", "don't we'll  's", "a" * 3000, " " * 500, "<|endoftext|>",
    ]
    texts += ["".join(chr(pick.choice([pick.randrange(32, 127), pick.randrange(0x80, 0x9000)])) for _ in range(50))
              for _ in range(200)]
    encoder = Encoder(read_ranks(rank_file))
    for text in texts:
        ids = encoder.encode(text)
        assert ids == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_appending_and_editing_keep_the_encoding_exact(rank_file):
    vocabulary = Encoder(read_ranks(rank_file)).vocabulary
    piece = PrefixEncoding(vocabulary, b"hello wonderful")
    piece.replace(3, 6, b"xyz")
    piece.append(b"ness")
    assert piece.piece == b"helxyzwonderfulness"
    assert piece.tokens() == PrefixEncoding(vocabulary, piece.piece).tokens()


def test_documents(spark, rank_file, library):
    texts = odd_texts()
    found = {r.doc_id: r for r in encoded(documents(spark, texts), rank_file).collect()}
    for number, text in texts:
        assert found[number].token_ids == library.encode_ordinary(text or "")
        assert bytes(found[number].decoded) == (text or "").encode()
    assert encoded(documents(spark, texts).limit(0), rank_file).count() == 0
