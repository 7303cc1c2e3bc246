"""Byte-level BPE encoding and decoding by prefix dynamic programming.

Byte-pair encodings have a property that makes them easy to compute: for every
prefix of a piece of text there is exactly one token that can come last.  It
is the token whose predecessor, the last token of the prefix before it, forms
a pair with it that the merge rules would leave as it is.  ``PrefixEncoding``
stores that token for each prefix.  Appending bytes only adds prefixes, and an
edit only recomputes the prefixes behind it.

Texts are first cut into pieces by the vocabulary's split pattern; merges never
cross pieces.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from trendlens.llm.repeats import result_schema

# The split pattern published with the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces whose tokens a worker remembers; when full, it starts anew.
REMEMBERED = 300_000

ADDED = "n_tokens int, token_ids array<int>, decoded binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class Vocabulary:
    """Tokens by rank, and the merge that makes each token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.compatible: dict[tuple[int, int], bool] = {}

    def split(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; none for a single byte."""
        if token not in self.halves:
            whole = self.bytes[token]
            parts = [bytes([x]) for x in whole]
            while len(parts) > 2:
                merges = [self.ranks.get(a + b, token) for a, b in zip(parts, parts[1:], strict=False)]
                lowest = min(merges)
                if lowest >= token:
                    break
                at = merges.index(lowest)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def stays(self, left: int, right: int) -> bool:
        """Whether the merge rules encode the two tokens' bytes as just these two."""
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= 4 * REMEMBERED:
                self.compatible.clear()
            known = self.compatible[left, right] = self._stays(left, right)
        return known

    def _stays(self, left: int, right: int) -> bool:
        """Undo the merges of both tokens, latest first, and look for an earlier merge across the border.

        ``before`` is the rank from which a merge across the border would
        come too late to have happened.
        """
        token, ranks = self.bytes, self.ranks
        before = len(ranks) + 1
        while True:
            across = ranks.get(token[left] + token[right])
            if across is not None and across < before:
                return False
            # Of two equal tokens, the left one is merged first.
            if left > right:
                halves, before = self.split(left), left
                if halves:
                    left = halves[1]
                    continue
                halves = self.split(right)
                if not halves:
                    return True
                before, right = right + 1, halves[0]
            else:
                halves, before = self.split(right), right + 1
                if halves:
                    right = halves[0]
                    continue
                halves = self.split(left)
                if not halves:
                    return True
                before, left = left, halves[1]


class PrefixEncoding:
    """The encoding of one piece, with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary = vocabulary
        self.piece = b""
        self.last: list[int] = []
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored for earlier prefixes stays right."""
        vocabulary, last = self.vocabulary, self.last
        ranks, longest, stays = vocabulary.ranks, vocabulary.longest, vocabulary.stays
        start = len(last)
        self.piece = piece = self.piece + more
        for end in range(start + 1, len(piece) + 1):
            for begin in range(max(0, end - longest), end):
                token = ranks.get(piece[begin:end])
                if token is not None and (not begin or stays(last[begin - 1], token)):
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a byte")

    def replace(self, begin: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``begin`` to ``end``; only prefixes from there on are redone."""
        tail = new + self.piece[end:]
        self.piece = self.piece[:begin]
        del self.last[begin:]
        self.append(tail)

    def tokens(self) -> list[int]:
        found, end = [], len(self.piece)
        while end:
            token = self.last[end - 1]
            found.append(token)
            end -= len(self.vocabulary.bytes[token])
        return found[::-1]


def _remember(known: dict[str, tuple[int, ...]], text: str, tokens: tuple[int, ...]) -> None:
    if len(text) <= 64:
        if len(known) >= REMEMBERED:
            known.clear()
        known[text] = tokens


class Encoder:
    """Encodes texts and remembers the words and pieces that come again and again."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.vocabulary = Vocabulary(ranks)
        self.pieces = regex.compile(pattern).findall
        self.space_starts_piece = pattern == SPLIT_PATTERN
        self.known_pieces: dict[str, tuple[int, ...]] = {}
        self.known_words: dict[str, tuple[int, ...]] = {}

    def _piece(self, piece: str) -> tuple[int, ...]:
        known = self.known_pieces.get(piece)
        if known is None:
            data = piece.encode()
            whole = self.vocabulary.ranks.get(data)
            known = (whole,) if whole is not None else tuple(PrefixEncoding(self.vocabulary, data).tokens())
            _remember(self.known_pieces, piece, known)
        return known

    def _word(self, word: str) -> tuple[int, ...]:
        """Tokens of a word behind a single space, the space included."""
        tokens = tuple(token for piece in self.pieces(" " + word) for token in self._piece(piece))
        _remember(self.known_words, word, tokens)
        return tokens

    def encode(self, text: str) -> list[int]:
        # The published pattern starts a new piece at a space before a word, so
        # text with single spaces can be looked up word by word.
        words = text.split(" ") if self.space_starts_piece else [text]
        if any(not x or x[0].isspace() for x in words[1:]):
            words = [text]
        ids = [token for piece in self.pieces(words[0]) for token in self._piece(piece)]
        known = self.known_words.get
        for word in words[1:]:
            ids += known(word) or self._word(word)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def worker_encoder(path: str, pattern: str) -> Encoder:
    """The encoder of a Python worker, which keeps what it remembers from task to task."""
    return Encoder(read_ranks(path), pattern)


def encoded(docs: DataFrame, rank_file: str, text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text and decode the ids again.

    Returns the documents with ``n_tokens``, ``token_ids`` and ``decoded``
    (the bytes that the ids stand for).  Special tokens are not recognised;
    their strings are ordinary text.  ``rank_file`` is a file on the driver's
    machine; Spark ships it to the executors.

    A null or empty text has no tokens.  Rows are encoded one by one, so
    repeated rows get equal results, and an empty table an empty one.  Other
    columns pass through; one named like an added column is replaced.
    """
    context = docs.sparkSession.sparkContext
    context.addFile(rank_file)
    file_name = rank_file.rstrip("/").rsplit("/", 1)[-1]
    schema = result_schema(docs, ADDED)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(SparkFiles.get(file_name), pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode(x or "") for x in part.column(text_col).to_pylist()]
                added = {
                    "n_tokens": pa.array(map(len, ids), pa.int32()),
                    "token_ids": pa.array(ids, pa.list_(pa.int32())),
                    "decoded": pa.array(map(encoder.decode, ids), pa.binary()),
                }
                yield pa.RecordBatch.from_arrays(
                    [added[x] if x in added else part.column(x) for x in schema.names], names=schema.names
                )

    return docs.mapInArrow(encode, schema)
