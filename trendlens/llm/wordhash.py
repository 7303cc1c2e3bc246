"""Words of many documents at once, as NumPy arrays.

The helpers work on one buffer that holds the UTF-8 bytes of a batch of
documents.  They find the words and name each by a 64-bit fingerprint without
a Python loop over words.
"""

from __future__ import annotations

import numpy as np

# Bytes that separate words: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

_FIRST = np.uint64(0x9E3779B97F4A7C15)
_SECOND = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def joined_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit name for each ordered pair of names."""
    name = left * _FIRST
    name += right
    name ^= name >> _HALF
    name *= _SECOND
    name ^= name >> _HALF
    return name


def eight_bytes(buffer: np.ndarray) -> np.ndarray:
    """The 8 bytes that start at each position, as one integer; the last 8 bytes are padding."""
    return np.ndarray((len(buffer) - 8,), dtype="<u8", buffer=buffer, strides=(1,))


def separator_table(extra: bytes = b"") -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(SPACES + extra)] = True
    return table


def word_bounds(buffer: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in ``buffer``."""
    gap = np.ones(len(buffer) + 2, dtype=np.int8)
    gap[1:-1] = separators[buffer]
    step = np.diff(gap)
    return np.flatnonzero(step == -1), np.flatnonzero(step == 1)


def word_names(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit name of each word, read eight bytes at a time.

    ``buffer`` must have eight bytes of padding behind its last word.
    """
    chunks = eight_bytes(buffer)
    length = ends - starts
    names = length.astype(np.uint64)
    left, at, who = length, starts, None
    while len(left):
        part = chunks[at]
        short = left < 8
        if short.any():
            keep = (np.uint64(1) << (np.minimum(left, 7).astype(np.uint64) * np.uint64(8))) - np.uint64(1)
            part = np.where(short, part & keep, part)
        if who is None:
            names = joined_names(names, part)
            who = np.flatnonzero(left > 8)
        else:
            names[who] = joined_names(names[who], part)
            who = who[left > 8]
        at, left = at[left > 8] + 8, left[left > 8] - 8
    return names
