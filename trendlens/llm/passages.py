"""Removing long word passages that repeat across documents, by recompression.

A text is a sequence of word symbols.  Rounds of recompression shorten it:
some rounds give each run of one symbol a new name, and every round names
pairs.  For pairs the symbols are split in two halves by a bit of their name,
and each left symbol followed by a right one becomes one symbol.  A name is a
fingerprint of the names it joins, so all tasks give equal parts equal names
without a shared dictionary.

Whether a symbol appears depends on a stretch of words around it, which the
rounds keep track of.  Equal passages therefore have the same symbols wherever
that stretch lies inside.  The highest such symbol is the anchor of a 50-word
window; the shared exchange (``repeats``) finds windows with equal anchors and
verifies them by their full content.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trendlens.llm.repeats import (
    Windows,
    plain_array,
    result_rows,
    result_schema,
    segments_of,
    text_buffer,
    without_repeats,
)
from trendlens.llm.wordhash import joined_names, separator_table, word_bounds, word_names

SPAN = 50  # words in a repeated passage
ROUNDS = 9  # later symbols reach beyond 50 words
RUN_ROUNDS = (0, 4)  # rounds that also name runs

ADDED = "n_words long, n_removed long, kept_text string"

_RUN = np.uint64(0xA0761D6478BD642F)


def _named_runs(names: np.ndarray, low: np.ndarray, high: np.ndarray):
    """Give each run of one symbol a name; a run ends where its neighbours differ."""
    new = np.ones(len(names), dtype=bool)
    new[1:] = names[1:] != names[:-1]
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(names)))
    named = names[first]
    long = length > 1
    named[long] = joined_names(named[long] ^ _RUN, length[long].astype(np.uint64))
    before = np.append(low[:1] - 1, low)[first]
    after = np.append(high, high[-1:] + 1)[first + length]
    return named, before, after


def _named_pairs(names: np.ndarray, low: np.ndarray, high: np.ndarray, nth: int):
    """Join each left symbol with the right symbol behind it."""
    right = ((names >> np.uint64(5 * nth + 7)) & np.uint64(1)).astype(bool)
    joins = np.zeros(len(names), dtype=bool)
    joins[:-1] = ~right[:-1] & right[1:]
    second = np.zeros(len(names), dtype=bool)
    second[1:] = joins[:-1]
    # A symbol that stays single does so because of its neighbour.
    low = np.where(right & ~second, np.append(low[:1] - 1, low[:-1]), low)
    high = np.where(~right, np.append(high[1:], high[-1:] + 1), high)
    first = np.flatnonzero(joins)
    names = names.copy()
    names[first] = joined_names(names[first], names[first + 1])
    high[first] = high[first + 1]
    keep = ~second
    return names[keep], low[keep], high[keep]


def _anchors(words: np.ndarray) -> np.ndarray:
    """For the window at each word, the first symbol of the highest round that its content fixes."""
    size = len(words)
    anchors = words.copy()
    names, low, high = words, np.arange(size), np.arange(1, size + 1)
    for nth in range(ROUNDS):
        if len(names) < 2:
            break
        if nth in RUN_ROUNDS:
            names, low, high = _named_runs(names, low, high)
            if len(names) < 2:
                break
        names, low, high = _named_pairs(names, low, high, nth)
        begin = np.maximum(np.append([-1], low[:-1]) + 1, high - SPAN)
        begin = np.maximum(begin, 0)
        length = np.maximum(low - begin + 1, 0)
        at = np.repeat(begin - (np.cumsum(length) - length), length) + np.arange(length.sum())
        anchors[at] = np.repeat(joined_names(names, np.full(len(names), nth, dtype=np.uint64)), length)
    return anchors


def _words(texts: pa.Array):
    """Buffer, text offsets, word starts and ends, and the first word of each text."""
    lines = pc.binary_join_element_wise(texts, pa.scalar(b"\n", pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    buffer, offsets = text_buffer(lines)
    starts, ends = word_bounds(buffer[:-64], separator_table())
    return buffer, offsets, starts, ends, np.searchsorted(starts, offsets)


def word_windows(texts: pa.Array) -> Windows:
    """The 50-word windows of the texts, grouped by their anchoring symbol."""
    buffer, _, starts, ends, first_word = _words(texts)
    names = word_names(buffer, starts, ends)
    wide, width = names, 1
    while width * 2 <= SPAN:
        wide = joined_names(wide[:-width], wide[width:]) if len(wide) > width else wide[:0]
        width *= 2

    def named(at: np.ndarray) -> np.ndarray:
        return joined_names(wide[at], wide[at + SPAN - width])

    last = np.maximum(first_word[1:] - SPAN + 1, first_word[:-1])
    return segments_of(_anchors(names), first_word[:-1], last, SPAN - 1, named, len(names))


def _kept_text(rows: pa.Table, flags: np.ndarray, text_col: str) -> pa.Table:
    column = rows.column(text_col)
    buffer, offsets, starts, _, first_word = _words(plain_array(column))
    size = int(offsets[-1])
    # A removed word goes with the white space behind it; the last word of a text up to its end.
    until = np.append(starts[1:], size)
    if len(starts):
        last = first_word[1:][np.diff(first_word) > 0] - 1
        until[last] = offsets[1:][np.diff(first_word) > 0] - 1
    change = np.zeros(size + 1, dtype=np.int8)
    change[starts[flags]] += 1
    np.add.at(change, until[flags], -1)
    cut = np.cumsum(change[:size]) > 0
    cut[offsets[1:] - 1] = True  # the line ends put between the texts
    removed = np.diff(np.concatenate([[0], np.cumsum(cut)])[offsets])
    kept_offsets = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)]).astype(np.int32)
    kept = pa.Array.from_buffers(
        pa.string(), len(rows), [None, pa.py_buffer(kept_offsets), pa.py_buffer(buffer[:size][~cut])]
    )
    kept = pc.if_else(pc.is_valid(column).combine_chunks(), kept, None)
    counts = np.concatenate([[0], np.cumsum(flags)])[first_word]
    return result_rows(rows, {
        "n_words": pa.array(np.diff(first_word), pa.int64()),
        "n_removed": pa.array(np.diff(counts), pa.int64()),
        "kept_text": kept,
    })


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every word covered by a 50-word window that also starts in a smaller document.

    Words are runs of characters other than ASCII white space.  Returns the
    documents with ``n_words``, ``n_removed`` and ``kept_text``, the text
    without the removed words and the white space behind each.  Windows are
    judged on the input and never cross documents.

    A null text has no words and stays null.  A null id counts as larger than
    all others.  Rows with equal ids don't remove each other's text.  An empty
    table gives an empty result.  Other columns pass through; one named like
    an added column is replaced.
    """
    return without_repeats(
        docs, id_col, text_col, word_windows, SPAN,
        lambda rows, flags: _kept_text(rows, flags, text_col), result_schema(docs, ADDED),
    )
