"""Texts of Arrow batches as pieces of bounded size, and their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendlens.llm.repeats import plain_array, text_buffer
from trendlens.llm.wordhash import separator_table, word_bounds, word_names

TEXT_BYTES = 2 << 20  # text handled at once


def pieces(batches: Iterator[pa.RecordBatch], text_at: int) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Parts of the batches with about ``TEXT_BYTES`` of text each, and their texts as bytes.

    Column number ``text_at`` holds the texts.  A null text is empty, and a
    text is never split.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // TEXT_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                piece = batch.slice(a, b - a)
                yield piece, plain_array(pa.chunked_array([piece.column(text_at)]))


def named_words(texts: pa.Array, translate: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Names of all words of the texts, and the number of the first word of each text and past the last.

    ``translate`` maps every byte to the one it counts as.
    """
    lines = pc.binary_join_element_wise(texts, pa.scalar(b"\n", pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    buffer, offsets = text_buffer(lines)
    if translate is not None:
        buffer = translate[buffer]
    starts, ends = word_bounds(buffer[:-64], separator_table())
    return word_names(buffer, starts, ends), np.searchsorted(starts, offsets)
