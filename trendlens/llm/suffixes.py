"""Removing long byte strings that repeat across documents, by bucket-pointer refinement.

Every position of a text starts a suffix.  Suffixes are put in buckets by
their first bytes, and a bucket is refined by the bucket identifiers that its
suffixes have at later offsets: eight bytes and the bucket eight bytes on give
buckets of 16 bytes, then of 24, and these identifiers in turn give buckets of
50 bytes.  No step compares texts byte by byte.

Refining every position of a large corpus to the full depth would write many
times the corpus.  So the shared exchange (``repeats``) compares one 24-byte
bucket per stretch of positions, the one with the smallest identifier in
reach.  Any 50-byte string holds such a bucket, chosen by its content alone,
so no repeat is missed; only buckets found in several documents are refined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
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
from trendlens.llm.wordhash import eight_bytes, joined_names

SPAN = 50  # bytes in a repeated string
BUCKET = 24  # bytes by which suffixes are first bucketed and compared
REACH = SPAN - BUCKET + 1  # bucket positions inside one string
PIECE = 1 << 16  # positions handled at once, to stay in the processor's cache

ADDED = "n_bytes long, n_removed long, n_spans long, kept binary"


def _buckets(chunks: np.ndarray) -> np.ndarray:
    """Identifiers of the 24-byte buckets, refined from 8 to 16 to 24 bytes."""
    sixteen = joined_names(chunks[:-8], chunks[8:])
    return joined_names(sixteen[:-8], chunks[16:])


def _smallest_in_reach(names: np.ndarray) -> np.ndarray:
    """The smallest of each ``REACH`` consecutive identifiers."""
    width, least = 1, names
    while width * 2 <= REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = REACH - width
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def byte_windows(texts: pa.Array) -> Windows:
    """The 50-byte strings of the texts, grouped by their anchoring bucket."""
    buffer, offsets = text_buffer(texts)
    size = len(buffer) - 64
    chunks = eight_bytes(buffer)
    anchors = np.empty(size, dtype=np.uint64)
    for at in range(0, size, PIECE):
        stop = min(at + PIECE, size)
        found = _smallest_in_reach(_buckets(chunks[at : stop + SPAN - 8]))
        anchors[at:stop] = found[: stop - at]

    def named(starts: np.ndarray) -> np.ndarray:
        def bucket(at: np.ndarray) -> np.ndarray:
            return joined_names(joined_names(chunks[at], chunks[at + 8]), chunks[at + 16])

        both = joined_names(bucket(starts), bucket(starts + BUCKET))
        return joined_names(both, chunks[starts + SPAN - 8])

    ends = np.maximum(offsets[1:] - SPAN + 1, offsets[:-1])
    windows = segments_of(anchors, offsets[:-1], ends, REACH, named, size)
    # The smallest identifiers crowd at the low end; renamed, they spread evenly over the comparing tasks.
    windows.anchor = joined_names(windows.anchor, windows.anchor)
    return windows


def _kept_bytes(rows: pa.Table, flags: np.ndarray, text_col: str) -> pa.Table:
    buffer, offsets = text_buffer(plain_array(rows.column(text_col)))
    sums = np.concatenate([[0], np.cumsum(flags)])
    removed = np.diff(sums[offsets])
    spans_open = flags.copy()
    spans_open[1:] &= ~flags[:-1]
    begins = offsets[:-1]
    begins = begins[begins < len(flags)]
    spans_open[begins] = flags[begins]
    spans = np.diff(np.concatenate([[0], np.cumsum(spans_open)])[offsets])
    length = np.diff(offsets)
    kept_offsets = np.concatenate([[0], np.cumsum(length - removed)]).astype(np.int32)
    kept = pa.Array.from_buffers(
        pa.binary(), len(length), [None, pa.py_buffer(kept_offsets), pa.py_buffer(buffer[:-64][~flags])]
    )
    return result_rows(rows, {
        "n_bytes": pa.array(length, pa.int64()),
        "n_removed": pa.array(removed, pa.int64()),
        "n_spans": pa.array(spans, pa.int64()),
        "kept": kept,
    })


def without_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a 50-byte string that also starts in a smaller document.

    Returns the documents with ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept`` (the remaining bytes; a cut may fall
    inside a character).  Strings are judged on the input, overlaps count and
    matches never cross documents.

    A null text is empty.  A null id counts as larger than all others.  Rows
    with equal ids don't remove each other's text.  An empty table gives an
    empty result.  Other columns pass through; one named like an added column
    is replaced.
    """
    return without_repeats(
        docs, id_col, text_col, byte_windows, SPAN,
        lambda rows, flags: _kept_bytes(rows, flags, text_col), result_schema(docs, ADDED),
    )
