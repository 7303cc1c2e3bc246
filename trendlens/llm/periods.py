"""Stretches of text that repeat with a period, by maximal pairs.

A *run* is a stretch of words in which words a period apart are equal, at
least two periods long, that no neighbouring word extends.

Two places of a text form a maximal pair if the same words follow both, up to
some length, while the words before them differ and so do the words behind the
common ones.  A pair whose distance is at most its common length is a run:
the distance is the period, and the run needs no extension.  All pairs come
from the tree of longest common prefixes over the sorted suffixes, read from
the leaves up.  Each node of the tree holds its places in the order of the
text, with the class of each, which is the word to its left.  Where two
children join, only places of different classes can form a maximal pair, and
only the closest ones can form a run with its smallest period.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.batches import named_words, pieces
from trendlens.llm.repeats import result_schema
from trendlens.llm.wordhash import joined_names

MIN_WORDS = 12  # in a run

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

Run = tuple[int, int, int]  # start, length, period


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort order of the keys, and where the group of equal keys starts for each sorted one."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(new)
    return order, np.repeat(starts, np.diff(np.append(starts, len(keys))))


def sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in sorted order, and the common length of each with the one before it.

    The last symbol must occur only once.  Suffixes are ranked by their first
    one, two, four, ... symbols.  Each round sorts only those that are still
    tied, by the rank of what follows.
    """
    order, starts = _ranked(symbols)
    rank = np.empty(len(symbols), dtype=np.int32)
    rank[order] = starts
    ranks, width = [rank], 1
    while True:
        tied = np.bincount(rank, minlength=len(rank))[rank] > 1
        places = np.flatnonzero(tied)
        if not len(places):
            break
        order, starts = _ranked((rank[places].astype(np.int64) << 32) | rank[places + width])
        places = places[order]
        # A group keeps its first rank; its parts follow by their size.
        group = rank[places]
        first = np.ones(len(group), dtype=bool)
        first[1:] = group[1:] != group[:-1]
        group_start = np.maximum.accumulate(np.where(first, np.arange(len(group)), 0))
        rank = rank.copy()
        rank[places] = group + (starts - group_start)
        ranks.append(rank)
        width *= 2
    suffixes = np.empty(len(rank), dtype=np.int64)
    suffixes[rank] = np.arange(len(rank))
    common = np.zeros(len(rank), dtype=np.int64)
    one, other = suffixes[:-1].copy(), suffixes[1:].copy()
    for level in reversed(range(len(ranks))):
        equal = ranks[level][one] == ranks[level][other]
        step = equal.astype(np.int64) << level
        one, other = one + step, other + step
    common[1:] = one - suffixes[:-1]
    return suffixes, common


def _joined(one: list[int], other: list[int], common: int, left: list[int], least: int, runs: dict) -> list[int]:
    """Join the places of two children whose suffixes have ``common`` words in common, noting new runs."""
    if len(one) < len(other):
        one, other = other, one
    for place in other:
        at = bisect_left(one, place)
        for near in one[max(at - 1, 0) : at + 1]:
            period = abs(near - place)
            if period <= common and left[near] != left[place] and period + common >= least:
                run = min(near, place), period + common
                runs[run] = min(runs.get(run, period), period)
    if len(other) == 1:
        one.insert(bisect_left(one, other[0]), other[0])
    else:
        one += other
        one.sort()
    return one


def runs_of(symbols: np.ndarray, least: int) -> list[Run]:
    """All runs of at least ``least`` symbols, by start and period; the last symbol must occur only once."""
    suffixes, common = sorted_suffixes(symbols)
    left = np.append(symbols[-1:], symbols[:-1]).tolist()
    # Half a run's length repeats at the least, so shorter common prefixes don't matter.
    cuts = np.flatnonzero(common < (least + 1) // 2)
    ends = np.append(cuts[1:], len(common))
    runs: dict[tuple[int, int], int] = {}
    for begin, end in zip(cuts[ends - cuts > 1].tolist(), ends[ends - cuts > 1].tolist(), strict=True):
        places, lengths = suffixes[begin:end].tolist(), common[begin + 1 : end].tolist()
        nodes, joints = [[places[0]]], []
        for place, length in zip(places[1:], lengths, strict=True):
            while joints and joints[-1] > length:
                last = nodes.pop()
                nodes[-1] = _joined(nodes[-1], last, joints.pop(), left, least, runs)
            nodes.append([place])
            joints.append(length)
        while joints:
            last = nodes.pop()
            nodes[-1] = _joined(nodes[-1], last, joints.pop(), left, least, runs)
    return sorted((start, length, period) for (start, length), period in runs.items())


def text_runs(texts: pa.Array, least: int) -> list[list[Run]]:
    """The runs of each text."""
    names, first_word = named_words(texts)
    found: list[list[Run]] = [[] for _ in range(len(texts))]
    text_of = np.repeat(np.arange(len(texts)), np.diff(first_word))
    # Only texts that repeat half a run's words anywhere can have one.
    half = (least + 1) // 2
    size = max(len(names) - half + 1, 0)
    grams = text_of[:size].astype(np.uint64)
    for shift in range(half):
        grams = joined_names(grams, names[shift : shift + size])
    inside = np.flatnonzero(text_of[:size] == text_of[half - 1 :][:size])
    inside = inside[np.argsort(grams[inside], kind="stable")]
    again = inside[1:][grams[inside[1:]] == grams[inside[:-1]]]
    for text in np.unique(text_of[again]).tolist():
        words = names[first_word[text] : first_word[text + 1]]
        symbols = np.append(np.unique(words, return_inverse=True)[1], len(words))
        found[text] = runs_of(symbols, least)
    return found


def collapsed_words(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that repeat the first period of a run."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[x] for x in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def without_periodic_runs(docs: DataFrame, text_col: str = "text", least: int = MIN_WORDS) -> DataFrame:
    """Find every run of at least ``least`` words and keep only its first period.

    Returns the documents with ``runs`` (start, length and smallest period of
    each, in words, by start and period) and ``collapsed``, the kept words
    joined by one space.  Words are separated by ASCII white space.

    A null or empty text has no runs and an empty ``collapsed``.  Repeated
    rows give repeated results, and an empty table an empty one.  Other
    columns pass through; one named like an added column is replaced.
    """
    added = f"runs {RUNS}, collapsed string"
    schema = result_schema(docs, added)
    kept = [x for x in docs.columns if x.lower() not in ("runs", "collapsed")]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, len(kept)):
            found = text_runs(texts, least)
            collapsed = [b" ".join(collapsed_words(x.split(), y)) for x, y in zip(texts.to_pylist(), found, strict=True)]
            runs = [[dict(zip(("start", "length", "period"), x, strict=True)) for x in y] for y in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(runs, _RUN_TYPE), pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=[*kept, "runs", "collapsed"],
            )

    return docs.select(*kept, F.col(text_col).alias("read_text")).mapInArrow(collapse, schema)
