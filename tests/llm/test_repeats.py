"""Repeated passages and strings against a brute-force search."""

from __future__ import annotations

import hashlib
import re

import pytest

from corpus import documents, odd_texts
from trendlens.llm.passages import without_repeated_passages
from trendlens.llm.suffixes import without_repeated_strings


def repeated_units(texts, span=50):
    """For each text, which units lie in a window that also starts in a text with a smaller id."""
    first = {}
    for number, units in texts:
        for at in range(len(units) - span + 1):
            window = tuple(units[at : at + span])
            first[window] = min(first.get(window, number), number)
    for number, units in texts:
        gone = [False] * len(units)
        for at in range(len(units) - span + 1):
            if first[tuple(units[at : at + span])] < number:
                gone[at : at + span] = [True] * span
        yield number, units, gone


def test_passages_match_brute_force(spark):
    texts = odd_texts()
    found = {r.doc_id: r for r in without_repeated_passages(documents(spark, texts)).collect()}
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts]
    assert len(found) == len(texts)
    for number, units, gone in repeated_units(words):
        row = found[number]
        assert (row.n_words, row.n_removed) == (len(units), sum(gone))
        assert (row.kept_text or "").split() == [x for x, cut in zip(units, gone, strict=True) if not cut]
        if not any(gone):
            assert row.kept_text == dict(texts)[number]


def test_strings_match_brute_force(spark):
    texts = [(i, t if t is None else t[:6000]) for i, t in odd_texts()]
    found = {r.doc_id: r for r in without_repeated_strings(documents(spark, texts)).collect()}
    for number, units, gone in repeated_units([(i, (t or "").encode()) for i, t in texts]):
        kept = bytes(x for x, cut in zip(units, gone, strict=True) if not cut)
        spans = sum(cut and not before for before, cut in zip([False, *gone], gone, strict=False))
        row = found[number]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(units), sum(gone), spans)
        assert hashlib.sha256(row.kept).digest() == hashlib.sha256(kept).digest()


@pytest.mark.parametrize("operator", [without_repeated_passages, without_repeated_strings])
def test_edges(spark, operator):
    assert operator(documents(spark, [(1, "x")]).limit(0)).count() == 0
    text = " ".join(f"word{i}" for i in range(60))
    rows = operator(documents(spark, [(None, text), (5, text), (5, text), (3, "short")])).collect()
    removed = sorted((r.doc_id is None, r.n_removed > 0) for r in rows)
    assert removed == [(False, False)] * 3 + [(True, True)]  # only the row without id gives way
    assert {r.block for r in rows} == {"x"}  # a caller's column passes through
