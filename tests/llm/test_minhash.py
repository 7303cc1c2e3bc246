"""Near-duplicate groups against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from corpus import documents, odd_texts
from trendlens.llm.minhash import BAND_ROWS, BANDS, band_keys, near_duplicates


def shingles(text: str | None) -> frozenset[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return frozenset(" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected_groups(texts, similarity=85):
    sets = {i: shingles(t) for i, t in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    group = {x: x for x in sets}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {x: (len(sets[x]), group[x], group[x] == x) for x in sets}


def edited_texts(first: int, count: int, edits: int, seed: int):
    """A text of 120 words and copies of it with some words replaced."""
    pick = random.Random(seed)
    base = [f"w{pick.randrange(5000)}" for _ in range(120)]
    texts = [(first + count // 2, " ".join(base))]
    for number in (x for x in range(first, first + count) if x != first + count // 2):
        words = list(base)
        for at in pick.sample(range(120), pick.randrange(edits + 1)):
            words[at] = f"new{pick.random()}"
        texts.append((number, " ".join(words)))
    return texts


@pytest.mark.parametrize("compared", [1 << 19, 900])
def test_groups_match_all_pairs(spark, compared):
    # Copies with one edit are similar to their base, and to each other only in part.
    texts = odd_texts() + edited_texts(200, 60, 3, 1) + edited_texts(300, 40, 1, 2) + edited_texts(400, 30, 9, 3)
    texts += [(500, "one two three"), (501, "ONE Two\nthree"), (502, "one two"), (503, "five words make a shingle")]
    found = near_duplicates(documents(spark, texts), compared=compared).collect()
    wanted = expected_groups(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == wanted
    assert sum(not x[2] for x in wanted.values()) > 60


def test_edges(spark):
    assert near_duplicates(documents(spark, [(1, "x")]).limit(0)).count() == 0
    rows = [(None, "same text"), (4, "same text"), (4, "same text"), (2, "same text"), (9, None), (8, ""), (4, "other")]
    found = near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in found) == [
        (0, 1, None, True), (2, 1, 2, True), (4, 1, 2, False), (4, 1, 2, False), (4, 1, 2, False), (8, 0, 8, True), (9, 0, 9, True),
    ]


def test_signatures_estimate_the_similarity():
    pick = np.random.default_rng(1)
    equal = []
    for _ in range(40):
        names = pick.integers(0, 1 << 63, 1150).astype(np.uint64)
        one, other = band_keys([np.sort(names[:1075]), np.sort(names[75:])], 400, 1)
        equal.append((one == other).mean())
    assert abs(np.mean(equal) - 1000 / 1150) < 0.01
    assert (1 - 0.85**BAND_ROWS) ** BANDS < 1e-6
