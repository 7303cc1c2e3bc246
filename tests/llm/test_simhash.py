"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from corpus import documents, odd_texts
from trendlens.llm.components import component_labels
from trendlens.llm.simhash import near_duplicates


def expected_groups(texts):
    prints = {}
    for number, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in shingles]
        prints[number] = sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))
    group = {x: x for x in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] > group[b]:
                    group[a], changed = group[b], True
    return {x: (f"{prints[x]:016x}", group[x]) for x in prints}


@pytest.mark.parametrize("compared", [4096, 2])
def test_groups_match_all_pairs(spark, compared):
    pick = random.Random(3)
    texts = odd_texts()
    base = [f"w{i}" for i in range(400)]
    for number in range(200, 260):
        words = list(base)
        for _ in range(pick.randrange(6)):
            words[pick.randrange(400)] = f"new{pick.random()}"
        texts.append((number, " ".join(words)))
    found = near_duplicates(documents(spark, texts), compared=compared).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == expected_groups(texts)


def test_edges(spark):
    assert near_duplicates(documents(spark, [(1, "x")]).limit(0)).count() == 0
    rows = near_duplicates(documents(spark, [(None, "same text"), (4, "same text"), (4, "same text"), (9, None)])).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows) == [(0, 4), (4, 4), (4, 4), (9, 9)]
    with pytest.raises(ValueError):
        near_duplicates(documents(spark, [(1, "x")]), distance=3)


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    labels = component_labels(spark.createDataFrame(links, "node long, other long"))
    found = {r.node: r.component for r in labels.collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in (100, 101, 102)}
