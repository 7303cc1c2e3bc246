"""Operators made of Spark's built-in functions: shards, mixes and quality rules."""

from __future__ import annotations

import re
from collections import Counter

from corpus import documents, odd_texts
from trendlens.llm.mixing import mixed, mixed_documents
from trendlens.llm.quality import judged
from trendlens.llm.sharding import sharded


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_shards_are_stable_and_numbered(spark):
    docs = documents(spark, [(i, f"text {i % 50}") for i in range(3000)] + [(None, None), (None, "x"), (5, "again")])
    rows = sharded(docs, 10).collect()
    assert len(rows) == 3003
    slots = {x: sorted(r.slot for r in rows if r.shard == x) for x in range(10)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert all(200 < len(found) < 400 for found in slots.values())
    assert all(r.grown_shard in (r.shard, 10) for r in rows)
    assert 150 < sum(r.grown_shard == 10 for r in rows) < 400
    grown = {r.doc_id: r.shard for r in sharded(docs, 11).collect()}
    assert all(grown[r.doc_id] == r.grown_shard for r in rows)
    assert sharded(docs.limit(0), 10).count() == 0


def filled_targets(sizes, share=1.5, most=2):
    """Targets by resharing the excess until no source is above its limit."""
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {x: (3, 1, 2)[i % 3] for i, x in enumerate(names)}
    target, full = {}, set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[x] for x in full)
        open_ = [x for x in names if x not in full]
        target = {x: most * sizes[x] for x in full} | {
            x: left * weight[x] / sum(weight[y] for y in open_) for x in open_
        }
        over = {x for x in open_ if target[x] > most * sizes[x]}
        if not over:
            return target
        full |= over


def test_mix_reaches_targets(spark):
    texts = [(i, "w " * (1 + i * 7919 % 300)) for i in range(2000)] + [(5000, None), (5001, "")]
    docs = documents(spark, texts, sources=("a", "b", "c", None, "b", "c", "c"))
    rows = mixed(docs).collect()
    assert rows and sorted(map(str, rows)) == sorted(map(str, mixed(docs).collect()))
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 2
    expected = filled_targets(sizes)
    for r in rows:
        assert abs(r.target - expected[r.source]) < 1e-6 * max(1, r.target)
    assert all(abs(taken[x] - expected[x]) <= 300 for x in sizes)
    assert mixed_documents(docs).count() == sum(r.copies for r in rows)
    assert mixed_documents(docs).columns == docs.columns
    assert mixed(docs.limit(0)).count() == 0


def test_quality_measures_and_verdict(spark):
    plain = "The quick brown fox number {} jumps over one lazy dog and runs away into some deep green forest."
    good = [(2000 + i, " ".join(plain.format(i * 9 + k).replace("lazy", f"lazy{k}") for k in range(4))) for i in range(300)]
    symbols = [(1000 + i, " ".join(f"{w}{'###' if n % 2 else '$$$'}" for n, w in enumerate(f"some words {i} here".split() * 5)))
               for i in range(30)]
    rows = {r.doc_id: r for r in judged(documents(spark, good + symbols + odd_texts()[60:])).collect()}
    for number, text in good + symbols + odd_texts()[60:]:
        row, words = rows[number], words_of(text)
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(x in "#*$%&|<>" for x in text or "")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
    assert all(rows[i].good for i, _ in good)
    assert not any(rows[i].good for i, _ in symbols)
    assert judged(documents(spark, good).limit(0)).count() == 0
