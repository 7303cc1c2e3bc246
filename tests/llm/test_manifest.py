"""The manifest against a plain tree built level by level."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from corpus import documents, odd_texts
from trendlens.llm.manifest import audited, levels_above, log_place, postorder_log

FIELDS = ["doc_id", "source", "text"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for every leaf the siblings before and after it, level by level."""
    steps, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for at in run:
                for x in members[at]:
                    steps[x].append(("".join(nodes[run[0] : at]), "".join(nodes[at + 1 : run[-1] + 1])))
        members = [[x for at in run for x in members[at]] for run in runs]
        nodes = [sha("".join(nodes[run[0] : run[-1] + 1])) for run in runs]
    return nodes[0], steps


def expected(rows, changed, fanout):
    """Rows of (doc_id, source, text), texts that were changed by id."""
    sources = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        trees[source] = own, *tree([leaf(*r) for r in own], fanout)
    root, upper = tree([trees[x][1] for x in sources], fanout)
    out = []
    for source, above in zip(sources, upper, strict=True):
        own, subroot, steps = trees[source]
        for row, below in zip(own, steps, strict=True):
            path = below + above
            digest = leaf(row[0], row[1], changed.get(row[0], row[2]))
            for before, after in path:
                digest = sha(before + digest + after)
            proof = sha("".join(a + b for a, b in path))
            out.append((row[0], leaf(*row), subroot, root, proof, digest, digest == root))
    return out


@pytest.mark.parametrize(("fanout", "depth", "sources"), [(16, 3, ("a", "b", None)), (2, 1, ("é", "z", None, "Z", "")), (3, 2, ("one",))])
def test_proofs_match_a_plain_tree(spark, fanout, depth, sources):
    texts = odd_texts() + [(None, "x"), (None, "x"), (7, "again")]
    docs = documents(spark, texts, sources)
    changed = {100: None, 111: "one word", 0: "other", 35: "other"}
    claim = F.when(F.col("doc_id").isin(0, 35), "other").when(F.col("doc_id") == 111, F.lower("text")).otherwise(F.col("text"))
    found = audited(docs, FIELDS, {"text": claim}, fanout=fanout, depth=depth)
    rows = [(i, sources[n % len(sources)], t) for n, (i, t) in enumerate(texts)]
    wanted = expected(rows, changed, fanout)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, wanted))
    assert sum(not x[-1] for x in wanted) == 3


@pytest.mark.parametrize("leaves", [1, 2, 3, 8, 9, 26, 27])
def test_places_in_the_log(leaves):
    digests = [f"{x:064x}" for x in range(leaves)]
    levels = levels_above(leaves, 3)
    log, row = postorder_log(digests, levels, 3), digests
    for level in range(levels + 1):
        assert row == [log[log_place(level, x, leaves, levels, 3)] for x in range(len(row))]
        row = [sha("".join(row[x : x + 3])) for x in range(0, len(row), 3)]
    assert len(log) == log_place(levels, 0, leaves, levels, 3) + 1


def test_empty_table(spark):
    assert audited(documents(spark, [(1, "x")]).limit(0), FIELDS).count() == 0


def test_every_row_is_the_same(spark):
    found = audited(documents(spark, [(1, "x")] * 40, ("a",)), FIELDS, fanout=4, depth=1).collect()
    assert len(found) == 40 and all(x.verified for x in found)
