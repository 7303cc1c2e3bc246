"""Periodic runs against a search of all starts and periods."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from corpus import documents, odd_texts
from trendlens.llm.periods import text_runs, without_periodic_runs


def all_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    """For every period, the stretches in which words that far apart are equal."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(least, 2 * period):
                    found.setdefault((start, at - start), period)
                start = at - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def kept(words: list[str], runs) -> str:
    gone = {x for start, length, period in runs for x in range(start + period, start + length)}
    return " ".join(x for i, x in enumerate(words) if i not in gone)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def periodic_texts(count: int, seed: int) -> list[str]:
    """Few different words, copied stretches and repeated periods."""
    pick = random.Random(seed)
    texts = []
    for _ in range(count):
        words: list[str] = []
        while len(words) < pick.randrange(5, 120):
            period = [pick.choice("abcd"[: pick.randrange(1, 5)]) for _ in range(pick.randrange(1, 14))]
            words += (period * pick.randrange(1, 6))[: pick.randrange(1, 50)]
            if pick.random() < 0.3 and words:
                at = pick.randrange(len(words))
                words += words[at : at + pick.randrange(40)]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("least", [12, 5, 2])
def test_runs_match_a_full_search(least):
    texts = periodic_texts(800, least) + ["", "a", "a a", "a a a a a a a a a a a", "a " * 12, "a b " * 6]
    found = text_runs(pa.array([x.encode() for x in texts], pa.large_binary()), least)
    assert found == [all_runs(split(x), least) for x in texts]
    assert sum(len(x) > 1 for x in found) > 100


def test_documents_keep_one_period(spark):
    texts = odd_texts() + [(200 + i, x) for i, x in enumerate(periodic_texts(60, 9))]
    texts += [(300, "line one is here\n" * 50_000), (301, None), (301, None)]
    docs = documents(spark, texts).withColumnRenamed("block", "runs")
    found = without_periodic_runs(docs).collect()
    wanted = []
    for number, text in texts:
        words = split(text)
        runs = [(0, 200_000, 4)] if number == 300 else all_runs(words, 12)
        wanted.append((number, runs, kept(words, runs)))
    assert sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted(wanted)
    assert set(found[0].asDict()) == {*docs.columns, "collapsed"}


def test_empty_table(spark):
    assert without_periodic_runs(documents(spark, [(1, "x")]).limit(0)).count() == 0
