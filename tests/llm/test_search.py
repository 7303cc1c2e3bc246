"""Top-k search against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from trendlens.llm.search import best_of_shard, top_k


def test_equals_all_pairs(spark):
    numbers = np.random.default_rng(1)
    rows = [(i, [round(float(x), 2) for x in numbers.normal(size=8)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, rows[0][1])]  # ties
    broken = [(400, None), (401, [1.0, None] + [0.0] * 6), (402, [math.nan] * 8), (403, [math.inf] * 8), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows + broken, "vec_id long, embedding array<double>").withColumn("terms", F.lit("x"))
    found = top_k(frame, F.col("id") % 20 == 0, 7).collect()
    whole = {i: np.floor(np.array(v) * 64).astype(int) for i, v in rows}
    expected = set()
    for query in (x for x in whole if x % 20 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:7]
        expected |= {(query, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in found} == expected
    assert top_k(frame.limit(0), F.col("id") % 20 == 0, 7).count() == 0
    assert top_k(frame.where("vec_id < 3"), F.col("id") == 0, 7).count() == 2


def test_pruning_loses_nothing():
    numbers = np.random.default_rng(2)
    rows = np.floor(numbers.normal(size=(9000, 32)) * np.geomspace(64, 1, 32))
    ids = np.arange(9000)
    query, row, score, read = best_of_shard(rows[:40], ids[:40], rows, ids, 20)
    assert read < 0.5 * 40 * rows.size
    for number in range(40):
        scores = rows @ rows[number]
        best = [x for x in np.lexsort((ids, -scores)) if x != number][:20]
        assert row[query == number].tolist() == best
        assert score[query == number].tolist() == scores[best].tolist()


def test_short_lists_and_scores_below_zero():
    """Few terms a row, rows without any, and queries that only few or no rows fit."""
    numbers = np.random.default_rng(3)
    rows = np.where(numbers.random((5000, 40)) < 0.05, numbers.integers(-9, 60, (5000, 40)), 0).astype(float)
    queries = np.concatenate([rows[:30], -rows[:30], np.zeros((1, 40)), np.full((1, 40), -1.0)])
    ids, own = np.arange(5000), np.arange(len(queries)) + 10_000
    for count in (15, 5000):
        query, row, score, read = best_of_shard(queries, own, rows[:count], ids[:count], 20)
        for number in range(len(queries)):
            scores = rows[:count] @ queries[number]
            best = np.lexsort((ids[:count], -scores))[:20]
            assert row[query == number].tolist() == best.tolist()
            assert score[query == number].tolist() == scores[best].tolist()
    assert read < 0.1 * len(queries) * rows.size


def test_a_repeated_query_row_is_asked_once(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.25, 1.0]), (3, [2.0, 0.0]), (3, [2.0, 0.0])]
    found = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") == 0, 4).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [
        (1, 3, 64 * 128), (2, 3, 64 * 128), (3, 1, 64 * 32), (4, 2, 64 * 16)
    ]
