"""Exact top-k search by inner product, with MaxScore pruning.

Vector components are the terms of a query.  A shard of candidates keeps a
posting list for each term, and an upper bound of what the term can add to a
query's score.  Terms whose bounds together cannot lift a score to the query's
k-th best so far are not essential to it: the lists of the essential terms are
traversed, and the other terms are looked up only for candidates that can
still compete.  The shards' best candidates are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.staging import settled

QUERIES = 1024  # queries scored together
SHARD = 16_384  # candidates that one task scores for them
FIRST = 1_024  # candidates scored before the k-th best is first updated; each later step takes as many as all before it

RESULT = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``terms``, the components as floor(``scale`` * x); only complete, finite vectors."""
    vector = F.col(vector_col).cast("array<double>")
    whole = F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    terms = F.transform(vector, lambda x: F.floor(x * scale))
    return vectors.where(whole & finite).select(F.col(id_col).cast("long").alias("id"), terms.alias("terms"))


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """Vectors as rows; a shorter vector has zeros behind its end."""
    lists = table.column("terms").combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
    lengths = lists.value_lengths().to_numpy()
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


class Postings:
    """Some rows by term: for each term the rows that have it (are not zero there) and their values."""

    def __init__(self, rows: np.ndarray):
        self.values = np.ascontiguousarray(rows.T)
        self.held: list[slice | np.ndarray] = []
        for term, column in enumerate(self.values):
            held = np.flatnonzero(column)
            # A list that most rows are in is kept as a whole column, where zeros add nothing.
            self.held.append(slice(None) if 2 * len(held) > len(rows) else held)
        self.lists = [column[held] for column, held in zip(self.values, self.held)]
        self.low, self.high = self.values.min(axis=1, initial=0), self.values.max(axis=1, initial=0)

    def at_least(self, query: np.ndarray, bar: float) -> tuple[np.ndarray, np.ndarray, int]:
        """Rows whose score reaches ``bar``, their scores, and how many values were read to find them.

        ``bounds`` is the most that each term can add.  The terms with the
        smallest bounds are not essential as long as all of them together stay
        below the bar: a row that has no other term can't reach it.
        """
        bounds = np.maximum(query * self.low, query * self.high)
        order = np.argsort(bounds, kind="stable")
        sums = np.cumsum(bounds[order])
        others = int(np.searchsorted(sums, bar))
        # Where the bar is 0 or less, all terms are essential and a row without any still counts.
        scores, met = np.zeros(self.values.shape[1], self.values.dtype), np.full(self.values.shape[1], bar <= 0)
        read = 0
        for term in order[others:]:
            scores[self.held[term]] += query[term] * self.lists[term]
            met[self.held[term]] = True
            read += len(self.lists[term])
        rest = sums[others - 1] if others else 0
        found = np.flatnonzero(met & (scores + rest >= bar))
        scores = scores[found]
        # Look up the other terms, greatest bound first, for rows that can still compete.
        for place in range(others - 1, -1, -1):
            if not len(found):
                break
            term = order[place]
            scores = scores + query[term] * self.values[term][found]
            read += len(found)
            competing = scores + (sums[place - 1] if place else 0) >= bar
            found, scores = found[competing], scores[competing]
        return found, scores, read


def best_of_shard(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int):
    """For each query the ``k`` best rows other than itself: query index, row id and score.

    The fourth value is the number of vector components read, at most queries
    times rows times terms.
    """
    largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(1, queries.shape[1])
    if largest < 1 << 24:  # sums are exact in single precision
        queries, rows = queries.astype(np.float32), rows.astype(np.float32)
    elif largest >= 1 << 53:
        queries, rows = queries.astype(np.int64), rows.astype(np.int64)
    best = [(np.empty(0, np.int64), np.empty(0, rows.dtype))] * len(queries)
    read, start, end = 0, 0, FIRST
    while start < len(rows):
        part, ids = Postings(rows[start:end]), row_ids[start:end]
        start, end = end, 2 * end
        for number, query in enumerate(queries):
            known, score = best[number]
            bar = score[-1] if len(score) == k else -np.inf  # the k-th best so far
            found, found_scores, looked = part.at_least(query, bar)
            read += looked
            other = ids[found] != query_ids[number]
            known, score = np.concatenate([known, ids[found][other]]), np.concatenate([score, found_scores[other]])
            order = np.lexsort((known, -score))[:k]
            best[number] = (known[order], score[order])
    query = np.repeat(np.arange(len(queries)), [len(known) for known, _ in best])
    none = [(np.empty(0, np.int64), np.empty(0, rows.dtype))]
    return query, np.concatenate([x for x, _ in best + none]), np.concatenate([x for _, x in best + none]), read


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 64,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query row.

    ``is_query`` selects the queries among the rows by ``id``.  Every row but
    the query's own is a candidate.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id.

    Components are floor(``scale`` * x).  Vectors that are null or have null
    or non-finite components take no part, nor do rows without an id.  A
    shorter vector counts as filled up with zeros.  If there are fewer than
    ``k`` candidates, all are returned.  Rows with a query's id are never its
    candidates, and if they differ, the query is the one with the smallest
    components.  Other columns are dropped, so their names don't matter.
    """
    rows = settled(quantised(vectors, id_col, vector_col, scale))
    # A query that stands in several rows is asked once.
    queries = rows.where(is_query).groupBy("id").agg(F.min("terms").alias("terms"))
    total, width, asked = rows.agg(F.count("*"), F.max(F.size("terms")), F.count(F.when(is_query, 1))).first()
    groups, shards = (asked or 0) // QUERIES + 1, (total or 0) // SHARD + 1
    width = width or 0

    # Every group of queries meets every shard of candidates once.
    def dealt(frame: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own)
        return frame.select("id", "terms", part, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    asked_for = dealt(queries, "group", groups, "shard", shards).groupBy("group", "shard")
    held = dealt(rows, "shard", shards, "group", groups).groupBy("group", "shard")

    def search(wanted: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids = wanted.column("id").to_numpy()
        query, row, score, _ = best_of_shard(
            _matrix(wanted, width), query_ids, _matrix(shard, width), shard.column("id").to_numpy(), k
        )
        return pa.table({"query_id": query_ids[query], "vec_id": row, "score": score.astype(np.int64)})

    found = asked_for.cogroup(held).applyInArrow(search, RESULT)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
