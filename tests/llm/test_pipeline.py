"""The pipeline's stages on small tables with odd rows; all texts are made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from corpus import documents, odd_texts


@pytest.fixture(scope="module")
def corpus_folder(spark, tmp_path_factory):
    """Documents of which every third is toxic, odd ones among them, and the labels."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = []
    for number in range(603):
        words = [f"word{number * 31 * k % 997}" for k in range(1, 30)]
        # The last three have no id and so no label.
        texts.append((1000 + number if number < 600 else None, " ".join(words + ["badword"] * (number % 3 == 0))))
    odd = [*odd_texts(), (None, None), (7, "repeated id"), (111, "One Word"), (None, "One Word")]
    documents(spark, texts + odd).write.parquet(f"{folder}/documents.parquet")
    labels = [(1000 + n, int(n % 3 == 0)) for n in range(600)] + [(None, 1), (5, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_toxic_rows_go_whatever_their_id(spark, corpus_folder):
    docs = spark.read.parquet(f"{corpus_folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, corpus_folder)
    assert kept.columns == docs.columns
    assert kept.where("text like '%badword%'").count() == 0
    clean = docs.where("text is null or text not like '%badword%'")
    assert clean.exceptAll(kept).count() == 0 and kept.exceptAll(clean).count() == 0


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(300))
    rows = [
        (4, long), (3, long), (3, long), (None, long),  # one text under several ids, one row repeated
        (3, "another text under a used id"),
        (8, None), (9, ""), (None, " "),
        (None, "text without an id"), (None, "text without an id"),
        (20, "single"),
    ]
    docs = documents(spark, rows, sources=("a",))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([
        (3, long), (3, "another text under a used id"), (8, None), (None, "text without an id"), (20, "single"),
    ])


def test_stages_take_empty_tables(spark, corpus_folder):
    docs = spark.read.parquet(f"{corpus_folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, corpus_folder)
        assert found.count() == 0


def test_whole_run_encodes_what_the_stages_keep(spark, corpus_folder):
    rows = corpus_pipeline.run(spark, corpus_folder).collect()
    assert rows and all(len(r.token_ids) == r.n_tokens for r in rows)
    toxic = {1000 + n for n in range(0, 600, 3)}
    assert not toxic & {r.doc_id for r in rows}
    assert max(Counter(r.doc_id for r in rows if r.doc_id not in (None, 7)).values()) <= 2


def test_stages_leave_other_columns_alone(spark):
    passage = " ".join(f"w{i}" for i in range(80))
    docs = documents(spark, [(1, passage), (2, passage + " end"), (3, None), (4, "short")], ("a",)).withColumnsRenamed(
        {"block": "n_words", "size": "n_removed", "id": "mix_copies", "score": "copies", "shard": "doc"}
    )
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    mixed = corpus_pipeline.mix_sources(spark, cut, "")
    for found in (cut, mixed):
        assert found.columns == docs.columns
        others = [x for x in docs.columns if x not in ("doc_id", "text", "source", "lang")]
        assert {tuple(r) for r in found.select(*others).collect()} == {("x",) * len(others)}
    assert {r.doc_id: r.text for r in cut.collect()} == {1: passage, 2: "end", 3: None, 4: "short"}
