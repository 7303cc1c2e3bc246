"""Prepare a corpus for training: filter, deduplicate, mix and tokenize.

``STAGES`` lists the steps in order.  Each takes (spark, docs, base_dir) and
returns a DataFrame; ``run`` writes every stage's result as Parquet under the
session's checkpoint folder and hands the stored rows to the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import mixing, passages, simhash, tokens, toxicity
from trendlens.llm.queries import corpus_table, rank_file, toxic_labels
from trendlens.session import shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that score as toxic.

    The model learns from labelled rows of ``docs``.  Every row is judged by
    its own text, whatever its id.
    """
    score = toxicity.toxicity_scorer(docs, toxic_labels(spark, base_dir))
    return docs.where(score(F.col("text")) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Null texts and texts without words are one group.  Of equal rows one stays.
    """
    return simhash.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a text may become empty, no document is dropped.

    A null text stays null.  Rows with equal ids don't cut each other's text.
    """
    others = [x for x in docs.columns if x not in ("doc_id", "text")]
    cut = passages.without_repeated_passages(docs.select("doc_id", "text", F.struct(F.lit(0), *others).alias("others")))
    cut = cut.select("doc_id", F.col("kept_text").alias("text"), *[F.col(f"others.`{x}`") for x in others])
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target sizes.

    Texts without words have size 0 and a missing source is a source of its
    own.  Equal rows are taken equally often.
    """
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every text, with the document's id and source.

    A null or empty text has no tokens.  Repeated rows give repeated results.
    """
    return tokens.encoded(docs, rank_file()).select("doc_id", "source", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's rows."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = corpus_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
