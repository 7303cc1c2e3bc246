"""Named jobs over the corpus tables, each a function of (spark, base_dir).

They run the operators with production settings over whole tables and return
one row per document or per search result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import (
    language, minhash, mixing, passages, periods, quality, search, sharding, simhash, suffixes, tokens, toxicity,
)

SHARDS = 40
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def rank_file(folder: str | None = None) -> str:
    """The vocabulary's rank file, in ``folder`` or the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def fold(id_col: str, folds: int) -> Column:
    """A document's fold for held-out evaluation: the checksum of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of 150% of the corpus takes from each document."""
    return mixing.mixed(corpus_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of each text, with digests of its ids and of the decoded bytes."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return tokens.encoded(docs, rank_file()).select(
        "doc_id",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's shard of 40, its place there, and its shard if one more were added."""
    return sharding.sharded(corpus_table(spark, base_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of each text; a quarter of the documents is held out from learning."""
    docs = corpus_table(spark, base_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    labels = docs.where(~held_out).select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    return language.languages(docs, labels).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(corpus_table(spark, base_dir, "documents"))


def toxic_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity labels that may be learned from; a third is held out."""
    labels = corpus_table(spark, base_dir, "labels").where(fold("doc_id", 3) != 1)
    return labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of each text; a third of the documents is held out from learning."""
    scores = toxicity.toxicity_scores(corpus_table(spark, base_dir, "documents"), toxic_labels(spark, base_dir))
    return scores.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return search.top_k(corpus_table(spark, base_dir, "embeddings"), F.col("id") % 20 == 0, 20)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each text that lie in passages of an earlier document, and a digest of the rest."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return passages.without_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256")
    )


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of each text that lie in strings of an earlier document, and a digest of the rest."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return suffixes.without_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of each text, the verdict of two hard rules, and the combined verdict."""
    judged = quality.judged(corpus_table(spark, base_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "quality",
    )


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingle count and group of each document, by exact similarity of whole texts."""
    return minhash.near_duplicates(corpus_table(spark, base_dir, "documents"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in each text, the longest one, and digests of all runs and of the collapsed text."""
    # Of the longest runs the first one, and of those the one with the smallest period.
    longest = F.array_max(F.transform("runs", lambda x: F.struct(
        x["length"].alias("length"), (-x["start"]).alias("start"), (-x["period"]).alias("period")
    )))
    lines = F.transform("runs", lambda x: F.concat(x["start"], F.lit(","), x["length"], F.lit(","), x["period"], F.lit("\n")))
    found = periods.without_periodic_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
