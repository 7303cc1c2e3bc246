"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, id_col: str, text_col: str) -> DataFrame:
    """Texts of at most ``rows`` labelled documents as ``text`` and ``label``.

    ``labels`` has the columns ``id`` and ``label``.  The sample takes the ids
    with the smallest hashes, so it is the same on every run.  It has ``rows``
    small rows at most and is therefore broadcast to the documents.
    """
    chosen = labels.where("id is not null and label is not null").dropDuplicates(["id"])
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("text", "label")
