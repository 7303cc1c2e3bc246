"""Idempotent micro-batch sinks and readers for their tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_COL = "batch_id"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to its own folder, replacing a previous attempt."""
    df.write.mode("overwrite").format(fmt).save(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``write_batch`` under ``root`` (empty when none yet)."""
    try:
        return spark.read.schema(schema).parquet(root).select(schema.names)
    except Exception as err:  # a sink that has not written a batch yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def for_each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a per-batch writer so an empty micro-batch writes nothing.

    The batch is kept while it is checked and written, so its stateful stage
    runs once.
    """

    def run(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            if not df.isEmpty():
                fn(df, batch_id)
        finally:
            df.unpersist()

    return run
