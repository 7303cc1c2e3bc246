"""Parquet tables of the shop, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.session import table_dir
from trendlens.sources.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Session setting: number of partitions that every table scan is dealt to.
SCAN_PARTITIONS = "spark.trendlens.scan.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a table's rows to as many partitions as ``SCAN_PARTITIONS`` says, if it is set.

    Set it where tables are stored as few large row groups: they scan in few
    tasks, and every per-row step after the scan (parsing, the window fan-out,
    partial aggregation) would run on those few cores.  Rows are dealt by a
    hash of their position in the file (Parquet's row index): evenly, even
    when one row is copied millions of times, identically when a task is
    retried, and without the sort a round-robin repartition needs.  The
    position is a metadata column, so filters and column pruning still reach
    the scan.  It costs a shuffle of the table, so it is off by default.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    if partitions is None:
        return df
    position = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return df.repartition(int(partitions), position)


def read_table(spark: SparkSession, base_dir: str, name: str, widen: bool = True) -> DataFrame:
    """Read table ``name`` from ``base_dir``.

    Known tables are read with their declared schema, so a file with a
    drifting schema fails loudly instead of changing types downstream.
    Column pruning and filters reach the Parquet scan.  ``widen`` lets the
    session's setting spread the scan over more tasks (see ``spread``).
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(base_dir, name))
    return spread(df) if widen else df


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the session's shared folder and read it back."""
    path = table_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
