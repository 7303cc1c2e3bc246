"""Streaming readers for landing folders, and the end-of-input control folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.session import ensure_folder
from trendlens.sources.schemas import USER_BEHAVIOR

# Event time of the end-of-input marker: far beyond any real event, so its
# own windows never close and it never shows in any output.
END_OF_INPUT_SECONDS = 7258118400  # 2200-01-01 00:00:00 UTC
# The marker as a raw feed line of each text format.  Both parse as valid
# lines that no job counts: the behavior line has an empty behavior, the
# access line the method '-'.
END_OF_INPUT_BEHAVIOR_LINE = f"0,0,0,,{END_OF_INPUT_SECONDS}"
END_OF_INPUT_ACCESS_LINE = "0.0.0.0 - - 01/01/2200:08:00:00 +0800 - /"


def behavior_file_stream(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Typed behavior events from Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(USER_BEHAVIOR)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def text_file_stream(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Raw lines of text files landing in ``folder``.

    Columns: line, file_path, file_name, block_start.  A file is always read
    whole within one micro-batch.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.text(folder).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def with_end_of_input(
    stream: DataFrame, spark: SparkSession, control_dir: str, fmt: str
) -> DataFrame:
    """Union ``stream`` with the job's control folder (same format and schema)."""
    ensure_folder(spark, control_dir)
    if fmt == "parquet":
        control = spark.readStream.schema(stream.schema).parquet(control_dir)
    elif fmt == "text":
        control = text_file_stream(spark, control_dir)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return stream.unionByName(control)


def signal_end_of_input(spark: SparkSession, control_dir: str, fmt: str, line: str | None = None) -> None:
    """Write the end-of-input marker into a job's control folder."""
    if fmt == "parquet":
        marker = spark.createDataFrame(
            [(None, None, None, None, END_OF_INPUT_SECONDS, None)], USER_BEHAVIOR
        )
        marker.coalesce(1).write.mode("append").parquet(control_dir)
    elif fmt == "text":
        schema = T.StructType([T.StructField("value", T.StringType())])
        spark.createDataFrame([(line,)], schema).coalesce(1).write.mode("append").text(
            control_dir
        )
    else:
        raise ValueError(f"unknown format {fmt!r}")
