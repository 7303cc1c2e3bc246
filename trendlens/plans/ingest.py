"""Ingest jobs: raw feeds into typed tables plus quarantines, and file audits.

The feeds are tables of lines (file_name, line_no, line), as produced by
``read_text_lines`` from landing folders.  The default mode is strict: the
first malformed line stops the job.  The named jobs below run lenient,
setting malformed lines aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.sources.access_feed import access_quarantine, access_requests, parse_access_lines
from trendlens.sources.behavior_feed import (
    LENIENT,
    STRICT,
    behavior_events,
    behavior_quarantine as behavior_quarantine_of,
    parse_behavior_lines,
)
from trendlens.sources.tables import read_table, stored
from trendlens.sources.views import behavior_view_frame, register_behavior_view
from trendlens.functions.text import strip_trailing_cr


def behavior_ingest(spark: SparkSession, base_dir: str, mode: str = LENIENT) -> DataFrame:
    """Write the typed behavior events of the raw feed as a table and return it (malformed lines set aside)."""
    return stored(behavior_events(read_table(spark, base_dir, "behavior_log"), mode), "behavior-events")


def behavior_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every malformed line of the raw behavior feed, with its reason, as a table and return it."""
    return stored(behavior_quarantine_of(read_table(spark, base_dir, "behavior_log")), "behavior-quarantine")


def access_log_ingest(spark: SparkSession, base_dir: str, mode: str = LENIENT) -> DataFrame:
    """Write the typed requests of the raw access log as a table and return it (malformed lines set aside)."""
    return stored(access_requests(read_table(spark, base_dir, "access_log"), mode), "access-requests")


def access_log_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every malformed access-log line, with its reason, as a table and return it."""
    return stored(access_quarantine(read_table(spark, base_dir, "access_log")), "access-quarantine")


def behavior_view(spark: SparkSession, base_dir: str, name: str = "behavior_view") -> DataFrame:
    """Register the behavior events as a named SQL view and read it back whole."""
    register_behavior_view(read_table(spark, base_dir, "user_behavior"), name)
    return spark.sql(f"SELECT * FROM {name}")


def write_ingest(
    typed: DataFrame, quarantine: DataFrame, typed_path: str, quarantine_path: str
) -> None:
    """Write typed rows and quarantined lines to their own Parquet tables.

    Both outputs are derived from the same input lines, and every line lands
    in exactly one of them.  Each table is overwritten as a whole, so a rerun
    replaces rather than appends.
    """
    typed.write.mode("overwrite").parquet(typed_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)


def behavior_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per behavior file: lines, valid, malformed, blank, header and repeated valid lines.

    A valid line is repeated when the same text (after removing one trailing
    carriage return) occurs at an earlier position, ordering all lines by
    file name then line number.  Every occurrence of a text except its first
    is a repeat, so per (text, file) the repeats are the occurrences minus one
    in the text's first file.  Texts are first counted per file, so a text
    that recurs millions of times leaves one row per file it occurs in.
    """
    parsed = parse_behavior_lines(read_table(spark, base_dir, "behavior_log"))
    text = strip_trailing_cr(F.col("line"))
    flagged = parsed.select(
        "file_name",
        text.alias("text"),
        F.col("reason").isNull().alias("valid"),
        (text == "").alias("blank"),
        (F.trim(F.split(text, ",", -1).getItem(0), F.lit(" ")) == "user_id").alias("header"),
    )
    per_file = flagged.where("valid").groupBy("text", "file_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_file = per_file.withColumn(
        "first_file", F.min("file_name").over(Window.partitionBy("text"))
    )
    repeats = per_file.groupBy("file_name").agg(
        F.sum(
            F.col("n") - F.when(F.col("file_name") == F.col("first_file"), 1).otherwise(0)
        ).alias("repeated")
    )
    counts = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        F.count(F.when(~F.col("valid"), 1)).alias("malformed"),
        F.count(F.when(F.col("blank"), 1)).alias("blank"),
        F.count(F.when(F.col("header"), 1)).alias("header"),
    )
    return counts.join(repeats, "file_name", "left").select(
        "file_name", "lines", "valid", "malformed", "blank", "header",
        F.coalesce(F.col("repeated"), F.lit(0)).alias("repeated"),
    )


def access_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per access-log file: lines, valid, malformed, GET requests, first and last event."""
    parsed = parse_access_lines(read_table(spark, base_dir, "access_log"))
    valid = F.col("reason").isNull()
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(valid, 1)).alias("valid"),
        F.count(F.when(~valid, 1)).alias("malformed"),
        F.count(F.when(valid & (F.col("method") == "GET"), 1)).alias("get_requests"),
        F.min(F.when(valid, F.col("event_time"))).alias("first_event"),
        F.max(F.when(valid, F.col("event_time"))).alias("last_event"),
    )


__all__ = [
    "STRICT",
    "LENIENT",
    "access_file_audit",
    "access_log_ingest",
    "access_log_quarantine",
    "behavior_file_audit",
    "behavior_ingest",
    "behavior_quarantine",
    "behavior_view",
    "behavior_view_frame",
    "write_ingest",
]
