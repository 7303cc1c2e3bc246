"""Read folders of raw text log files as (file_name, line_no, line) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.sources.tables import stored


def read_text_lines(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """One row per line of every file in ``folder``.

    Lines are split on line feeds only, so a carriage return before the line
    feed stays part of the line, and empty lines are rows too.  ``line_no`` is
    the 1-based position of the line in its file.

    Large files are split across tasks as usual.  Line numbers are recovered
    without funnelling a file through one task: each split counts its lines
    (a tiny aggregate keyed by file and split offset), a running sum over the
    splits of each file gives the split's first line number, and each line
    adds its position inside the split.  The files are read once, when this is
    called; the lines are kept in the session's shared folder.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(folder).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("pos"),
    )
    # Another scan could split the files differently, so positions and counts come from one stored scan.
    return number_lines(stored(raw, "text-lines"))


# Most splits whose offsets are broadcast to the line rows (about 100 bytes
# each); beyond it the offsets are joined by a shuffle instead.
MAX_BROADCAST_SPLITS = 1_000_000


def split_offsets(raw: DataFrame) -> DataFrame:
    """Lines before each file split (``offset``) and the ``pos`` of its first line, one row per split."""
    splits = raw.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos")
    )
    earlier = (
        Window.partitionBy("file_path")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return splits.select(
        "file_path",
        "block_start",
        "first_pos",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
    )


def with_line_numbers(raw: DataFrame, offsets: DataFrame) -> DataFrame:
    """Replace the place of split-local rows by ``line_no``, given the ``split_offsets`` of all lines."""
    return raw.join(offsets, ["file_path", "block_start"]).select(
        "file_name",
        (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).cast("int").alias("line_no"),
        *[c for c in raw.columns if c not in ("file_path", "file_name", "block_start", "pos")],
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Give split-local rows (file_path, file_name, block_start, pos and others, such as line) line numbers.

    The per-split table (one row per file split) is checkpointed once to the
    session's shared checkpoint folder; when its size is within
    ``MAX_BROADCAST_SPLITS`` it is broadcast, so the lines themselves are
    never shuffled.  A larger table is joined by a shuffle.
    """
    splits = split_offsets(raw).checkpoint(eager=True)
    small = splits.count() <= MAX_BROADCAST_SPLITS
    return with_line_numbers(raw, F.broadcast(splits) if small else splits)
