"""The raw behavior feed: comma-separated lines into typed behavior events.

Line format: ``user_id,item_id,category_id,behavior,timestamp`` with epoch
seconds, no header and no quoting.  Fields after the fifth are ignored and
the behavior is kept exactly as written (quotes, spaces and case included).
Every other line -- blank, header, short, or with a bad number -- is
malformed: strict mode stops the job on the first one, lenient mode sets them
aside in a quarantine that, together with the events, accounts for every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import field_at, strict_integer, strip_trailing_cr
from trendlens.functions.timecols import instant_from_seconds

STRICT = "strict"
LENIENT = "lenient"


def parse_behavior_lines(lines: DataFrame) -> DataFrame:
    """Add the typed fields and ``reason`` (null for valid lines) to feed lines.

    ``lines`` has columns file_name, line_no and line.  The reason names the
    first failed check.
    """
    text = strip_trailing_cr(F.col("line"))
    fields = F.split(text, ",", -1)
    # Spark would repeat the parse in filters on its fields; an inlined struct is computed once.
    parsed = lines.select("file_name", "line_no", "line", F.inline(F.array(F.struct(
        text.alias("_text"),
        F.size(fields).alias("_n"),
        strict_integer(field_at(fields, 0), 64).alias("user_id"),
        strict_integer(field_at(fields, 1), 64).alias("item_id"),
        strict_integer(field_at(fields, 2), 32).alias("category_id"),
        field_at(fields, 3).alias("behavior"),
        strict_integer(field_at(fields, 4), 64).alias("ts_s"),
        F.trim(field_at(fields, 0), F.lit(" ")).alias("_first"),
    ))))
    reason = (
        F.when(F.col("_text") == "", F.lit("blank line"))
        .when(F.col("_first") == "user_id", F.lit("header line"))
        .when(F.col("_n") < 5, F.lit("fewer than 5 fields"))
        .when(F.col("user_id").isNull(), F.lit("user_id is not a 64-bit integer"))
        .when(F.col("item_id").isNull(), F.lit("item_id is not a 64-bit integer"))
        .when(F.col("category_id").isNull(), F.lit("category_id is not a 32-bit integer"))
        .when(F.col("ts_s").isNull(), F.lit("timestamp is not a 64-bit integer"))
    )
    return parsed.withColumn("reason", reason).drop("_text", "_n", "_first")


def _fail_on_malformed(parsed: DataFrame) -> DataFrame:
    """Keep valid lines; raise on the first malformed one."""
    check = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
        F.raise_error(
            F.concat(
                F.lit("malformed behavior line "),
                F.col("file_name"),
                F.lit(":"),
                F.col("line_no").cast("string"),
                F.lit(": "),
                F.col("reason"),
            )
        ).cast("boolean")
    )
    return parsed.where(check)


def behavior_events(lines: DataFrame, mode: str = STRICT) -> DataFrame:
    """Typed behavior events of the valid feed lines, repeats included.

    Columns: file_name, line_no, user_id, item_id, category_id, behavior,
    ts_s, event_time.  In strict mode a malformed line fails the job.  A valid
    line whose time lies outside the years 1 to 9999 has a null ``event_time``.
    """
    parsed = parse_behavior_lines(lines)
    if mode == STRICT:
        valid = _fail_on_malformed(parsed)
    elif mode == LENIENT:
        valid = parsed.where(F.col("reason").isNull())
    else:
        raise ValueError(f"mode must be {STRICT!r} or {LENIENT!r}, not {mode!r}")
    return valid.select(
        "file_name",
        "line_no",
        "user_id",
        "item_id",
        "category_id",
        "behavior",
        "ts_s",
        instant_from_seconds(F.col("ts_s")).alias("event_time"),
    )


def behavior_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed feed lines exactly as read, with the first failed check."""
    return (
        parse_behavior_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )
