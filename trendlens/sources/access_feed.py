"""The raw access log: space-separated lines into typed requests.

Fields by 0-based position after splitting on single spaces (empty fields
kept): 0 client IP, 1 identd user (a literal '-' stays), 2 ignored,
3 wall-clock time ``dd/MM/yyyy:HH:mm:ss``, 4 a zone field that is ignored,
5 method, 6 request target; later fields are ignored.  Field 3 is read at a
fixed offset (default UTC+8) whatever field 4 says.  A line needs 7 fields,
a non-empty target and a real calendar time written exactly in that pattern;
anything else is malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import field_at, strip_trailing_cr
from trendlens.sources.behavior_feed import LENIENT, STRICT

# Exactly two-digit day, month, hour, minute, second and a four-digit year.
LOG_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
LOG_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
DEFAULT_OFFSET = "+08:00"


def parse_access_lines(lines: DataFrame, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Add typed request fields and ``reason`` (null for valid lines)."""
    text = strip_trailing_cr(F.col("line"))
    fields = F.split(text, " ", -1)
    stamp = field_at(fields, 3)
    event_time = F.when(
        stamp.rlike(LOG_TIME_SHAPE),
        F.try_to_timestamp(
            F.concat(stamp, F.lit(" " + offset)), F.lit(LOG_TIME_PATTERN + " XXX")
        ),
    )
    # Spark would repeat the parse in filters on its fields; an inlined struct is computed once.
    parsed = lines.select("file_name", "line_no", "line", F.inline(F.array(F.struct(
        text.alias("_text"),
        F.size(fields).alias("_n"),
        field_at(fields, 0).alias("ip"),
        field_at(fields, 1).alias("user_id"),
        event_time.alias("event_time"),
        field_at(fields, 5).alias("method"),
        field_at(fields, 6).alias("url"),
    ))))
    reason = (
        F.when(F.col("_text") == "", F.lit("blank line"))
        .when(F.col("_n") < 7, F.lit("fewer than 7 fields"))
        .when(F.col("url") == "", F.lit("empty request target"))
        .when(F.col("event_time").isNull(), F.lit("time is not a real dd/MM/yyyy:HH:mm:ss"))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("ts_ms", F.unix_millis(F.col("event_time")))
        .drop("_text", "_n")
    )


def access_requests(lines: DataFrame, mode: str = STRICT, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Typed requests of the valid log lines, repeats included.

    Columns: file_name, line_no, ip, user_id, ts_ms, event_time, method, url.
    """
    parsed = parse_access_lines(lines, offset)
    if mode == STRICT:
        check = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(
                F.concat(
                    F.lit("malformed access-log line "),
                    F.col("file_name"),
                    F.lit(":"),
                    F.col("line_no").cast("string"),
                    F.lit(": "),
                    F.col("reason"),
                )
            ).cast("boolean")
        )
        valid = parsed.where(check)
    elif mode == LENIENT:
        valid = parsed.where(F.col("reason").isNull())
    else:
        raise ValueError(f"mode must be {STRICT!r} or {LENIENT!r}, not {mode!r}")
    return valid.select(
        "file_name", "line_no", "ip", "user_id", "ts_ms", "event_time", "method", "url"
    )


def access_quarantine(lines: DataFrame, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Malformed log lines exactly as read, with the first failed check."""
    return (
        parse_access_lines(lines, offset)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )
