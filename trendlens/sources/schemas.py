"""Declared schemas of the inputs and of the typed events."""

from pyspark.sql import types as T

# Typed shopping behavior events (the user_behavior table).
USER_BEHAVIOR = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts_s", T.LongType()),
    T.StructField("file_no", T.IntegerType()),
])

# A raw log feed: one row per line, located by file and 1-based line number.
LOG_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Parsed behavior feed lines.
BEHAVIOR_EVENT = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts_s", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
])

# Parsed access-log requests.
ACCESS_REQUEST = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("ip", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
])

# Malformed lines set aside by either parser.
QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

TABLE_SCHEMAS = {
    "user_behavior": USER_BEHAVIOR,
    "behavior_log": LOG_LINES,
    "access_log": LOG_LINES,
}
