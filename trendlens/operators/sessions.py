"""Sessions: a key's events, split wherever it is silent for longer than a gap.

One very busy key must not be sorted by one task.  So its events are first
split inside hours, each of which a task can take: the *pieces*.  An hour
holds few pieces, whatever the number of events.  Pieces of neighbouring
hours that are no further apart than the gap then join to a session.

Times are whole epoch seconds.  A silence of exactly ``gap_s`` doesn't end a
session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.operators.windows import floor_div

HOUR_S = 3600


def with_pieces(events: DataFrame, key: str, time_s: str, gap_s: int) -> DataFrame:
    """Add ``piece``, the time of the first event of the event's piece, and its ``hour``.

    Rows come partitioned by key and hour.  Grouping pieces by their hour too,
    which changes no group, saves another exchange.
    """
    hour = Window.partitionBy(key, "hour").orderBy(time_s)
    silent = F.col(time_s) - F.lag(time_s).over(hour)
    begins = F.when(silent.isNull() | (silent > gap_s), F.col(time_s))
    marked = events.withColumn("hour", floor_div(F.col(time_s), HOUR_S)).withColumn("_begins", begins)
    # Only the times matter, so events of one second may come in any order.
    return marked.withColumn("piece", F.max("_begins").over(hour)).drop("_begins")


def with_sessions(pieces: DataFrame, key: str, gap_s: int) -> DataFrame:
    """Add ``session``, the time of the first event of the session that a piece belongs to.

    A piece has the time of its last event in ``piece_end``.  Pieces may
    overlap, as those of requests that arrived out of order do.
    """
    order = Window.partitionBy(key).orderBy("piece")
    silent = F.col("piece") - F.max("piece_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(silent.isNull() | (silent > gap_s), F.col("piece"))
    return pieces.withColumn("_begins", begins).withColumn("session", F.max("_begins").over(order)).drop("_begins")
