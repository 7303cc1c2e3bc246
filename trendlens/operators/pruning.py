"""Top N per sliding window without writing out keys that can't get there.

Most keys are rare, yet each of them would be sorted into the ranking of all
its windows.  Time is cut into blocks as long as a window.  A key that counts
at least ``c`` in every window of a block takes one of its places there, so
``n`` such keys make ``c`` a *floor*: whatever counts less is in no top ``n``
of that block.  Stretches of windows below the floor are left out before they
are written out window by window.  The rankings stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.timecols import is_instant
from trendlens.operators.ranking import top_n, top_n_by_count
from trendlens.operators.windows import SlidingWindow, distinct_stretches, each_window, pane_stretches

# Session setting: "false" writes out all keys of every window before they are ranked.
PRUNE = "spark.trendlens.topn.prune"


def prunes(df: DataFrame) -> bool:
    """Whether rare keys are ruled out first, which is the rule unless the session says otherwise."""
    return df.sparkSession.conf.get(PRUNE, "true") == "true"


def contenders(found: DataFrame, key: str, value: str, n: int, window: SlidingWindow, after: int | None = None, until: int | None = None) -> DataFrame:
    """The stretches of windows in which a key can be among the ``n`` with the greatest ``value``.

    ``after`` and ``until`` say that only the windows between these two
    numbers are there (the second one included), if that is so.
    """
    first, last = F.col("block") * window.fanout + 1, (F.col("block") + 1) * window.fanout
    first = first if after is None else F.greatest(first, F.lit(after + 1))
    last = last if until is None else F.least(last, F.lit(until))
    lasting = found.groupBy("block", key).agg(F.min(value).alias("floor"), F.sum(F.col("end") - F.col("begin") + 1).alias("windows"))
    lasting = lasting.where(F.col("windows") == last - first + 1)
    floors = top_n(lasting, ["block"], [F.desc("floor")], n).where(F.col("row_num") == n).select("block", "floor")
    # One row per block of time at most.
    return found.join(F.broadcast(floors), "block", "left").where(F.col(value) >= F.coalesce("floor", F.lit(0))).drop("floor")


def pruned_panes(rows: DataFrame, key: str, time_s: Column, window: SlidingWindow, n: int) -> DataFrame:
    """(key, end_index, cnt) of the windows whose top ``n`` the key may reach."""
    found = pane_stretches(rows.where(is_instant(time_s)), [key], time_s, window, "cnt")
    return each_window(contenders(found, key, "cnt", n, window), [key], ["cnt"])


def top_n_windows(rows: DataFrame, key: str, time_s: str, window: SlidingWindow, n: int) -> DataFrame:
    """(window_end, key, cnt, row_num): the ``n`` most frequent keys of every window, ties by key.

    The slide has to divide the window's size.  Rows whose time is null or no
    instant are ignored.
    """
    ranked = top_n_by_count(pruned_panes(rows, key, F.col(time_s), window, n), ["end_index"], key, n)
    return ranked.select(window.end_time(F.col("end_index")).alias("window_end"), key, "cnt", "row_num")


def top_n_windows_by_distinct(
    rows: DataFrame, key: str, time_s: str, distinct_col: str, window: SlidingWindow, n: int, distinct_name: str, count_name: str
) -> DataFrame:
    """(window_end, key, distinct_name, count_name, row_num): the ``n`` keys with most distinct values in every window, ties by key."""
    t, values = F.col(time_s), [distinct_name, count_name]
    found = distinct_stretches(rows.where(is_instant(t)), [key], t, distinct_col, window, *values)
    if prunes(rows):
        found = contenders(found, key, distinct_name, n, window)
    ranked = top_n_by_count(each_window(found, [key], values), ["end_index"], key, n, count_col=distinct_name)
    return ranked.select(window.end_time(F.col("end_index")).alias("window_end"), key, *values, "row_num")
