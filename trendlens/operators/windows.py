"""Sliding event-time windows over epoch-second times.

Windows are half-open ``[end - size, end)`` and aligned to the epoch, and a
window is named by its end.  An event at second ``t`` belongs to the windows
ending at ``n * slide`` for ``n`` from ``floor(t / slide) + 1`` up to
``floor((t + size) / slide)`` -- ``size / slide`` windows when the slide
divides the size.

Two plans compute the same counts:

* ``expand``: copy each event once per window (``explode`` of the window
  ends) and count per key and window.  Spark's partial aggregation combines
  the copies inside each map task before the shuffle.
* ``pane``: first count per key and slide-sized pane.  Events of one key in
  one pane collapse to one row, so a key with many events per pane (a crawler,
  the home page) costs one row per pane, not one per event ("No Pane, No
  Gain", Li et al., SIGMOD Record 2005).  A key's count changes only where a
  pane enters or leaves the window, so a running sum over these changes gives
  *stretches* of windows with the same count.  Each stretch is then written
  out window by window: no window is summed up by itself.  It needs the
  slide to divide the size.  The pane counts are hash-partitioned by key
  with an explicit partition count: the fan-out then runs on every core
  (adaptive execution would otherwise size partitions for the small pane
  table, not for the rows of all windows) and needs no second shuffle.

A third plan, ``tiled``, adds pane counts into aligned blocks of about
``sqrt(k/2)`` panes and spreads blocks and edge panes instead of single panes
(about 28 rows per pane instead of 120 for a key present in every pane).  It
gives the same rows; on the shop's data it measured no faster than panes, so
``auto`` uses panes for large fan-outs, where they pay for the extra
aggregation, and copies events directly otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.timecols import is_instant

# Fan-out (windows per event) from which the pane plan is used by default.
PANE_FANOUT_THRESHOLD = 12


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread_by(df: DataFrame, cols: list[str]) -> DataFrame:
    """Hash-partition ``df`` by ``cols`` into the session's shuffle partitions."""
    if not cols:
        return df
    return df.repartition(shuffle_partitions(df), *cols)


def floor_div(t: Column, d: int) -> Column:
    """floor(t / d) for integer seconds, exact and without floating point."""
    t = t.cast("bigint")
    return ((t - F.pmod(t, F.lit(d))) / F.lit(d)).cast("bigint")


@dataclass(frozen=True)
class SlidingWindow:
    """Window size and slide in seconds."""

    size_s: int
    slide_s: int

    def __post_init__(self):
        if self.size_s <= 0 or self.slide_s <= 0:
            raise ValueError("window size and slide must be positive")

    @property
    def fanout(self) -> int:
        """Windows per event when the slide divides the size."""
        return self.size_s // self.slide_s

    @property
    def aligned(self) -> bool:
        return self.size_s % self.slide_s == 0

    def pane(self, t: Column) -> Column:
        """Index of the slide-sized pane holding ``t``: floor(t / slide), in integers."""
        return floor_div(t, self.slide_s)

    def first_end_index(self, t: Column) -> Column:
        return self.pane(t) + F.lit(1)

    def last_end_index(self, t: Column) -> Column:
        return floor_div(t + F.lit(self.size_s), self.slide_s)

    def end_indexes(self, t: Column) -> Column:
        """Array of the window-end indexes (end / slide) of an event at ``t``."""
        return F.sequence(self.first_end_index(t), self.last_end_index(t))

    def end_time(self, end_index: Column) -> Column:
        return F.timestamp_seconds(end_index * F.lit(self.slide_s))


ITEM_HOUR = SlidingWindow(3600, 300)  # 1 hour sliding by 5 minutes
PAGE_TEN_MINUTES = SlidingWindow(600, 5)  # 10 minutes sliding by 5 seconds


def _time(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_range(lo: Column, hi: Column) -> Column:
    """Integers lo..hi as an array, empty when lo > hi."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def span_changes(spans: DataFrame, keys: list[str], first: Column, last: Column, values: list[str], window: SlidingWindow) -> DataFrame:
    """Where the sums of ``values`` change, if each row adds its own to the windows ``first`` to ``last``.

    Windows are cut into blocks of ``window.fanout``, and every block starts
    from nothing: a span that goes on into the next block is added there again.
    So the work on a key can be divided by time.  Spans must not be longer than
    a block.  Returns keys, ``block``, ``begin`` and the values.
    """
    k = window.fanout
    placed = spans.select(*keys, *values, first.alias("_first"), last.alias("_last")).where("_first <= _last")
    placed = placed.withColumn("_own", floor_div(F.col("_first") - 1, k)).withColumn("_next", floor_div(F.col("_last") - 1, k))
    goes_on = F.col("_next") > F.col("_own")

    def change(block: str, begin: Column, value) -> Column:
        return F.struct(F.col(block).alias("block"), begin.alias("begin"), *[value(F.col(v)).alias(v) for v in values])

    return placed.select(*keys, F.inline(F.array(
        change("_own", F.col("_first"), lambda v: v),
        change("_next", F.col("_next") * k + 1, lambda v: F.when(goes_on, v).otherwise(F.lit(0).cast("long"))),
        change("_next", F.col("_last") + 1, lambda v: -v),
    )))


def stretches(changes: DataFrame, keys: list[str], values: list[str], window: SlidingWindow) -> DataFrame:
    """Stretches of windows (``begin`` to ``end``) in which no sum changes, from ``span_changes``.

    Only stretches with a positive sum of the first value are returned.
    """
    in_order = Window.partitionBy(*keys, "block").orderBy("begin")
    # Changes at the same window are peers: all of them have the full sum, and the last one has the stretch.
    end = F.coalesce(F.lead("begin").over(in_order) - 1, (F.col("block") + 1) * window.fanout)
    summed = changes.select(*keys, "block", "begin", end.alias("end"), *[F.sum(v).over(in_order).alias(v) for v in values])
    return summed.where((F.col("begin") <= F.col("end")) & (F.col(values[0]) > 0))


def pane_stretches(rows: DataFrame, keys: list[str], time_s: Column, window: SlidingWindow, count_col: str) -> DataFrame:
    """Stretches of windows with the same number of rows per key."""
    if not window.aligned:
        raise ValueError("the pane plan needs a slide that divides the size")
    panes = spread_by(rows.groupBy(*keys, window.pane(time_s).alias("pane")).agg(F.count(F.lit(1)).alias(count_col)), keys)
    changes = span_changes(panes, keys, F.col("pane") + 1, F.col("pane") + window.fanout, [count_col], window)
    return stretches(changes, keys, [count_col], window)


def each_window(found: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key and window of each stretch, with the window-end index."""
    return found.select(*keys, F.explode(F.sequence("begin", "end")).alias("end_index"), *values)


def tile_size(fanout: int) -> int:
    """Block length (in panes) that minimises merges per window: about sqrt(k/2)."""
    return max(1, round((fanout / 2) ** 0.5))


def tiled_contributions(
    panes: DataFrame, keys: list[str], value_cols: list[str], window: SlidingWindow, merge
) -> DataFrame:
    """Spread per-pane values over windows through aligned blocks of panes.

    ``panes`` has keys, ``pane`` and ``value_cols``; ``merge(cols)`` builds the
    aggregate expressions that combine values (sums, sketch merges).  A
    window takes the blocks lying wholly inside it and the single panes at its
    two ragged edges: about ``k / b + 2b`` rows per window instead of ``k``,
    and every pane of a window is counted exactly once.  Returns keys,
    ``end_index`` and the value columns, not yet combined per window.
    """
    k = window.fanout
    b = tile_size(k)
    pane, block = F.col("pane"), F.col("block")
    blocks = panes.groupBy(*keys, F.floor(pane / F.lit(b)).cast("bigint").alias("block")).agg(
        *merge(value_cols)
    )
    # a block lies inside the windows ending at e in [(block+1)*b, block*b + k]
    from_blocks = blocks.select(
        *keys, F.explode(int_range((block + 1) * b, block * b + k)).alias("end_index"), *value_cols
    )
    # a pane counts alone in the windows whose span does not hold its block
    own = F.floor(pane / F.lit(b)).cast("bigint")
    alone = F.concat(
        int_range(pane + 1, F.least((own + 1) * b - 1, pane + k)),
        int_range(F.greatest(own * b + k + 1, pane + 1), pane + k),
    )
    from_panes = panes.select(*keys, F.explode(alone).alias("end_index"), *value_cols)
    return from_blocks.unionByName(from_panes)


def window_memberships(
    df: DataFrame, time_s: str | Column, window: SlidingWindow, end_col: str = "end_index"
) -> DataFrame:
    """One row per event and window it belongs to, with the window-end index."""
    return df.withColumn(end_col, F.explode(window.end_indexes(_time(time_s))))


def sliding_counts(
    df: DataFrame,
    keys: list[str],
    time_s: str | Column,
    window: SlidingWindow,
    count_col: str = "cnt",
    method: str = "auto",
) -> DataFrame:
    """Count rows per key and sliding window.

    ``time_s`` is epoch seconds (rows whose time is null or no instant are ignored).  Returns
    ``keys + [window_end, count_col]``, one row per key and window with at
    least one row; ``window_end`` is a timestamp.
    """
    if method == "auto":
        method = "pane" if window.aligned and window.fanout >= PANE_FANOUT_THRESHOLD else "expand"
    t = _time(time_s)
    rows = df.where(is_instant(t))
    if method == "pane":
        counts = each_window(pane_stretches(rows, keys, t, window, count_col), keys, [count_col])
    elif method == "tiled":
        if not window.aligned:
            raise ValueError("the tiled plan needs a slide that divides the size")
        panes = spread_by(
            rows.groupBy(*keys, window.pane(t).alias("pane")).agg(F.count(F.lit(1)).alias("_c")),
            keys,
        )
        parts = tiled_contributions(
            panes, keys, ["_c"], window, lambda cols: [F.sum(c).alias(c) for c in cols]
        )
        counts = parts.groupBy(*keys, "end_index").agg(F.sum("_c").alias(count_col))
    elif method == "expand":
        fanned = rows.select(*keys, F.explode(window.end_indexes(t)).alias("end_index"))
        counts = fanned.groupBy(*keys, "end_index").agg(F.count(F.lit(1)).alias(count_col))
    else:
        raise ValueError(f"unknown method {method!r}")
    return counts.select(
        *keys, window.end_time(F.col("end_index")).alias("window_end"), count_col
    )


def distinct_stretches(
    rows: DataFrame, keys: list[str], time_s: Column, distinct_col: str, window: SlidingWindow, distinct_name: str, count_name: str
) -> DataFrame:
    """Stretches of windows with the same rows and distinct values of ``distinct_col`` per key.

    A value that comes again while windows still hold its last occurrence adds
    only the windows after those.  So each window has a value once, and no
    value is written out window by window.
    """
    if not window.aligned:
        raise ValueError("the pane plan needs a slide that divides the size")
    # Partitioned by key and value: a key with many values is dealt to all tasks.
    panes = spread_by(
        rows.groupBy(*keys, window.pane(time_s).alias("pane"), distinct_col).agg(F.count(F.lit(1)).alias("_c")), [*keys, distinct_col]
    )
    held = F.lag("pane").over(Window.partitionBy(*keys, distinct_col).orderBy("pane")) + window.fanout
    panes = panes.withColumn("_held", held)  # the last window that has the value already
    again = F.coalesce(F.col("_held") > F.col("pane"), F.lit(False))
    one, zero = F.col(distinct_col).isNotNull().cast("long"), F.lit(0).cast("long")

    def span(first: Column, count: Column, distinct: Column) -> Column:
        last = F.col("pane") + window.fanout
        return F.struct(first.alias("_from"), last.alias("_until"), count.alias(count_name), distinct.alias(distinct_name))

    spans = panes.select(*keys, F.inline(F.when(again, F.array(
        span(F.col("pane") + 1, F.col("_c"), zero), span(F.col("_held") + 1, zero, one)
    )).otherwise(F.array(span(F.col("pane") + 1, F.col("_c"), one)))))
    values = [count_name, distinct_name]
    changes = span_changes(spans, keys, F.col("_from"), F.col("_until"), values, window)
    changes = changes.groupBy(*keys, "block", "begin").agg(*[F.sum(v).alias(v) for v in values])
    changes = changes.where((F.col(count_name) != 0) | (F.col(distinct_name) != 0))
    return stretches(changes, keys, values, window)


def sliding_distinct_counts(
    df: DataFrame,
    keys: list[str],
    time_s: str | Column,
    distinct_col: str,
    window: SlidingWindow,
    distinct_name: str,
    count_name: str | None = None,
) -> DataFrame:
    """Distinct values of ``distinct_col`` (and optionally rows) per key and window.  The slide has to divide the size."""
    t = _time(time_s)
    counted = count_name or "_rows"
    found = distinct_stretches(df.where(is_instant(t)), keys, t, distinct_col, window, distinct_name, counted)
    counts = each_window(found, keys, [distinct_name, counted])
    return counts.select(
        *keys, window.end_time(F.col("end_index")).alias("window_end"), distinct_name, *([count_name] if count_name is not None else [])
    )
