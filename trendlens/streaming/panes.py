"""Sliding windows of a stream, assembled from pane counts.

A request lies in 120 windows of ten minutes that slide by five seconds, a
view in 12 windows of an hour that slide by five minutes.  A stream that counts
per window updates as many counters for each of them.  Here the stream counts
per key and *pane*, the time between two window ends, which is one counter for
each event.  Each micro-batch stores the
panes it changed.  When event time passes the end of a window, the window's
counts are added up from the stored panes, once.

The stored panes are all that has to be remembered.  So a job that looks at
each micro-batch anyway stores what the batch adds to its panes
(``batch_panes``) and needs no counters in the stream itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.pruning import contenders
from trendlens.operators.windows import SlidingWindow, each_window, floor_div, span_changes, spread_by, stretches
from trendlens.sources.blocks import BlockTable
from trendlens.streaming.progress import Progress

# Panes per time block of the store, in windows.
WINDOWS_PER_BLOCK = 6


def pane_counts(events: DataFrame, key: str, keep: Column, time_col: str, window: SlidingWindow, delay_s: int) -> DataFrame:
    """Streaming (key, pane, c, latest) for update mode: rows per key and pane so far.

    Rows failing ``keep`` have a null key: they count nowhere but advance
    event time, of which ``latest`` is the greatest in the pane.  A pane is
    kept until every window that holds it has closed, so a late row still
    counts in the windows that are open.
    """
    masked = events.select(F.when(keep, F.col(key)).alias(key), F.col(time_col)).withWatermark(
        time_col, f"{delay_s + window.size_s} seconds"
    )
    return masked.groupBy(F.window(time_col, f"{window.slide_s} seconds"), key).agg(
        F.count(key).alias("c"), F.max(time_col).alias("latest")
    ).select(key, floor_div(F.unix_seconds("window.start"), window.slide_s).alias("pane"), "c", "latest")


def batch_panes(events: DataFrame, key: str, keep: Column, time_col: str, window: SlidingWindow) -> DataFrame:
    """(key, pane, c, latest) of one micro-batch alone.  Rows failing ``keep`` have a null key here too."""
    pane = window.pane(F.unix_seconds(time_col)).alias("pane")
    return events.groupBy(F.when(keep, F.col(key)).alias(key), pane).agg(F.count(F.when(keep, F.col(key))).alias("c"), F.max(time_col).alias("latest"))


class ClosedWindows:
    """Turns the changed panes of each micro-batch into the counts of the windows that closed.

    Windows close in the micro-batch that brings event time past their end.
    With ``wait`` they close in the next one, whose late rows still count in
    them: that is when Spark's own windowed aggregation emits a window.

    The batches hold each changed pane's count so far, or with ``adds`` what
    the batch adds to it.  With ``top``, keys that can't be among a window's
    ``top`` most frequent ones may be missing from its counts.

    ``folder`` belongs to the stream's checkpoint: a stream that starts with
    a new checkpoint starts with no panes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: str, key_type: str, window: SlidingWindow, delay_s: int, wait: bool = False,
        adds: bool = False, top: int | None = None,
    ):
        self.key, self.window, self.delay_s, self.wait = key, window, delay_s, wait
        self.adds, self.top = adds, top
        self.block = WINDOWS_PER_BLOCK * window.fanout
        self.panes = BlockTable(spark, f"{folder}/panes", f"{key} {key_type}, pane long, c long")
        self.reached = Progress(spark, f"{folder}/closed")  # number of the last window whose end has passed

    def store(self, batch: DataFrame, batch_id: int) -> int | None:
        """Keep the batch's panes; the last window whose end has passed after it."""
        panes = batch.where(F.col(self.key).isNotNull()).select(self.key, "pane", "c")
        panes = panes.withColumn("block", floor_div(F.col("pane"), self.block)).withColumn("part", F.lit(batch_id))
        self.panes.write(panes.hint("rebalance", "block"))
        earlier = self.reached.before(batch_id)
        before = None if earlier is None else earlier[1]
        latest = batch.agg(F.max(F.unix_seconds("latest"))).first()[0]
        if latest is None:
            return before
        until = (latest - self.delay_s) // self.window.slide_s
        return until if before is None else max(before, until)

    def closing(self, batch_id: int, until: int | None) -> tuple[int | None, int | None]:
        """The last window closed before a batch that got as far as ``until``, and the last one closed with it."""
        earlier = self.reached.before(batch_id)
        if not self.wait or earlier is None:
            return (None if earlier is None else earlier[1]), (None if self.wait else until)
        first = self.reached.before(earlier[0])
        return (None if first is None else first[1]), earlier[1]

    def counts(self, batch_id: int, before: int | None, until: int) -> DataFrame | None:
        """Counts per (window_end, key) of the windows after number ``before`` up to ``until``, None if there are none."""
        first = None if before is None else (before + 1 - self.window.fanout) // self.block
        blocks = {x for x in self.panes.blocks() if x <= until // self.block and (first is None or x >= first)}
        panes = self.panes.read(blocks).where((F.col("part") <= batch_id) & (F.col("pane") < until))
        if before is not None:
            panes = panes.where(F.col("pane") + self.window.fanout > before)
        if panes.isEmpty():
            return None
        # Panes are few and their windows many, so they are dealt to all tasks before they are spread.
        # A pane only ever grows, so the largest of its counts so far is the newest.
        total = F.sum("c") if self.adds else F.max("c")
        totals = spread_by(panes, [self.key]).groupBy(self.key, "pane").agg(total.alias("cnt"))
        first = F.col("pane") + 1 if before is None else F.greatest(F.col("pane") + 1, F.lit(before + 1))
        last = F.least(F.col("pane") + self.window.fanout, F.lit(until))
        found = stretches(span_changes(totals, [self.key], first, last, ["cnt"], self.window), [self.key], ["cnt"], self.window)
        # The last block may go on after the windows that closed.
        found = found.withColumn("end", F.least("end", F.lit(until))).where("begin <= end")
        if self.top is not None:
            found = contenders(found, self.key, "cnt", self.top, self.window, before, until)
        counts = each_window(found, [self.key], ["cnt"])
        return counts.select(self.window.end_time(F.col("end_index")).alias("window_end"), self.key, "cnt")


def for_closed_windows(
    windows: ClosedWindows, fn: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """A per-batch writer that hands ``fn`` the counts of the windows that a batch of panes closed."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            reached = windows.store(batch, batch_id)
        finally:
            batch.unpersist()
        before, until = windows.closing(batch_id, reached)
        if until is not None and until != before:
            counts = windows.counts(batch_id, before, until)
            if counts is not None:
                fn(counts, batch_id)
        if reached is not None:
            windows.reached.complete(batch_id, reached)

    return run
