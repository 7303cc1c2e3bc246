"""Site visits of a stream, each reported once when its visitor has been silent for long enough.

Between micro-batches only the open visits are kept, one row each.  A batch's
requests are summed up per client and joined to them.  Visits that no request
on time can continue are finished; the others are stored for the next batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.predicates import is_page_request
from trendlens.functions.timecols import instant_from_seconds
from trendlens.plans.visits import SILENCE_S, joined_visits, visit_pieces
from trendlens.streaming.progress import Progress
from trendlens.streaming.sinks import batch_folder, write_batch


class OpenVisits:
    """The unfinished visits of a stream, under a folder that belongs to its checkpoint."""

    def __init__(self, spark: SparkSession, folder: str, delay_s: int):
        self.spark, self.folder, self.delay_s = spark, folder, delay_s
        self.progress = Progress(spark, f"{folder}/reached")  # greatest event time so far

    def advance(self, requests: DataFrame, batch_id: int) -> tuple[DataFrame, int | None]:
        """All visits known after a batch, with ``finished``, and the greatest event time so far."""
        pieces = visit_pieces(requests.where(is_page_request("method", "url")))
        before = self.progress.before(batch_id)
        latest = requests.agg(F.max(F.unix_seconds("event_time"))).first()[0]
        if before is not None:
            kept = self.spark.read.schema(pieces.schema).parquet(batch_folder(f"{self.folder}/open", before[0]))
            pieces = pieces.unionByName(kept)
            latest = before[1] if latest is None else max(latest, before[1])
        over = F.lit(latest) - F.col("session_end") > SILENCE_S + self.delay_s
        return joined_visits(pieces).withColumn("finished", over), latest

    def keep(self, visits: DataFrame, batch_id: int) -> None:
        rows = visits.withColumnsRenamed({"session": "piece", "session_end": "piece_end"})
        write_batch(rows, f"{self.folder}/open", batch_id)


def for_finished_visits(open_visits: OpenVisits, fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A writer for batches of requests that hands ``fn`` the visits that ended."""

    def run(requests: DataFrame, batch_id: int) -> None:
        visits, latest = open_visits.advance(requests, batch_id)
        visits.persist()
        try:
            if latest is not None:
                fn(visits.where("finished").select(
                    "ip", instant_from_seconds(F.col("session")).alias("visit_start"),
                    instant_from_seconds(F.col("session_end")).alias("visit_end"), "requests",
                    F.col("entry.url").alias("first_url"), F.col("exit.url").alias("last_url"),
                ), batch_id)
                open_visits.keep(visits.where("not finished").drop("finished"), batch_id)
                open_visits.progress.complete(batch_id, latest)
        finally:
            visits.unpersist()

    return run
