"""Items that shoppers put in their cart and didn't buy, as a continuous job.

Each micro-batch stores its carts and buys by the hour.  Once event time has
passed the end of a cart's wait, no buy that arrives on time can match it any
more.  The carts whose wait has just ended are then compared with the stored
buys of the hours in question, and those without one are reported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.predicates import is_behavior
from trendlens.functions.timecols import instant_from_seconds, is_instant
from trendlens.operators.windows import floor_div
from trendlens.sources.blocks import BlockTable
from trendlens.streaming.progress import Progress

WAIT_S = 86400  # a buy up to this long after the cart counts
HOUR_S = 3600


class WaitingCarts:
    """The carts and buys of a stream, under a folder that belongs to its checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        columns = "user_id long, item_id long, ts_s long"
        self.tables = {x: BlockTable(spark, f"{folder}/{x}", columns) for x in ("cart", "buy")}
        self.progress = Progress(spark, f"{folder}/ended")  # carts before this second have been judged

    def store(self, batch: DataFrame, batch_id: int) -> None:
        known = batch.where(F.col("item_id").isNotNull() & is_instant(F.col("ts_s")))
        for behavior, table in self.tables.items():
            rows = known.where(is_behavior("behavior", behavior)).select("user_id", "item_id", "ts_s").distinct()
            table.write(rows.withColumn("block", floor_div(F.col("ts_s"), HOUR_S)).withColumn("part", F.lit(batch_id)))

    def _between(self, behavior: str, batch_id: int, first: int | None, end: int) -> DataFrame:
        """Distinct rows with times from ``first`` up to, but not including, ``end``."""
        table = self.tables[behavior]
        hours = {x for x in table.blocks() if x * HOUR_S < end and (first is None or (x + 1) * HOUR_S > first)}
        rows = table.read(hours).where((F.col("part") <= batch_id) & (F.col("ts_s") < end))
        return (rows if first is None else rows.where(F.col("ts_s") >= first)).select("user_id", "item_id", "ts_s").distinct()

    def abandoned(self, batch_id: int, first: int | None, end: int) -> DataFrame:
        """Carts from second ``first`` up to ``end`` that no buy followed in time."""
        carts = self._between("cart", batch_id, first, end)
        buys = self._between("buy", batch_id, first, end + WAIT_S).withColumnRenamed("ts_s", "bought_s")
        follows = F.col("bought_s").between(F.col("ts_s"), F.col("ts_s") + WAIT_S)
        same = (carts.user_id == buys.user_id) & (carts.item_id == buys.item_id)
        return carts.join(buys, same & follows, "left_anti").select(
            "user_id", "item_id", instant_from_seconds(F.col("ts_s")).alias("cart_time")
        )


def for_abandoned_carts(
    waiting: WaitingCarts, fn: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """A per-batch writer that hands ``fn`` the carts whose wait ended without a buy, each once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            waiting.store(batch, batch_id)
            latest = batch.where(is_instant(F.col("ts_s"))).agg(F.max("ts_s")).first()[0]
        finally:
            batch.unpersist()
        before = waiting.progress.before(batch_id)
        first = None if before is None else before[1]
        if latest is not None and (first is None or latest - WAIT_S > first):
            fn(waiting.abandoned(batch_id, first, latest - WAIT_S), batch_id)
            waiting.progress.complete(batch_id, latest - WAIT_S)

    return run
