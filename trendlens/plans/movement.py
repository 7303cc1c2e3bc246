"""How rankings move between consecutive windows.

All inputs are hot-items rows -- at most five per window -- so the joins
between a window and the one before it pair bounded sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.operators.ranking import top_n_by_count
from trendlens.operators.windows import ITEM_HOUR
from trendlens.plans.items import hot_items, item_views, item_window_counts
from trendlens.sources.tables import read_table

def _one_slide_later(ts):
    return F.timestamp_seconds(F.unix_seconds(ts) + F.lit(ITEM_HOUR.slide_s))


def _previous(ranked: DataFrame) -> DataFrame:
    """Hot-items rows re-keyed to the window that follows theirs."""
    return ranked.select(
        _one_slide_later(F.col("window_end")).alias("window_end"),
        "item_id",
        F.col("row_num").alias("prev_row_num"),
    )


def item_rank_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hot-items row with the item's rank one window earlier and the move."""
    ranked = hot_items(spark, base_dir)
    joined = ranked.join(_previous(ranked), ["window_end", "item_id"], "left")
    return joined.select(
        "window_end",
        "item_id",
        "row_num",
        "prev_row_num",
        (F.col("prev_row_num") - F.col("row_num")).alias("rank_change"),
    )


def top_n_entrants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hot-items rows whose item was not in the previous window's top 5."""
    ranked = hot_items(spark, base_dir)
    return ranked.join(_previous(ranked), ["window_end", "item_id"], "left_anti").select(
        "window_end", "item_id", "cnt", "row_num"
    )


def hot_item_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximal runs of consecutive windows in which an item stays in the top 5.

    Gaps and islands: within an item, window index minus row position is
    constant along a run.
    """
    ranked = hot_items(spark, base_dir).withColumn(
        "_idx", (F.unix_seconds(F.col("window_end")) / F.lit(ITEM_HOUR.slide_s)).cast("bigint")
    )
    pos = F.row_number().over(Window.partitionBy("item_id").orderBy("_idx"))
    runs = ranked.withColumn("_run", F.col("_idx") - pos)
    return runs.groupBy("item_id", "_run").agg(
        F.min("window_end").alias("first_end"),
        F.max("window_end").alias("last_end"),
        F.count(F.lit(1)).alias("windows"),
        F.min("row_num").alias("best_row_num"),
    ).drop("_run")


def top_n_cut_ties(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Windows where the top-N cut falls inside a tie of counts.

    Only the first N + 1 items per window are ranked (a bounded top-N); the
    tied items are then counted by joining the window's counts on the cut
    count, which keeps every group small.
    """
    counts = item_window_counts(spark, base_dir)
    head = top_n_by_count(counts, ["window_end"], "item_id", n + 1)
    cut = head.groupBy("window_end").agg(
        F.max(F.when(F.col("row_num") == n, F.col("cnt"))).alias("cut_cnt"),
        F.max(F.when(F.col("row_num") == n + 1, F.col("cnt"))).alias("_next"),
    ).where(F.col("cut_cnt") == F.col("_next"))
    shown = head.join(cut, "window_end").where(
        (F.col("row_num") <= n) & (F.col("cnt") == F.col("cut_cnt"))
    ).groupBy("window_end").agg(F.count(F.lit(1)).cast("int").alias("shown"))
    tied = counts.join(
        cut.select("window_end", F.col("cut_cnt").alias("cnt")), ["window_end", "cnt"]
    ).groupBy("window_end").agg(F.count(F.lit(1)).alias("tied_items"))
    return cut.join(tied, "window_end").join(shown, "window_end").select(
        "window_end", "cut_cnt", "tied_items", "shown"
    )


def trending_items_zscore(
    spark: SparkSession, base_dir: str, min_cnt: int = 20, min_z: float = 3.0
) -> DataFrame:
    """Item-hours whose views jump far above the item's previous 24 hours.

    Hourly counts per item; the baseline sums counts and squared counts over
    the 24 previous hours with a range frame (missing hours count 0, since
    they add nothing to either sum).  An hour needs 24 available baseline
    hours: it must start at least 24 hours after the first hour with views.
    """
    views = item_views(read_table(spark, base_dir, "user_behavior"))
    hourly = views.groupBy(
        F.floor(F.col("ts_s") / F.lit(3600)).alias("h"), "item_id"
    ).agg(F.count(F.lit(1)).alias("cnt"))
    first_hour = views.agg(F.floor(F.min("ts_s") / F.lit(3600))).scalar()
    frame = Window.partitionBy("item_id").orderBy("h").rangeBetween(-24, -1)
    stats = hourly.withColumn("_s", F.coalesce(F.sum("cnt").over(frame), F.lit(0))).withColumn(
        "_q", F.coalesce(F.sum(F.col("cnt") * F.col("cnt")).over(frame), F.lit(0))
    )
    mean = F.col("_s") / F.lit(24.0)
    var = F.greatest(F.col("_q") / F.lit(24.0) - mean * mean, F.lit(0.0))
    scored = (
        stats.where(F.col("h") >= first_hour + F.lit(24))
        .select(
            F.timestamp_seconds(F.col("h") * 3600).alias("hour_start"),
            "item_id",
            "cnt",
            mean.alias("mean_prev"),
            F.sqrt(var).alias("std_prev"),
        )
        .withColumn("z", (F.col("cnt") - F.col("mean_prev")) / F.col("std_prev"))
    )
    return scored.where(
        (F.col("cnt") >= min_cnt) & (F.col("std_prev") > 0) & (F.col("z") >= min_z)
    )
