"""Approximate counts with bounded memory: heavy hitters and distinct visitors.

Heavy hitters use Spark's frequent-items sketches (``approx_top_k_*``): one
sketch per slide-sized pane, merged into each window that contains the pane.
A pane sketch is built with partial aggregation, so no pane's events meet in
one task, and a window merges ``size / slide`` small sketches.  The sketch's
estimate never undercounts and overcounts by at most ``3.5 / tracked`` of the
window's events; keys whose estimate reaches the reporting threshold are
kept.

Distinct visitors use HLL sketches (``hll_sketch_agg``), exact for small
cardinalities and within about 1.6% (one standard error) beyond.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.predicates import is_page_request
from trendlens.functions.timecols import epoch_day, hour_start
from trendlens.operators.ranking import top_n
from trendlens.operators.windows import (
    ITEM_HOUR,
    PAGE_TEN_MINUTES,
    SlidingWindow,
    spread_by,
    tiled_contributions,
)
from trendlens.plans.items import item_views
from trendlens.plans.pages import requests_of, with_seconds
from trendlens.sources.tables import read_table

# Items tracked per sketch.  The overcount bound is 3.5 / TRACKED of the
# window's events (about 0.09%), well inside a 0.5% reporting margin.
TRACKED = 4096
OVERCOUNT = 3.5 / TRACKED
# log2 of the HLL sketch's bucket count (4096 buckets).
HLL_LG_K = 12


def reportable_keys(share: float) -> int:
    """Most keys of a window whose estimate can reach ``share`` of its events.

    Such a key has at least ``share`` less the overcount.  Raises for shares
    too close to the overcount, which the sketch can't tell from noise.
    """
    if share < 2 * OVERCOUNT:
        raise ValueError(f"share must be at least {2 * OVERCOUNT:.5f} for sketches of {TRACKED} items")
    return math.ceil(1 / (share - OVERCOUNT))


def window_sketches(panes: DataFrame, window: SlidingWindow) -> DataFrame:
    """Merge per-pane sketches (pane, sketch, n) into per-window sketches.

    Two-level tiling (``tiled_contributions``): a window merges the sketches
    of the aligned blocks inside it plus its ragged edge panes, about 29
    merges instead of 120 for 10-minute windows sliding by 5 seconds.
    """

    def merge(cols):
        return [
            F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"),
            F.sum("n").alias("n"),
        ]

    parts = spread_by(tiled_contributions(panes, [], ["sketch", "n"], window, merge), ["end_index"])
    return parts.groupBy(F.col("end_index").alias("e")).agg(
        F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"),
        F.sum("n").alias("total"),
    )


def heavy_hitters(
    events: DataFrame,
    key: str,
    time_s: str,
    window: SlidingWindow,
    share: float,
    est_col: str = "est_cnt",
) -> DataFrame:
    """Keys whose estimated count reaches ``share`` of their window's events.

    Returns (window_end, key, est_cnt, row_num), ranked by estimate
    descending then key ascending.
    """
    if not window.aligned:
        raise ValueError("heavy hitters need a slide that divides the size")
    most = reportable_keys(share)
    rows = events.where(F.col(key).isNotNull() & F.col(time_s).isNotNull())
    panes = spread_by(
        rows.groupBy(window.pane(F.col(time_s)).alias("pane")).agg(
            F.expr(f"approx_top_k_accumulate({key}, {TRACKED})").alias("sketch"),
            F.count(F.lit(1)).alias("n"),
        ),
        ["pane"],
    )
    merged = window_sketches(panes, window)
    items = merged.select(
        "e",
        "total",
        F.explode(F.expr(f"approx_top_k_estimate(sketch, {most})")).alias("hit"),
    ).select(
        window.end_time(F.col("e")).alias("window_end"),
        F.col("hit.item").alias(key),
        F.col("hit.count").cast("bigint").alias(est_col),
        "total",
    )
    kept = items.where(F.col(est_col) >= F.lit(share) * F.col("total"))
    ranked = top_n(kept, ["window_end"], [F.col(est_col).desc(), F.col(key).asc()], most)
    return ranked.select("window_end", key, est_col, "row_num")


def approx_hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items holding at least 1% of a sliding hour's views, with approximate counts."""
    views = item_views(read_table(spark, base_dir, "user_behavior"))
    return heavy_hitters(views, "item_id", "ts_s", ITEM_HOUR, 0.01)


def approx_hot_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """GET non-asset URLs holding at least 2% of a 10-minute window's requests."""
    req = with_seconds(requests_of(spark, base_dir)).where(is_page_request("method", "url"))
    return heavy_hitters(req, "url", "ts_s", PAGE_TEN_MINUTES, 0.02)


def approx_item_visitors_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct viewing users per item and UTC day."""
    views = item_views(read_table(spark, base_dir, "user_behavior"))
    sketches = views.groupBy(epoch_day(F.col("ts_s")).alias("day"), "item_id").agg(
        F.hll_sketch_agg("user_id", HLL_LG_K).alias("s")
    )
    return sketches.select("day", "item_id", F.hll_sketch_estimate("s").alias("visitors"))


def approx_page_visitors_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct client IPs per URL and UTC hour, any method."""
    req = with_seconds(requests_of(spark, base_dir))
    sketches = req.groupBy(hour_start(F.col("ts_s")).alias("hour_start"), "url").agg(
        F.hll_sketch_agg("ip", HLL_LG_K).alias("s")
    )
    return sketches.select("hour_start", "url", F.hll_sketch_estimate("s").alias("visitors"))
