"""Further rankings and summaries of the behavior events and the access log.

All of them reuse the sliding-window counts and the per-window top N; keys
and windows change, the plan shape does not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.predicates import is_behavior, is_page_request
from trendlens.functions.text import field_at, strip_trailing_cr
from trendlens.functions.timecols import epoch_day, hour_start, is_instant
from trendlens.operators.pruning import top_n_windows, top_n_windows_by_distinct
from trendlens.operators.ranking import top_n, top_n_by_count
from trendlens.operators.windows import (
    ITEM_HOUR,
    PAGE_TEN_MINUTES,
    SlidingWindow,
    sliding_counts,
    spread_by,
)
from trendlens.plans.items import hot_items_of, item_views, item_window_counts_of
from trendlens.plans.pages import requests_of, with_seconds
from trendlens.sources.access_feed import parse_access_lines
from trendlens.sources.tables import read_table, stored

# The four shopping behaviors, matched exactly.
BEHAVIORS = ["pv", "cart", "fav", "buy"]


def _behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_behavior")


def hot_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 categories by views in every sliding hour."""
    views = item_views(_behavior(spark, base_dir)).where(F.col("category_id").isNotNull())
    counts = sliding_counts(views, ["category_id"], "ts_s", ITEM_HOUR)
    return top_n_by_count(counts, ["window_end"], "category_id", 5).select(
        "window_end", "category_id", "cnt", "row_num"
    )


def hot_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 shoppers by events of any behavior in every sliding hour."""
    rows = _behavior(spark, base_dir)
    counts = sliding_counts(rows, ["user_id"], "ts_s", ITEM_HOUR)
    return top_n_by_count(counts, ["window_end"], "user_id", 5).select(
        "window_end", "user_id", "cnt", "row_num"
    )


def hot_items_by_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 items per sliding hour, separately for views, carts, favorites and buys."""
    rows = _behavior(spark, base_dir).where(
        F.col("behavior").isin(BEHAVIORS) & F.col("item_id").isNotNull()
    )
    counts = sliding_counts(rows, ["behavior", "item_id"], "ts_s", ITEM_HOUR)
    return top_n_by_count(counts, ["behavior", "window_end"], "item_id", 5).select(
        "behavior", "window_end", "item_id", "cnt", "row_num"
    )


def hot_items_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 viewed items per UTC day (tumbling windows)."""
    views = item_views(_behavior(spark, base_dir))
    counts = views.groupBy(epoch_day(F.col("ts_s")).alias("day"), "item_id").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return top_n_by_count(counts, ["day"], "item_id", 10).select("day", "item_id", "cnt", "row_num")


# Window scales of the multi-scale ranking: (size, slide) in seconds.
ITEM_SCALES = [(300, 60), (3600, 300), (86400, 3600)]


def hot_items_multi_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 viewed items at three window scales: 5 min / 1 min, 1 h / 5 min, 1 day / 1 h."""
    views = item_views(_behavior(spark, base_dir))
    scaled = [
        top_n_windows(views, "item_id", "ts_s", SlidingWindow(size, slide), 5).select(
            F.lit(size).alias("size_s"), "window_end", "item_id", "cnt", "row_num"
        )
        for size, slide in ITEM_SCALES
    ]
    return reduce(DataFrame.unionByName, scaled)


def hot_items_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 viewed items within each category, per UTC day."""
    views = item_views(_behavior(spark, base_dir)).where(F.col("category_id").isNotNull())
    counts = views.groupBy(
        epoch_day(F.col("ts_s")).alias("day"), "category_id", "item_id"
    ).agg(F.count(F.lit(1)).alias("cnt"))
    return top_n_by_count(counts, ["day", "category_id"], "item_id", 3).select(
        "day", "category_id", "item_id", "cnt", "row_num"
    )


def window_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sliding hour: views, distinct viewed items, top-5 views and their share."""
    behavior = _behavior(spark, base_dir)
    counts = item_window_counts_of(behavior)
    totals = counts.groupBy("window_end").agg(
        F.sum("cnt").alias("views"), F.count(F.lit(1)).alias("items")
    )
    top = top_n_by_count(counts, ["window_end"], "item_id", 5).groupBy("window_end").agg(
        F.sum("cnt").alias("top5_views")
    )
    return totals.join(top, "window_end").select(
        "window_end",
        "views",
        "items",
        "top5_views",
        (F.col("top5_views") / F.col("views")).alias("top5_share"),
    )


def page_window_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 10-minute window sliding by 5 s: requests, GET page requests, distinct URLs.

    Requests are first reduced to one row per pane and URL (with both
    counts), then spread over the 120 windows of the pane.  Panes are
    partitioned by URL, so the spread rows are summed per URL and window where
    they are, and only partial totals per window are exchanged.
    """
    window = PAGE_TEN_MINUTES
    req = with_seconds(requests_of(spark, base_dir))
    per_pane = spread_by(
        req.groupBy(window.pane(F.col("ts_s")).alias("pane"), "url").agg(
            F.count(F.lit(1)).alias("r"),
            F.count(F.when(is_page_request("method", "url"), 1)).alias("p"),
        ),
        ["url"],
    )
    fanned = per_pane.select(
        "url", "r", "p",
        F.explode(F.sequence(F.col("pane") + 1, F.col("pane") + F.lit(window.fanout))).alias("e"),
    )
    by_url = fanned.groupBy("url", "e").agg(F.sum("r").alias("r"), F.sum("p").alias("p"))
    agg = by_url.groupBy("e").agg(
        F.sum("r").alias("requests"),
        F.sum("p").alias("page_requests"),
        F.count("url").alias("urls"),
    )
    return agg.select(
        window.end_time(F.col("e")).alias("window_end"), "requests", "page_requests", "urls"
    )


def hot_items_by_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 items per sliding hour by distinct viewing users (then item id)."""
    views = item_views(_behavior(spark, base_dir))
    return top_n_windows_by_distinct(views, "item_id", "ts_s", "user_id", ITEM_HOUR, 5, "visitors", "views")


def hot_pages_by_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 GET non-asset URLs per 10-minute window by distinct client IPs."""
    req = with_seconds(requests_of(spark, base_dir)).where(is_page_request("method", "url"))
    ranked = top_n_windows_by_distinct(req, "url", "ts_s", "ip", PAGE_TEN_MINUTES, 3, "visitors", "requests")
    return ranked.select("window_end", "url", "visitors", "row_num")


def page_visitors_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact requests and distinct client IPs per URL and UTC hour."""
    req = with_seconds(requests_of(spark, base_dir))
    return req.groupBy(hour_start(F.col("ts_s")).alias("hour_start"), "url").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("visitors")
    )


def item_behavior_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item and UTC day: views, carts, favorites, buys, distinct viewers and buyers."""
    rows = _behavior(spark, base_dir).where(
        F.col("item_id").isNotNull() & is_instant(F.col("ts_s")) & F.col("behavior").isin(BEHAVIORS)
    )
    b = F.col("behavior")
    return rows.groupBy(epoch_day(F.col("ts_s")).alias("day"), "item_id").agg(
        *[F.count(F.when(is_behavior(b, v), 1)).alias(v) for v in BEHAVIORS],
        F.count_distinct(F.when(is_behavior(b, "pv"), F.col("user_id"))).alias("viewers"),
        F.count_distinct(F.when(is_behavior(b, "buy"), F.col("user_id"))).alias("buyers"),
    )


# The columns that identify one behavior event; copies agree on all of them.
EVENT_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts_s"]


def dedup_events(behavior: DataFrame) -> DataFrame:
    """One row per distinct event with the earliest landing file of its copies.

    Grouping treats nulls as equal.  Partial aggregation collapses copies
    inside each map task, so a heavily re-delivered event costs one row per
    task before the shuffle.
    """
    return behavior.groupBy(*EVENT_COLUMNS).agg(F.min("file_no").alias("file_no"))


def behavior_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the behavior events without re-deliveries, first landing file kept, as a table and return it."""
    return stored(dedup_events(_behavior(spark, base_dir)), "behavior-deduplicated")


def hot_items_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hot items after removing re-delivered events."""
    return hot_items_of(dedup_events(_behavior(spark, base_dir)))


def page_errors_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour and URL: responses, client errors, server errors and bytes sent.

    Log lines may go on after the URL with protocol, status and size.  Lines
    without a three-digit status are no responses; a size that isn't a number
    counts as 0.
    """
    parsed = parse_access_lines(read_table(spark, base_dir, "access_log")).where("reason is null")
    fields = F.split(strip_trailing_cr(F.col("line")), " ", -1)
    status, size = field_at(fields, 8), field_at(fields, 9)
    responses = parsed.where(status.rlike(r"^[0-9]{3}\z")).select(
        hour_start(F.floor(F.col("ts_ms") / 1000)).alias("hour_start"), "url", status.cast("int").alias("status"),
        F.when(size.rlike(r"^[0-9]{1,15}\z"), size.cast("long")).otherwise(0).alias("size"),
    )
    return responses.groupBy("hour_start", "url").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("status").between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(F.col("status").between(500, 599), 1)).alias("server_errors"),
        F.sum("size").alias("bytes"),
    )


def hot_list_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and buys per UTC day and the rank that the item had in the hot-items list shown at the time.

    The list shown is that of the last full window, so a view never counts
    towards the list it is measured against.  Rank 0 stands for items that
    weren't in it.  Events are first counted per item and list.
    """
    behavior = _behavior(spark, base_dir)
    known = behavior.where(F.col("behavior").isin("pv", "buy") & F.col("item_id").isNotNull() & is_instant(F.col("ts_s")))
    counts = known.groupBy(ITEM_HOUR.pane(F.col("ts_s")).alias("pane"), "item_id").agg(
        F.count(F.when(F.col("behavior") == "pv", 1)).alias("views"), F.count(F.when(F.col("behavior") == "buy", 1)).alias("buys")
    )
    shown = hot_items_of(behavior).select(ITEM_HOUR.pane(F.unix_seconds("window_end")).alias("pane"), "item_id", "row_num")
    day = epoch_day(F.col("pane") * ITEM_HOUR.slide_s)
    return counts.join(shown, ["pane", "item_id"], "left").groupBy(
        day.alias("day"), F.coalesce("row_num", F.lit(0)).alias("row_num")
    ).agg(F.sum("views").alias("views"), F.sum("buys").alias("buys"))
