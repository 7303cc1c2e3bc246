"""Hot-item jobs over the typed behavior events (``user_behavior``).

The core question: which N items were viewed most in each sliding hour?  A
view is a row whose behavior is exactly 'pv' with a known item and time;
repeated rows each count.  Windows are 1 hour sliding by 5 minutes, ties are
broken by ascending item id so results never depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.predicates import is_page_view
from trendlens.functions.timecols import format_instant, is_instant
from trendlens.operators.pruning import prunes, top_n_windows
from trendlens.operators.ranking import number_all_within, top_n_by_count
from trendlens.operators.reports import item_reports, write_reports
from trendlens.operators.windows import ITEM_HOUR, SlidingWindow, sliding_counts
from trendlens.session import table_dir
from trendlens.sources.behavior_feed import LENIENT, behavior_events, behavior_quarantine
from trendlens.sources.tables import read_table, stored
from trendlens.sources.views import register_behavior_view

TOP_ITEMS = 5


def item_views(behavior: DataFrame) -> DataFrame:
    """Page-view events with a known item and time."""
    return behavior.where(
        is_page_view("behavior") & F.col("item_id").isNotNull() & is_instant(F.col("ts_s"))
    )


def item_window_counts_of(
    behavior: DataFrame, window: SlidingWindow = ITEM_HOUR, method: str = "auto"
) -> DataFrame:
    """(window_end, item_id, cnt): views per item and sliding window."""
    counts = sliding_counts(item_views(behavior), ["item_id"], "ts_s", window, method=method)
    return counts.select("window_end", "item_id", "cnt")


def hot_items_of(
    behavior: DataFrame, n: int = TOP_ITEMS, window: SlidingWindow = ITEM_HOUR
) -> DataFrame:
    """(window_end, item_id, cnt, row_num): the top ``n`` items of every window."""
    if window.aligned and prunes(behavior):
        return top_n_windows(item_views(behavior), "item_id", "ts_s", window, n)
    ranked = top_n_by_count(item_window_counts_of(behavior, window), ["window_end"], "item_id", n)
    return ranked.select("window_end", "item_id", "cnt", "row_num")


def pv_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behavior rows whose behavior is exactly 'pv', all columns unchanged."""
    return read_table(spark, base_dir, "user_behavior").where(is_page_view("behavior"))


def item_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per item per 1-hour window sliding by 5 minutes, no cut."""
    return item_window_counts_of(read_table(spark, base_dir, "user_behavior"))


def window_row_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item of every window numbered by views descending, ties by item id.

    Nothing is cut, so a window is as large as its distinct items and may be
    numbered by several tasks.
    """
    counts = item_window_counts(spark, base_dir)
    ranked = number_all_within(counts, ["window_end"], [F.col("cnt").desc(), F.col("item_id").asc()])
    return ranked.select("window_end", "item_id", "cnt", "row_num")


def hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 viewed items in every 1-hour window sliding by 5 minutes."""
    return hot_items_of(read_table(spark, base_dir, "user_behavior"))


def hot_items_report(spark: SparkSession, base_dir: str, zone: str = "UTC") -> DataFrame:
    """Write one text report per window of the hot-items ranking, and return the reports."""
    reports = stored(item_reports(hot_items(spark, base_dir), zone), "item-reports")
    write_reports(reports, table_dir(spark, "item-report-texts"))
    return reports


def window_end_text(spark: SparkSession, base_dir: str, zone: str = "UTC") -> DataFrame:
    """Every window end of the item counts, formatted as the reports print it."""
    ends = item_window_counts(spark, base_dir).select("window_end").distinct()
    return ends.select("window_end", format_instant(F.col("window_end"), zone).alias("text"))


# Spark SQL over the registered behavior view.  Views are counted per item and
# 5-minute pane.  A pane adds its count to the hour of windows that begins with
# the next window end, so an item's count changes only there: a running sum
# gives stretches of windows with the same count, which are then written out.
ITEM_WINDOW_COUNTS_SQL = """
WITH panes AS (
    SELECT item_id, CAST(floor(unix_seconds(event_time) / 300) AS BIGINT) AS pane, count(*) AS c
    FROM {view}
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT item_id, inline(array(struct(pane + 1 AS first, c AS change), struct(pane + 13 AS first, -c AS change)))
    FROM panes
), stretches AS (
    SELECT item_id, first, lead(first) OVER (PARTITION BY item_id ORDER BY first) - 1 AS last,
           sum(change) OVER (PARTITION BY item_id ORDER BY first) AS cnt
    FROM changes
), windows AS (
    SELECT item_id, cnt, explode(sequence(first, last)) AS end_index
    FROM stretches
    WHERE cnt > 0 AND first <= last
)
SELECT timestamp_seconds(end_index * 300) AS window_end, item_id, cnt
FROM windows
"""

# Rank any (window_end, item_id, cnt) relation and keep the top 5 per window.
RANK_ITEMS_SQL = """
SELECT window_end, item_id, cnt, row_num
FROM (
    SELECT window_end, item_id, cnt,
           row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id ASC) AS row_num
    FROM {counts}
)
WHERE row_num <= 5
"""


def item_window_counts_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per item and sliding hour, as one SQL statement over the behavior view."""
    view = register_behavior_view(read_table(spark, base_dir, "user_behavior"))
    return spark.sql(ITEM_WINDOW_COUNTS_SQL.format(view=view))


def hot_items_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hot-items ranking as one SQL statement over the behavior view."""
    view = register_behavior_view(read_table(spark, base_dir, "user_behavior"))
    counts = "(" + ITEM_WINDOW_COUNTS_SQL.format(view=view) + ")"
    return spark.sql(RANK_ITEMS_SQL.format(counts=counts))


def hot_items_chained_views(
    spark: SparkSession, base_dir: str, counts_view: str = "item_window_counts"
) -> DataFrame:
    """Hot items in two stages: counts published as a named view, ranked by SQL."""
    counts = item_window_counts_of(read_table(spark, base_dir, "user_behavior"))
    counts.createOrReplaceTempView(counts_view)
    return spark.sql(RANK_ITEMS_SQL.format(counts=counts_view))


def hot_items_from_log(spark: SparkSession, base_dir: str, mode: str = "lenient") -> DataFrame:
    """Hot items straight from the raw behavior feed: parse, validate, count, rank.

    Malformed lines go to a quarantine table (``mode='strict'`` fails on them
    instead).
    """
    lines = read_table(spark, base_dir, "behavior_log")
    if mode == LENIENT:
        stored(behavior_quarantine(lines), "behavior-quarantine")
    events = behavior_events(lines, mode)
    return hot_items_of(events)
