"""Hot-page jobs over the parsed access log.

Requests are the valid access-log lines (malformed lines skipped, repeated
lines each count).  Page rankings keep GET requests of non-asset URLs;
windows are 10 minutes sliding by 5 seconds, so each request lies in 120
windows -- the pane plan of ``sliding_counts`` collapses a URL's requests per
5-second pane before that fan-out.  URLs are compared byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.predicates import is_page_request, is_static_asset
from trendlens.operators.pruning import prunes, top_n_windows
from trendlens.operators.ranking import top_n_by_count
from trendlens.operators.reports import page_reports, write_reports
from trendlens.operators.windows import PAGE_TEN_MINUTES, SlidingWindow, sliding_counts
from trendlens.session import table_dir
from trendlens.sources.access_feed import access_requests
from trendlens.sources.behavior_feed import LENIENT
from trendlens.sources.tables import read_table, stored
from trendlens.sources.views import register_request_view

TOP_PAGES = 3
TOP_PAGES_SQL = 5


def requests_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed requests of the access log, malformed lines skipped."""
    return access_requests(read_table(spark, base_dir, "access_log"), LENIENT)


def with_seconds(requests: DataFrame) -> DataFrame:
    """Add ``ts_s``, the request time in whole epoch seconds."""
    return requests.withColumn("ts_s", F.floor(F.col("ts_ms") / F.lit(1000)))


def page_requests_of(requests: DataFrame) -> DataFrame:
    """GET requests of non-asset URLs."""
    return requests.where(is_page_request("method", "url"))


def key_window_counts(
    requests: DataFrame, key: str, window: SlidingWindow = PAGE_TEN_MINUTES
) -> DataFrame:
    """(window_end, key, cnt) over sliding windows of request time."""
    counts = sliding_counts(with_seconds(requests), [key], "ts_s", window)
    return counts.select("window_end", key, "cnt")


def page_request_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """GET requests of non-asset URLs: file_name, line_no, method, url."""
    return page_requests_of(requests_of(spark, base_dir)).select(
        "file_name", "line_no", "method", "url"
    )


def static_asset_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct requested URL, whether it is a static asset, and its requests."""
    counts = requests_of(spark, base_dir).groupBy("url").agg(F.count(F.lit(1)).alias("requests"))
    return counts.select("url", is_static_asset("url").alias("is_asset"), "requests")


def page_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """GET non-asset requests per URL per 10-minute window sliding by 5 seconds."""
    return key_window_counts(page_requests_of(requests_of(spark, base_dir)), "url")


def hot_pages_of(requests: DataFrame, n: int = TOP_PAGES) -> DataFrame:
    """Top ``n`` GET non-asset URLs per window, ties by URL."""
    if prunes(requests):
        return top_n_windows(with_seconds(page_requests_of(requests)), "url", "ts_s", PAGE_TEN_MINUTES, n)
    counts = key_window_counts(page_requests_of(requests), "url")
    return top_n_by_count(counts, ["window_end"], "url", n).select(
        "window_end", "url", "cnt", "row_num"
    )


def hot_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 GET non-asset URLs in every 10-minute window sliding by 5 seconds."""
    return hot_pages_of(requests_of(spark, base_dir))


def hot_pages_report(spark: SparkSession, base_dir: str, zone: str = "UTC") -> DataFrame:
    """Write one text report per window of the hot-pages ranking, and return the reports."""
    reports = stored(page_reports(hot_pages(spark, base_dir), zone), "page-reports")
    write_reports(reports, table_dir(spark, "page-report-texts"))
    return reports


def hot_static_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 GET static assets per 10-minute window sliding by 5 seconds."""
    requests = requests_of(spark, base_dir)
    assets = requests.where((F.col("method") == "GET") & is_static_asset("url"))
    counts = key_window_counts(assets, "url")
    return top_n_by_count(counts, ["window_end"], "url", 5).select(
        "window_end", "url", "cnt", "row_num"
    )


def hot_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 client IPs by requests per 10-minute window sliding by 5 seconds."""
    requests = requests_of(spark, base_dir)
    if prunes(requests):
        return top_n_windows(with_seconds(requests), "ip", "ts_s", PAGE_TEN_MINUTES, 5)
    counts = key_window_counts(requests, "ip")
    return top_n_by_count(counts, ["window_end"], "ip", 5).select(
        "window_end", "ip", "cnt", "row_num"
    )


# Spark SQL over the registered request view.  Windows are written with pane
# arithmetic: requests are counted per URL and 5-second pane, and each pane
# count is spread over the 120 windows that contain it.  The pane counts are
# repartitioned by URL ({partitions} partitions) so the fan-out uses every
# core and the per-window sum needs no further shuffle.
PAGE_WINDOW_COUNTS_SQL = """
WITH panes AS (
    SELECT /*+ REPARTITION({partitions}, url) */ url, floor(ts_ms / 5000) AS pane, count(*) AS c
    FROM {view}
    GROUP BY url, floor(ts_ms / 5000)
), windows AS (
    SELECT url, explode(sequence(pane + 1, pane + 120)) AS end_index, c
    FROM panes
)
SELECT url,
       sum(c) AS cnt,
       timestamp_seconds(end_index * 5 - 600) AS window_start,
       timestamp_seconds(end_index * 5) AS window_end
FROM windows
GROUP BY url, end_index
"""

HOT_PAGES_SQL = """
SELECT url, cnt, window_start, window_end, row_num
FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url ASC) AS row_num
    FROM ({counts})
)
WHERE row_num <= 5
"""


def page_window_counts_text(spark: SparkSession, view: str) -> str:
    """The per-URL window-count statement over ``view``."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return PAGE_WINDOW_COUNTS_SQL.format(view=view, partitions=partitions)


def page_window_counts_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """All requests per URL and 10-minute window sliding by 5 s, with bounds, in SQL."""
    view = register_request_view(requests_of(spark, base_dir), "access_requests")
    return spark.sql(page_window_counts_text(spark, view))


def hot_pages_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 URLs over all requests per window, with bounds and rank, in SQL."""
    view = register_request_view(requests_of(spark, base_dir), "access_requests")
    counts = page_window_counts_text(spark, view)
    return spark.sql(HOT_PAGES_SQL.format(counts=counts))
