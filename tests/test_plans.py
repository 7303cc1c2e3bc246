"""Physical plans: filters reach the scan, no Python on the data path, bounded top N."""

from __future__ import annotations

import pytest

from trendlens.operators.windows import PAGE_TEN_MINUTES, sliding_counts
from trendlens.plans import analytics, items, pages
from trendlens.plans.pages import page_requests_of, requests_of, with_seconds
from trendlens.sources.access_feed import access_requests
from trendlens.sources.behavior_feed import behavior_events
from trendlens.sources.tables import SCAN_PARTITIONS, read_table


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [items.hot_items, items.hot_items_sql, pages.hot_pages, pages.hot_pages_sql])
def test_rankings_limit_before_the_shuffle_without_python(spark, data_root, job):
    plan = executed(job(spark, f"{data_root}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 2
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_view_filter_reaches_the_parquet_scan(spark, data_root):
    plan = executed(items.hot_items(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(behavior,pv)" in plan
    read = plan.split("ReadSchema: ")[1].split(">")[0]
    # only the three columns the ranking needs are read
    assert read.startswith("struct<item_id:bigint,behavior:string,ts_s:bigint")
    assert "user_id" not in read and "category_id" not in read and "file_no" not in read


def test_pane_plan_sums_windows_without_a_second_shuffle(spark, data_root):
    req = with_seconds(page_requests_of(requests_of(spark, f"{data_root}/sf0.001")))
    plan = executed(sliding_counts(req, ["url"], "ts_s", PAGE_TEN_MINUTES, method="pane"))
    after_fanout = plan.split("Generate")[0]
    assert "Exchange" not in after_fanout


def test_window_totals_exchange_only_partial_sums(spark, data_root):
    plan = executed(analytics.page_window_totals(spark, f"{data_root}/sf0.001"))
    # above the fan-out there is one exchange, by window alone
    above = plan.split("Generate")[0]
    assert above.count("Exchange hashpartitioning(e#") == above.count("Exchange") == 1


def test_narrow_scan_is_spread_and_keeps_its_filters(spark, data_root):
    from pyspark.sql import functions as F

    spark.conf.set(SCAN_PARTITIONS, "6")
    try:
        table = read_table(spark, f"{data_root}/sf0.001", "user_behavior")
    finally:
        spark.conf.unset(SCAN_PARTITIONS)
    assert table.rdd.getNumPartitions() == 6
    plan = executed(table.where(F.col("behavior") == "pv").select("item_id"))
    assert "row_index" in plan and "EqualTo(behavior,pv)" in plan
    raw = read_table(spark, f"{data_root}/sf0.001", "user_behavior", widen=False)
    assert raw.count() == table.count()


@pytest.mark.parametrize("events,table", [(access_requests, "access_log"), (behavior_events, "behavior_log")])
def test_filters_do_not_parse_log_lines_again(spark, data_root, events, table):
    typed = events(read_table(spark, f"{data_root}/sf0.001", table), "lenient")
    plan = executed(typed.where("event_time > timestamp '2020-01-01'"))
    assert plan.count("Generate") == 1
    assert all("split(" not in x[:1500].split("Generate")[0] for x in plan.split("Filter ")[1:])


@pytest.mark.parametrize("job", [items.item_window_counts_sql])
def test_sql_counts_do_not_copy_views_into_their_windows(spark, data_root, job):
    assert "Expand" not in executed(job(spark, f"{data_root}/sf0.001"))
