"""Approximate answers stay within their stated error bounds of the exact ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trendlens.functions.predicates import is_page_request
from trendlens.operators.windows import ITEM_HOUR, PAGE_TEN_MINUTES, sliding_counts
from trendlens.plans.analytics import page_visitors_hourly
from trendlens.plans.items import item_views
from trendlens.plans.pages import requests_of, with_seconds
from trendlens.plans.sketches import (
    approx_hot_items,
    approx_hot_pages,
    approx_item_visitors_daily,
    approx_page_visitors_hourly,
    heavy_hitters,
)
from trendlens.sources.tables import read_table


def check_heavy_hitters(approx, exact, key, report_share, miss_share):
    totals = exact.groupBy("window_end").agg(F.sum("cnt").alias("total"))
    joined = exact.join(totals, "window_end").join(approx, ["window_end", key], "full")
    missing = joined.where(F.col("est_cnt").isNull() & (F.col("cnt") >= report_share * F.col("total")))
    wrong = joined.where(
        F.col("est_cnt").isNotNull()
        & (
            F.col("cnt").isNull()
            | (F.col("cnt") < miss_share * F.col("total"))
            | (F.col("est_cnt") < F.col("cnt"))
            | (F.col("est_cnt") > F.col("cnt") + miss_share * F.col("total"))
        )
    )
    assert missing.count() == 0
    assert wrong.count() == 0


def test_approx_hot_items_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    exact = sliding_counts(item_views(read_table(spark, base, "user_behavior")), ["item_id"], "ts_s", ITEM_HOUR)
    approx = approx_hot_items(spark, base)
    check_heavy_hitters(approx, exact, "item_id", 0.01, 0.005)
    ranks = approx.groupBy("window_end").agg(F.count("*").alias("n"), F.max("row_num").alias("m"))
    assert ranks.where(F.col("n") != F.col("m")).count() == 0


def test_approx_hot_pages_bounds(spark, data_root):
    base = f"{data_root}/sf0.001"
    req = with_seconds(requests_of(spark, base)).where(is_page_request("method", "url"))
    exact = sliding_counts(req, ["url"], "ts_s", PAGE_TEN_MINUTES)
    check_heavy_hitters(approx_hot_pages(spark, base), exact, "url", 0.02, 0.01)


def within_bounds(approx, exact, keys):
    joined = exact.join(approx.withColumnRenamed("visitors", "est"), keys, "full")
    assert joined.where(F.col("est").isNull() | F.col("visitors").isNull()).count() == 0
    small = joined.where(F.col("visitors") < 100)
    assert small.where(F.abs(F.col("est") - F.col("visitors")) > 5).count() == 0
    large = joined.where(F.col("visitors") >= 100)
    n = large.count()
    if n:
        err = F.abs(F.col("est") - F.col("visitors")) / F.col("visitors")
        assert large.where(err > 0.15).count() == 0
        assert large.where(err <= 0.05).count() >= 0.95 * n


def test_approx_item_visitors(spark, data_root):
    base = f"{data_root}/sf0.01"
    views = item_views(read_table(spark, base, "user_behavior"))
    exact = views.groupBy(
        F.date_from_unix_date((F.col("ts_s") / 86400).cast("int")).alias("day"), "item_id"
    ).agg(F.count_distinct("user_id").alias("visitors"))
    within_bounds(approx_item_visitors_daily(spark, base), exact, ["day", "item_id"])


def test_approx_page_visitors(spark, data_root):
    base = f"{data_root}/sf0.01"
    exact = page_visitors_hourly(spark, base).drop("requests")
    within_bounds(approx_page_visitors_hourly(spark, base), exact, ["hour_start", "url"])


def test_small_shares_are_reported_in_full_or_refused(spark):
    # 300 keys share the window's events evenly, each with a third of a percent.
    events = spark.range(300 * 40).select((F.col("id") % 300).alias("item_id"), F.lit(1000).alias("ts_s"))
    found = heavy_hitters(events, "item_id", "ts_s", ITEM_HOUR, 0.002)
    assert found.groupBy("window_end").count().where("count = 300").count() == 12
    with pytest.raises(ValueError):
        heavy_hitters(events, "item_id", "ts_s", ITEM_HOUR, 0.001)


def test_more_keys_than_the_sketch_tracks(spark):
    # Half of the events are spread over 20,000 keys that each occur once.
    rare = spark.range(20_000).select((F.col("id") + 100).alias("item_id"))
    common = spark.range(20_000).select((F.col("id") % 20).alias("item_id"))
    events = rare.unionByName(common).withColumn("ts_s", F.lit(1000))
    exact = sliding_counts(events, ["item_id"], "ts_s", ITEM_HOUR)
    check_heavy_hitters(heavy_hitters(events, "item_id", "ts_s", ITEM_HOUR, 0.01), exact, "item_id", 0.01, 0.005)
