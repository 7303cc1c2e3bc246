"""Text reports of the rankings."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tests.helpers import behavior_rows, lines_frame
from tests.test_hot_items import FIXTURE as ITEM_FIXTURE
from tests.test_hot_pages import FIXTURE as PAGE_FIXTURE
from trendlens.functions.timecols import format_instant
from trendlens.plans.items import hot_items_report
from trendlens.session import shared_folder
from trendlens.operators.reports import item_reports, page_reports, write_reports
from trendlens.plans.items import hot_items_of
from trendlens.plans.pages import hot_pages_of
from trendlens.sources.access_feed import access_requests


def test_item_report_text(spark):
    reports = item_reports(hot_items_of(behavior_rows(spark, ITEM_FIXTURE)))
    last = reports.where(F.unix_seconds("window_end") == 1511661900).first()
    assert last.report == "=" * 36 + "\nwindowEnd=2017-11-26 02:05:00.0, itemId=106, count=1\n"
    first = reports.where(F.unix_seconds("window_end") == 1511658300).first().report
    assert first.splitlines()[1] == "windowEnd=2017-11-26 01:05:00.0, itemId=101, count=3"
    assert len(first.splitlines()) == 6


def test_page_report_text(spark):
    ranked = hot_pages_of(access_requests(lines_frame(spark, "a.log", PAGE_FIXTURE), "lenient"))
    last = page_reports(ranked).where(F.unix_seconds("window_end") == 1431828915).first()
    assert last.report == "=" * 38 + "\nwindowEnd = 2015-05-17 02:15:15.0\nurl = /t.gif\ncount = 1\n"


def test_display_zone_and_session_zone(spark):
    df = spark.createDataFrame([(1511661900,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(format_instant(F.col("t"))).first()[0] == "2017-11-26 02:05:00.0"
        assert df.select(format_instant(F.col("t"), "Asia/Shanghai")).first()[0] == "2017-11-26 10:05:00.0"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_reports_written_as_text_read_back_as_printed(spark, tmp_folder):
    reports = item_reports(hot_items_of(behavior_rows(spark, ITEM_FIXTURE)))
    write_reports(reports.coalesce(1), tmp_folder + "/reports")
    text = "".join(r.value + "\n" for r in spark.read.text(tmp_folder + "/reports").collect())
    expected = "".join(r.report for r in reports.orderBy("window_end").collect())
    assert text == expected


def test_report_job_writes_its_reports(spark, data_root):
    reports = hot_items_report(spark, f"{data_root}/sf0.001")
    folders = glob.glob(shared_folder(spark).removeprefix("file:") + "/trendlens/item-report-texts-*")
    newest = max(folders, key=os.path.getmtime)
    lines = spark.read.text(newest).count()
    assert lines == sum(r.report.removesuffix("\n").count("\n") + 1 for r in reports.collect())
