"""Hot pages on hand-built access-log lines: filters, fan-out of 120, SQL form."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import lines_frame
from trendlens.functions.predicates import is_static_asset
from trendlens.plans.pages import (
    HOT_PAGES_SQL,
    page_window_counts_text,
    hot_pages_of,
)
from trendlens.sources.access_feed import access_requests

FIXTURE = [
    "192.0.2.1 - - 17/05/2015:10:05:14 +0000 GET /a",
    "192.0.2.2 - - 17/05/2015:10:05:11 +0000 GET /a",
    "192.0.2.3 - - 17/05/2015:10:05:12 +0000 GET /b",
    "192.0.2.3 - - 17/05/2015:10:05:12 +0000 POST /b",
    "192.0.2.4 - - 17/05/2015:10:05:13 +0000 GET /s.css",
    "192.0.2.4 - - 17/05/2015:10:05:13 +0000 GET /s.css",
    "192.0.2.4 - - 17/05/2015:10:05:13 +0000 GET /s.css",
    "192.0.2.5 - - 17/05/2015:10:05:10 +0000 GET /s.css?v=1",
    "192.0.2.6 - - 17/05/2015:10:05:14 +0000 GET /t.gif",
    "192.0.2.7 - - 17/05/2015:10:05:15 +0000 GET /t.gif",
]


def ranking(df, end_s):
    rows = df.where(F.unix_seconds("window_end") == end_s).orderBy("row_num").collect()
    return [(r.url, r.cnt) for r in rows]


def test_filtered_top_3(spark):
    requests = access_requests(lines_frame(spark, "a.log", FIXTURE), "lenient")
    ranked = hot_pages_of(requests)
    assert ranked.count() == 361
    assert ranking(ranked, 1431828315) == [("/a", 2), ("/b", 1), ("/s.css?v=1", 1)]
    for end in range(1431828320, 1431828910 + 1, 5):
        assert ranking(ranked, end) == [("/a", 2), ("/t.gif", 2), ("/b", 1)]
    assert ranking(ranked, 1431828915) == [("/t.gif", 1)]


def test_unfiltered_sql_top_5(spark):
    requests = access_requests(lines_frame(spark, "a.log", FIXTURE), "lenient")
    requests.createOrReplaceTempView("fixture_requests")
    counts = page_window_counts_text(spark, "fixture_requests")
    ranked = spark.sql(HOT_PAGES_SQL.format(counts=counts))
    assert ranked.count() == 601
    assert ranking(ranked, 1431828315) == [
        ("/s.css", 3), ("/a", 2), ("/b", 2), ("/s.css?v=1", 1), ("/t.gif", 1)
    ]
    mid = ranked.where(F.unix_seconds("window_end") == 1431828600).first()
    assert (mid.window_end - mid.window_start).total_seconds() == 600


def test_static_asset_pattern(spark):
    urls = {
        "/a.css": True, "/.css": True, "/robots.txt": True, "/favicon.ico": True,
        "/a.css?v=1": False, "/a.CSS": False, "/a.gif": False, "/a.jpeg": False,
        "/a.json": False, ".css": False, "/a.css\n": False,
    }
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: r.a for r in df.select("url", is_static_asset("url").alias("a")).collect()}
    assert got == urls
