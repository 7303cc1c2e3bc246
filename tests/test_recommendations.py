"""Item clusters, campaign credits and recommendation lists against plain counts."""

from __future__ import annotations

import itertools
import random
from trendlens.plans.campaigns import campaign_checkouts_of

DAY = 1_772_841_600  # 2026-03-07 00:00 UTC


def test_checkouts_are_credited_to_the_latest_click(spark):
    """Made-up requests: (ip, seconds, url)."""
    requests = [
        ("a", 0, "/x?ref=&utm_source=mail&ref=ad"), ("a", 0, "/checkout"), ("a", 7200, "/y?a=1?&ref=A%20d=1"),
        ("a", 90_000, "/checkout?z"), ("a", 93_601, "/checkout"), ("a", 200_000, "/checkout?ref=own"),
        ("b", 5, "/checkout"), ("b", 6, "/x?utm_source=mail"), ("b", 7, "/x?xref=no&ref"), ("b", 86_406, "/checkout"),
        ("c", 6, "/x?utm_source=mail"), ("c", 86_407, "/checkout"),
    ]
    rows = spark.createDataFrame([(ip, (DAY + t) * 1000, url, "f", n) for n, (ip, t, url) in enumerate(requests)],
                                 "ip string, ts_ms long, url string, file_name string, line_no int")
    found = {(r.day.day, r.campaign, r.page): (r.clicks, r.checkouts) for r in campaign_checkouts_of(rows).collect()}
    assert found == {(7, "mail", "/x"): (3, 2), (7, "A%20d=1", "/y"): (1, 1), (9, "own", "/checkout"): (1, 1)}
