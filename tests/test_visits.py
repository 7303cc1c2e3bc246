"""Sessions, visits and links from views to buys on hand-built rows."""

from __future__ import annotations

import datetime as dt

from tests.helpers import behavior_rows
from trendlens.operators.sessions import with_pieces, with_sessions
from trendlens.plans.visits import bought_after_viewing_of, entries_exits_of, session_items_of

DAY = 1_772_496_000  # 2026-03-03 00:00 UTC


def test_only_more_than_the_gap_ends_a_session(spark):
    times = [DAY - 1800, DAY, DAY + 1800, DAY + 3601, DAY + 3601, DAY + 20_000]
    rows = [(1, 7, 1, "pv", t) for t in times] + [(1, 8, 1, "cart", DAY + 2700), (2, 7, 1, "pv", DAY)]
    found = {(r.user_id, int(r.session_start.timestamp())): (int(r.session_end.timestamp()), r.cnt)
             for r in session_items_of(behavior_rows(spark, rows)).collect()}
    assert found == {
        (1, DAY - 1800): (DAY + 1800, 3), (1, DAY + 3601): (DAY + 3601, 2), (1, DAY + 20_000): (DAY + 20_000, 1), (2, DAY): (DAY, 1),
    }


def test_sessions_run_on_over_many_hours(spark):
    times = [*range(DAY + 5, DAY + 90_000, 1700), *range(DAY + 100_000, DAY + 103_000, 7)]
    rows = spark.createDataFrame([("k", t) for t in times], "key string, t long")
    pieces = with_pieces(rows, "key", "t", 1800).groupBy("key", "piece").agg({"t": "max"}).withColumnRenamed("max(t)", "piece_end")
    sessions = {(r.session) for r in with_sessions(pieces, "key", 1800).collect()}
    assert pieces.count() > 25 and sessions == {DAY + 5, DAY + 100_000}


def test_entries_exits_and_bounces(spark):
    """Made-up requests: (ip, seconds after midnight, url, file, line)."""
    requests = [
        ("1.1.1.1", -10, "/a", "f1", 1), ("1.1.1.1", 5, "/b", "f1", 2), ("1.1.1.1", 5, "/c", "f1", 10),  # over midnight
        ("1.1.1.1", 1806, "/a", "f2", 1), ("1.1.1.1", 1900, "/a", "f2", 2),  # only /a
        ("2.2.2.2", 40, "/b", "f2", 3), ("2.2.2.2", 40, "/a", "f1", 9),  # the file decides within a second
    ]
    rows = spark.createDataFrame([(ip, (DAY + t) * 1000, url, f, n) for ip, t, url, f, n in requests],
                                 "ip string, ts_ms long, url string, file_name string, line_no int")
    found = {(r.day.day, r.url): (r.entries, r.exits, r.bounces) for r in entries_exits_of(rows).collect()}
    assert found == {(2, "/a"): (1, 0, 0), (2, "/c"): (0, 1, 0), (3, "/a"): (2, 1, 1), (3, "/b"): (0, 1, 0)}


def test_buys_follow_views_by_up_to_a_day(spark):
    rows = [
        (1, 10, 1, "pv", DAY + 100), (1, 20, 1, "buy", DAY + 100), (1, 21, 1, "buy", DAY + 99), (1, 22, 1, "buy", DAY + 86_500),
        (1, 23, 1, "buy", DAY + 86_501), (1, 10, 1, "buy", DAY + 200), (2, 10, 1, "pv", DAY), (2, 20, 1, "buy", DAY + 5),
        (3, 10, 1, "pv", DAY), (3, 22, 1, "buy", DAY + 1), (3, 22, 1, "buy", DAY + 2),
    ]
    # A heavy shopper who views one item all day and buys another one every minute.
    rows += [(9, 30, 1, "pv", DAY + 7 * i) for i in range(5000)] + [(9, 40, 1, "buy", DAY + 60 * i) for i in range(600)]
    found = [tuple(r) for r in bought_after_viewing_of(behavior_rows(spark, rows)).collect()]
    assert sorted(found) == [(10, 20, 2, 1), (10, 22, 2, 2), (30, 40, 1, 1)]
    assert dt.datetime.fromtimestamp(DAY, dt.timezone.utc).hour == 0


def test_pieces_are_summed_up_where_they_are_found(spark):
    rows = spark.range(100).selectExpr("id % 3 as key", "id * 900 as t")
    pieces = with_pieces(rows, "key", "t", 1800).groupBy("key", "hour", "piece").agg({"t": "max"})
    assert pieces._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
