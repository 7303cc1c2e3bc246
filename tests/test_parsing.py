"""The two feed parsers: valid lines, malformed lines, strict mode and quarantine."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.helpers import lines_frame
from trendlens.sources.access_feed import access_quarantine, access_requests
from trendlens.sources.behavior_feed import behavior_events, behavior_quarantine
from trendlens.sources.tables import read_table

BEHAVIOR_LINES = [
    "1,101,10,pv,1511658000",  # plain
    "1,2,3,pv,5,extra",  # extra field ignored
    '1,2,3,"pv",5',  # quotes kept
    " 7,2,3,pv, 5",  # spaces around numbers removed
    "\t8\t,2,3,PV,5\r",  # tabs, case kept, one CR removed
    "+9,-2,3,pv,5",  # signs
    "user_id,item_id,category_id,behavior,timestamp",  # header
    "",  # blank
    "\r",  # blank after the CR
    "1,2,3,pv",  # too few fields
    "1.5,2,3,pv,5",  # decimal id
    "１,2,3,pv,5",  # fullwidth digit
    "1,2,3,pv,NaN",  # NaN time
    "1,2,2147483648,pv,5",  # category beyond 32 bits
    "1,2,,pv,5",  # empty category
    "1,2,3,pv,5\r\r",  # a second CR stays and spoils the time
    "9223372036854775808,2,3,pv,5",  # beyond 64 bits
]


def test_behavior_lines(spark):
    lines = lines_frame(spark, "f.csv", BEHAVIOR_LINES)
    events = behavior_events(lines, "lenient").orderBy("line_no").collect()
    assert [e.line_no for e in events] == [1, 2, 3, 4, 5, 6]
    assert events[2].behavior == '"pv"'
    assert (events[3].user_id, events[3].ts_s) == (7, 5)
    assert (events[4].user_id, events[4].behavior) == (8, "PV")
    assert (events[5].user_id, events[5].item_id) == (9, -2)
    assert events[0].event_time.isoformat().startswith("2017-11-26T01:00")
    bad = behavior_quarantine(lines)
    assert bad.count() == len(BEHAVIOR_LINES) - 6
    assert bad.where(F.col("reason").isNull()).count() == 0
    header = bad.where(F.col("line_no") == 7).first()
    assert header.line == BEHAVIOR_LINES[6] and "header" in header.reason


def test_strict_mode_stops_on_a_malformed_line(spark):
    lines = lines_frame(spark, "f.csv", ["1,2,3,pv,5", "1,2,3,pv"])
    with pytest.raises((PySparkException, Py4JJavaError)) as err:
        behavior_events(lines, "strict").collect()
    assert "malformed behavior line f.csv:2" in str(err.value)
    assert behavior_events(lines_frame(spark, "f.csv", ["1,2,3,pv,5"]), "strict").count() == 1


ACCESS_LINES = [
    "192.0.2.1 - - 17/05/2015:10:05:14 +0000 GET /a",
    "192.0.2.2 alice - 17/05/2015:10:05:11 +0800 get /b HTTP/1.1 200 12",
    "192.0.2.3 - - 31/02/2015:10:05:14 +0000 GET /c",  # impossible date
    "192.0.2.3 - - 17/05/2015:24:00:00 +0000 GET /c",  # hour 24
    "192.0.2.3 - - 7/05/2015:10:05:14 +0000 GET /c",  # single-digit day
    "192.0.2.3 - - [17/05/2015:10:05:14 +0000] GET /c",  # bracketed time
    "192.0.2.3 - - 17/05/2015:10:05:14 +0000 GET ",  # trailing space, no URL
    "192.0.2.3 - -  17/05/2015:10:05:14 +0000 GET /c",  # doubled space shifts fields
    "192.0.2.3 - - 17/05/2015:10:05:14",  # truncated
    "",
    "2001:db8::1 - - 17/05/2015:10:05:14 +0000 HEAD /d?x=1\r",  # IPv6, CR removed
]


def test_access_lines(spark):
    lines = lines_frame(spark, "a.log", ACCESS_LINES)
    reqs = access_requests(lines, "lenient").orderBy("line_no").collect()
    assert [r.line_no for r in reqs] == [1, 2, 11]
    assert reqs[0].ts_ms == 1431828314000
    assert (reqs[1].user_id, reqs[1].method, reqs[1].url) == ("alice", "get", "/b")
    assert (reqs[2].ip, reqs[2].url) == ("2001:db8::1", "/d?x=1")
    quarantined = access_quarantine(lines)
    assert quarantined.count() == len(ACCESS_LINES) - 3
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_access_offset_is_a_parameter(spark):
    lines = lines_frame(spark, "a.log", ACCESS_LINES[:1])
    utc = access_requests(lines, "lenient", offset="+00:00").first()
    assert utc.ts_ms == 1431857114000


def test_every_line_lands_exactly_once(spark, data_root):
    for name, typed, quarantine in [
        ("behavior_log", behavior_events, behavior_quarantine),
        ("access_log", access_requests, access_quarantine),
    ]:
        lines = read_table(spark, f"{data_root}/odd", name)
        kept = typed(lines, "lenient").select("file_name", "line_no")
        bad = quarantine(lines).select("file_name", "line_no")
        both = kept.unionAll(bad)
        assert both.count() == lines.count()
        assert both.exceptAll(lines.select("file_name", "line_no")).count() == 0


def test_ingest_writes_typed_rows_and_quarantine(spark, data_root, tmp_folder):
    from trendlens.plans.ingest import write_ingest

    lines = read_table(spark, f"{data_root}/odd", "behavior_log")
    typed, bad = behavior_events(lines, "lenient"), behavior_quarantine(lines)
    write_ingest(typed, bad, tmp_folder + "/events", tmp_folder + "/quarantine")
    write_ingest(typed, bad, tmp_folder + "/events", tmp_folder + "/quarantine")
    events = spark.read.parquet(tmp_folder + "/events")
    quarantined = spark.read.parquet(tmp_folder + "/quarantine")
    assert events.count() + quarantined.count() == lines.count()
    assert events.schema["event_time"].dataType.typeName() == "timestamp"
