"""Streaming windows, lateness, end of input and restart on small arriving files."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import behavior_rows, lines_frame
from tests.test_hot_items import FIXTURE
from tests.test_hot_pages import FIXTURE as PAGE_LINES
from trendlens.operators.reports import page_reports
from trendlens.operators.windows import SlidingWindow
from trendlens.plans.items import hot_items_of
from trendlens.plans.pages import hot_pages_of
from trendlens.sources.access_feed import access_requests
from trendlens.streaming import jobs
from trendlens.streaming.jobs import masked_window_counts
from trendlens.streaming.panes import ClosedWindows, for_closed_windows, pane_counts
from trendlens.streaming.window_table import read_windows, replace_windows

SCHEMA = "key string, behavior string, ts_s bigint"
ARROW = pa.schema([("key", pa.string()), ("behavior", pa.string()), ("ts_s", pa.int64())])


def land(folder, batches, arrow_schema=ARROW, start=0):
    """Write each batch as one Parquet file with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    base = int(time.time()) - 1000
    for i, rows in enumerate(batches, start=start):
        cols = list(zip(*rows)) if rows else [[] for _ in arrow_schema]
        table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, arrow_schema)], schema=arrow_schema)
        path = os.path.join(folder, f"batch-{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (base + i, base + i))


def ev(spec, behavior="pv"):
    key, ts = spec.split("@")
    return (key, behavior, int(ts))


def run(spark, tmp, batches, counts_only=True, top=None):
    land(tmp + "/landing", batches)
    events = (
        spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(tmp + "/landing")
        .withColumn("t", F.timestamp_seconds("ts_s"))
    )
    counts = masked_window_counts(
        events, "key", F.col("behavior") == "pv", "t", SlidingWindow(10, 5), "0 seconds"
    )
    name = "scenario_" + os.path.basename(tmp).replace("-", "_")
    q = (
        counts.writeStream.format("memory").queryName(name).outputMode("append")
        .option("checkpointLocation", tmp + "/checkpoint").start()
    )
    q.processAllAvailable()
    q.stop()
    out = spark.table(name)
    if top:
        from trendlens.operators.ranking import top_n_by_count

        out = top_n_by_count(out, ["window_end"], "key", top)
    got = {}
    for r in out.collect():
        got.setdefault(int(r.window_end.timestamp()), {})[r.key] = r.cnt
    return got


def test_no_flush_without_later_time(spark, tmp_folder):
    assert run(spark, tmp_folder, [[ev("a@101"), ev("a@102"), ev("b@103"), ev("c@104")]]) == {}


def test_closing_boundary(spark, tmp_folder):
    assert run(spark, tmp_folder, [[ev("a@101"), ev("z@105")]]) == {105: {"a": 1}}


def test_sentinel_closes_and_top_2(spark, tmp_folder):
    batches = [[ev("a@101"), ev("a@102"), ev("b@103"), ev("c@104")], [ev("z@999")]]
    assert run(spark, tmp_folder, batches, top=2) == {105: {"a": 2, "b": 1}, 110: {"a": 2, "b": 1}}


def test_a_filtered_row_still_advances_time(spark, tmp_folder):
    batches = [[ev("a@101"), ev("a@102"), ev("b@103"), ev("c@104")], [ev("z@999", "buy")]]
    expected = {105: {"a": 2, "b": 1, "c": 1}, 110: {"a": 2, "b": 1, "c": 1}}
    assert run(spark, tmp_folder, batches) == expected


def run_panes(spark, tmp, batches, stop_after=None, wait=False):
    """Counts of closed windows from pane counts; the stream may be stopped and started again."""
    window, got = SlidingWindow(10, 5), []
    folder = tmp + "/landing"

    def start():
        events = (
            spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
            .withColumn("t", F.timestamp_seconds("ts_s"))
        )
        panes = pane_counts(events, "key", F.col("behavior") == "pv", "t", window, 0)
        closed = ClosedWindows(spark, tmp + "/checkpoint/windows", "key", "string", window, 0, wait)
        sink = for_closed_windows(closed, lambda counts, batch_id: got.append(counts.collect()))
        return panes.writeStream.outputMode("update").option("checkpointLocation", tmp + "/checkpoint").foreachBatch(sink).start()

    cut = stop_after or len(batches)
    land(folder, batches[:cut])
    for more in ([], batches[cut:]):
        if more:
            land(folder, more, start=cut)
        query = start()
        query.processAllAvailable()
        query.stop()
    rows = [r for batch in got for r in batch]
    out = {}
    for r in rows:
        out.setdefault(int(r.window_end.timestamp()), {})[r.key] = r.cnt
    assert sum(map(len, out.values())) == len(rows), "a window was closed twice"
    return out


@pytest.mark.parametrize("stop_after", [None, 1])
def test_windows_from_panes_close_once_and_advance_like_masked_counts(spark, tmp_folder, stop_after):
    batches = [[ev("a@101"), ev("a@102"), ev("b@103"), ev("c@104"), ev("a@106")], [ev("z@999", "buy")]]
    expected = {105: {"a": 2, "b": 1, "c": 1}, 110: {"a": 3, "b": 1, "c": 1}, 115: {"a": 1}}
    assert run_panes(spark, tmp_folder, batches, stop_after) == expected


@pytest.mark.parametrize("stop_after", [None, 2])
def test_late_rows_count_in_the_windows_that_are_open(spark, tmp_folder, stop_after):
    batches = [[ev("a@101"), ev("a@106")], [ev("L@103"), ev("X@90")], [ev("z@999", "buy")]]
    expected = {105: {"a": 1}, 110: {"L": 1, "a": 2}, 115: {"a": 1}}
    assert run_panes(spark, tmp_folder, batches, stop_after) == expected


@pytest.mark.parametrize("stop_after", [None, 2])
def test_panes_that_wait_count_late_rows_as_masked_counts_do(spark, tmp_folder, stop_after):
    batches = [[ev("a@101"), ev("a@106")], [ev("M@104"), ev("a@107")], [ev("L@103"), ev("X@90")], [ev("z@999")]]
    expected = run(spark, tmp_folder + "/masked", batches)
    assert expected == {105: {"a": 1, "M": 1}, 110: {"L": 1, "M": 1, "a": 3}, 115: {"a": 2}}
    assert run_panes(spark, tmp_folder + "/panes", batches, stop_after, wait=True) == expected


def test_a_view_has_one_counter_in_the_item_jobs(spark, tmp_folder):
    land(tmp_folder + "/landing", [[(1, 100 + i, 1, "pv", 1_511_650_000, 0) for i in range(50)]], BEHAVIOR_ARROW)
    for start in (jobs.start_hot_items, jobs.start_item_counts, jobs.start_hot_items_report):
        queries = start(spark, tmp_folder + "/landing", f"{tmp_folder}/{start.__name__}", poll="0 seconds")
        jobs.run_available(queries)
        states = queries[0].lastProgress["stateOperators"][0]["numRowsTotal"]
        jobs.stop(queries)
        assert states == 50


def test_panes_of_closed_windows_are_dealt_to_all_tasks(spark, tmp_folder):
    closed = ClosedWindows(spark, tmp_folder, "key", "string", SlidingWindow(600, 5), 60)
    # 400 panes: few enough for a single task, which would then make 48,000 rows of them.
    panes = spark.range(400).selectExpr("concat('k', id) as key", "id as pane", "1L as c", "timestamp_seconds(id * 5) as latest")
    until = closed.store(panes, 0)
    counts = closed.counts(0, None, until)
    assert counts.agg(F.sum("cnt")).first()[0] == sum(max(0, min(120, until - x)) for x in range(400))
    assert counts.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("top", [None, 2])
def test_closed_windows_add_up_batches_and_leave_rare_keys_to_nobody(spark, tmp_folder, top):
    window = SlidingWindow(60, 5)
    closed = ClosedWindows(spark, tmp_folder, "key", "string", window, 0, adds=True, top=top)
    expected, got = {}, []
    close = for_closed_windows(closed, lambda counts, batch_id: got.extend(counts.collect()))
    for batch in range(3):
        # Three keys in every pane and one that comes once; the second batch starts in the last pane of the first.
        rows = [(k, p, n) for p in range(batch * 30, batch * 30 + 31) for n, k in enumerate("abc", start=1)] + [(f"rare{batch}", batch * 30 + 15, 1)]
        for key, pane, n in rows:
            for end in range(pane + 1, pane + 13):
                expected[end, key] = expected.get((end, key), 0) + n
        close(spark.createDataFrame(rows, "key string, pane long, c long").withColumn("latest", F.timestamp_seconds(F.col("pane") * 5)), batch)
    found = {(int(r.window_end.timestamp()) // 5, r.key): r.cnt for r in got}
    # Windows end by the last pane; the pane that two batches share counts twice only in windows that were open.
    wanted = {k: v for k, v in expected.items() if k[0] <= 90}
    assert len(found) == len(got) and found.items() <= wanted.items()
    if top is None:
        assert found == wanted
    else:
        assert {k for k in wanted if k[1] in "bc"} <= found.keys()
        assert len([k for k in found if k[1].startswith("rare")]) < 12


def test_log_lines_are_read_by_one_query_that_sets_malformed_ones_aside(spark, tmp_folder):
    os.makedirs(tmp_folder + "/landing")
    # Made up for the test, the broken line included.
    lines = ["10.0.0.1 - - 02/03/2026:00:00:10 +0800 GET /a", "broken", "10.0.0.1 - - 02/03/2026:00:00:12 +0800 POST /b"]
    with open(tmp_folder + "/landing/one.log", "w") as f:
        f.write("\n".join(lines) + "\n")
    for start, name, schema, rows in (
        (jobs.start_hot_ips, "hot_ips", jobs.IP_RANKED, 120), (jobs.start_visits, "visits", jobs.VISITS, 1),
    ):
        job = f"{tmp_folder}/{name}"
        queries = start(spark, tmp_folder + "/landing", job, poll="0 seconds")
        jobs.run_available(queries)
        jobs.end_input(spark, job, "text", "access")
        jobs.run_available(queries)
        jobs.stop(queries)
        assert len(queries) == 1
        assert jobs.read_output(spark, job, name, schema).count() == rows
        malformed = spark.read.parquet(job + "/access_quarantine").select("file_name", "line_no", "line").collect()
        assert [tuple(r) for r in malformed] == [("one.log", 2, "broken")]


def test_visits_keep_the_order_of_lines_and_store_no_line_offsets(spark, tmp_folder):
    os.makedirs(tmp_folder + "/landing")
    # Made-up requests of one second: only their order in the file tells the first from the last.
    lines = [f"10.0.0.1 - - 02/03/2026:00:00:10 +0800 GET /{x}" for x in ("m", "z", *range(10), "a", "k")]
    with open(tmp_folder + "/landing/one.log", "w") as f:
        f.write("\n".join(lines) + "\n")
    checkpoints = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = {x for x in os.listdir(checkpoints) if x.startswith("rdd-")} if os.path.isdir(checkpoints) else set()
    queries = jobs.start_visits(spark, tmp_folder + "/landing", tmp_folder + "/job", poll="0 seconds")
    jobs.run_available(queries)
    jobs.end_input(spark, tmp_folder + "/job", "text", "access")
    jobs.run_available(queries)
    jobs.stop(queries)
    found = jobs.read_output(spark, tmp_folder + "/job", "visits", jobs.VISITS).select("requests", "first_url", "last_url").collect()
    assert [tuple(r) for r in found] == [(14, "/m", "/k")]
    assert {x for x in os.listdir(checkpoints) if x.startswith("rdd-")} <= before


def test_a_request_is_counted_in_one_pane(spark, tmp_folder):
    land(tmp_folder + "/landing", [[ev(f"k{i}@{1000 + i}") for i in range(50)]])
    events = spark.readStream.schema(SCHEMA).parquet(tmp_folder + "/landing").withColumn("t", F.timestamp_seconds("ts_s"))
    panes = pane_counts(events, "key", F.lit(True), "t", SlidingWindow(600, 5), 60)
    query = panes.writeStream.outputMode("update").format("memory").queryName("one_pane").option(
        "checkpointLocation", tmp_folder + "/checkpoint"
    ).start()
    query.processAllAvailable()
    states = query.lastProgress["stateOperators"][0]["numRowsTotal"]
    query.stop()
    assert states == 50 and spark.table("one_pane").count() == 50


def test_one_batch_late(spark, tmp_folder):
    batches = [[ev("a@101"), ev("a@106")], [ev("L@103")], [ev("z@999")]]
    expected = {105: {"L": 1, "a": 1}, 110: {"L": 1, "a": 2}, 115: {"a": 1}}
    assert run(spark, tmp_folder, batches) == expected


def test_two_batches_late(spark, tmp_folder):
    batches = [[ev("a@101"), ev("a@106")], [ev("a@107")], [ev("L@103"), ev("X@90")], [ev("z@999")]]
    expected = {105: {"a": 1}, 110: {"L": 1, "a": 3}, 115: {"a": 2}}
    assert run(spark, tmp_folder, batches) == expected


BEHAVIOR_ARROW = pa.schema([
    ("user_id", pa.int64()), ("item_id", pa.int64()), ("category_id", pa.int32()),
    ("behavior", pa.string()), ("ts_s", pa.int64()), ("file_no", pa.int32()),
])


def fixture_files():
    """The hot-items fixture split into four landing files in time order."""
    rows = [tuple(r) + (i // 3,) for i, r in enumerate(FIXTURE)]
    return [[r for r in rows if r[5] == f] for f in range(4)]


def test_stream_restart_and_end_of_input_equal_batch(spark, tmp_folder):
    landing, work = tmp_folder + "/landing", tmp_folder + "/job"
    files = fixture_files()
    land(landing, files[:2], BEHAVIOR_ARROW)
    first = jobs.start_hot_items(spark, landing, work, files_per_trigger=1, poll="0 seconds")
    jobs.run_available(first)
    jobs.stop(first)
    land(landing, files[2:], BEHAVIOR_ARROW, start=2)
    second = jobs.start_hot_items(spark, landing, work, files_per_trigger=1, poll="0 seconds")
    jobs.run_available(second)
    jobs.end_input(spark, work, "parquet")
    jobs.run_available(second)
    jobs.stop(second)
    streamed = jobs.read_output(spark, work, "hot_items", jobs.ITEM_RANKED)
    batch = hot_items_of(behavior_rows(spark, FIXTURE))
    assert streamed.count() == 61
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_replayed_batch_overwrites_its_output(spark, tmp_folder):
    from trendlens.streaming.sinks import read_batches, write_batch

    df = behavior_rows(spark, FIXTURE[:3])
    write_batch(df, tmp_folder + "/out", 7)
    write_batch(df, tmp_folder + "/out", 7)
    assert read_batches(spark, tmp_folder + "/out", df.schema).count() == 3


def rankings(spark, *windows):
    """Made-up rankings: (hour, number of ranks, count) for each window."""
    rows = [(dt.datetime(2026, 3, 1, hour, 5, tzinfo=dt.timezone.utc), rank, cnt) for hour, ranks, cnt in windows for rank in range(1, ranks + 1)]
    return spark.createDataFrame(rows, "window_end timestamp, row_num int, cnt long")


def test_a_rerun_with_fewer_ranks_leaves_no_old_one(spark, tmp_folder):
    table, staging = tmp_folder + "/table", tmp_folder + "/staging"
    replace_windows(rankings(spark, (1, 5, 7), (2, 5, 7), (3, 5, 7)), table, staging + "/0")
    replace_windows(rankings(spark, (4, 2, 7)), table, staging + "/1")
    # Another run: the first window has three ranks, the second one has lost its rows.
    replace_windows(rankings(spark, (1, 3, 9), (3, 5, 9)), table, staging + "/other-0")
    wanted = rankings(spark, (1, 3, 9), (3, 5, 9), (4, 2, 7))
    found = read_windows(spark, table, wanted.schema)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect()))
    on_disk = pq.read_table(table, columns=["window_end", "row_num"]).to_pylist()
    assert len(on_disk) == len({tuple(x.values()) for x in on_disk}) == 10


def test_an_interrupted_replacement_is_completed(spark, tmp_folder):
    table, staging = tmp_folder + "/table", tmp_folder + "/staging"
    replace_windows(rankings(spark, (1, 5, 7)), table, staging + "/0")
    at_once = spark.createDataFrame([(dt.datetime(2026, 3, 1, 1, 30, tzinfo=dt.timezone.utc), 1, 4)], rankings(spark, (1, 1, 1)).schema)
    replace_windows(at_once, table, staging + "/1")
    for folder, _, names in os.walk(table + "/block=492001"):
        for name in names:
            os.remove(os.path.join(folder, name))  # as if the job had stopped between removing and writing
    replace_windows(at_once, table, staging + "/1")
    assert read_windows(spark, table, at_once.schema).count() == 6


def test_sql_table_is_replaced_by_a_run_with_a_new_checkpoint(spark, tmp_folder):
    landing, work = tmp_folder + "/landing", tmp_folder + "/job"
    micros = (9, 999, 1, "pv", 1_511_658_000_000_000, 0)  # a time in microseconds is no known time
    land(landing, [[*fixture_files()[0], micros], *fixture_files()[1:]], BEHAVIOR_ARROW)
    for attempt in range(2):
        queries = jobs.start_hot_items_sql(spark, landing, work, files_per_trigger=2, poll="0 seconds")
        jobs.run_available(queries)
        jobs.end_input(spark, work, "parquet")
        jobs.run_available(queries)
        jobs.stop(queries)
        streamed, batch = jobs.read_output(spark, work, "hot_items_sql", jobs.ITEM_RANKED), hot_items_of(behavior_rows(spark, FIXTURE))
        assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
        os.rename(work + "/checkpoint_hot_items_sql", f"{work}/old_{attempt}")


def test_page_report_stream_equals_the_batch_reports(spark, tmp_folder):
    landing, work = tmp_folder + "/landing", tmp_folder + "/job"
    os.makedirs(landing)
    with open(landing + "/access.log", "w") as log:
        log.write("".join(line + "\n" for line in PAGE_LINES))
    queries = jobs.start_hot_pages_report(spark, landing, work, poll="0 seconds")
    jobs.run_available(queries)
    jobs.end_input(spark, work, "text", "access")
    jobs.run_available(queries)
    jobs.stop(queries)
    streamed = jobs.read_output(spark, work, "hot_pages_report", jobs.REPORTS)
    batch = page_reports(hot_pages_of(access_requests(lines_frame(spark, "access.log", PAGE_LINES), "lenient")))
    expected = {r.window_end: r.report for r in batch.collect()}
    assert len(expected) > 100 and {r.window_end: r.report for r in streamed.collect()} == expected


def test_report_stream_prints_and_writes_text(spark, tmp_folder, capfd):
    landing, work = tmp_folder + "/landing", tmp_folder + "/job"
    land(landing, fixture_files(), BEHAVIOR_ARROW)
    queries = jobs.start_hot_items_report(spark, landing, work, files_per_trigger=2, poll="0 seconds", echo=True)
    jobs.run_available(queries)
    jobs.end_input(spark, work, "parquet")
    jobs.run_available(queries)
    jobs.stop(queries)
    printed = capfd.readouterr().out
    assert "windowEnd=2017-11-26 02:05:00.0, itemId=106, count=1\n" in printed
    table = jobs.read_output(spark, work, "hot_items_report", jobs.REPORTS)
    assert table.count() == 13
    rule = "=" * 36 + "\n"
    text = "".join(r.value + "\n" for r in spark.read.text(work + "/hot_items_report_text").collect())
    written = sorted(rule + block for block in text.split(rule) if block)
    assert written == sorted(r.report for r in table.collect())
