"""Streaming hot-items and hot-pages jobs.

Every job is given a landing folder (where input files arrive) and a work
folder it owns on shared storage: ``checkpoint*`` for progress, ``control``
for the end-of-input marker and the output tables.  ``start_*`` functions
return started ``StreamingQuery`` objects; ``read_*`` functions read what a
job wrote as batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendlens.functions.predicates import is_page_request, is_page_view
from trendlens.functions.timecols import instant_from_seconds
from trendlens.operators.ranking import top_n_by_count
from trendlens.operators.reports import item_reports, page_reports
from trendlens.operators.windows import ITEM_HOUR, PAGE_TEN_MINUTES, SlidingWindow
from trendlens.sources.access_feed import parse_access_lines
from trendlens.sources.behavior_feed import LENIENT, behavior_events, parse_behavior_lines
from trendlens.sources.text_lines import split_offsets, with_line_numbers
from trendlens.sources.views import register_behavior_view
from trendlens.streaming.carts import WaitingCarts, for_abandoned_carts
from trendlens.streaming.panes import ClosedWindows, batch_panes, for_closed_windows, pane_counts
from trendlens.streaming.sinks import for_each_batch, read_batches, write_batch
from trendlens.streaming.sources import (
    END_OF_INPUT_ACCESS_LINE,
    END_OF_INPUT_BEHAVIOR_LINE,
    behavior_file_stream,
    signal_end_of_input,
    text_file_stream,
    with_end_of_input,
)
from trendlens.streaming.visits import OpenVisits, for_finished_visits
from trendlens.streaming.window_table import read_windows, replace_windows

ITEM_DELAY_S = 0  # items: event time is trusted as it arrives
PAGE_DELAY_S = 60  # pages: one minute of allowed disorder
# How often a running job looks for new files.
POLL = "1 second"

ITEM_RANKED = T.StructType([
    T.StructField("window_end", T.TimestampType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("row_num", T.IntegerType()),
])
ITEM_COUNTS = T.StructType([
    T.StructField("window_end", T.TimestampType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("cnt", T.LongType()),
])
PAGE_RANKED = T.StructType([
    T.StructField("window_end", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("row_num", T.IntegerType()),
])
IP_RANKED = T.StructType([
    T.StructField("window_end", T.TimestampType()),
    T.StructField("ip", T.StringType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("row_num", T.IntegerType()),
])
PAGE_COUNTS = T.StructType([
    T.StructField("window_end", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("cnt", T.LongType()),
])
PAGE_RANKED_SQL = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("row_num", T.IntegerType()),
])
ABANDONED_CARTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("cart_time", T.TimestampType()),
])
VISITS = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("visit_start", T.TimestampType()),
    T.StructField("visit_end", T.TimestampType()),
    T.StructField("requests", T.LongType()),
    T.StructField("first_url", T.StringType()),
    T.StructField("last_url", T.StringType()),
])
REPORTS = T.StructType([
    T.StructField("window_end", T.TimestampType()),
    T.StructField("report", T.StringType()),
])


@dataclass(frozen=True)
class Layout:
    """Folders of one job under its work folder."""

    work_dir: str
    poll: str = "1 second"

    def path(self, name: str) -> str:
        return f"{self.work_dir.rstrip('/')}/{name}"

    @property
    def control(self) -> str:
        return self.path("control")


def _duration(seconds: int) -> str:
    return f"{seconds} seconds"


def masked_window_counts(
    events: DataFrame,
    key: str,
    keep: Column,
    time_col: str,
    window: SlidingWindow,
    delay: str,
) -> DataFrame:
    """Streaming (window_end, key, cnt) emitted once per window after it closes.

    Rows failing ``keep`` stay in the stream with a null key, so they still
    advance the watermark but count nowhere.
    """
    masked = events.select(F.when(keep, F.col(key)).alias(key), F.col(time_col)).withWatermark(
        time_col, delay
    )
    counts = masked.groupBy(
        F.window(time_col, _duration(window.size_s), _duration(window.slide_s)), key
    ).agg(F.count(key).alias("cnt"))
    return counts.where(F.col("cnt") > 0).select(
        F.col("window.end").alias("window_end"), key, "cnt"
    )


# --- inputs -----------------------------------------------------------------


def behavior_stream(
    spark: SparkSession, landing: str, layout: Layout, files_per_trigger: int | None
) -> DataFrame:
    """Typed behavior events from landing Parquet files plus the control folder."""
    stream = with_end_of_input(
        behavior_file_stream(spark, landing, files_per_trigger), spark, layout.control, "parquet"
    )
    return stream.withColumn("event_time", instant_from_seconds(F.col("ts_s")))


def _unnumbered(lines: DataFrame) -> DataFrame:
    """Feed lines without line numbers (counts never need them)."""
    return lines.select("file_name", F.lit(None).cast("int").alias("line_no"), "line")


def behavior_log_stream(
    spark: SparkSession, landing: str, layout: Layout, files_per_trigger: int | None
) -> DataFrame:
    """Parsed behavior events from raw feed files (malformed lines dropped)."""
    lines = with_end_of_input(
        text_file_stream(spark, landing, files_per_trigger), spark, layout.control, "text"
    )
    return behavior_events(_unnumbered(lines), LENIENT)


def _view_key() -> Column:
    return is_page_view("behavior") & F.col("item_id").isNotNull()


# --- sinks --------------------------------------------------------------------


def _writer(df: DataFrame, layout: Layout, name: str) -> DataStreamWriter:
    """A stream writer with the job's checkpoint folder and poll interval."""
    return df.writeStream.option(
        "checkpointLocation", layout.path(f"checkpoint_{name}")
    ).trigger(processingTime=layout.poll)


Sink = Callable[[DataFrame, int], None]  # writes the closed windows' counts of one micro-batch


def _start_closed(counts: DataFrame, layout: Layout, name: str, sink: Sink) -> StreamingQuery:
    """Hand the counts of closed windows to ``sink``, batch by batch."""
    return _writer(counts, layout, name).outputMode("append").foreachBatch(for_each_batch(sink)).start()


def _start_item_paned(panes: DataFrame, layout: Layout, name: str, sink: Sink, top: int | None = None) -> StreamingQuery:
    """The same for a stream of item panes, whose windows are assembled as they close; ``top`` if the sink ranks them."""
    folder = layout.path(f"checkpoint_{name}/windows")
    windows = ClosedWindows(panes.sparkSession, folder, "item_id", "long", ITEM_HOUR, ITEM_DELAY_S, wait=True, top=top)
    return _writer(panes, layout, name).outputMode("update").foreachBatch(for_closed_windows(windows, sink)).start()


def _counts_sink(layout: Layout, name: str) -> Sink:
    """Write the counts of closed windows idempotently."""

    def write(counts: DataFrame, batch_id: int) -> None:
        write_batch(counts, layout.path(name), batch_id)

    return write


def _ranked_sink(layout: Layout, key: str, n: int, name: str) -> Sink:
    """Rank closed windows and write them idempotently."""
    out = layout.path(name)

    def rank(counts: DataFrame, batch_id: int) -> None:
        ranked = top_n_by_count(counts, ["window_end"], key, n).select(
            "window_end", key, "cnt", "row_num"
        )
        write_batch(ranked, out, batch_id)

    return rank


def _sql_table_sink(layout: Layout, name: str, rank_sql: str) -> Sink:
    """Rank closed windows in SQL and replace their rankings in a result table."""

    def rank(counts: DataFrame, batch_id: int) -> None:
        view = f"closed_{name}_{batch_id}"
        counts.createOrReplaceTempView(view)
        try:
            ranked = counts.sparkSession.sql(rank_sql.format(batch=view))
            replace_windows(ranked, layout.path(name), layout.path(f"checkpoint_{name}/staged/{batch_id}"))
        finally:
            counts.sparkSession.catalog.dropTempView(view)

    return rank


def _start_counts(counts: DataFrame, layout: Layout, name: str) -> StreamingQuery:
    """Append closed-window counts to an exactly-once Parquet file sink."""
    return (
        _writer(counts, layout, name)
        .outputMode("append")
        .format("parquet")
        .option("path", layout.path(name))
        .start()
    )


def _report_sink(layout: Layout, key: str, n: int, render, name: str, echo: bool = False) -> Sink:
    """Rank closed windows and append one text report per window.

    Each batch writes its reports both as text (as printed) and as a
    (window_end, report) table for reading back.  With ``echo`` the reports
    are also printed to standard output in window order, a console sink for
    watching a job run (at most N lines per closed window reach the driver).
    """
    text_out = layout.path(f"{name}_text")
    table_out = layout.path(name)

    def report(batch: DataFrame, batch_id: int) -> None:
        ranked = top_n_by_count(batch, ["window_end"], key, n)
        reports = render(ranked).persist()
        try:
            write_batch(reports, table_out, batch_id)
            text = reports.orderBy("window_end").select(
                F.expr("substring(report, 1, length(report) - 1)").alias("value")
            )
            write_batch(text, text_out, batch_id, fmt="text")
            if echo:
                for row in reports.orderBy("window_end").toLocalIterator():
                    print(row.report, end="", flush=True)
        finally:
            reports.unpersist()

    return report


# --- behavior jobs ----------------------------------------------------------------


def item_panes(
    spark: SparkSession, landing: str, layout: Layout, files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming views per item and 5-minute pane, zero allowed disorder."""
    events = behavior_stream(spark, landing, layout, files_per_trigger)
    return pane_counts(events, "item_id", _view_key(), "event_time", ITEM_HOUR, ITEM_DELAY_S)


def start_item_counts(spark, landing, work_dir, files_per_trigger=None, poll: str = POLL) -> list[StreamingQuery]:
    """Views per item and sliding hour, once the window has closed."""
    layout = Layout(work_dir, poll)
    panes = item_panes(spark, landing, layout, files_per_trigger)
    return [_start_item_paned(panes, layout, "item_counts", _counts_sink(layout, "item_counts"))]


def start_hot_items(spark, landing, work_dir, n: int = 5, files_per_trigger=None, poll: str = POLL) -> list[StreamingQuery]:
    """Top ``n`` items per sliding hour, each window emitted once after it closes."""
    layout = Layout(work_dir, poll)
    panes = item_panes(spark, landing, layout, files_per_trigger)
    return [_start_item_paned(panes, layout, "hot_items", _ranked_sink(layout, "item_id", n, "hot_items"), n)]


def start_hot_items_report(
    spark, landing, work_dir, n: int = 5, files_per_trigger=None, poll: str = POLL, echo: bool = False
) -> list[StreamingQuery]:
    """Hot items as one text report per closed window (``echo`` also prints them)."""
    layout = Layout(work_dir, poll)
    panes = item_panes(spark, landing, layout, files_per_trigger)
    sink = _report_sink(layout, "item_id", n, item_reports, "hot_items_report", echo)
    return [_start_item_paned(panes, layout, "hot_items_report", sink, n)]


# Streaming SQL over a watermarked view.  Non-views are masked, not filtered,
# so every row advances event time.
STREAM_ITEM_COUNTS_SQL = """
SELECT window.end AS window_end, view_item AS item_id, count(view_item) AS cnt
FROM (
    SELECT CASE WHEN behavior = 'pv' THEN item_id END AS view_item, event_time
    FROM {view}
)
GROUP BY window(event_time, '1 hour', '5 minutes'), view_item
HAVING count(view_item) > 0
"""

STREAM_RANK_SQL = """
SELECT window_end, item_id, cnt, row_num
FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
    FROM {batch}
)
WHERE row_num <= 5
"""


def sql_item_counts_stream(
    spark: SparkSession, landing: str, layout: Layout, files_per_trigger=None, view: str = "behavior_stream"
) -> DataFrame:
    """Register the watermarked behavior stream as a view; count views in SQL."""
    raw = with_end_of_input(
        behavior_file_stream(spark, landing, files_per_trigger), spark, layout.control, "parquet"
    )
    events = register_behavior_view(raw, view + "_events")
    watermarked = spark.table(events).withWatermark("event_time", _duration(ITEM_DELAY_S))
    watermarked.createOrReplaceTempView(view)
    return spark.sql(STREAM_ITEM_COUNTS_SQL.format(view=view))


def start_sql_item_counts(spark, landing, work_dir, files_per_trigger=None, poll: str = POLL) -> list[StreamingQuery]:
    layout = Layout(work_dir, poll)
    counts = sql_item_counts_stream(spark, landing, layout, files_per_trigger)
    return [_start_counts(counts, layout, "sql_item_counts")]


def start_hot_items_sql(spark, landing, work_dir, files_per_trigger=None, poll: str = POLL) -> list[StreamingQuery]:
    """SQL top-5 items per sliding hour, kept in a table that is replaced window by window."""
    layout = Layout(work_dir, poll)
    counts = sql_item_counts_stream(spark, landing, layout, files_per_trigger)
    return [_start_closed(counts, layout, "hot_items_sql", _sql_table_sink(layout, "hot_items_sql", STREAM_RANK_SQL))]


def start_hot_items_from_log(
    spark, landing, work_dir, n: int = 5, files_per_trigger=None, poll: str = POLL
) -> list[StreamingQuery]:
    """Raw behavior files in, each window's final top ``n`` out, malformed lines quarantined."""
    layout = Layout(work_dir, poll)
    events = behavior_log_stream(spark, landing, layout, files_per_trigger)
    panes = pane_counts(events, "item_id", is_page_view("behavior"), "event_time", ITEM_HOUR, ITEM_DELAY_S)
    ranked = _start_item_paned(panes, layout, "hot_items_from_log", _ranked_sink(layout, "item_id", n, "hot_items_from_log"), n)
    lines = text_file_stream(spark, landing, files_per_trigger)
    quarantine = _start_lines(lines, layout, "behavior_quarantine", parse_behavior_lines, "behavior_quarantine")
    return [ranked, quarantine]


def start_abandoned_carts(spark, landing, work_dir, files_per_trigger=None, poll: str = POLL) -> list[StreamingQuery]:
    """Carted items that the shopper hasn't bought within a day, each reported once."""
    layout = Layout(work_dir, poll)
    events = behavior_stream(spark, landing, layout, files_per_trigger)
    waiting = WaitingCarts(spark, layout.path("checkpoint_abandoned_carts/waiting"))

    def write(carts: DataFrame, batch_id: int) -> None:
        write_batch(carts, layout.path("abandoned_carts"), batch_id)

    return [_writer(events, layout, "abandoned_carts").foreachBatch(for_abandoned_carts(waiting, write)).start()]


# --- line-numbered ingest -----------------------------------------------------------


def _start_lines(
    lines: DataFrame, layout: Layout, name: str, parse: Callable[[DataFrame], DataFrame], quarantine: str, fn: Sink | None = None,
    numbered: bool = False,
) -> StreamingQuery:
    """Parse every micro-batch of lines once, set malformed lines aside and hand the valid ones to ``fn``.

    A file is whole inside one micro-batch, so numbering its lines within the
    batch is exact.  Lines keep their place in the file while they are parsed,
    so one pass over the files serves numbers, quarantine and ``fn``.  The
    quarantine is written per batch id, so replays overwrite.

    ``fn`` gets the line numbers only with ``numbered``.  Otherwise ``line_no``
    is the place of a line in its file, which has the same order.
    """

    def split(batch: DataFrame, batch_id: int) -> None:
        place = F.struct("file_path", "block_start", F.monotonically_increasing_id().alias("pos"))
        parsed = parse(batch.select("file_name", place.alias("line_no"), "line"))
        others = [c for c in parsed.columns if c not in ("line_no", "line")]
        # The text is needed of malformed lines only.
        text = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
        parsed = parsed.select("line_no.*", text, *others).persist()
        try:
            # One row per file split of the batch, whose files the stream has listed one by one already.
            offsets = F.broadcast(split_offsets(parsed))
            malformed = with_line_numbers(parsed.where(F.col("reason").isNotNull()), offsets)
            write_batch(malformed.select("file_name", "line_no", "line", "reason"), layout.path(quarantine), batch_id)
            if fn is not None:
                valid = parsed.where(F.col("reason").isNull())
                in_order = F.struct("block_start", "pos")
                fn(with_line_numbers(valid, offsets) if numbered else valid.withColumn("line_no", in_order), batch_id)
        finally:
            parsed.unpersist()

    return _writer(lines, layout, name).foreachBatch(split).start()


def _typed_requests(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "file_name", "line_no", "ip", "user_id", "ts_ms", "event_time", "method", "url"
    )


def start_access_ingest(spark, landing, work_dir, files_per_trigger=None, poll: str = POLL) -> list[StreamingQuery]:
    """Arriving access-log files into a typed table and a quarantine, each file once."""
    layout = Layout(work_dir, poll)

    def write(requests: DataFrame, batch_id: int) -> None:
        write_batch(_typed_requests(requests), layout.path("access_typed"), batch_id)

    lines = text_file_stream(spark, landing, files_per_trigger)
    return [_start_lines(lines, layout, "access", parse_access_lines, "access", write, numbered=True)]


# --- access-log jobs --------------------------------------------------------------


def _start_requests(spark, landing, layout: Layout, files_per_trigger, name: str, fn: Sink) -> StreamingQuery:
    """Hand the requests of arriving access-log files to ``fn``, batch by batch, malformed lines quarantined."""
    lines = with_end_of_input(text_file_stream(spark, landing, files_per_trigger), spark, layout.control, "text")
    return _start_lines(lines, layout, name, parse_access_lines, "access_quarantine", fn)


def _start_paned(
    spark, landing, layout: Layout, files_per_trigger, key: str, panes: Callable[[DataFrame], DataFrame], name: str, sink: Sink,
    top: int | None = None,
) -> StreamingQuery:
    """Hand ``sink`` the counts of closed 10-minute windows; ``panes`` counts a batch of requests per ``key`` and 5 seconds."""
    folder = layout.path(f"checkpoint_{name}/windows")
    windows = ClosedWindows(spark, folder, key, "string", PAGE_TEN_MINUTES, PAGE_DELAY_S, adds=True, top=top)
    close = for_closed_windows(windows, sink)
    return _start_requests(spark, landing, layout, files_per_trigger, name, lambda requests, batch_id: close(panes(requests), batch_id))


def _page_panes(requests: DataFrame) -> DataFrame:
    """GET non-asset requests per URL and 5-second pane."""
    return batch_panes(requests, "url", is_page_request("method", "url"), "event_time", PAGE_TEN_MINUTES)


def _ip_panes(requests: DataFrame) -> DataFrame:
    """Requests of any kind per client IP and 5-second pane."""
    return batch_panes(requests, "ip", F.lit(True), "event_time", PAGE_TEN_MINUTES)


def start_page_counts(spark, landing, work_dir, files_per_trigger=None, poll: str = POLL) -> list[StreamingQuery]:
    """GET non-asset requests per URL and 10-minute window sliding by 5 s, once the window has closed."""
    layout = Layout(work_dir, poll)
    sink = _counts_sink(layout, "page_counts")
    return [_start_paned(spark, landing, layout, files_per_trigger, "url", _page_panes, "page_counts", sink)]


def start_hot_pages(spark, landing, work_dir, n: int = 3, files_per_trigger=None, poll: str = POLL) -> list[StreamingQuery]:
    layout = Layout(work_dir, poll)
    sink = _ranked_sink(layout, "url", n, "hot_pages")
    return [_start_paned(spark, landing, layout, files_per_trigger, "url", _page_panes, "hot_pages", sink, n)]


def start_hot_ips(spark, landing, work_dir, n: int = 5, files_per_trigger=None, poll: str = POLL) -> list[StreamingQuery]:
    """Top ``n`` client IPs by requests of any kind, to notice crawlers while they crawl."""
    layout = Layout(work_dir, poll)
    sink = _ranked_sink(layout, "ip", n, "hot_ips")
    return [_start_paned(spark, landing, layout, files_per_trigger, "ip", _ip_panes, "hot_ips", sink, n)]


def start_visits(spark, landing, work_dir, files_per_trigger=None, poll: str = POLL) -> list[StreamingQuery]:
    """Finished site visits, each once when its client has been silent for half an hour."""
    layout = Layout(work_dir, poll)
    open_visits = OpenVisits(spark, layout.path("checkpoint_visits/visits"), PAGE_DELAY_S)

    def write(visits: DataFrame, batch_id: int) -> None:
        write_batch(visits, layout.path("visits"), batch_id)

    return [_start_requests(spark, landing, layout, files_per_trigger, "visits", for_finished_visits(open_visits, write))]


def start_hot_pages_report(
    spark, landing, work_dir, n: int = 3, files_per_trigger=None, poll: str = POLL, echo: bool = False
) -> list[StreamingQuery]:
    """Hot pages as one text report per closed window (``echo`` also prints them)."""
    layout = Layout(work_dir, poll)
    sink = _report_sink(layout, "url", n, page_reports, "hot_pages_report", echo)
    return [_start_paned(spark, landing, layout, files_per_trigger, "url", _page_panes, "hot_pages_report", sink, n)]


# Requests per URL and pane over a view of the arrived requests; the windows are ranked as they close.
STREAM_PAGE_PANES_SQL = """
SELECT url, CAST(floor(unix_seconds(event_time) / 5) AS BIGINT) AS pane, count(url) AS c, max(event_time) AS latest
FROM {view}
GROUP BY ALL
"""

STREAM_PAGE_RANK_SQL = """
SELECT url, cnt, window_end - INTERVAL 10 MINUTES AS window_start, window_end, row_num
FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS row_num
    FROM {batch}
)
WHERE row_num <= 5
"""


def start_hot_pages_sql(spark, landing, work_dir, files_per_trigger=None, view: str = "request_stream", poll: str = POLL) -> list[StreamingQuery]:
    """SQL top-5 URLs over all requests, kept in a table that is replaced window by window."""
    layout = Layout(work_dir, poll)

    def panes(requests: DataFrame) -> DataFrame:
        requests.createOrReplaceTempView(view)
        return requests.sparkSession.sql(STREAM_PAGE_PANES_SQL.format(view=view))

    sink = _sql_table_sink(layout, "hot_pages_sql", STREAM_PAGE_RANK_SQL)
    return [_start_paned(spark, landing, layout, files_per_trigger, "url", panes, "hot_pages_sql", sink, 5)]


# --- driving and reading --------------------------------------------------------------


def run_available(queries: list[StreamingQuery]) -> None:
    """Process every file that has landed so far."""
    for q in queries:
        q.processAllAvailable()


def end_input(spark: SparkSession, work_dir: str, fmt: str, kind: str = "behavior") -> None:
    """Tell a job its input has ended, so it closes every open window."""
    line = END_OF_INPUT_BEHAVIOR_LINE if kind == "behavior" else END_OF_INPUT_ACCESS_LINE
    signal_end_of_input(spark, Layout(work_dir).control, fmt, line)


def stop(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.stop()


def read_output(spark: SparkSession, work_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read what a job has written so far, empty before its first result."""
    path = Layout(work_dir).path(name)
    if name.endswith("_sql"):
        return read_windows(spark, path, schema)
    if name == "sql_item_counts":
        try:
            return spark.read.schema(schema).parquet(path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return spark.createDataFrame([], schema)
            raise
    return read_batches(spark, path, schema)
