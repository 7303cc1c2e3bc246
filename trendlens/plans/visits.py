"""Jobs over sessions: what shoppers view in one go, where site visits begin and end, what is bought after a view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.predicates import is_behavior
from trendlens.functions.timecols import epoch_day, instant_from_seconds, is_instant
from trendlens.operators.ranking import top_n_by_count
from trendlens.operators.sessions import with_pieces, with_sessions
from trendlens.operators.windows import floor_div
from trendlens.plans.items import item_views
from trendlens.plans.pages import page_requests_of, requests_of, with_seconds
from trendlens.sources.tables import read_table

SILENCE_S = 1800  # more than half an hour without an event ends a session
DAY_S = 86400


def session_items_of(behavior: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` viewed items of every shopper session, with the session's first and last view."""
    views = item_views(behavior).groupBy("user_id", "ts_s", "item_id").agg(F.count(F.lit(1)).alias("c"))
    items = with_pieces(views, "user_id", "ts_s", SILENCE_S).groupBy("user_id", "hour", "piece", "item_id").agg(
        F.sum("c").alias("c"), F.max("ts_s").alias("last")
    )
    pieces = items.groupBy("user_id", "hour", "piece").agg(F.max("last").alias("piece_end")).drop("hour")
    sessions = with_sessions(pieces, "user_id", SILENCE_S)
    counts = items.join(sessions, ["user_id", "piece"]).groupBy("user_id", "session", "item_id").agg(F.sum("c").alias("cnt"))
    ends = sessions.groupBy("user_id", "session").agg(F.max("piece_end").alias("session_end"))
    ranked = top_n_by_count(counts, ["user_id", "session"], "item_id", n)
    return ranked.join(ends, ["user_id", "session"]).select(
        "user_id",
        instant_from_seconds(F.col("session")).alias("session_start"),
        instant_from_seconds(F.col("session_end")).alias("session_end"),
        "item_id", "cnt", "row_num",
    )


def hot_items_sessionized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 5 viewed items in every shopper session."""
    return session_items_of(read_table(spark, base_dir, "user_behavior"))


def _summed(rows: DataFrame, by: list[str], last: str, end: str) -> DataFrame:
    """Sum up the requests of each client and ``by``, with the time of the last one as ``end``."""
    return rows.groupBy("ip", *by).agg(
        F.max(last).alias(end), F.sum("requests").alias("requests"),
        F.min("entry").alias("entry"), F.max("exit").alias("exit"), F.min("low").alias("low"), F.max("high").alias("high"),
    )


def visit_pieces(requests: DataFrame) -> DataFrame:
    """The requests of each client IP, summed up for every stretch inside an hour without a long silence.

    ``entry`` and ``exit`` are the first and last request: time, file name,
    line number and URL, which is also their order.  ``low`` and ``high`` are
    the smallest and greatest URL.  Requests are summed up per second first,
    so a busy client leaves one row per second.
    """
    request = F.struct("ts_s", "file_name", "line_no", "url")
    seconds = with_seconds(requests).groupBy("ip", "ts_s").agg(
        F.count(F.lit(1)).alias("requests"), F.min(request).alias("entry"), F.max(request).alias("exit"),
        F.min("url").alias("low"), F.max("url").alias("high"),
    )
    return _summed(with_pieces(seconds, "ip", "ts_s", SILENCE_S), ["hour", "piece"], "ts_s", "piece_end").drop("hour")


def joined_visits(pieces: DataFrame) -> DataFrame:
    """Site visits from their pieces; ``session`` is the time of a visit's first request."""
    return _summed(with_sessions(pieces, "ip", SILENCE_S), ["session"], "piece_end", "session_end")


def entries_exits_of(requests: DataFrame) -> DataFrame:
    """Per day and URL, visits that begin there, end there, or see nothing else."""
    visits = joined_visits(visit_pieces(requests)).withColumn("day", epoch_day(F.col("session")))
    single = (F.col("low") == F.col("high")).cast("int")
    ends = F.inline(F.array(
        F.struct(F.col("entry.url").alias("url"), F.lit(1).alias("entered"), F.lit(0).alias("left"), single.alias("bounced")),
        F.struct(F.col("exit.url").alias("url"), F.lit(0).alias("entered"), F.lit(1).alias("left"), F.lit(0).alias("bounced")),
    ))
    return visits.select("day", ends).groupBy("day", "url").agg(
        F.sum("entered").alias("entries"), F.sum("left").alias("exits"), F.sum("bounced").alias("bounces")
    )


def page_entries_exits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where site visits begin and end, from the GET requests of pages in the access log."""
    return entries_exits_of(page_requests_of(requests_of(spark, base_dir)))


def bought_after_viewing_of(behavior: DataFrame, n: int = 5) -> DataFrame:
    """For each item, the ``n`` other items that most shoppers buy within a day of viewing it.

    A day's views of an item are known by the first and the last one.  A buy
    follows a view within a day if the first view of the same day isn't after
    it, or if the last view of the day before isn't more than a day earlier.
    So views and buys meet by shopper and day, each item once, however often
    the shopper looks at it.
    """
    def daily(rows: DataFrame, item: str, first: str, last: str) -> DataFrame:
        return rows.groupBy("user_id", floor_div(F.col("ts_s"), DAY_S).alias("day"), F.col("item_id").alias(item)).agg(
            F.min("ts_s").alias(first), F.max("ts_s").alias(last)
        )

    bought = behavior.where(is_behavior("behavior", "buy") & F.col("item_id").isNotNull() & is_instant(F.col("ts_s")))
    buys = daily(bought, "bought_item_id", "first_buy", "last_buy")
    views = daily(item_views(behavior), "item_id", "first_view", "last_view")
    # Each view is offered to the buys of its own day and of the next one.
    offered = views.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("day", F.col("day") + F.col("later"))
    in_time = F.when(F.col("later") == 0, F.col("first_view") <= F.col("last_buy")).otherwise(
        F.col("first_buy") - F.col("last_view") <= DAY_S
    )
    links = offered.join(buys, ["user_id", "day"]).where(in_time & (F.col("item_id") != F.col("bought_item_id")))
    buyers = links.select("user_id", "item_id", "bought_item_id").distinct().groupBy("item_id", "bought_item_id").agg(
        F.count(F.lit(1)).alias("buyers")
    )
    ranked = top_n_by_count(buyers, ["item_id"], "bought_item_id", n, count_col="buyers")
    return ranked.select("item_id", "bought_item_id", "buyers", "row_num")


def bought_after_viewing(spark: SparkSession, base_dir: str) -> DataFrame:
    """What shoppers buy within a day of viewing an item, as recommendations for its page."""
    return bought_after_viewing_of(read_table(spark, base_dir, "user_behavior"))
