"""Text reports of a per-window ranking, one multi-line string per window.

Only the ranked rows (at most N per window) are gathered per window, so the
collected list is bounded by N.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.timecols import format_instant

ITEM_REPORT_RULE = "=" * 36  # separator that opens each item report
PAGE_REPORT_RULE = "=" * 38  # separator that opens each page report


def _assemble(ranked: DataFrame, header: Column, entry: Column, end_col: str) -> DataFrame:
    entries = ranked.groupBy(end_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col("row_num"), entry.alias("text")))).alias("_e"),
        F.first(header).alias("_h"),
    )
    body = F.array_join(F.transform(F.col("_e"), lambda e: e["text"]), "")
    return entries.select(end_col, F.concat(F.col("_h"), body).alias("report"))


def item_reports(ranked: DataFrame, zone: str = "UTC", end_col: str = "window_end") -> DataFrame:
    """Reports of item rankings (window_end, item_id, cnt, row_num).

    36 '=' and a newline, then per rank ``windowEnd=<end>, itemId=<id>,
    count=<n>`` and a newline, with the end as ``yyyy-MM-dd HH:mm:ss.S``.
    """
    end_text = format_instant(F.col(end_col), zone)
    entry = F.concat(
        F.lit("windowEnd="), end_text,
        F.lit(", itemId="), F.col("item_id").cast("string"),
        F.lit(", count="), F.col("cnt").cast("string"),
        F.lit("\n"),
    )
    return _assemble(ranked, F.lit(ITEM_REPORT_RULE + "\n"), entry, end_col)


def page_reports(ranked: DataFrame, zone: str = "UTC", end_col: str = "window_end") -> DataFrame:
    """Reports of page rankings (window_end, url, cnt, row_num).

    38 '=' and a newline, ``windowEnd = <end>`` and a newline, then per rank
    ``url = <url>`` and ``count = <n>``, each on its own line.
    """
    end_text = format_instant(F.col(end_col), zone)
    header = F.concat(F.lit(PAGE_REPORT_RULE + "\nwindowEnd = "), end_text, F.lit("\n"))
    entry = F.concat(
        F.lit("url = "), F.col("url"), F.lit("\n"),
        F.lit("count = "), F.col("cnt").cast("string"), F.lit("\n"),
    )
    return _assemble(ranked, header, entry, end_col)


def write_reports(reports: DataFrame, folder: str) -> None:
    """Write reports as text files, so the files read exactly as printed.

    Each report ends in a newline; that newline becomes the record separator,
    so the concatenated file content equals the reports one after another.
    """
    text = F.col("report")
    body = F.when(text.endswith("\n"), text.substr(F.lit(1), F.length(text) - F.lit(1))).otherwise(text)
    reports.sortWithinPartitions("window_end").select(body.alias("value")).write.mode(
        "overwrite"
    ).text(folder)
