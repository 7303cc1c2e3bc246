"""Which campaigns pay: clicks on tagged links, and the checkouts that follow them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.timecols import epoch_day
from trendlens.operators.windows import floor_div
from trendlens.plans.pages import page_requests_of, requests_of

# A parameter that names the campaign, with its value; parameters are separated by "&".
CAMPAIGN_PATTERN = r"(?:^|&)(?:utm_source|ref)=([^&]+)"
CHECKOUT_PAGE = "/checkout"
CREDIT_MS = 86_400_000  # a click is credited with the checkouts of one day
HOUR_MS = 3_600_000


def campaign_checkouts_of(requests: DataFrame) -> DataFrame:
    """Clicks per UTC day, campaign and landing page, and the checkouts credited to them.

    A click is a request with a campaign parameter.  A checkout is credited to
    the client's latest click at or before it, if that is at most a day old,
    and counts on the click's day.  Requests of a client are ordered by time,
    file and line.  Only clicks and checkouts are sorted, each hour of a client
    by itself, and an hour hands on nothing but its latest click; so a busy
    client's requests spread over many tasks.
    """
    page = F.substring_index("url", "?", 1)
    campaign = F.regexp_extract(F.substr("url", F.length(page) + 2), CAMPAIGN_PATTERN, 1)
    found = requests.select("ip", "ts_ms", "file_name", "line_no", page.alias("page"), campaign.alias("campaign"))
    click = F.struct("ts_ms", "file_name", "line_no", "campaign", "page")
    found = found.where((F.col("campaign") != "") | (F.col("page") == CHECKOUT_PAGE)).select(
        "ip", "ts_ms", "file_name", "line_no", floor_div(F.col("ts_ms"), HOUR_MS).alias("hour"),
        (F.col("page") == CHECKOUT_PAGE).alias("checkout"), F.when(F.col("campaign") != "", click).alias("click"),
    )
    hours = found.groupBy("ip", "hour").agg(F.max("click").alias("latest"))
    before = Window.partitionBy("ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("ip", "hour", F.max("latest").over(before).alias("earlier"))
    so_far = Window.partitionBy("ip", "hour").orderBy("ts_ms", "file_name", "line_no")
    credited = found.withColumn("latest", F.max("click").over(so_far)).join(hours, ["ip", "hour"]).withColumn(
        "latest", F.coalesce("latest", "earlier")
    )
    in_time = F.col("checkout") & (F.col("ts_ms") - F.col("latest.ts_ms") <= CREDIT_MS)

    def counted(of: str, clicks: int, checkouts: int) -> F.Column:
        return F.struct(F.col(of).alias("of"), F.lit(clicks).alias("clicks"), F.lit(checkouts).alias("checkouts"))

    both = F.array(F.when(F.col("click").isNotNull(), counted("click", 1, 0)), F.when(in_time, counted("latest", 0, 1)))
    rows = credited.select(F.inline(F.array_compact(both)))
    day = epoch_day(F.col("of.ts_ms") / 1000).alias("day")
    return rows.groupBy(day, F.col("of.campaign").alias("campaign"), F.col("of.page").alias("page")).agg(
        F.sum("clicks").alias("clicks"), F.sum("checkouts").alias("checkouts")
    )


def campaign_checkouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and credited checkouts per day, campaign and landing page, from the access log."""
    return campaign_checkouts_of(page_requests_of(requests_of(spark, base_dir)))
