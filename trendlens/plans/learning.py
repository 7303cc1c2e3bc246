"""Learned forecasts over the behavior events, trained and scored with Spark.

Both models are fitted on distributed aggregates: the training frames are
one row per (item, hour) or per (shopper, item) pair, built with grouping
and joins, never gathered on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.timecols import is_instant
from trendlens.plans.items import item_views
from trendlens.sources.tables import read_table

HOUR = 3600
DAY = 86400
FORECAST_DAY = "2026-03-08"  # the day whose hours are forecast
SCORE_DAY = "2026-03-07"  # the day whose shopper-item pairs are scored


def _epoch(day: str) -> int:
    return int(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp())


# --- hourly view forecast ----------------------------------------------------------

# Factors on an item's level tried on the validation day.
LEVEL_GRID = [0.9, 1.0, 1.1]


def _hourly(views: DataFrame) -> DataFrame:
    return views.groupBy(
        "item_id", F.floor(F.col("ts_s") / F.lit(HOUR)).alias("h")
    ).agg(F.count(F.lit(1)).alias("cnt"))


def _forecast_frame(hourly: DataFrame, day_start: int) -> DataFrame:
    """Per item active in the 24 hours before ``day_start``: level and profile inputs.

    Returns one row per (item, hour of the day) with ``level`` = the item's
    views over the previous 24 hours, ``share`` = the share of all earlier
    views that fell in that hour of day, and ``actual`` = the views in that
    hour (0 when none).
    """
    h0 = day_start // HOUR
    past = hourly.where(F.col("h") < h0)
    level = past.where(F.col("h") >= h0 - 24).groupBy("item_id").agg(F.sum("cnt").alias("level"))
    profile = past.groupBy((F.col("h") % 24).alias("hod")).agg(F.sum("cnt").alias("v"))
    profile = profile.select(
        "hod", (F.col("v") / F.sum("v").over(Window.partitionBy())).alias("share")
    )
    grid = level.select("item_id", "level", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hod"))
    actual = hourly.where((F.col("h") >= h0) & (F.col("h") < h0 + 24)).select(
        "item_id", (F.col("h") - h0).alias("hod"), F.col("cnt").alias("actual")
    )
    return (
        grid.join(F.broadcast(profile), "hod", "left")
        .join(actual, ["item_id", "hod"], "left")
        .select(
            "item_id", "hod", "level",
            F.coalesce("share", F.lit(0.0)).alias("share"),
            F.coalesce("actual", F.lit(0)).alias("actual"),
            F.timestamp_seconds(F.lit(day_start) + F.col("hod") * HOUR).alias("hour_start"),
        )
    )


def _candidates() -> dict[str, F.Column]:
    level, share = F.col("level"), F.col("share")
    out = {"flat": level / F.lit(24.0)}
    for q in LEVEL_GRID:
        out[f"diurnal_{q}"] = F.lit(q) * level * share
    return out


def item_view_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast each recently active item's views in each hour of the last day.

    The model is the item's views over the previous 24 hours spread over the
    hours of the day by the learned hour-of-day profile, times a factor near
    one.  The day before is forecast from the days before it, and the factor
    (or a flat spread) with the smallest squared error wins among those whose
    absolute error is no larger than that of the flat spread.  Most items have
    no view in most hours, so absolute error alone would favour forecasting
    nothing.
    """
    target = _epoch(FORECAST_DAY)
    views = item_views(read_table(spark, base_dir, "user_behavior")).where(F.col("ts_s") < target)
    hourly = _hourly(views)
    validation = _forecast_frame(hourly, target - DAY)
    candidates = _candidates()
    misses = {name: expr - F.col("actual") for name, expr in candidates.items()}
    absolute = [F.coalesce(F.avg(F.abs(miss)), F.lit(0.0)).alias(name) for name, miss in misses.items()]
    squared = [F.coalesce(F.avg(miss * miss), F.lit(0.0)).alias(f"squared_{name}") for name, miss in misses.items()]
    errors = validation.agg(*absolute, *squared).first().asDict()
    allowed = [name for name in candidates if errors[name] <= errors["flat"]]
    best = min(allowed, key=lambda name: (errors[f"squared_{name}"], name))
    frame = _forecast_frame(hourly, target)
    return frame.select("hour_start", "item_id", candidates[best].cast("double").alias("predicted"))


# --- buy propensity --------------------------------------------------------------------

INTENT = ["pv", "cart", "fav"]


def _pairs(behavior: DataFrame) -> DataFrame:
    """Shopper-item pairs with their start, first-hour features and 24-hour buy label."""
    rows = behavior.where(F.col("item_id").isNotNull() & is_instant(F.col("ts_s"))).select(
        "user_id", "item_id", "behavior", "ts_s"
    )
    starts = rows.where(F.col("behavior").isin(INTENT)).groupBy("user_id", "item_id").agg(
        F.min("ts_s").alias("start")
    )
    joined = rows.join(starts, ["user_id", "item_id"])
    since = F.col("ts_s") - F.col("start")
    first_hour = (since >= 0) & (since <= HOUR)
    b = F.col("behavior")
    pairs = joined.groupBy("user_id", "item_id", "start").agg(
        *[F.count(F.when(first_hour & (b == v), 1)).alias(f"n_{v}") for v in INTENT + ["buy"]],
        F.max(F.when((b == "buy") & (since >= 0) & (since <= DAY), 1).otherwise(0)).alias("label"),
        F.max(F.when((since == 0) & (b == "cart"), 1).otherwise(0)).alias("starts_cart"),
        F.max(F.when((since == 0) & (b == "fav"), 1).otherwise(0)).alias("starts_fav"),
    )
    return pairs.withColumn("hod", ((F.col("start") % DAY) / HOUR).cast("int"))


FEATURES = ["n_pv", "n_cart", "n_fav", "n_buy", "starts_cart", "starts_fav", "hod"]


def buy_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the shopper-item pairs that start on the last full day for a buy within 24 hours.

    Features come from the pair's first hour only (views, carts, favorites,
    buys, how it started, hour of day); a logistic regression is trained on
    pairs that start earlier, with their observed 24-hour labels.
    """
    day0 = _epoch(SCORE_DAY)
    pairs = _pairs(read_table(spark, base_dir, "user_behavior")).select(
        "user_id", "item_id", "start", "label",
        *[F.col(c).cast("double").alias(c) for c in FEATURES],
        F.log1p(F.col("n_pv").cast("double")).alias("log_pv"),
    )
    features = FEATURES + ["log_pv"]
    train = pairs.where(F.col("start") < day0)
    score = pairs.where((F.col("start") >= day0) & (F.col("start") < day0 + DAY))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train.withColumn("label", F.col("label").cast("double")))
    scored = model.transform(score)
    return scored.select(
        "user_id", "item_id", vector_to_array("probability")[1].alias("score")
    )
