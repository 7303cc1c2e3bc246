"""Lateness reports and numbering give the same rows however the work is split."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from trendlens.operators.ranking import number_all_within, number_within


def test_a_group_over_many_ranges_is_numbered_without_gaps(spark):
    # One group holds nearly all rows; counts tie often.
    rows = spark.range(5000).select(
        F.when(F.col("id") < 10, 1).otherwise(2).alias("g"), "id", (F.col("id") % 7).alias("cnt")
    )
    order = [F.col("cnt").desc(), F.col("id").asc()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_all_within(rows, ["g"], order).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(number_within(rows, ["g"], order), numbered)
