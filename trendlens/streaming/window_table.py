"""A result table of rankings that is replaced window by window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.operators.windows import floor_div
from trendlens.sources.blocks import names_in

# Window ends stored together: an hour.
BLOCK_S = 3600


def replace_windows(rankings: DataFrame, table: str, staging: str) -> None:
    """Put the rankings of some windows in place of what ``table`` holds for them.

    A ranking is replaced as a whole, so ranks that it no longer has are gone.
    So are rankings between the first and the last new window that don't come
    again: windows close in order, so those have no rows any more.

    The table is stored by hour.  An hour's new content is first written to
    ``staging``, a folder of its own for each call, and only then put in
    place.  A call that was interrupted is repeated with the same folder: it
    finds the complete content there, whatever state the table was left in.
    """
    spark = rankings.sparkSession
    hours = {int(x.removeprefix("block=")) for x in names_in(spark, table) if x.startswith("block=")}
    schema = T.StructType([*rankings.schema.fields, T.StructField("block", T.LongType())])
    if "_SUCCESS" not in names_in(spark, staging):
        ranked = rankings.withColumn("block", floor_div(F.unix_seconds("window_end"), BLOCK_S)).persist()
        new = ranked
        first, last, touched = new.agg(F.min("window_end"), F.max("window_end"), F.collect_set("block")).first()
        held = [f"{table}/block={x}" for x in sorted(hours & set(touched))]
        if held:
            old = spark.read.schema(schema).option("basePath", table).parquet(*held)
            new = new.unionByName(old.where(~F.col("window_end").between(F.lit(first), F.lit(last))))
        new.repartition("block").write.mode("overwrite").partitionBy("block").parquet(staging)
        ranked.unpersist()
    content = spark.read.schema(schema).parquet(staging)
    writer = content.repartition("block").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("block").parquet(table)
    staged = {int(x.removeprefix("block=")) for x in names_in(spark, staging) if x.startswith("block=")}
    for hour in sorted(x for x in hours - staged if min(staged) < x < max(staged)):
        content.drop("block").limit(0).write.mode("overwrite").parquet(f"{table}/block={hour}")


def read_windows(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The table's rows; none before the first window was written."""
    if not names_in(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(schema.names)
