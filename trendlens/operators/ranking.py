"""Per-group numbering and top N.

``top_n`` is ``row_number() <= n`` over a window partitioned by the group.
Spark plans that as a ``WindowGroupLimit`` on both sides of the shuffle, so
each map task forwards at most ``n`` rows per group: a window with millions of
keys never travels whole to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.sources.tables import stored


def number_within(
    df: DataFrame, group_cols: list[str], order_cols: list[Column], rank_col: str = "row_num"
) -> DataFrame:
    """Number the rows of each group from 1 in the given order, without gaps."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w))


def number_all_within(
    df: DataFrame, group_cols: list[str], order_cols: list[Column], rank_col: str = "row_num"
) -> DataFrame:
    """Like ``number_within``, for groups that may be too large for one task.

    All rows are sorted into ranges by group and order, so a large group
    covers many ranges.  A row's number is its position among the rows of its
    group and range, plus the group's rows in earlier ranges.  The ranges are
    written to the session's shared folder first: both counts must see the
    same ones.  Group columns must not be null.
    """
    by_range = [*group_cols, "_range"]
    ranged = stored(
        df.repartitionByRange(*[F.col(c) for c in group_cols], *order_cols).withColumn(
            "_range", F.spark_partition_id()
        ),
        "numbered-rows",
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*by_range).agg(F.count(F.lit(1)).alias("_n")).select(
        *by_range, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    placed = number_within(ranged, by_range, order_cols, "_place").join(offsets, by_range)
    return placed.select(*df.columns, (F.col("_place") + F.col("_before")).cast("int").alias(rank_col))


def top_n(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    n: int,
    rank_col: str = "row_num",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in the given order, numbered."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return number_within(df, group_cols, order_cols, rank_col).where(F.col(rank_col) <= n)


def top_n_by_count(
    counts: DataFrame,
    group_cols: list[str],
    key: str,
    n: int,
    count_col: str = "cnt",
    rank_col: str = "row_num",
) -> DataFrame:
    """Top ``n`` keys per group by count descending, ties by key ascending."""
    return top_n(counts, group_cols, [F.col(count_col).desc(), F.col(key).asc()], n, rank_col)
