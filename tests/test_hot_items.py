"""Sliding-window counts and per-window top N on hand-built behavior rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import behavior_rows
from trendlens.operators.windows import ITEM_HOUR, SlidingWindow, sliding_counts
from trendlens.plans.items import hot_items_of, item_views, item_window_counts_of

# A tie at the cut, a view exactly on a window end, case-sensitive filtering
# and a window with fewer than five items.
FIXTURE = [
    (1, 101, 10, "pv", 1511658000),
    (2, 101, 10, "pv", 1511658010),
    (3, 101, 10, "pv", 1511658020),
    (1, 102, 10, "pv", 1511658030),
    (2, 102, 10, "pv", 1511658040),
    (4, 103, 11, "pv", 1511658050),
    (4, 104, 11, "pv", 1511658060),
    (5, 105, 12, "pv", 1511658070),
    (5, 106, 12, "pv", 1511658299),
    (6, 106, 12, "buy", 1511658299),
    (6, 106, 12, "PV", 1511658299),
    (7, 106, 12, "pv", 1511658300),
]


@pytest.fixture()
def fixture_rows(spark):
    return behavior_rows(spark, FIXTURE)


def ranking(df, end_s):
    rows = (
        df.where(F.unix_seconds("window_end") == end_s).orderBy("row_num").collect()
    )
    return [(r.item_id, r.cnt) for r in rows]


def test_counts_and_ranks_of_the_fixture(fixture_rows):
    counts = item_window_counts_of(fixture_rows)
    assert counts.count() == 73
    ranked = hot_items_of(fixture_rows)
    assert ranked.count() == 61
    assert ranking(ranked, 1511658300) == [(101, 3), (102, 2), (103, 1), (104, 1), (105, 1)]
    for end in range(1511658600, 1511661600 + 1, 300):
        assert ranking(ranked, end) == [(101, 3), (102, 2), (106, 2), (103, 1), (104, 1)]
    assert ranking(ranked, 1511661900) == [(106, 1)]


def test_expand_pane_and_tiled_plans_agree(spark, data_root):
    from trendlens.sources.tables import read_table

    views = item_views(read_table(spark, f"{data_root}/sf0.001", "user_behavior"))
    for window in [ITEM_HOUR, SlidingWindow(600, 5), SlidingWindow(300, 60)]:
        expand = sliding_counts(views, ["item_id"], "ts_s", window, method="expand")
        for method in ("pane", "tiled"):
            other = sliding_counts(views, ["item_id"], "ts_s", window, method=method)
            assert other.exceptAll(expand).count() == 0
            assert expand.exceptAll(other).count() == 0


def test_counts_sum_to_views_times_fanout(spark, data_root):
    from trendlens.sources.tables import read_table

    behavior = read_table(spark, f"{data_root}/odd", "user_behavior")
    views = item_views(behavior).count()
    total = item_window_counts_of(behavior).agg(F.sum("cnt")).first()[0]
    assert total == views * ITEM_HOUR.fanout


def test_ranks_are_dense_and_bounded(spark, data_root):
    from trendlens.sources.tables import read_table

    ranked = hot_items_of(read_table(spark, f"{data_root}/odd", "user_behavior"))
    per_window = ranked.groupBy("window_end").agg(
        F.count("*").alias("n"), F.max("row_num").alias("m"), F.min("row_num").alias("lo")
    )
    bad = per_window.where((F.col("n") != F.col("m")) | (F.col("lo") != 1) | (F.col("n") > 5))
    assert bad.count() == 0


def test_result_does_not_depend_on_row_order_or_partitioning(spark, fixture_rows):
    a = hot_items_of(fixture_rows)
    b = hot_items_of(fixture_rows.repartition(7).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ties_break_by_ascending_item(spark):
    rows = behavior_rows(spark, [(1, i, 1, "pv", 1000) for i in (9, 3, 7, 1, 5, 2)])
    top = hot_items_of(rows).where(F.unix_seconds("window_end") == 1200).orderBy("row_num")
    assert [r.item_id for r in top.collect()] == [1, 2, 3, 5, 7]


def test_nulls_and_other_spellings_are_not_views(spark):
    rows = behavior_rows(
        spark,
        [
            (1, None, 1, "pv", 1000),
            (1, 5, 1, "pv", None),
            (1, 5, 1, " pv", 1000),
            (1, 5, 1, "pv ", 1000),
            (1, 5, 1, "ｐｖ", 1000),  # fullwidth pv
            (1, 5, 1, None, 1000),
            (1, 5, 1, "pv", 1000),
        ],
    )
    assert item_views(rows).count() == 1


def test_batch_plan_limits_before_the_shuffle_and_stays_in_the_jvm(spark, fixture_rows):
    plan = hot_items_of(fixture_rows)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
