"""Ruling out rare keys changes no ranking."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import behavior_rows
from trendlens.operators.pruning import PRUNE, pruned_panes, top_n_windows
from trendlens.operators.ranking import top_n_by_count
from trendlens.operators.windows import ITEM_HOUR, SlidingWindow, distinct_stretches, sliding_counts, sliding_distinct_counts
from trendlens.plans.analytics import hot_items_multi_scale
from trendlens.plans.items import hot_items, hot_items_of
from trendlens.plans.pages import hot_ips, hot_pages


def same_rows(one, other):
    return one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", [hot_items, hot_pages])
def test_the_setting_changes_no_row(spark, data_root, scale, job):
    plain = job(spark, f"{data_root}/{scale}")
    spark.conf.set(PRUNE, "true")
    try:
        pruned = job(spark, f"{data_root}/{scale}")
    finally:
        spark.conf.unset(PRUNE)
    assert same_rows(plain, pruned)


@pytest.mark.parametrize("window", [SlidingWindow(60, 10), SlidingWindow(30, 30)])
def test_ties_quiet_spells_and_changing_favourites(spark, window):
    pick = random.Random(4)
    rows = [(f"k{min(int(pick.expovariate(0.3)) + t // 900, 40)}", t) for t in range(-2000, 4000) if t % 1000 < 700 for _ in range(pick.randrange(3))]
    rows = spark.createDataFrame([*rows, (None, 5), ("k", None)], "key string, t long").where("key is not null")
    plain = top_n_by_count(sliding_counts(rows, ["key"], "t", window), ["window_end"], "key", 3)
    assert same_rows(top_n_windows(rows, "key", "t", window, 3), plain.select("window_end", "key", "cnt", "row_num"))


def test_rare_keys_are_not_spread_over_their_windows(spark):
    popular = [(1, item, 1, "pv", 3600 * 10 + t) for item in range(8) for t in range(0, 20_000, 60)]
    rare = [(1, 1000 + t, 1, "pv", 3600 * 10 + t) for t in range(0, 20_000, 10)]
    views = behavior_rows(spark, popular + rare)
    spread = pruned_panes(views, "item_id", F.col("ts_s"), ITEM_HOUR, 5)
    # Only before the first and after the last full hour of views can a rare item reach the top.
    assert spread.where("item_id >= 1000").count() < 0.4 * 12 * len(rare)
    assert same_rows(top_n_windows(views, "item_id", "ts_s", ITEM_HOUR, 5), hot_items_of(views))


@pytest.mark.parametrize("job", [hot_items, hot_pages, hot_ips])
def test_rare_keys_are_ruled_out_unless_the_session_says_otherwise(spark, data_root, job):
    pruned = job(spark, f"{data_root}/sf0.001")
    spark.conf.set(PRUNE, "false")
    try:
        plain = job(spark, f"{data_root}/sf0.001")
    finally:
        spark.conf.unset(PRUNE)
    joins = [x._jdf.queryExecution().optimizedPlan().toString().count("Join") for x in (plain, pruned)]
    assert joins == [0, 1]
    assert same_rows(plain, pruned)


def test_stretches_add_up_to_the_counts_of_single_windows(spark):
    pick = random.Random(7)
    rows = [(pick.choice("abc"), pick.randrange(-500, 500)) for _ in range(300)]
    window, expected = SlidingWindow(60, 5), {}
    for key, t in rows:
        for end in range(t // 5 + 1, t // 5 + 13):
            expected[key, end * 5] = expected.get((key, end * 5), 0) + 1
    counts = sliding_counts(spark.createDataFrame(rows, "key string, t long"), ["key"], "t", window, method="pane")
    found = counts.select("key", F.unix_seconds("window_end"), "cnt").collect()
    assert len(found) == len(expected) and {(k, e): c for k, e, c in found} == expected


def test_every_window_has_a_visitor_once(spark):
    pick = random.Random(9)
    rows = [(pick.choice("ab"), pick.choice(["x", "y", "z", None]), pick.randrange(-300, 900)) for _ in range(120)]
    window, people, visits = SlidingWindow(60, 5), {}, {}
    for key, who, t in rows:
        for end in range(t // 5 + 1, t // 5 + 13):
            people.setdefault((key, end * 5), set()).update({who} - {None})
            visits[key, end * 5] = visits.get((key, end * 5), 0) + 1
    counts = sliding_distinct_counts(spark.createDataFrame(rows, "key string, who string, t long"), ["key"], "t", "who", window, "people", "visits")
    found = {(r.key, int(r.window_end.timestamp())): (r.people, r.visits) for r in counts.collect()}
    assert found == {k: (len(people[k]), n) for k, n in visits.items()} and counts.count() == len(found)


def test_a_lasting_visitor_is_not_written_out_window_by_window(spark):
    rows = spark.range(0, 12_000, 5).selectExpr("'k' as key", "'x' as who", "id as t")
    found = distinct_stretches(rows, ["key"], F.col("t"), "who", SlidingWindow(600, 5), "people", "visits")
    assert found.where("visits = 120").count() <= 40 and found.agg(F.max("people")).first()[0] == 1


def test_each_scale_rules_out_rare_items(spark, data_root):
    plan = hot_items_multi_scale(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 3
