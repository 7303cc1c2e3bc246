"""Hourly spikes against the previous 24 hours, on hand-built rows."""

from __future__ import annotations

import pytest

from tests.helpers import behavior_rows
from trendlens.plans import movement

T0 = 1772323200  # an hour boundary


def spike_rows():
    rows = []
    # item 7: 1 view per hour for 30 hours, 2 views in even hours from hour 10
    for h in range(30):
        n = 2 if (h >= 10 and h % 2 == 0) else 1
        rows += [(1, 7, 1, "pv", T0 + h * 3600 + 60)] * n
    rows += [(2, 7, 1, "pv", T0 + 30 * 3600 + 5)] * 25  # the spike
    rows += [(3, 8, 1, "pv", T0 + 30 * 3600 + 9)] * 40  # no history: std is 0
    rows += [(4, 7, 1, "buy", T0 + 30 * 3600)] * 50  # not views
    return rows


def test_spike_is_flagged_with_population_statistics(spark, tmp_folder, monkeypatch):
    df = behavior_rows(spark, spike_rows())
    monkeypatch.setattr(movement, "read_table", lambda *_: df)
    got = movement.trending_items_zscore(spark, "unused").collect()
    assert [(r.item_id, int(r.hour_start.timestamp())) for r in got] == [(7, T0 + 30 * 3600)]
    baseline = [2 if (h >= 10 and h % 2 == 0) else 1 for h in range(6, 30)]
    mean = sum(baseline) / 24
    std = (sum((b - mean) ** 2 for b in baseline) / 24) ** 0.5
    r = got[0]
    assert r.cnt == 25
    assert r.mean_prev == pytest.approx(mean)
    assert r.std_prev == pytest.approx(std)
    assert r.z == pytest.approx((25 - mean) / std)
