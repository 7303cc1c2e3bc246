"""The learned forecasts meet their quality bars on held-out data."""

from __future__ import annotations

import duckdb
import pandas as pd

from trendlens.plans.learning import buy_propensity, item_view_forecast


def test_forecast_beats_the_flat_daily_mean(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = item_view_forecast(spark, base).toPandas()
    con = duckdb.connect()
    truth = con.execute(f"""
        WITH v AS (SELECT item_id, ts_s FROM read_parquet('{base}/user_behavior.parquet')
                   WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_s IS NOT NULL),
        items AS (SELECT item_id, count(*) / 24.0 AS mean_prev FROM v
                  WHERE ts_s >= 1772841600 AND ts_s < 1772928000 GROUP BY item_id),
        hours AS (SELECT 1772928000 + 3600 * h AS hs FROM range(24) t(h)),
        actual AS (SELECT item_id, ts_s // 3600 * 3600 AS hs, count(*) AS cnt FROM v
                   WHERE ts_s >= 1772928000 AND ts_s < 1773014400 GROUP BY ALL)
        SELECT i.item_id, h.hs, i.mean_prev, coalesce(a.cnt, 0) AS actual
        FROM items i, hours h LEFT JOIN actual a ON a.item_id = i.item_id AND a.hs = h.hs
    """).df()
    got["hs"] = pd.to_datetime(got["hour_start"]).astype("int64") // 10**9
    merged = truth.merge(got, on=["item_id", "hs"], how="left")
    assert len(got) == len(truth) and merged["predicted"].notna().all()
    model = (merged["predicted"] - merged["actual"]).abs().mean()
    baseline = (merged["mean_prev"] - merged["actual"]).abs().mean()
    assert model <= baseline
    # A forecast, not zeros: about as many views as the day has, different by item and hour.
    assert 0.7 < merged["predicted"].sum() / merged["actual"].sum() < 1.4
    assert merged["predicted"].nunique() > 100


def auc(labels, scores) -> float:
    ranks = pd.Series(scores).rank(method="average")
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_buy_propensity_ranks_buyers_first(spark, data_root):
    base = f"{data_root}/sf0.01"
    scored = buy_propensity(spark, base).toPandas()
    con = duckdb.connect()
    labels = con.execute(f"""
        WITH r AS (SELECT * FROM read_parquet('{base}/user_behavior.parquet')
                   WHERE item_id IS NOT NULL AND ts_s IS NOT NULL),
        s AS (SELECT user_id, item_id, min(ts_s) AS start FROM r
              WHERE behavior IN ('pv', 'cart', 'fav') GROUP BY ALL)
        SELECT s.user_id, s.item_id,
               max(CASE WHEN r.behavior = 'buy' AND r.ts_s BETWEEN s.start AND s.start + 86400 THEN 1 ELSE 0 END) AS label
        FROM s JOIN r USING (user_id, item_id)
        WHERE s.start >= 1772841600 AND s.start < 1772928000
        GROUP BY ALL
    """).df()
    merged = labels.merge(scored, on=["user_id", "item_id"], how="left")
    assert len(scored) == len(labels) and merged["score"].notna().all()
    assert merged["score"].between(0, 1).all()
    assert auc(merged["label"].to_numpy(), merged["score"].to_numpy()) >= 0.7
