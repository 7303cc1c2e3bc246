-- DuckDB: the behavior view's declared columns and event time.
SELECT item_id, category_id, behavior, ts_s, make_timestamp(ts_s * 1000000) AS event_time FROM user_behavior
