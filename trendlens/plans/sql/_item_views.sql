-- Page views with a known item and time (shared fragment).
SELECT * FROM user_behavior WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_s IS NOT NULL
