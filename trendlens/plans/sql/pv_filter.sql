-- DuckDB: behavior rows whose behavior is exactly 'pv'.
SELECT * FROM user_behavior WHERE behavior = 'pv'
