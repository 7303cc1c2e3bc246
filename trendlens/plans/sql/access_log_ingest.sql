-- DuckDB: typed requests of the valid access-log lines.
{access_requests}
