-- DuckDB: typed events of the valid behavior feed lines.
{behavior_events}
