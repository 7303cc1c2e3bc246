"""Small helpers for building inputs and comparing results."""

from __future__ import annotations

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from trendlens.sources.schemas import USER_BEHAVIOR


def behavior_rows(spark, rows):
    """user_behavior rows from (user, item, category, behavior, ts_s[, file_no]) tuples."""
    full = [tuple(r) + (0,) * (6 - len(r)) for r in rows]
    return spark.createDataFrame(full, USER_BEHAVIOR)


def lines_frame(spark, file_name: str, lines: list[str]):
    return spark.createDataFrame(
        [(file_name, i + 1, line) for i, line in enumerate(lines)],
        "file_name string, line_no int, line string",
    )


def normalize(pdf: pd.DataFrame) -> pd.DataFrame:
    """Order-free, type-tolerant form of a result for comparison."""
    out = pdf.copy()
    for c in out.columns:
        col = out[c]
        if str(col.dtype).startswith("datetime"):
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = pd.to_datetime(col).astype("datetime64[us]").astype(str)
        elif pd.api.types.is_numeric_dtype(col) and not pd.api.types.is_bool_dtype(col):
            num = pd.to_numeric(col)
            if num.dropna().map(lambda x: float(x).is_integer()).all():
                out[c] = num.astype("Int64").astype(str)
            else:
                out[c] = num.round(9).astype(str)
        else:
            out[c] = col.astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(actual: DataFrame | pd.DataFrame, expected: pd.DataFrame) -> None:
    a = actual.toPandas() if isinstance(actual, DataFrame) else actual
    assert sorted(a.columns) == sorted(expected.columns), (list(a.columns), list(expected.columns))
    a = normalize(a[list(expected.columns)])
    e = normalize(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    diff = (a.values != e.values).any(axis=1)
    assert not diff.any(), f"first differing rows:\n{a[diff].head()}\n{e[diff].head()}"


def duckdb_answer(sql: str, base_dir: str, tables=("user_behavior", "behavior_log", "access_log")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()
