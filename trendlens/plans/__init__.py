"""The named jobs.  Each is a function of ``(spark, base_dir)`` returning a DataFrame.

``base_dir`` is the folder holding the shop's Parquet tables
(``user_behavior.parquet``, ``behavior_log.parquet``, ``access_log.parquet``).
Jobs that write take their output folders from the session's shared
checkpoint root.
"""
from pathlib import Path

_HERE = Path(__file__).parent


def check_sql(name: str) -> str:
    """DuckDB SQL that states what job ``name`` returns, over its input tables.

    Shared parsing steps are written once (``_*.sql`` fragments) and spliced in
    where a statement names them as ``{fragment}``.
    """
    text = (_HERE / "sql" / f"{name}.sql").read_text()
    fragments = {
        "{" + frag.stem[1:] + "}": frag.read_text().strip().rstrip(";")
        for frag in (_HERE / "sql").glob("_*.sql")
    }
    changed = True
    while changed:
        changed = False
        for key, body in fragments.items():
            if key in text:
                text = text.replace(key, body)
                changed = True
    return text


def checked_queries() -> list[str]:
    """Names of jobs that have DuckDB check SQL."""
    return sorted(p.stem for p in (_HERE / "sql").glob("*.sql") if not p.stem.startswith("_"))
