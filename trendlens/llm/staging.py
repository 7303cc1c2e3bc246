"""Where the text operators keep results that later steps read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trendlens.session import shared_folder


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's shared folder.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before, and every reader sees the same rows.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()
