"""Storing invalid input rows beside the results, so that no line of an input is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchwise.session import fresh_path


def set_aside(rejects: DataFrame, path: str | None = None) -> str:
    """Write ``rejects`` as a Parquet table to ``path`` (a fresh folder under the session's shared
    folder when none is given) and return the path. An existing path fails the write."""
    path = path or fresh_path(rejects.sparkSession, "rejects")
    rejects.write.mode("errorifexists").parquet(path)
    return path
