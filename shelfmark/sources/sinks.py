"""Writing results: saved report tables and rewritten base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame, path: str) -> None:
    """Save a result as a new table, failing if one already exists there."""
    df.write.mode("errorifexists").parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a new version of a table to a fresh location.

    Spark cannot overwrite a table it is reading in the same plan, so changed
    tables are written to a new path and the caller switches to it.
    """
    df.write.mode("errorifexists").parquet(path)
