"""Lineage cuts and bounded samples shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.session import work_dir


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once into the shared working folder and read it back.

    The rows survive the loss of any executor, and later steps do not repeat
    the work behind them.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``df``, chosen by a hash of ``key`` (all rows if there are fewer)."""
    share = min(1.0, max_rows / max(1, df.count()))
    if share == 1.0:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
