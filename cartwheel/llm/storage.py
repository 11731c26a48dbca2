"""Intermediate tables shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..config import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes `df` to the cluster's shared checkpoint folder and reads it back.

    Later readers share the written copy, and a lost executor costs a re-read
    of files instead of a recomputation.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
