"""Streaming ingest: newly landed files appended to the raw table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.raw_load import convert, quarantine, raw_table
from ..sources import tables
from .common import drain, landed_stream


def stream_ingest(spark: SparkSession, landing: str, entity: str, raw_target: str, quarantine_target: str,
                  checkpoint: str, max_files: int | None = None) -> int:
    """Appends each new landed file's convertible rows to `raw_target`.

    Unconvertible rows go to `quarantine_target`.  Each micro-batch writes
    its own batch folder, so a retried batch rewrites rather than repeats,
    and the checkpoint keeps a restart from reading a file twice.
    Returns the number of landed rows processed.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        converted = convert(batch, entity)
        tables.write_batch(raw_table(converted, entity), raw_target, batch_id)
        tables.write_batch(quarantine(converted, entity), quarantine_target, batch_id)

    return drain(landed_stream(spark, landing, entity, max_files), per_batch, checkpoint)
