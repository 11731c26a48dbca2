"""Landed feed tables: one Parquet table per feed, text fields as landed.

Each row is one record of a landed CSV file, with `source_file` and the
`landed_at` time of that file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schemas import ENTITIES


def feed_path(feeds_dir: str, entity: str) -> str:
    return os.path.join(feeds_dir, f"{ENTITIES[entity].feed}.parquet")


def read_feed(spark: SparkSession, feeds_dir: str, entity: str) -> DataFrame:
    """The landed feed of an entity, columns in landed order."""
    return spark.read.parquet(feed_path(feeds_dir, entity)).select(*ENTITIES[entity].columns, "source_file", "landed_at")
