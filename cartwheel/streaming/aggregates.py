"""Running aggregates maintained by streaming jobs.

An aggregate table is kept as versions `<table>/batch_id=<n>`: batch n
merges its own contribution into version n-1 and writes version n, so a
retried batch recomputes the same version.  Late rows simply add to their
own group whenever they arrive; nothing is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.behaviour import normalized_type
from ..sources import tables
from .validate import CHANGE


def merge_sums(spark: SparkSession, table: str, batch_id: int, delta: DataFrame, keys: Sequence[str],
               ddl: str) -> None:
    """Version `batch_id` of `table` = previous version plus `delta`, summed per key."""
    schema = StructType.fromDDL(ddl)
    versions = [n for n in tables.child_numbers(spark, table, "batch_id") if n < batch_id]
    previous = (spark.read.schema(schema).parquet(f"{table}/batch_id={versions[-1]}") if versions
                else tables.empty(spark, schema))
    measures = [c for c in schema.fieldNames() if c not in keys]
    combined = previous.unionByName(delta.select(*schema.fieldNames())).groupBy(*keys).agg(
        *[F.sum(c).cast(schema[c].dataType).alias(c) for c in measures])
    there = reduce(or_, [F.col(c) != 0 for c in measures])  # a group that lost all its rows goes
    tables.write_batch(combined.filter(there).select(*schema.fieldNames()), table, batch_id)


def latest(spark: SparkSession, table: str, ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    versions = tables.child_numbers(spark, table, "batch_id")
    if not versions:
        return tables.empty(spark, schema)
    return spark.read.schema(schema).parquet(f"{table}/batch_id={versions[-1]}")


DAILY_REVENUE = "order_date date, revenue decimal(38,2), orders bigint"
HOURLY_COUNTS = "window_start timestamp_ntz, activity_type string, events bigint"


def daily_revenue_delta(changed_orders: DataFrame) -> DataFrame:
    """Changes of each day's revenue and orders from the changes of the validated orders."""
    return changed_orders.groupBy("order_date").agg(
        F.sum(F.col("total_amount") * F.col(CHANGE)).cast("decimal(38,2)").alias("revenue"), F.sum(CHANGE).alias("orders"))


def hourly_counts_delta(changed_activity: DataFrame) -> DataFrame:
    """Changes of each hour's events from the changes of the validated activity."""
    return changed_activity.groupBy(
        F.date_trunc("hour", F.col("activity_time")).cast("timestamp_ntz").alias("window_start"),
        normalized_type().alias("activity_type"),
    ).agg(F.sum(CHANGE).alias("events"))
