"""Joins in which a few keys may hold most rows of one side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000
HOT_ROWS = 1000


def join_to_unique(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join of `rows` to `lookup`, which has one row for each `key`; null keys find nothing.

    The `HOT_KEYS` most frequent keys are dealt over all partitions and their
    `lookup` rows repeated there; every other key has less than a thousandth
    of the rows.  The list of these keys is sent to all tasks.
    """
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= HOT_ROWS)
    hot = F.broadcast(counts.orderBy(F.desc("_n"), key).limit(HOT_KEYS).select(key, F.lit(True).alias("_hot")))
    dealt = rows.withColumn("_row", F.xxhash64(*rows.columns)).join(hot, key, "left").withColumn(
        "_slice", F.when(F.col("_hot"), F.pmod("_row", F.lit(slices))).otherwise(0).cast("int")).drop("_hot", "_row")
    repeated = lookup.join(hot, key, "left").withColumn(
        "_slice", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(slices - 1))).otherwise(F.array(F.lit(0))))).drop("_hot")
    return dealt.join(repeated, [key, "_slice"], "left").drop("_slice")
