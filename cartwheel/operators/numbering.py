"""Distributed global numbering and top-k with ties.

`with_row_number` numbers rows 1..n in a total order without funnelling the
data through one partition: rows are range-partitioned on the order and
sorted within partitions, tagged with partition id and local position, and
materialised with a reliable checkpoint so the tags cannot change on
recomputation.  Per-partition counts (one row per partition) give each
partition's offset.

`top_ranks` keeps the rows whose competition rank (1 + number of strictly
better values) is within k, using a distributed top-k to find the cut value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import checkpoint_root


def with_row_number(
    df: DataFrame, order: Sequence[Column], name: str = "row_number", partitions: int | None = None
) -> DataFrame:
    """`df` plus `name`: the 1-based position of each row in `order`.

    `order` must be a total order (end it with a unique key) for the numbers
    to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pid = F.spark_partition_id()
    staged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", pid)
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    tagged = staged.checkpoint(eager=True)
    staged.unpersist()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_pid", "_local", "_offset")
    )


def top_ranks(df: DataFrame, value: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose descending competition rank on `value` is at most `k`.

    NULL values are excluded.  Ties at the cut are all kept, so more than k
    rows can come back.  Only at most k distinct values are ranked in one
    place, whatever the size of `df`.
    """
    present = df.filter(F.col(value).isNotNull())
    cut = present.select(value).orderBy(F.desc(value)).limit(k).agg(F.min(value)).scalar()
    kept = present.filter(F.col(value) >= cut)
    per_value = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_ties"))
    better = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(
        value, (F.coalesce(F.sum("_ties").over(better), F.lit(0)) + 1).cast("int").alias(rank_name)
    )
    return kept.join(F.broadcast(ranks), value)


def materialize(df: DataFrame) -> DataFrame:
    """Writes `df` once to the checkpoint folder and reads it back.

    Used where several consumers read one intermediate result: they then
    share the written copy instead of each recomputing it, and the lineage
    is cut, so a lost executor only costs re-reading files.
    """
    checkpoint_root(df.sparkSession)
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = staged.checkpoint(eager=True)
    staged.unpersist()
    return out


def key_digit(key: Column) -> Column:
    """The first hex digit of a key's MD5; surrogate keys of one load time are ordered by it first."""
    return F.substring(F.md5(key.cast("string")), 1, 1)
