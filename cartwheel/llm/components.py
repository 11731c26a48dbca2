"""Connected components of a large sparse graph, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(id, component) of every node with an edge to another; a component is its smallest id.

    Each round points every edge at the smallest known neighbour of its lower
    end, then hangs all lower neighbours of a node on the smallest of them.
    Long chains shrink to stars in a number of rounds that grows with the
    logarithm of their length.  Edges may repeat, loop or come in either
    direction; an empty table gives an empty result.
    """
    low, high = F.least(left, right), F.greatest(left, right)
    now = stored(edges.select(high.alias("high"), low.alias("low")).filter("high > low").distinct(), "edges")
    while True:
        up = now.groupBy("high").agg(F.min("low").alias("up"), F.count(F.lit(1)).alias("n"))
        above = up.select(F.col("high").alias("_high"), F.col("up").alias("_up"))
        most, chained = up.join(above, F.col("up") == F.col("_high"), "left").agg(F.max("n"), F.count("_high")).first()
        if (most or 1) == 1 and not chained:
            return up.select(F.col("high").alias("id"), F.col("up").alias("component")).unionByName(
                up.select(F.col("up").alias("id"), F.col("up").alias("component")).distinct())
        lifted = now.join(above, F.col("low") == F.col("_high"), "left").select(
            "high", F.coalesce("_up", "low").alias("low"))
        least = lifted.groupBy("high").agg(F.min("low").alias("least"))
        hung = lifted.join(least, "high").filter(F.col("low") > F.col("least")).select(F.col("low").alias("high"), "least")
        now = stored(least.unionByName(hung).toDF("high", "low").distinct(), "edges")
