"""Newest row per key.

Implemented as a grouped `max` over a struct whose fields are the ordering
columns followed by the payload.  Struct comparison is field by field with
NULL lowest, so the greatest struct is the newest row with the documented
tie-breaks.  Being an aggregate, it combines map-side before the shuffle, so
a key that holds a large share of the rows does not overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct `keys` (NULL is a group): the greatest by `order`.

    `order` lists the comparison columns, most significant first; every other
    column of `df` is carried as payload and breaks remaining ties in its
    column order.  Output columns keep the input order.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_newest"))
    return best.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in order + rest]).select(*df.columns)


def newest_in_groups(df: DataFrame, keys: Sequence[str], group: str, order: Sequence[str]) -> DataFrame:
    """One row per distinct `keys` and `group`, the greatest by `order`, as `newest_per_key` gives them.

    Rows are dealt out by `keys` before they are sorted, as sorting the large
    tasks that read a batch spills.  They come out in order of `keys` and
    `group`, so later steps by `keys` neither shuffle nor sort them again.
    """
    rest = [c for c in df.columns if c not in (*keys, group, *order)]
    in_order = Window.partitionBy(*keys).orderBy(group, *order, *rest)
    following = F.lead(F.struct(group)).over(in_order)
    last = following.isNull() | ~following[group].eqNullSafe(F.col(group))
    return df.withColumn("_last", last).filter("_last").drop("_last")
