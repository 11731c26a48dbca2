"""Work on all pairs of a group, cut into tiles so that no task holds a large group."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For rows 0..n-1 with links i-j: the smallest row reachable from each."""
    label = np.arange(n)
    while len(i):
        new = label.copy()
        np.minimum.at(new, i, label[j])
        np.minimum.at(new, j, label[i])
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def tile_pairs(rows: DataFrame, group: str, member: str, size: str, tile: int) -> DataFrame:
    """`rows` with `tile`, once for each pair of tiles (`a` <= `b`) of its group that holds the row's tile."""
    tiles = F.ceil(F.col(size) / tile).cast("int")
    own = F.pmod(F.xxhash64(member), tiles).cast("int")
    dealt = rows.withColumn("tile", own).withColumn("_other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    return dealt.withColumns({"a": F.least("tile", "_other"), "b": F.greatest("tile", "_other")}).drop("_other")


def two_tiles(table: pa.Table) -> bool:
    """Whether a group made by `tile_pairs` is for the pairs between two tiles, not for those within one."""
    return table.column("a")[0] != table.column("b")[0]
