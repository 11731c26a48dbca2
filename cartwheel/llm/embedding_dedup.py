"""Near-duplicate embeddings from quantised tile products with error bounds.

Each vector is at home in the cell of its nearest pivot, and a guest in all cells where a
vector at home may reach the threshold with it; of two cells, one sends its guests to the
other, so each pair meets once.  A tile of a cell is compared with another by
products of 8-bit vectors.  The length of what quantisation cut off bounds the error of a
product, so pairs that can't reach the threshold are dropped for certain, and only the
others are computed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from .components import components
from .storage import stored
from .tiles import smallest_linked
from .vectors import fitted, pack, pieces_of, pivots, rows_of, unpack

THRESHOLD = 0.9
CELL, MOST_CELLS = 4096, 4096
TILE, BLOCK = 4096, 1024


def _usable(batches, dtype):
    for batch in batches:
        good, vectors = rows_of(batch.column(1))
        some = np.linalg.norm(vectors, axis=1) > 0
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(good[some])), pack((vectors[some] + 0.0).astype(dtype))], ["id", "vector"])


def _unit(column, dtype) -> np.ndarray:
    vectors = unpack(column, dtype).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows, their scales, and the length of what each row loses."""
    scale = np.maximum(np.abs(unit).max(1), 1e-300) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def near_pairs(unit: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a `left` and a `right` row of unit vectors whose cosine is `threshold` or more, block by block.

    The two sets of rows are equal or have none in common; each pair comes once.
    """
    small, scale, lost = quantise(unit)
    exact = np.float32 if unit.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    most, within = lost.max(initial=0), np.array_equal(left, right)
    for first, end in pieces_of(len(left), BLOCK):
        rows = left[first:end]
        least = (threshold - lost[rows] - most - lost[rows] * most - 1e-6) / scale[rows]  # 1e-6: rounding in single precision
        for start, stop in pieces_of(len(right), BLOCK):
            if within and stop <= first:
                continue
            others = right[start:stop]
            product = small[rows].astype(exact) @ small[others].T.astype(exact)
            product *= scale[others].astype(exact)
            i, j = np.nonzero(product >= least.astype(exact)[:, None])
            i, j = rows[i], others[j]
            if within:
                i, j = i[i < j], j[i < j]
            keep = np.empty(len(i), bool)
            for k, last in pieces_of(len(i), 1 << 16):
                keep[k:last] = np.einsum("ij,ij->i", unit[i[k:last]], unit[j[k:last]]) >= threshold
            yield i[keep], j[keep]


def _links(table: pa.Table, threshold: float, dtype) -> pa.Table:
    table = table.sort_by("id")
    ids, tile, copies = (table.column(c).to_numpy() for c in ("id", "tile", "copies"))
    left, right = (np.flatnonzero(tile == table.column(c)[0].as_py()) for c in ("a", "b"))
    links, rows, labels = np.zeros(len(ids)), [], []
    for i, j in near_pairs(_unit(table.column("vector"), dtype), left, right, threshold):
        links += np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        label = smallest_linked(len(ids), i, j)
        rows.append(np.flatnonzero(label != np.arange(len(ids))))
        labels.append(label[rows[-1]])
    none = [np.empty(0, np.int64)]
    label = smallest_linked(len(ids), np.concatenate(none + rows), np.concatenate(none + labels))
    found = np.flatnonzero(links)
    return pa.table({"id": ids[found], "other": ids[label[found]], "links": links[found].astype(np.int64)})


def _tile_pairs(cells: DataFrame) -> DataFrame:
    """`cells` once for each pair of tiles (`a` <= `b`) of a cell that holds the row's tile; pairs of two guest tiles are left out."""
    home = F.col("cell") == F.col("home")
    sizes = cells.groupBy("cell").agg(F.ceil(F.count_if(home) / TILE).cast("int").alias("own"),
                                      F.ceil(F.count_if(~home) / TILE).cast("int").alias("guests")).filter("own > 0")
    spot = F.xxhash64("id")
    tile = F.when(home, F.pmod(spot, "own")).otherwise(F.col("own") + F.pmod(spot, "guests")).cast("int")
    last = F.when(home, F.col("own") + F.col("guests")).otherwise(F.col("own")) - 1
    dealt = cells.join(sizes, "cell").withColumn("tile", tile).withColumn("_other", F.explode(F.sequence(F.lit(0), last)))
    return dealt.select("cell", "id", "vector", "copies", "tile", F.least("tile", "_other").alias("a"), F.greatest("tile", "_other").alias("b"))


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", threshold: float = THRESHOLD,
                    cell: int = CELL) -> DataFrame:
    """One row a vector: `vec_id`, `n_links`, `component_id`, `kept`.

    Vectors link when their cosine is `threshold` or more.  `component_id` is
    the smallest id reachable over links, and only that vector is `kept`.
    Vectors that are null, zero or hold null or non-finite components link with
    nothing.  `vec_id` must be unique and not null.  No link is missed.  `cell`
    is the number of vectors for each pivot; it changes the work, not the result.
    """
    ids = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("vector"))
    dtype = np.float32 if ids.schema["vector"].dataType.elementType == FloatType() else np.float64
    usable = stored(ids.mapInArrow(lambda b: _usable(b, dtype), "id long, vector binary"), "vectors")
    classes = usable.groupBy("vector").agg(F.min("id").alias("copy_of"), F.count(F.lit(1)).alias("copies"))
    members = stored(usable.join(classes, "vector").select("id", "copy_of", "copies"), "members")
    leaders = stored(classes.select(F.col("copy_of").alias("id"), "vector", "copies"), "leaders")

    centres = pivots(leaders, min(MOST_CELLS, max(1, ceil(leaders.count() / cell))), dtype).astype(np.float64)
    centres = centres / np.linalg.norm(centres, axis=1)[:, None]
    # Unit vectors that reach the threshold are at most this far apart. If u is at least as close to pivot c as to h, then
    # v (h - c) <= (v - u) (h - c) <= apart * |h - c|: a vector v at home in h that exceeds this has no partner in c.
    apart = sqrt(max(0.0, 2 - 2 * threshold))

    def placed(batches):
        for batch in batches:
            unit = fitted(_unit(batch.column("vector"), dtype), centres.shape[1])
            for first, end in pieces_of(len(unit), BLOCK):
                closeness = unit[first:end] @ centres.T
                home = closeness.argmax(1)
                gap = np.sqrt(np.maximum(0, 2 - 2 * centres[home] @ centres.T))
                near = closeness[np.arange(len(home)), home][:, None] - closeness <= apart * gap + 1e-9
                other, own = np.arange(len(centres))[None, :], home[:, None]
                near &= (other < own) == ((other + own) % 2 == 0)  # true for one direction between two cells
                near[np.arange(len(home)), home] = True
                row, cells = np.nonzero(near)
                lists = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(home) + 1)).astype(np.int32), cells)
                yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns, pa.array(home), lists],
                                                 ["id", "vector", "copies", "home", "cells"])

    cells = leaders.mapInArrow(placed, "id long, vector binary, copies long, home long, cells array<long>").select(
        "id", "vector", "copies", "home", F.explode("cells").alias("cell"))
    links = stored(_tile_pairs(cells).groupBy("cell", "a", "b").applyInArrow(
        lambda t: _links(t, threshold, dtype), "id long, other long, links long"), "links")
    linked = components(links, "id", "other").join(links.groupBy("id").agg(F.sum("links").alias("links")), "id")
    found = members.join(linked.withColumnRenamed("id", "copy_of"), "copy_of", "left").select(
        "id", F.coalesce("component", "copy_of").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    component = F.coalesce("component", "id")
    return ids.select("id").join(found, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))
