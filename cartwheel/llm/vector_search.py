"""Exact search for the largest inner products with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it; runs of
vectors in this order are annuli around pivots.  By the triangle inequality, the distance
of a query to a pivot bounds its distance to all vectors of an annulus, and so their inner
products.  A query first searches the annulus nearest to it, which gives it a score to beat, and
then only the annuli that can reach that score.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .vectors import fitted, pack, pieces_of, pivots, rows_of, unpack

PIVOTS = 64
ANNULUS, MOST_ANNULI = 4096, 1 << 16
PACK, PACKS_A_TASK = 256, 64
_ANNULI = "block long, pivot int, near double, far double, longest double, width int, n int, ids binary, vectors binary"
_ASKING = "pack long, width int, n int, ids binary, vectors binary, floor binary"
_AIM = pa.schema([("pack", pa.int64()), ("width", pa.int32()), ("n", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()),
                  ("floor", pa.binary()), ("block", pa.int64()), ("slice", pa.int32())])
_HIT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
_LOWEST = np.iinfo(np.int64).min


def _whole(batches, scale: float):
    for batch in batches:
        good, vectors = rows_of(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(good)), batch.column(2).take(pa.array(good)),
                                          pack(np.floor(scale * vectors).astype(np.int64))], ["id", "asks", "vector"])


def _runs(batches, most: int):
    """Packs each run of up to `most` vectors of one pivot into a row."""
    for batch in batches:
        pivot, distance, ids = (batch.column(c).to_numpy() for c in ("pivot", "distance", "id"))
        cuts = np.flatnonzero(np.diff(pivot)) + 1
        for start, end in zip(np.append(0, cuts), np.append(cuts, len(pivot)), strict=True):
            for a, b in pieces_of(end - start, most):
                a, b = start + a, start + b
                vectors = unpack(batch.column("vector").slice(a, b - a), np.int64)
                longest = float(np.linalg.norm(vectors.astype(np.float64), axis=1).max())
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (
                    int(ids[a]), int(pivot[a]), float(distance[a:b].min()), float(distance[a:b].max()), longest, vectors.shape[1], int(b - a),
                    ids[a:b].tobytes(), vectors.tobytes())], ["block", "pivot", "near", "far", "longest", "width", "n", "ids", "vectors"]).cast(
                    pa.schema([("block", pa.int64()), ("pivot", pa.int32()), ("near", pa.float64()), ("far", pa.float64()),
                               ("longest", pa.float64()), ("width", pa.int32()), ("n", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows of `a` with all rows of `b`."""
    width = max(a.shape[1], b.shape[1])
    a, b = fitted(a, width), fitted(b, width)
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if most < 2 ** 53 else a @ b.T


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the `k` highest scores, highest first, ties to the smaller id."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], np.int64).reshape(row["n"], row["width"])


def _floors(asking: pa.Table, annuli: pa.Table, k: int) -> pa.Table:
    """The packs of queries with, for each query, its `k`-th best score in the annulus."""
    ids, vectors = _unpacked(annuli.to_pylist()[0])
    floors = []
    for queries in asking.to_pylist():
        own, asked = _unpacked(queries)
        scores = inner_products(asked, vectors)
        scores[own[:, None] == ids[None, :]] = _LOWEST
        floors.append(np.sort(scores, axis=1)[:, -k].tobytes() if len(ids) >= k else np.full(len(own), _LOWEST).tobytes())
    return asking.set_column(asking.schema.get_field_index("floor"), "floor", pa.array(floors, pa.binary()))


def _search(asking: pa.Table, annuli: pa.Table, k: int) -> pa.Table:
    """The `k` best scores that each query has in the annulus, without those below its floor."""
    ids, vectors = _unpacked(annuli.to_pylist()[0])
    out: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 3]
    for queries in asking.to_pylist():
        own, asked = _unpacked(queries)
        floor = np.frombuffer(queries["floor"], np.int64)
        for query, least, scores in zip(own, floor, inner_products(asked, vectors), strict=True):
            other = np.flatnonzero((ids != query) & (scores >= least))
            top = other[best(scores[other], ids[other], k)]
            out.append((np.full(len(top), query), ids[top], scores[top]))
    return pa.table([np.concatenate(x) for x in zip(*out, strict=True)], ["query_id", "vec_id", "score"])


def top_inner_products(vectors: DataFrame, asks: Column, k: int = 20, scale: float = 64.0, vec_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """`query_id`, `rank`, `vec_id`, `score`: the `k` best other rows for each row where `asks` holds.

    Components x become floor(scale * x), and scores are inner products of
    these integers, which must fit in a long.  Ties go to the smaller id.  A query
    with fewer than `k` other rows gets them all.  Vectors that are null or hold
    null or non-finite components take no part; `vec_id` must be unique and not null.
    The index is fitted on a bounded sample and holds every vector; its annuli number
    `MOST_ANNULI` or so at most, and their outlines are sent to the tasks.
    """
    ids = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    whole = stored(ids.mapInArrow(lambda b: _whole(b, scale), "id long, asks boolean, vector binary"), "vectors")
    centres = pivots(whole, PIVOTS, np.int64).astype(np.float64)

    def keyed(batches):
        for batch in batches:
            found = unpack(batch.column("vector"), np.int64).astype(np.float64)
            width = max(found.shape[1], centres.shape[1])
            apart = np.sqrt(np.maximum((found ** 2).sum(1)[:, None] + (centres ** 2).sum(1)[None, :]
                                       - 2 * fitted(found, width) @ fitted(centres, width).T, 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(apart.argmin(1).astype(np.int32)), pa.array(apart.min(1))],
                                             ["id", "asks", "vector", "pivot", "distance"])

    placed = whole.mapInArrow(keyed, "id long, asks boolean, vector binary, pivot int, distance double")
    order = ["pivot", "distance", "id"]
    size = max(ANNULUS, ceil(whole.count() / MOST_ANNULI))
    annuli = stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(lambda b: _runs(b, size), _ANNULI), "annuli")
    packs = stored(placed.filter("asks").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda b: _runs(b, PACK), _ANNULI), "queries")
    rows = annuli.select("block", "pivot", "near", "far", "longest").toArrow()
    outline = {name: rows[name].to_numpy() for name in rows.column_names}
    slices = max(1, ceil(packs.count() / PACKS_A_TASK))

    def aimed(batches, first: bool):
        """A row for each pack of queries and annulus to search: the nearest one, or all that can reach a query's floor."""
        for batch in batches:
            for queries in batch.to_pylist():
                asked = _unpacked(queries)[1].astype(np.float64)
                width = max(asked.shape[1], centres.shape[1])
                away = np.linalg.norm(fitted(asked, width)[:, None] - fitted(centres, width)[None], axis=2)[:, outline["pivot"]]
                gap = np.maximum(0, np.maximum(outline["near"] - away, away - outline["far"]) - 1e-6 * (1 + away))
                if first:
                    chosen = [int(gap.mean(0).argmin())]
                else:
                    most = ((asked ** 2).sum(1)[:, None] + outline["longest"] ** 2 - gap ** 2) / 2
                    floor = np.frombuffer(queries["floor"], np.int64).astype(np.float64)
                    chosen = np.flatnonzero((most + 1 + 1e-9 * np.abs(most) >= floor[:, None]).any(0))
                aims = [{**queries, "block": int(outline["block"][i]), "slice": queries["pack"] % slices} for i in chosen]
                yield pa.RecordBatch.from_pylist(aims, schema=_AIM)

    def searched(asking: DataFrame, first: bool, search, returns: str) -> DataFrame:
        dealt = annuli.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
        return asking.mapInArrow(lambda b: aimed(b, first), f"{_ASKING}, block long, slice int").groupBy("block", "slice").cogroup(
            dealt.groupBy("block", "slice")).applyInArrow(search, returns)

    asking = packs.select(F.col("block").alias("pack"), "width", "n", "ids", "vectors", F.lit(b"").alias("floor"))
    ready = stored(searched(asking, True, lambda q, a: _floors(q, a, k).select(_AIM.names[:6]) if len(q) else _AIM.empty_table().select(
        _AIM.names[:6]), _ASKING), "floors")
    hits = searched(ready, False, lambda q, a: _search(q, a, k) if len(q) else _HIT.empty_table(), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
