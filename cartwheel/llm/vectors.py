"""Embedding columns as matrices, and pivots chosen from them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 1 << 14


def rows_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the vectors without null or non-finite components, and these vectors as doubles.

    Shorter vectors are filled up with zeros, which changes no inner product.
    """
    sizes = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(column)), sizes)
    bad = np.bincount(row[~np.isfinite(flat)], minlength=len(column)) > 0
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    good = np.flatnonzero(~bad & column.is_valid().to_numpy(zero_copy_only=False))
    return good, out[good]


def pack(matrix: np.ndarray) -> pa.Array:
    """A binary column with the numbers of each row."""
    matrix = np.ascontiguousarray(matrix)
    width = matrix.shape[1] * matrix.itemsize
    return pa.array([matrix[i].tobytes() for i in range(len(matrix))], pa.binary()) if width else pa.array([b""] * len(matrix), pa.binary())


def unpack(column: pa.ChunkedArray | pa.Array, dtype=np.float64) -> np.ndarray:
    """The matrix of a column made by `pack`; rows are filled up with zeros to the longest."""
    rows = column.to_pylist()
    width = max((len(r) for r in rows), default=0)
    return np.frombuffer(b"".join(r.ljust(width, b"\0") for r in rows), dtype).reshape(len(rows), width // np.dtype(dtype).itemsize)


def pivots(vectors: DataFrame, number: int, dtype=np.float64, apart: float = 0.6) -> np.ndarray:
    """At most `number` vectors of a sample of `SAMPLE` rows, no two of them with a cosine above `apart`.

    The sample is chosen by a hash of the ids, so reruns agree.  Keeping the
    pivots apart leaves a dense group of vectors with one pivot.
    """
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(min(SAMPLE, 4 * number)).select("vector").toArrow()
    found = unpack(sample["vector"], dtype)
    unit = found / np.maximum(np.linalg.norm(found.astype(np.float64), axis=1), 1e-300)[:, None]
    kept: list[int] = []
    for i in range(len(unit)):
        if len(kept) == number:
            break
        if not kept or (unit[kept] @ unit[i]).max() <= apart:
            kept.append(i)
    return found[np.array(kept, np.int64)]


def fitted(matrix: np.ndarray, width: int) -> np.ndarray:
    """`matrix` with `width` columns: filled up with zeros, or without those beyond."""
    return matrix[:, :width] if matrix.shape[1] >= width else np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def pieces_of(total: int, step: int) -> Iterator[tuple[int, int]]:
    for first in range(0, total, step):
        yield first, min(first + step, total)
