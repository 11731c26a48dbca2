"""Similarity join of texts on the Jaccard index of their word n-grams.

1. Texts with the same words in the same order form a class; one stands for all.
2. MinHash bands gather candidates.  Within a bucket, signatures are compared
   piece by piece, and a pair is dropped once the posterior probability that
   its similarity reaches the threshold falls below a tolerance.
3. The surviving pairs are verified exactly on the texts' n-gram sets.

Large buckets and groups are cut into tiles, and every pair of tiles is a task
of its own.  No step emits all pairs of a group: tasks return how many links
each text has and a spanning forest of them.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .storage import stored
from .tiles import smallest_linked, tile_pairs, two_tiles
from .words import mix, shingle_hashes, text_slices, word_hashes

WORDS = 5
THRESHOLD = 0.8
HASHES = 128
BAND_ROWS, BANDS = 5, 25
STEP = 16
TOLERANCE = 1e-6
SKETCH_TILE, TEXT_TILE = 1024, 256


@lru_cache(maxsize=1)
def _hash_factors() -> np.ndarray:
    return mix(np.arange(1, HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def signatures(shingles: np.ndarray, of_text: np.ndarray) -> np.ndarray:
    """MinHash values of each text with shingles, one row a text."""
    low = shingles.astype(np.uint32)
    starts = of_text[:-1]
    out = np.empty((len(starts), HASHES), np.uint32)
    for k, factor in enumerate(_hash_factors()):
        h = low * factor
        out[:, k] = np.minimum.reduceat(h ^ (h >> np.uint32(15)), starts)
    return out


def _sketches(batches, n: int):
    for batch in batches:
        ids = batch.column(0)
        for first, end, data, bounds in text_slices(batch.column(1)):
            words, of_text = word_hashes(data, bounds)
            inked = np.flatnonzero(np.diff(of_text))
            if not len(inked):
                continue
            starts = of_text[inked]
            place = mix((np.arange(len(words)) - np.repeat(starts, np.diff(of_text)[inked])).astype(np.uint64))
            same = [np.add.reduceat(mix(words ^ place), starts), np.add.reduceat(mix(words + place), starts)]
            shingles, of_text = shingle_hashes(words, of_text, n)
            mins = signatures(shingles, np.append(of_text[inked], len(shingles)))
            bands = np.zeros((len(inked), BANDS), np.uint64)
            for row in range(BAND_ROWS):
                bands = mix(bands + mins[:, row:BANDS * BAND_ROWS:BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
            short = np.ascontiguousarray(mins.astype(np.uint16))
            yield pa.RecordBatch.from_arrays([
                ids.slice(first, end - first).take(pa.array(inked)), pa.array(same[0].view(np.int64)),
                pa.array(same[1].view(np.int64)),
                pa.ListArray.from_arrays(np.arange(len(inked) + 1, dtype=np.int32) * BANDS, bands.view(np.int64).ravel()),
                pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * HASHES), len(inked), [None, pa.py_buffer(short)]).cast(
                    pa.binary()),
            ], ["id", "same1", "same2", "bands", "mins"])


@lru_cache(maxsize=4)
def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """For n = STEP, 2 STEP, ... compared values: the fewest matches a pair must have to stay.

    With a uniform prior, the similarity after m matches of n is at least t
    with the probability that n + 1 draws of chance t succeed m times at most.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return tuple(out)


def likely_pairs(mins: np.ndarray, i: np.ndarray, j: np.ndarray, threshold: float = THRESHOLD,
                 tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of signature rows that may still reach the threshold after all values."""
    matches = np.zeros(len(i), np.int32)
    for k, least in enumerate(least_matches(threshold, tolerance)):
        part = mins[:, k * STEP:(k + 1) * STEP]
        matches += (part[i] == part[j]).sum(1, dtype=np.int32)
        stay = matches >= least
        i, j, matches = i[stay], j[stay], matches[stay]
    return i, j


def _pairs(tile: np.ndarray, apart: bool, row: int, to: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs i < j of rows with i in [row, to): all, or those of different tiles."""
    i, j = np.meshgrid(np.arange(row, to), np.arange(len(tile)), indexing="ij")
    keep = (j > i) & (tile[i] != tile[j]) if apart else j > i
    return i[keep], j[keep]


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _compare(table: pa.Table, threshold: float, tolerance: float) -> pa.Table:
    table = table.sort_by("id")
    ids, tile = _column(table, "id"), _column(table, "tile")
    mins = np.frombuffer(b"".join(table.column("mins").to_pylist()), np.uint16).reshape(-1, HASHES)
    found = []
    block = max(1, (1 << 18) // len(ids))
    for row in range(0, len(ids), block):
        found.append(likely_pairs(mins, *_pairs(tile, two_tiles(table), row, min(row + block, len(ids))), threshold, tolerance))
    label = smallest_linked(len(ids), *(np.concatenate(x) for x in zip(*found, strict=True)))
    hung = np.flatnonzero(label != np.arange(len(ids)))
    return pa.table({"id": ids[hung], "other": ids[label[hung]]})


def shared_counts(shingles: np.ndarray, of_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the texts' shingle sets, and the sizes of all their intersections as a matrix."""
    n = len(of_text) - 1
    text = np.repeat(np.arange(n), np.diff(of_text))
    _, column = np.unique(shingles, return_inverse=True)
    cells = np.unique(column * n + text)
    column, text = cells // n, cells % n
    sizes = np.bincount(text, minlength=n)
    several = np.bincount(column) > 1
    keep = several[column]
    column, text = (np.cumsum(several) - 1)[column[keep]], text[keep]
    shared = np.zeros((n, n), np.float64)
    width = 4096
    for start in range(0, int(several.sum()), width):
        first, end = np.searchsorted(column, [start, start + width])
        part = np.zeros((n, width), np.float32)
        part[text[first:end], column[first:end] - start] = 1
        shared += part @ part.T
    return sizes, shared


def _verify(table: pa.Table, n: int, threshold: float) -> pa.Table:
    table = table.sort_by("id").combine_chunks()
    ids, tile, copies = _column(table, "id"), _column(table, "tile"), _column(table, "copies")
    parts = []
    for _, _, data, bounds in text_slices(table.column("text").chunk(0)):
        words, of_text = word_hashes(data, bounds)
        shingles, of_text = shingle_hashes(words, of_text, n)
        parts.append((shingles, np.diff(of_text)))
    shingles, lengths = (np.concatenate(x) for x in zip(*parts, strict=True))
    sizes, shared = shared_counts(shingles, np.concatenate([[0], np.cumsum(lengths)]))
    linked = shared / (sizes[:, None] + sizes[None, :] - shared) >= threshold
    np.fill_diagonal(linked, False)
    if two_tiles(table):
        linked &= tile[:, None] != tile[None, :]
    i, j = np.nonzero(np.triu(linked))
    label = smallest_linked(len(ids), i, j)
    links = linked @ copies
    found = np.flatnonzero(links)
    return pa.table({"id": ids[found], "other": ids[label[found]], "links": links[found].astype(np.int64)})


def ngram_join(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS,
               threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """One row a document: `doc_id`, `class_id`, `n_links`, `copy_of`.

    Documents link when the Jaccard index of their sets of `words`-word runs
    (A-Z folded, split at ASCII white space) is `threshold` or more.  `class_id`
    is the smallest id reachable over links, the document's own if it has none;
    `n_links` counts the documents linked directly; `copy_of` is the smallest id
    with the same words.  A text of fewer words counts as one run.  Null and
    wordless texts link with nothing.  `doc_id` must be unique and not null.

    A pair at the threshold is lost with a chance below 0.01 % in the bands and
    below `tolerance` at each comparison; more similar pairs are safer still.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stored(texts.mapInArrow(
        lambda batches: _sketches(batches, words), "id long, same1 long, same2 long, bands array<long>, mins binary"), "sketches")
    classes = sketches.groupBy("same1", "same2").agg(F.min("id").alias("copy_of"), F.count(F.lit(1)).alias("copies"))
    members = stored(sketches.select("id", "same1", "same2").join(classes, ["same1", "same2"]).select(
        "id", "copy_of", "copies"), "members")
    leaders = members.filter("id = copy_of").select("id", "copies")

    banded = sketches.join(leaders, "id", "left_semi").select("id", F.explode("bands").alias("bucket"))
    met = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("id")).alias("who"))
    buckets = met.filter("size > 1").groupBy("who", "size").agg(F.min("bucket").alias("bucket"))
    rows = banded.join(buckets.select("bucket", "size"), "bucket").join(sketches.select("id", "mins"), "id")
    near = tile_pairs(rows, "bucket", "id", "size", SKETCH_TILE).groupBy("bucket", "a", "b").applyInArrow(
        lambda t: _compare(t, threshold, tolerance), "id long, other long")
    groups = stored(components(near, "id", "other"), "groups")

    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    grouped = groups.join(sizes, "component").join(leaders, "id")
    verified = stored(tile_pairs(grouped.join(texts, "id"), "component", "id", "size", TEXT_TILE).groupBy(
        "component", "a", "b").applyInArrow(lambda t: _verify(t, words, threshold), "id long, other long, links long"), "links")
    links = verified.groupBy("id").agg(F.sum("links").alias("links"))
    linked = components(verified, "id", "other").join(links, "id").withColumnRenamed("id", "copy_of")

    found = members.join(linked, "copy_of", "left").select(
        F.col("id"), F.coalesce("component", "copy_of").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "copy_of")
    return texts.select("id").join(found, "id", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("copy_of", "id").alias("copy_of"))
