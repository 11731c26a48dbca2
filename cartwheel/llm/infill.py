"""Fill-in-the-middle training texts: a span moves to the end, so that a model learns to fill gaps.

A text is cut into units, runs of bytes up to and including a delimiter.  A
Fenwick tree over blocks of `BLOCK` bytes holds how many units end and how many code points
start in each block.  A descent by halving steps finds the block of a cut, and
only that block is searched for the exact place.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import text_slices

BLOCK = 4096
SENTINELS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


class UnitTree:
    """Places of the units of one text, by their number."""

    def __init__(self, data: np.ndarray, delimiter: int):
        self.data, self.delimiter = data, delimiter
        starts = np.arange(0, len(data), BLOCK)
        counts = np.zeros((len(starts) + 1, 2), np.int64)
        if len(data):
            counts[1:, 0] = np.add.reduceat(data == delimiter, starts, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat((data & 0xC0) != 0x80, starts, dtype=np.int64)
            counts[-1, 0] += data[-1] != delimiter  # the rest after the last delimiter is a unit too
        sums = counts.cumsum(0)
        node = np.arange(len(counts))
        self.tree = (sums - sums[node - (node & -node)]).tolist()
        self.units = int(sums[-1, 0])

    def cut(self, units: int) -> tuple[int, int]:
        """Byte offset and number of code points after the first `units` units."""
        if units == 0:
            return 0, 0
        block, chars, step = 0, 0, 1 << (len(self.tree) - 1).bit_length()
        while step:
            ahead = block + step
            if ahead < len(self.tree) and self.tree[ahead][0] < units:
                block = ahead
                units -= self.tree[ahead][0]
                chars += self.tree[ahead][1]
            step >>= 1
        part = self.data[block * BLOCK:(block + 1) * BLOCK]
        ends = np.flatnonzero(part == self.delimiter)
        size = int(ends[units - 1]) + 1 if units <= len(ends) else len(part)
        return block * BLOCK + size, chars + int(np.count_nonzero((part[:size] & 0xC0) != 0x80))


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 0, percent: int = 100,
                   suffix_first_percent: int = 50, delimiter: str = "\n",
                   sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """`doc_id`, `n_units`, `form`, `prefix_chars`, `middle_chars` and `output` of every document.

    `output` holds the three parts behind their sentinels (for prefix, suffix and middle): prefix, suffix,
    middle in form `psm`, and suffix, prefix, middle in form `spm`.  `percent` of the
    documents are cut, `suffix_first_percent` of these into `spm`.  `seed` and the id decide all of this, so
    reruns agree and rows that repeat an id are cut by the same draws.  Texts that are empty or null or hold a sentinel stay
    as they are (`plain`), with null counts.  Cuts fall between units, which end with the
    one-byte `delimiter`.  Bytes that are not UTF-8 pass through unchanged.
    """
    if any(len(s) < 2 or s[0] in s[1:] or s[0] != sentinels[0][0] for s in sentinels) or len(set(sentinels)) < 3:
        raise ValueError("sentinels must differ, start with one common character and not repeat it")
    marks = [s.encode() for s in sentinels]
    end_of_unit = delimiter.encode()[0]

    def cut(data: np.ndarray, key: bytes) -> tuple:
        tree, whole = UnitTree(data, end_of_unit), data.tobytes()
        first, second, chosen, order = struct.unpack(">4I", sha256(key).digest()[:16])
        if not whole or chosen % 100 >= percent or any(mark in whole for mark in marks):
            return tree.units, PLAIN, None, None, whole
        low, high = sorted((first % (tree.units + 1), second % (tree.units + 1)))
        (a, before), (b, upto) = tree.cut(low), tree.cut(high)
        parts = [marks[0] + whole[:a], marks[1] + whole[b:], marks[2] + whole[a:b]]
        form = SUFFIX_FIRST if order % 100 < suffix_first_percent else PREFIX_FIRST
        if form == SUFFIX_FIRST:
            parts[:2] = parts[1::-1]
        return tree.units, form, before, upto - before, b"".join(parts)

    def rows(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).to_pylist()
            for first, end, data, bounds in text_slices(batch.column(2)):
                made = [cut(data[a:b], f"{seed}:{key}".encode())
                        for key, a, b in zip(keys[first:end], bounds, bounds[1:], strict=False)]
                units, form, before, middle, output = zip(*made, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(units, pa.int64()), pa.array(form, pa.string()),
                     pa.array(before, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary())],
                    ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("key"),
                         F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(rows, f"doc_id {kind}, n_units long, form string, prefix_chars long, middle_chars long, "
                                   "output binary").withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The text that `fill_in_middle` was given."""
    before, after, middle = sentinels

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    parts = F.when(form == PREFIX_FIRST, F.concat(between(before, after), between(middle, before), between(after, middle)))
    return parts.when(form == SUFFIX_FIRST, F.concat(between(before, middle), between(middle, after), between(after, before))
                      ).otherwise(output)
