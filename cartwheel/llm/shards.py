"""Token sequences in training order, as binary shards with a fixed stride.

Token ids are the UTF-8 bytes of a text, so the number of sequences is known
before a text is read again.  A keyed Feistel permutation gives the i-th sequence
of the table its slot in training order: it permutes a power of four of numbers, and a
number beyond the last sequence walks on until it is within.  Shard s holds
slots s * n to (s + 1) * n - 1, one record after the other, so a reader can
resume at any slot by one seek.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .words import mix, text_slices

TOKENS = 512
SHARD_RECORDS = 1 << 15
_ROUNDS = 4


def permuted(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0 .. total - 1 sends each number."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & low
        for turn in range(_ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key * _ROUNDS + turn) * 0x9E3779B97F4A7C15 % (1 << 64))) & low)
        out[outside] = left << half | right
        outside = out >= total
    return out.astype(np.int64)


def record_layout(tokens: int) -> np.dtype:
    """A record: its document, part and number of ids, then the ids."""
    return np.dtype([("doc_id", "<i8"), ("part", "<i4"), ("tokens", "<i4"), ("ids", "u1", (tokens,))])


def _sequences(sizes: np.ndarray, tokens: int) -> np.ndarray:
    return -(-sizes // tokens)


def _file_system(path: str) -> tuple[FileSystem, str]:
    """File system and path of a folder given as Spark names it."""
    return FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path))


def write_shards(docs: DataFrame, path: str, key: int = 0, doc_id: str = "doc_id", text: str = "text", tokens: int = TOKENS,
                 shard_records: int = SHARD_RECORDS) -> DataFrame:
    """Writes all texts to `path` at once and returns a table with a row for each sequence:
    `doc_id`, `part`, `tokens`, `slot`, `shard`, `offset` (in bytes) and `checksum`.

    A text is cut into sequences of `tokens` ids; the last is filled up with
    zeros.  A record is its document, part and number of ids, then the ids.  Null
    and empty texts have no sequence.  `path` must be shared by all executors.
    A shard is written under another name and then renamed, so a task that runs again replaces it
    whole.  `docs` must be read from storage without a shuffle, so that it has the same
    order when it is read again.
    """
    layout = record_layout(tokens)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def count(batches):
        total = sum(int(_sequences(np.diff(bounds), tokens).sum()) for b in batches for *_, bounds in text_slices(b.column(1)))
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([total])], ["partition", "n"])

    counts = dict(rows.mapInArrow(count, "partition long, n long").collect())
    places = sorted(counts)
    starts = dict(zip(places, np.cumsum([0, *(counts[p] for p in places)]).tolist(), strict=False))
    total = sum(counts.values())

    def cut(batches) -> Iterator[pa.RecordBatch]:
        """The records of each batch, put together by shard."""
        at = starts[TaskContext.get().partitionId()]
        for batch in batches:
            found = [np.empty(0, layout)]
            for first, end, data, bounds in text_slices(batch.column(1)):
                found.append(_records(batch.column(0).to_numpy()[first:end], data, bounds, layout))
            records = np.concatenate(found)
            slot = permuted(at + np.arange(len(records)), total, key)
            at += len(records)
            order = np.argsort(slot // shard_records, kind="stable")
            shard = slot[order] // shard_records
            cuts = np.flatnonzero(np.diff(shard, prepend=-1))
            for rows_ in np.split(order, cuts[1:]) if len(order) else []:
                packed = pa.compress(records[rows_].tobytes(), "zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([int(slot[rows_[0]]) // shard_records]), pa.array([slot[rows_].tobytes()]),
                                                  pa.array([packed])], ["shard", "slots", "records"])

    def write(batches) -> Iterator[pa.RecordBatch]:
        """Puts the records of one shard after the other in their places and writes it."""
        store, folder = _file_system(path)
        store.create_dir(folder)
        for shard, parts in groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["shard"]):
            first = shard * shard_records
            records = np.zeros(min(shard_records, total - first), layout)
            for part in parts:
                slots = np.frombuffer(part["slots"], np.int64)
                records[slots - first] = np.frombuffer(
                    pa.decompress(part["records"], len(slots) * layout.itemsize, "zstd", asbytes=True), layout)
            name = f"{folder}/{shard_name(shard)}"
            own = f"{name}.{TaskContext.get().taskAttemptId()}"
            with store.open_output_stream(own) as out:
                out.write(records)
            store.move(own, name)
            slots = np.arange(len(records))
            sums = [crc32(r) for r in records.view(np.uint8).reshape(len(records), -1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(records["doc_id"]), pa.array(records["part"]), pa.array(records["tokens"]), pa.array(first + slots),
                 pa.array(np.full(len(slots), shard)), pa.array(slots * layout.itemsize), pa.array(sums, pa.int64())],
                ["doc_id", "part", "tokens", "slot", "shard", "offset", "checksum"])

    return stored(rows.mapInArrow(cut, "shard long, slots binary, records binary").repartition("shard").sortWithinPartitions(
        "shard").mapInArrow(write, "doc_id long, part int, tokens int, slot long, shard long, offset long, checksum long"), "shard_places")


def _records(docs: np.ndarray, data: np.ndarray, bounds: np.ndarray, layout: np.dtype) -> np.ndarray:
    """The records of a run of texts."""
    tokens = layout["ids"].shape[0]
    sizes = np.diff(bounds)
    n = _sequences(sizes, tokens)
    heads = np.cumsum(n) - n
    records = np.zeros(int(n.sum()), layout)
    ids = np.zeros(len(records) * tokens, np.uint8)
    for i in np.flatnonzero(n).tolist():
        ids[heads[i] * tokens:heads[i] * tokens + sizes[i]] = data[bounds[i]:bounds[i + 1]]
    records["ids"] = ids.reshape(-1, tokens)
    records["doc_id"] = np.repeat(docs, n)
    records["part"] = np.arange(len(records)) - np.repeat(heads, n)
    records["tokens"] = np.minimum(np.repeat(sizes, n) - records["part"] * tokens, tokens)
    return records


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def read_sequences(path: str, slot: int = 0, tokens: int = TOKENS, shard_records: int = SHARD_RECORDS) -> Iterator[tuple[int, int, bytes]]:
    """Document, part and token ids of the sequences in training order, from `slot` on."""
    store, folder = _file_system(path)
    layout = record_layout(tokens)
    shard, at = divmod(slot, shard_records)
    while store.get_file_info(f"{folder}/{shard_name(shard)}").is_file:
        with store.open_input_file(f"{folder}/{shard_name(shard)}") as file:
            file.seek(at * layout.itemsize)
            while found := file.read(layout.itemsize):
                record = np.frombuffer(found, layout)[0]
                yield int(record["doc_id"]), int(record["part"]), record["ids"][:record["tokens"]].tobytes()
        shard, at = shard + 1, 0
