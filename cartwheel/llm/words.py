"""Words of whole texts as 64-bit hashes, computed column-wise over Arrow text.

A word's hash is a polynomial in its bytes, taken from one running sum over
the text, so the cost is a few array operations per byte and no Python object
per word.  Two different words share a hash with a chance of about 2^-60;
one collision is expected among a billion different words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = b"\x20\x09\x0a\x0b\x0c\x0d"
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit of unsigned 64-bit values over all output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES,
                before: bytes = b"") -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about `limit` bytes: first row, end row, bytes, text bounds.

    Bounds are relative to the run's bytes.  Null texts count as empty.
    `before` is put in front of every text.
    """
    column = column.cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    if before:
        column = pc.binary_join_element_wise(pa.scalar(before, pa.large_binary()), column, pa.scalar(b"", pa.large_binary()))
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, end, data[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end
    pa.default_memory_pool().release_unused()


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a run of texts, and which bytes start one.

    A byte that belongs to no character is a code point of its own (U+DC80 to U+DCFF), so that a
    broken text shifts nothing in its neighbours.  Every text must start with an ASCII character.
    """
    try:
        codes = data.tobytes().decode().encode("utf-32-le")
        return np.frombuffer(codes, np.uint32), (data & 0xC0) != 0x80
    except UnicodeDecodeError:
        codes = np.frombuffer(data.tobytes().decode("utf-8", "surrogateescape").encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = 1 + (codes > 0x7F) + (codes > 0x7FF).astype(np.int64) + (codes > 0xFFFF)
    sizes[(codes >= 0xDC80) & (codes <= 0xDCFF)] = 1
    starts = np.zeros(len(data), bool)
    starts[np.cumsum(sizes) - sizes] = True
    return codes, starts


@lru_cache(maxsize=2)
def _byte_values(fold: bool) -> np.ndarray:
    source = np.arange(256, dtype=np.uint64)
    if fold:
        source[65:91] += np.uint64(32)
    return mix(source + np.uint64(1))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(4 * SLICE_BYTES, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hash of the bytes of each span; spans ascend and don't overlap. A-Z equal a-z if `fold`."""
    up, down = _powers()
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + len(up), "right")))
        part = data[origin:ends[last - 1]]
        if len(part) <= len(up):
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_byte_values(fold)[part] * up[:len(part)], out=sums[1:])
            at = starts[first:last] - origin
            out[first:last] = (sums[ends[first:last] - origin] - sums[at]) * down[at]
        else:  # one word longer than the table of powers
            total, step = 0, pow(_BASE, len(up), 1 << 64)
            for i in reversed(range(0, len(part), len(up))):
                piece = part[i:i + len(up)]
                total = (total * step + int((_byte_values(fold)[piece] * up[:len(piece)]).sum())) % (1 << 64)
            out[first] = total
        first = last
    return mix(out)


@lru_cache(maxsize=2)
def _inked(alphanumeric: bool) -> np.ndarray:
    """Bytes that belong to words: all but white space, or only letters, digits and non-ASCII ones."""
    return np.array([chr(b).isalnum() or b > 127 if alphanumeric else b not in WHITE for b in range(256)])


def word_spans(data: np.ndarray, bounds: np.ndarray,
               alphanumeric: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and each text's range of words as bounds."""
    inked = _inked(alphanumeric)[data]
    opens, closes = inked.copy(), inked.copy()
    if len(data):
        opens[1:] &= ~inked[:-1]
        closes[:-1] &= ~inked[1:]
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        opens[inner] = inked[inner]
        closes[inner - 1] = inked[inner - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray, alphanumeric: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Case-folded word hashes of a run of texts, and each text's range of words as bounds."""
    starts, ends, of_text = word_spans(data, bounds, alphanumeric)
    return span_hashes(data, starts, ends), of_text


def shingle_hashes(words: np.ndarray, of_text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `n` words within each text, and each text's range as bounds.

    A text of fewer than `n` words, but at least one, has a single shorter run: all its words.
    """
    counts = np.diff(of_text)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(out_bounds[-1]) + np.repeat(of_text[:-1] - out_bounds[:-1], sizes)
    ends = np.repeat(of_text[1:], sizes)
    out = np.zeros(len(at), np.uint64)
    for i in range(n):
        take = np.minimum(at + i, max(len(words) - 1, 0))
        out = out * np.uint64(_BASE) + np.where(at + i < ends, words[take], np.uint64(0)) if len(at) else out
    return mix(out), out_bounds


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of each run, one run after the other."""
    total = int(sizes.sum())
    shift = starts - (np.cumsum(sizes) - sizes)
    return np.arange(total) + np.repeat(shift, sizes)
