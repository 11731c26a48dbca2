"""Merge-type subword encoding with seeded merge dropout, and lossless decoding.

A text is cut before each run of spaces; the vocabulary has no piece with a
space after another character, so the parts are independent.  Within a part,
the neighbouring pair whose union is the best-ranked piece merges first, the
leftmost of equals, until no pair is left.  With dropout, a keyed hash of
the seed, the document, the part's place in it and the pair's place skips some candidate
merges, so each occurrence of a word is cut in its own way, yet reruns agree.

Parts are short and repeat, so without dropout each different part of a batch is encoded
once.  All parts of a batch take their next merge together.  A long part without spaces runs
through an agenda instead, with the same outcome.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .words import code_points, gather, mix, span_hashes, text_slices

SPACE = "▁"
LONG_PART = 64
_NONE = np.iinfo(np.int64).max
_PLACE = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


class Pieces:
    """Tables of a SentencePiece merge model with byte fallback."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        ids = range(n)
        names = [model.id_to_piece(i) for i in ids]
        self.byte = np.zeros(256, np.int32)
        plain: dict[str, int] = {}
        spelled = []
        for i, name in enumerate(names):
            if model.is_byte(i):
                self.byte[int(name[3:5], 16)] = i
                spelled.append(bytes([int(name[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                spelled.append(b"")
            else:
                plain[name] = i
                spelled.append(name.replace(SPACE, " ").encode())
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.lengths = np.array([len(x) for x in spelled], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

        # Rank of a piece: its place by descending score.
        scores = np.array([model.get_score(i) for i in ids])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        self.char = np.full(0x110000, -1, np.int32)
        for name, i in plain.items():
            if len(name) == 1:
                self.char[ord(name)] = i
        self.char[ord(" ")] = self.char[ord(SPACE)]
        self.char[ord(SPACE)] = -1  # a literal one is spelled in bytes, so that it isn't read back as a space
        pairs = {}
        for name, i in plain.items():
            for cut in range(1, len(name)):
                left, right = plain.get(name[:cut]), plain.get(name[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.union = np.array([pairs[k] for k in self.keys.tolist()], np.int32)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair makes, or -1."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.union[at], -1)


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def _skipped(key, start, middle, end, dropout: float):
    """Whether the keyed hash skips the merge of [start, middle) and [middle, end) of a part."""
    place = start.astype(np.uint64) * _PLACE[0] + middle.astype(np.uint64) * _PLACE[1] + end.astype(np.uint64) * _PLACE[2]
    return (mix(key + place) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 < dropout


def agenda_encode(pieces: Pieces, symbols: np.ndarray, key: np.uint64, dropout: float) -> np.ndarray:
    """Encodes one part by an agenda of candidate merges, best rank first, then leftmost."""
    n = len(symbols)
    symbol, after, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
    agenda: list[tuple[int, int, int, int, int]] = []

    def offer(i: int) -> None:
        j = after[i] if i >= 0 else n
        if j < n and (union := pieces.pairs.get(symbol[i] << 32 | symbol[j])) is not None:
            heapq.heappush(agenda, (int(pieces.rank[union]), i, j, after[j], union))

    for i in range(n):
        offer(i)
    gone = [False] * n
    while agenda:
        _, i, j, end, union = heapq.heappop(agenda)
        if gone[i] or gone[j] or after[i] != j or after[j] != end:
            continue
        if dropout and _skipped(key, np.array([i]), np.array([j]), np.array([end]), dropout)[0]:
            continue
        symbol[i], gone[j], after[i] = union, True, end
        if end < n:
            before[end] = i
        offer(before[i])
        offer(i)
    return np.array([symbol[i] for i in range(n) if not gone[i]], np.int32)


def encode_parts(pieces: Pieces, data: np.ndarray, bounds: np.ndarray, keys: np.ndarray,
                 dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all parts, one after the other, and their number in each part.  `bounds`: the parts' byte ranges."""
    codes, lead = code_points(data)
    first = pieces.char[codes][np.cumsum(lead) - 1]
    keep = lead | (first < 0)
    symbol = np.where(first < 0, pieces.byte[data], first)[keep]
    counts = np.diff(np.concatenate([[0], np.cumsum(keep)])[bounds])
    starts = np.cumsum(counts) - counts
    done: list[tuple[np.ndarray, np.ndarray]] = []
    for part in np.flatnonzero(counts > LONG_PART):
        ids = agenda_encode(pieces, symbol[starts[part]:starts[part] + counts[part]], keys[part], dropout)
        done.append((np.full(len(ids), part), ids))
    short = np.flatnonzero(counts <= LONG_PART)
    symbol = symbol[gather(starts[short], counts[short])]
    part = np.repeat(short, counts[short])
    at = np.arange(len(part)) - np.repeat(np.cumsum(counts[short]) - counts[short], counts[short])

    def ranks(i: np.ndarray) -> np.ndarray:
        """Key of the merge of symbol i and the next, smallest first; _NONE if there is none."""
        j = i + 1
        union = pieces.merged(symbol[i], symbol[np.minimum(j, len(symbol) - 1)])
        good = (union >= 0) & (j < len(symbol)) & (part[np.minimum(j, len(part) - 1)] == part[i])
        if dropout:
            i, j = i[good], j[good]
            last = np.minimum(j + 1, len(part) - 1)
            end = np.where((j + 1 < len(part)) & (part[last] == part[i]), at[last], counts[part[i]])
            good[good] = ~_skipped(keys[part[i]], at[i], at[j], end, dropout)
        return np.where(good, pieces.rank[union] << 8, _NONE)

    best = ranks(np.arange(len(part)))
    while len(part):
        heads = np.flatnonzero(np.diff(part, prepend=-1))
        sizes = np.diff(np.append(heads, len(part)))
        ordered = np.where(best == _NONE, _NONE, best + at)
        least = np.minimum.reduceat(ordered, heads)
        active = least != _NONE
        if not active.all():
            rest = np.repeat(~active, sizes)
            done.append((part[rest], symbol[rest]))
            part, symbol, at, best, ordered = (x[~rest] for x in (part, symbol, at, best, ordered))
            least, sizes = least[active], sizes[active]
            if not len(part):
                break
        i = np.flatnonzero(ordered == np.repeat(least, sizes))
        symbol[i] = pieces.merged(symbol[i], symbol[i + 1])
        stay = np.ones(len(part), bool)
        stay[i + 1] = False
        i -= np.arange(len(i))
        part, symbol, at, best = (x[stay] for x in (part, symbol, at, best))
        best[i] = ranks(i)
        left = i[i > 0] - 1
        left = left[part[left] == part[left + 1]]
        best[left] = ranks(left)
    if not done:
        return np.empty(0, np.int32), np.zeros(len(counts), np.int64)
    part, ids = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(part, kind="stable")
    return ids[order], np.bincount(part, minlength=len(counts))


class _Encoder:
    """Encodes runs of texts; without dropout, keeps the parts that it has met."""

    def __init__(self, pieces: Pieces, dropout: float):
        self.pieces, self.dropout = pieces, dropout
        self.forget()

    def forget(self) -> None:
        self.known, self.row = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, data: np.ndarray, bounds: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each of which starts with a blank, and their number in each text."""
        blank = data == 32
        opens = blank.copy()
        opens[1:] &= ~blank[:-1]
        opens[bounds[:-1]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(data))
        of_text = np.searchsorted(starts, bounds)
        if self.dropout:
            place = np.arange(len(starts)) - np.repeat(of_text[:-1], np.diff(of_text))
            own = mix(np.repeat(keys, np.diff(of_text)) + mix(place.astype(np.uint64) + np.uint64(1)))
            out, sizes = encode_parts(self.pieces, data, np.append(starts, len(data)), own, self.dropout)
            return out, np.diff(np.concatenate([[0], np.cumsum(sizes)])[of_text])
        hashes = span_hashes(data, starts, ends, fold=False)
        parts, sample, place = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, parts)
        new = np.ones(len(parts), bool) if not len(self.known) else self.known[np.minimum(at, len(self.known) - 1)] != parts
        if new.any():
            sizes = ends[sample[new]] - starts[sample[new]]
            ids, counts = encode_parts(self.pieces, data[gather(starts[sample[new]], sizes)],
                                       np.concatenate([[0], np.cumsum(sizes)]), parts[new], self.dropout)
            self.row = np.insert(self.row, at[new], len(self.sizes) + np.arange(len(counts)))
            self.known = np.insert(self.known, at[new], parts[new])
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
            self.sizes, self.ids = np.append(self.sizes, counts), np.append(self.ids, ids)
        row = self.row[np.searchsorted(self.known, parts)][place]
        sizes = self.sizes[row]
        out = self.ids[gather(self.starts[row], sizes)]
        totals = np.diff(np.concatenate([[0], np.cumsum(sizes)])[of_text])
        if len(self.ids) > 1 << 22:
            self.forget()
        return out, totals


def _encoded(texts: pa.Array, keys: pa.Array, model: str, dropout: float) -> tuple[pa.Array, pa.Array]:
    """Piece ids of each text, and whether they decode to exactly its bytes."""
    pieces = load_pieces(model)
    encoder = _Encoder(pieces, dropout)
    own = keys.to_numpy(zero_copy_only=False).view(np.uint64)
    values, sizes, same = [np.empty(0, np.int32)], [np.zeros(1, np.int64)], [np.empty(0, bool)]
    for first, end, data, bounds in text_slices(texts, before=b" "):
        found, totals = encoder.encode(data, bounds, own[first:end])
        spelled, ends = _spelled(pieces, found, np.concatenate([[0], np.cumsum(totals)]))
        if np.array_equal(ends, bounds) and np.array_equal(spelled, data):
            same.append(np.ones(end - first, bool))
        else:
            same.append(np.array([np.array_equal(spelled[a:b], data[c:d]) for a, b, c, d in
                                  zip(ends, ends[1:], bounds, bounds[1:], strict=False)]))
        empty = np.diff(bounds) == 1
        if empty.any():
            found, totals = found[np.repeat(~empty, totals)], np.where(empty, 0, totals)
        values.append(found)
        sizes.append(totals)
    offsets = np.cumsum(np.concatenate(sizes)).astype(np.int32)
    ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values)), mask=texts.is_null())
    return ids, pa.array(np.concatenate(same))


def _spelled(pieces: Pieces, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of runs of ids, each with the blank put in front of its text, and the runs' bounds in bytes."""
    sizes = pieces.lengths[ids]
    return pieces.spelled[gather(pieces.starts[ids], sizes)], np.concatenate([[0], np.cumsum(sizes)])[bounds]


def _key(doc_id: Column, seed: int, turn: Column | None) -> Column:
    return F.xxhash64(doc_id, F.lit(seed), turn if turn is not None else F.lit(1))


def encode(text: Column, doc_id: Column, model: str, dropout: float = 0.0, seed: int = 0,
           turn: Column | None = None) -> Column:
    """An `array<int>` column with the piece ids of each text; null for null, empty for an empty text.

    `model` is the path of a SentencePiece merge model with byte fallback that
    every worker can read.  `dropout` is the chance that a candidate merge is
    skipped; `seed`, `doc_id`, the word's place and `turn`, the number of the
    repetition where a document is taken more than once, decide which are.
    Bytes that are no UTF-8 get byte pieces.
    """
    ids = F.arrow_udf(lambda texts, keys: _encoded(texts, keys, model, dropout)[0], "array<int>")
    return ids(text, _key(doc_id, seed, turn))


def encode_checked(text: Column, doc_id: Column, model: str, dropout: float = 0.0, seed: int = 0,
                   turn: Column | None = None) -> Column:
    """A struct of `piece_ids`, as `encode` gives them, and `lossless`: whether they spell exactly the text. Each text is encoded once."""

    def both(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(_encoded(texts, keys, model, dropout), ["piece_ids", "lossless"])

    return F.arrow_udf(both, "struct<piece_ids:array<int>,lossless:boolean>")(text, _key(doc_id, seed, turn))


def decode(ids: Column, model: str) -> Column:
    """The text of each `array<int>` of piece ids: the exact text that was encoded; null for null."""

    @F.arrow_udf("binary")
    def text(lists: pa.Array) -> pa.Array:
        pieces = load_pieces(model)
        offsets = lists.offsets.to_numpy()
        out = []
        step = 1 << 10
        for row in range(0, len(lists), step):
            bounds = offsets[row:row + step + 1]
            flat = lists.values.slice(bounds[0], bounds[-1] - bounds[0]).to_numpy(zero_copy_only=False)
            spelled, ends = _spelled(pieces, flat, bounds - bounds[0])
            whole = spelled.tobytes()
            out += [whole[a + 1:b] for a, b in zip(ends.tolist(), ends[1:].tolist(), strict=False)]
        return pa.array(out, pa.binary(), mask=lists.is_null().to_numpy(zero_copy_only=False))

    return text(ids).cast("string")
