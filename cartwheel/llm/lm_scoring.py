"""Language-model scoring with n-gram counts in a log-frequency Bloom filter.

The filter holds pairs of an n-gram and a level; a count c has all levels up
to 1 + floor(log c).  To read a count, the levels are probed in turn until one is
missing; a level stands for the average count of the n-grams that end there.
The filter grows with the number of different n-grams and holds all of them.
It is sent to the tasks in slices of a bounded size, of which a task holds one
at a time: with more than one, it looks up longer runs of text in each.

A token's probability mixes its share of the corpus with its share after the
previous token.  The weight of the latter depends on how often that token
occurs; it is fitted on texts of the corpus, from which each token's own occurrence is
taken away first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .words import mix, text_slices, word_hashes

SLICE_WORDS = 1 << 22  # 32 MiB of the filter
BITS_AN_ENTRY = 8
LOG_BASE = 1.25
LEVELS = 256
COMMON_WORDS = 1 << 20
RUN_BYTES = 1 << 18  # text that a task looks up at a time, for each slice of the filter
LONGEST_RUN = 32 * RUN_BYTES
_END = np.uint64(0x5851F42D4C957F2D)
_ONE = np.uint64(1)
_BOUNDS = np.unique(np.ceil(LOG_BASE ** np.arange(LEVELS) * (1 - 1e-12)))[:190]


def level_of(counts: np.ndarray) -> np.ndarray:
    """Level of each count; 0 for 0, 1 for 1. Levels grow with the logarithm of the count."""
    return np.searchsorted(_BOUNDS, counts, "right")


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words of each text and its end, and each text's range as bounds. Word keys are odd."""
    words, of_text = word_hashes(data, bounds)
    return np.insert(words, of_text[1:], _END) | _ONE, of_text + np.arange(len(of_text))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Keys of each token with the one before; before a text stands the end of another. Pair keys are even."""
    before = np.concatenate([[_END | _ONE], tokens[:-1]])
    return mix(before * np.uint64(3) + mix(tokens)) & ~_ONE


def _summed(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    key, place = np.unique(np.concatenate([k for k, _ in counted]), return_inverse=True)
    return key, np.bincount(place, np.concatenate([n for _, n in counted])).astype(np.int64)


def _count(batches) -> Iterator[pa.RecordBatch]:
    """Counts of words and pairs, added up over a few slices at a time to keep the arrays small."""

    def rows(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(keys), 1 << 17):
            part = slice(i, i + (1 << 17))
            yield pa.RecordBatch.from_arrays([pa.array(keys[part].view(np.int64)), pa.array(counts[part])], ["key", "n"])

    for batch in batches:
        words, pairs = [], []
        for _, end, data, bounds in text_slices(batch.column(0)):
            tokens, _ = _tokens(data, bounds)
            words.append(np.unique(tokens, return_counts=True))
            pairs.append(_pairs(tokens))
            if len(pairs) == 8 or end == len(batch):
                yield from rows(*np.unique(np.concatenate(pairs), return_counts=True))
                words, pairs = [_summed(words)], []
        if words:
            yield from rows(*words[0])


def _spots(keys: np.ndarray, level: int | np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word of the filter and mask of five bits for each key at a level."""
    h = mix(keys + np.asarray(level).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    mask = np.zeros(len(keys), np.uint64)
    for i in range(5):
        mask |= _ONE << ((h >> np.uint64(6 * i)) & np.uint64(63))
    return first + ((h >> np.uint64(32)) * size.astype(np.uint64) >> np.uint64(32)).astype(np.int64), mask


def _bits(keys: np.ndarray, levels: np.ndarray, entry_bits: int) -> np.ndarray:
    """A block of the filter that holds each key at all levels up to its own."""
    size = int(levels.sum(dtype=np.int64)) * entry_bits // 64 + 1
    out = np.zeros(size, np.uint64)
    for level in range(1, int(levels.max()) + 1):
        held = keys[levels >= level]
        np.bitwise_or.at(out, *_spots(held, level, np.zeros(len(held), np.int64), np.full(len(held), size)))
    return out


def _build(batches, entry_bits: int) -> Iterator[pa.RecordBatch]:
    """Words with their counts as they are, and for each block its bits and the sums of its counts by level."""
    held = []
    number, total = np.zeros(LEVELS), np.zeros(LEVELS)
    for batch in batches:
        block, key, n = (c.to_numpy() for c in batch.columns)
        levels = level_of(n)
        pair = (key & 1) == 0
        number += np.bincount(levels[pair], minlength=LEVELS)
        total += np.bincount(levels[pair], n[pair], minlength=LEVELS)
        held.append((block.astype(np.int32), key.astype(np.uint64), levels.astype(np.uint8)))
        words = pa.array(key[~pair])
        yield pa.RecordBatch.from_arrays(
            [words, pa.array(n[~pair]), pa.nulls(len(words), pa.binary()), pa.nulls(len(words), pa.list_(pa.float64()))],
            ["key", "n", "bits", "levels"])
    if not held:
        return
    block, key, levels = (np.concatenate(c) for c in zip(*held, strict=True))
    held.clear()
    order = np.argsort(block, kind="stable")
    names, starts = np.unique(block[order], return_index=True)
    sums = np.concatenate([number, total]).tolist()
    for name, rows in zip(names.tolist(), np.split(order, starts[1:]), strict=True):
        yield pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([0]), pa.array([_bits(key[rows], levels[rows], entry_bits).tobytes()], pa.binary()),
             pa.array([sums], pa.list_(pa.float64()))], ["key", "n", "bits", "levels"])
        sums = [0.0] * len(sums)


@dataclass
class Filter:
    """Slices of the filter, and where each block lies: its slice, its first word there and its size."""

    slices: list[Broadcast]
    slice_of: np.ndarray
    first: np.ndarray
    size: np.ndarray

    @property
    def run_bytes(self) -> int:
        return min(len(self.slices) * RUN_BYTES, LONGEST_RUN)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each n-gram, found by probing one level after the other; 0 if it isn't there."""
        out = np.zeros(len(keys), np.int64)
        if len(self.slices) == 1:
            self._probe(self.slices[0].value, keys, np.arange(len(keys)), out)
            return out
        where = self.slice_of[_block(keys, len(self.size))]
        for i, sent in enumerate(self.slices):
            # loaded anew each time, as `value` would stay in memory; encrypted broadcasts come without a file
            bits = sent.load_from_path(sent._path) if hasattr(sent, "_path") else sent.value
            self._probe(bits, keys, np.flatnonzero(where == i), out)
        return out

    def _probe(self, bits: np.ndarray, keys: np.ndarray, active: np.ndarray, out: np.ndarray) -> None:
        level = 1
        while len(active) and level < LEVELS:
            block = _block(keys[active], len(self.size))
            spot, mask = _spots(keys[active], level, self.first[block], self.size[block])
            active = active[(bits[spot] & mask) == mask]
            out[active] = level
            level += 1


@dataclass
class Tables:
    """What tasks need beside the filter. Its size is bounded by `COMMON_WORDS`."""

    word_value: np.ndarray
    pair_value: np.ndarray
    common: np.ndarray
    common_count: np.ndarray
    tokens: int
    distinct: int

    def evidence(self, grams: Filter, tokens: np.ndarray, unique: np.ndarray, place: np.ndarray,
                 own: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each token: its share of the corpus, the previous token's level, and how many times
        likelier it is after that token. `own` occurrences are taken away from the counts first.
        `unique` and `place` are the different tokens and where each token is among them."""
        found = grams.levels(np.concatenate([unique, _pairs(tokens)]))
        level = found[:len(unique)][place]
        count = self.word_value[level]
        share = (np.maximum(count - own, 0) + 1) / (self.tokens + self.distinct + 1)
        before_level = np.concatenate([level[-1:], level[:-1]])  # a run of texts ends as it begins: with an end
        before = np.maximum(self.word_value[before_level] - own, 0)
        together = np.maximum(self.pair_value[found[len(unique):]] - own, 0)
        ratio = np.minimum(together, before) / np.maximum(before, 1) / share
        return share, np.where(before > 0, before_level, 0), ratio

    def common_counts(self, keys: np.ndarray) -> np.ndarray:
        """Exact counts of the common words among `keys`; 0 for others."""
        if not len(self.common):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.common, keys), len(self.common) - 1)
        return np.where(self.common[at] == keys, self.common_count[at], 0)


def _block(keys: np.ndarray, blocks: int) -> np.ndarray:
    return ((keys >> np.uint64(33)) % np.uint64(blocks)).astype(np.int64)


class LanguageModel:
    """Counts of all words and word pairs of a corpus, in the form that scoring needs."""

    def __init__(self, texts: DataFrame, text: str = "text", slice_words: int = SLICE_WORDS,
                 entry_bits: int = BITS_AN_ENTRY):
        """Learns from every row of `texts`; a null text counts as empty.

        `slice_words` is the size of a slice of the filter in 64-bit words: the larger the
        executors' memory, the fewer slices a task has to go through.  With more
        `entry_bits`, fewer n-grams are mistaken for more frequent ones.
        """
        spark = texts.sparkSession
        tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))  # counts take several times the room of texts
        blocks = 2 * tasks
        counted = texts.select(text).mapInArrow(_count, "key long, n long")
        block = F.pmod(F.shiftrightunsigned("key", 33), F.lit(blocks)).alias("block")
        grams = counted.select(block, "key", "n").repartition(tasks, "block").groupBy("block", "key").agg(F.sum("n").alias("n"))
        parts = stored(grams.mapInArrow(lambda b: _build(b, entry_bits), "key long, n long, bits binary, levels array<double>"), "model")
        self.words = parts.filter("bits is null").select("key", "n")
        rank = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(1.1))).cast("int")
        spread = self.words.groupBy(rank.alias("rank")).agg(F.count(F.lit(1)).alias("types"), F.sum("n").alias("n"),
                                                            F.min("n").alias("least")).orderBy(F.desc("rank")).collect()
        self.distinct, self.tokens = sum(r.types for r in spread), sum(r.n for r in spread)
        seen, least = 0, None
        for r in spread:
            seen += r.types
            if seen > COMMON_WORDS:
                break
            least = r.least
        common = self.words.filter(F.col("n") >= (least if least is not None else 1 << 62)).toArrow()
        keys = common["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)

        self.grams, sums = self._slices(parts.filter("bits is not null"), blocks, slice_words)
        values = [np.zeros(LEVELS), np.zeros(LEVELS)]
        word_sums = self.words.groupBy(_level_column(F.col("n")).alias("level")).agg(F.avg("n")).collect()
        for level, mean in word_sums:
            values[0][level] = mean
        np.divide(sums[LEVELS:], sums[:LEVELS], out=values[1], where=sums[:LEVELS] > 0)
        self.sent = spark.sparkContext.broadcast(Tables(
            *values, keys[order], common["n"].to_numpy()[order], self.tokens, self.distinct))
        del common, keys
        pa.default_memory_pool().release_unused()
        self.weight = self._fit(texts, text)

    @staticmethod
    def _slices(parts: DataFrame, blocks: int, slice_words: int) -> tuple[Filter, np.ndarray]:
        """Sends the blocks to the tasks, a slice at a time, and adds up their counts by level."""
        context, sums = parts.sparkSession.sparkContext, np.zeros(2 * LEVELS)
        largest = parts.agg(F.max(F.length("bits"))).first()[0] or 0
        grams = Filter([], np.zeros(blocks, np.int64), np.zeros(blocks, np.int64), np.ones(blocks, np.int64))
        bits, end = np.zeros(max(slice_words, largest // 8) + 1, np.uint64), 1  # the first word stays 0, for blocks without n-grams
        for r in parts.toLocalIterator():
            block = np.frombuffer(r.bits, np.uint64)
            if end + len(block) > len(bits):
                grams.slices.append(context.broadcast(bits[:end]))
                end = 0
            grams.slice_of[r.key], grams.first[r.key], grams.size[r.key] = len(grams.slices), end, len(block)
            bits[end:end + len(block)] = block
            end += len(block)
            sums += r.levels
        grams.slices.append(context.broadcast(bits[:end]))
        return grams, sums

    def _fit(self, texts: DataFrame, text: str) -> np.ndarray:
        """Weight of the previous token, for each level of its count, by expectation maximisation."""
        sent, grams = self.sent, self.grams
        bins = np.concatenate([[0], 10 ** np.arange(-4, 12, 0.1)])

        def ratios(batches) -> Iterator[pa.RecordBatch]:
            found = np.zeros((LEVELS, len(bins) + 1), np.int64)
            for batch in batches:
                for _, _, data, bounds in text_slices(batch.column(0), grams.run_bytes):
                    tokens = _tokens(data, bounds)[0]
                    _, level, ratio = sent.value.evidence(grams, tokens, *np.unique(tokens, return_inverse=True), 1)
                    np.add.at(found, (level, np.searchsorted(bins, ratio)), 1)
            level, place = np.nonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(level), pa.array(place), pa.array(found[level, place])], ["level", "bin", "n"])

        rows = texts.select(text).mapInArrow(ratios, "level long, bin long, n long").groupBy("level", "bin").agg(F.sum("n").alias("n"))
        found = np.zeros((LEVELS, len(bins) + 1))
        counts = rows.toArrow()
        found[counts["level"].to_numpy(), counts["bin"].to_numpy()] = counts["n"].to_numpy()
        value = np.append(bins, bins[-1])
        weight = np.full(LEVELS, 0.5)
        n = np.maximum(found.sum(1), 1)
        for _ in range(200):
            share = weight[:, None] * value
            weight = (found * share / (share + 1 - weight[:, None])).sum(1) / n
        weight = np.clip(weight, 0, 0.999)
        weight[0] = 0
        return weight

    def score(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """doc_id, n_tokens, n_known, base_score and score of every document; null texts count as empty.

        `score` is the log10 probability of the text and its end under the model;
        `base_score` takes each token by itself, from exact counts plus one.
        Counts of common words go to the tasks; rarer words are joined to theirs.
        `doc_id` must be unique and not null.
        """
        sent, grams, weights = self.sent, self.grams, self.weight

        def scored(batches) -> Iterator[pa.RecordBatch]:
            tables = sent.value
            for batch in batches:
                ids = batch.column(0).to_numpy()
                for first, end, data, bounds in text_slices(batch.column(1), grams.run_bytes):
                    tokens, of_text = _tokens(data, bounds)
                    unique, place = np.unique(tokens, return_inverse=True)
                    share, level, ratio = tables.evidence(grams, tokens, unique, place, 0)
                    weight = weights[level]
                    starts = of_text[:-1]
                    log = np.add.reduceat(np.log10(share) + np.log10(1 - weight + weight * ratio), starts)
                    count = tables.common_counts(unique)
                    known = (count > 0)[place]
                    logs = np.log10(count + 1.0)[place]
                    rare = np.flatnonzero(~known)
                    doc = np.repeat(ids[first:end], np.diff(of_text))[rare]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.append(ids[first:end], doc)),
                        pa.array(np.append(np.diff(of_text), np.zeros(len(rare), np.int64))),
                        pa.array(np.append(np.add.reduceat(known.astype(np.int64), starts), np.zeros(len(rare), np.int64))),
                        pa.array(np.append(np.add.reduceat(logs, starts), np.zeros(len(rare)))),
                        pa.array(np.append(log, np.zeros(len(rare)))),
                        pa.array(np.append(mix(ids[first:end].astype(np.uint64)) & ~_ONE, tokens[rare]).view(np.int64)),
                    ], ["id", "tokens", "known", "logs", "score", "key"])

        rows = docs.select(F.col(doc_id).cast("long"), text).mapInArrow(
            scored, "id long, tokens long, known long, logs double, score double, key long")
        joined = rows.join(self.words, "key", "left")
        total = float(np.log10(self.tokens + self.distinct + 1.0))
        return joined.groupBy(F.col("id").alias("doc_id")).agg(
            F.sum("tokens").alias("n_tokens"), (F.sum("known") + F.count("n")).alias("n_known"),
            (F.sum(F.col("logs") + F.log10(F.coalesce("n", F.lit(0)) + F.lit(1.0))) - F.sum("tokens") * total).alias("base_score"),
            F.sum("score").alias("score"))


def _level_column(n: Column) -> Column:
    """`level_of` as a column expression."""
    return F.size(F.filter(F.lit([float(x) for x in _BOUNDS]), lambda bound: bound <= n))
