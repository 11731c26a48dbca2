"""Language identification by rank-order profiles of character n-grams.

A profile is the list of a language's most frequent 1- to 3-grams of letters,
with word edges, in order of frequency.  A document's own list is compared to
each profile by the sum of the distances between the places of its n-grams;
the language with the smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .words import code_points, text_slices

PROFILE_SIZE = 400
UNDETERMINED = "und"
_BITS = 18


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, the number of its lower-case letter; 0 for anything but letters."""
    numbers: dict[str, int] = {}
    table = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = numbers.setdefault(low if len(low) == 1 else char, len(numbers) + 1)
    return table


def letter_grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all 1- to 3-grams of letters of a run of texts, and each text's range as bounds.

    Every text must start with a blank, which also ends the last word of the text before.  A run of other characters counts as one
    word edge, which may start or end an n-gram but not stand alone or inside; so does a byte that is no UTF-8.
    """
    codes, leads = code_points(data)
    chars = np.concatenate([[0], np.cumsum(leads)])[bounds]
    letter = _letters()[codes]
    keep = letter > 0
    keep[1:] |= letter[:-1] > 0
    if len(keep):
        keep[chars[:-1]] = True
    letter = np.append(letter[keep], [0, 0])
    at = np.concatenate([[0], np.cumsum(keep)])[chars]
    one, two, three = letter[:-2], letter[1:-1], letter[2:]
    grams = np.empty((len(one), 3), np.int64)
    grams[:, 0] = one
    grams[:, 1] = np.where((one > 0) | (two > 0), (one << _BITS | two) + (1 << 3 * _BITS), 0)
    grams[:, 2] = np.where(two > 0, ((one << _BITS | two) << _BITS | three) + (2 << 3 * _BITS), 0)
    flat = grams.ravel()
    real = flat > 0
    return flat[real], np.concatenate([[0], np.cumsum(real)])[at * 3]


def most_frequent(grams: np.ndarray, size: int) -> np.ndarray:
    """The `size` most frequent codes, most frequent first, ties by code."""
    codes, counts = np.unique(grams, return_counts=True)
    if len(codes) > size:
        often = counts >= np.partition(counts, len(counts) - size)[len(counts) - size]
        codes, counts = codes[often], counts[often]
    return codes[np.argsort(-counts, kind="stable")][:size]


def _count_grams(batches) -> Iterator[pa.RecordBatch]:
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, (codes, counts) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)],
                                             ["lang", "gram", "n"])
        totals.clear()

    for batch in batches:
        lang = batch.column(0).dictionary_encode()
        names, number = lang.dictionary.to_pylist(), lang.indices.to_numpy()
        for first, end, data, bounds in text_slices(batch.column(1), before=b" "):
            grams, of_text = letter_grams(data, bounds)
            own = np.repeat(number[first:end], np.diff(of_text))
            for k in np.unique(own):
                codes, counts = np.unique(grams[own == k], return_counts=True)
                if names[k] in totals:
                    before = totals[names[k]]
                    codes, place = np.unique(np.concatenate([before[0], codes]), return_inverse=True)
                    counts = np.bincount(place, np.concatenate([before[1], counts])).astype(np.int64)
                totals[names[k]] = codes, counts
        if sum(len(codes) for codes, _ in totals.values()) > 1 << 21:
            yield from rows()
    yield from rows()


def learn_profiles(docs: DataFrame, lang: str = "lang", text: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """`lang`, `gram`, `place` (from 0): the profile of every language, from all texts with one.

    A table without labelled letters has no profiles.
    """
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter("lang is not null and text is not null")
    counts = known.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("place", F.row_number().over(order) - 1).filter(F.col("place") < size).drop("n")


def language_of(profiles: DataFrame, text: Column, size: int = PROFILE_SIZE) -> Column:
    """A struct column (`lang`, `score`) with the language of each text.

    `score` runs from 0 (no n-gram in common) to 1 (the same order as the
    profile).  Null texts and texts without letters get `und` and 0, as does
    everything if there are no profiles; ties go to the first name.  The profiles, `size` rows a language,
    are collected and sent to the tasks.
    """
    rows = profiles.toArrow().to_pydict()
    names = sorted(set(rows["lang"]))
    grams, row = np.unique(np.array(rows["gram"], np.int64), return_inverse=True)
    places = np.full((len(grams) + 1, len(names)), -1, np.int32)
    places[row, np.searchsorted(names, rows["lang"]) if names else []] = rows["place"]

    @F.arrow_udf("struct<lang:string,score:double>")
    def best(texts: pa.Array) -> pa.Array:
        lang, score = [], []
        for _, _, data, bounds in text_slices(texts, before=b" "):
            found, of_text = letter_grams(data, bounds)
            for i in range(len(bounds) - 1):
                own = most_frequent(found[of_text[i]:of_text[i + 1]], size)
                if not len(own) or not names:
                    lang.append(UNDETERMINED)
                    score.append(0.0)
                    continue
                at = np.searchsorted(grams, own)
                at[grams[np.minimum(at, len(grams) - 1)] != own] = len(grams)
                there = places[at]
                apart = np.where(there < 0, size, np.abs(there - np.arange(len(own))[:, None])).sum(0)
                k = int(apart.argmin())
                lang.append(names[k])
                score.append(1 - float(apart[k]) / (size * len(own)))
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return best(text)
