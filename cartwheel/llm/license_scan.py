"""Licence texts and notices found in documents, whole or slightly changed.

MinHash values of overlapping windows of word 5-grams retrieve templates; each
candidate is then checked exactly, by the share of the template's 5-grams that
the window holds.  Templates are grouped by length.  A window is twice as long as the
longest template of its group and starts at every half, so a passage of that
length lies whole in one window.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import mix, shingle_hashes, text_slices, word_hashes

WORDS = 5
CONTAINED = 0.8
# Single-value bands. A template of which 80 % lies in its window has a Jaccard index of 0.19
# or more with it, and so is missed by all bands with a chance of 0.81^48, below 0.01 %.
BANDS = 48

# Licence names and the public texts or notices that stand for them.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License version 2 as published by the Free Software Foundation."),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC0-1.0": (
        "Licensed under CC0 1.0.", "This work is licensed under CC0 1.0 Universal.",
        "This work is marked with CC0 1.0 Universal.",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
        "software to the public domain worldwide. This software is distributed without any warranty.",
        "has waived all copyright and related or neighboring rights to this work."),
    "Unlicense": (
        "This project is released under the Unlicense.", "This project is licensed under the Unlicense.",
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as "
        "a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
}


@lru_cache(maxsize=1)
def _factors() -> np.ndarray:
    return mix(np.arange(1, BANDS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def _values(shingles: np.ndarray, factor: np.uint32) -> np.ndarray:
    h = shingles.astype(np.uint32) * factor
    return h ^ (h >> np.uint32(15))


def _shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    _, _, data, bounds = next(text_slices(pa.array(texts), 1 << 30))
    return shingle_hashes(*word_hashes(data, bounds, alphanumeric=True), WORDS)


def grouped_templates(templates: dict[str, tuple[str, ...]]) -> dict[int, list[tuple[str, np.ndarray]]]:
    """Name and 5-grams of each template, by the power of two that holds their number."""
    out: dict[int, list[tuple[str, np.ndarray]]] = {}
    for name, texts in templates.items():
        found, bounds = _shingles(list(texts))
        for a, b in zip(bounds, bounds[1:], strict=False):
            grams = np.unique(found[a:b])
            if len(grams):
                out.setdefault(max(int(b - a) - 1, 0).bit_length(), []).append((name, grams))
    return out


def _candidates(shingles: np.ndarray, groups: dict[int, list[tuple[str, np.ndarray]]]) -> dict[tuple[int, int], np.ndarray]:
    """For each template, by group and number: the half-windows at which a window may hold it."""
    hits: dict[tuple[int, int], list[np.ndarray]] = {}
    for factor in _factors():
        least, done = _values(shingles, factor), 0
        for power in sorted(groups):
            while done < power:
                least = np.minimum(least[::2], np.append(least[1::2], least[-1:])[:len(least[::2])])
                done += 1
            window = np.minimum(least, np.append(least[1:], least[-1:]))
            for k, (_, grams) in enumerate(groups[power]):
                found = np.flatnonzero(window == _values(grams, factor).min())
                if len(found):
                    hits.setdefault((power, k), []).append(found)
    return {key: np.unique(np.concatenate(found)) for key, found in hits.items()}


def find_passages(shingles: np.ndarray, of_text: np.ndarray,
                  groups: dict[int, list[tuple[str, np.ndarray]]]) -> list[tuple[int, str, int, int, float]]:
    """Text, name, first and last word in it, and containment of each passage in the 5-grams of a run of texts."""
    out = set()
    for (power, k), starts in _candidates(shingles, groups).items():
        name, grams = groups[power][k]
        for start in starts.tolist():
            window = shingles[start << power:(start + 2) << power]
            inside = np.flatnonzero(np.isin(window, grams))
            text = np.searchsorted(of_text, (start << power) + inside, "right") - 1
            breaks = np.flatnonzero((np.diff(inside) > 2 * WORDS + len(grams) // 4) | (np.diff(text) > 0)) + 1
            for run, own in zip(np.split(inside, breaks), np.split(text, breaks), strict=True):
                held = len(np.unique(window[run])) / len(grams)
                if held >= CONTAINED:
                    first = (start << power) - int(of_text[own[0]])
                    out.add((int(own[0]), name, first + int(run[0]), first + int(run[-1]) + WORDS - 1, held))
    return sorted(out)


def _apart(passages: Iterable[tuple]) -> list[tuple]:
    """The passages of a text that overlap none before them; first and last word are the third and fourth field."""
    kept: list[tuple] = []
    for row in passages:
        at = bisect(kept, row[2], key=lambda r: r[2])
        if (at == 0 or kept[at - 1][3] < row[2]) and (at == len(kept) or row[3] < kept[at][2]):
            kept.insert(at, row)
    return kept


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """A row for each licence passage: `doc_id`, `license`, `first_word`, `last_word`, `containment`.

    Words are runs of letters and digits, counted from 0, without regard to
    case.  A passage holds 80 % or more of a template's word 5-grams, without a
    gap longer than a quarter of the template and ten words.  Where passages
    overlap, of one licence or several, the one that holds most of its template
    counts, so a version isn't taken for another.  Null and empty texts have none.
    """
    groups = grouped_templates(templates)

    def scan(batches):
        for batch in batches:
            rows = []
            for first, end, data, bounds in text_slices(batch.column(1)):
                shingles, of_text = shingle_hashes(*word_hashes(data, bounds, alphanumeric=True), WORDS)
                if not len(shingles):
                    continue
                rows += [(first + doc, *passage) for doc, *passage in find_passages(shingles, of_text, groups)]
            rows.sort(key=lambda r: (r[0], -r[4], r[2], -r[3], r[1]))
            kept: list[tuple] = []
            for _, own in groupby(rows, key=lambda r: r[0]):
                kept += _apart(own)
            doc, name, start, stop, held = zip(*kept, strict=True) if kept else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc, pa.int64())), pa.array(name, pa.string()), pa.array(start, pa.int64()),
                 pa.array(stop, pa.int64()), pa.array(held, pa.float64())], ["doc_id", "license", "first_word", "last_word", "containment"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), text).mapInArrow(
        scan, "doc_id long, license string, first_word long, last_word long, containment double")
