"""Finding licence notices inside documents, wherever they stand and even if slightly changed.

Texts are read through overlapping windows a little longer than a notice. A window and a
notice that share most of their five-word shingles agree in at least one band of MinHash
values almost surely: with 40 bands of 2, one in a million is missed at the least
similarity that a match can have. Notices retrieved so are then checked exactly: at least
four fifths of a notice's shingles must stand in the window. A notice of fewer than five
words is one shingle of its own length and must stand in the text word for word.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.llm.text_blocks import LOWER, Words, blocks, byte_class, mixed, shingle_hashes, split_words, take_runs

SHINGLE = 5
CONTAINED = 0.8
BANDS, BAND_ROWS = 40, 2

_WORD = byte_class([(0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)])  # after lower-casing A-Z

# Public notices by which works name their licence, under its SPDX identifier where there is one.
_NOTICES: dict[str, list[str]] = {
    "all-rights-reserved": [
        "All rights reserved.", "Todos los derechos reservados.", "Alle Rechte vorbehalten.", "Tous droits réservés.",
        "Tutti i diritti riservati.", "Todos os direitos reservados.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "GPL-2.0-or-later": [
        "under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL": ["under the terms of the GNU Lesser General Public License"],
    "AGPL-3.0": ["under the terms of the GNU Affero General Public License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}

# What follows "SPDX-License-Identifier:" in source files. A tag that goes on, such as GPL-2.0-or-later, also gives
# the licence that it begins with.
_TAGS: dict[str, list[str]] = {
    "MIT": ["MIT", "Apache-2.0 OR MIT"],
    "Apache-2.0": ["Apache-2.0", "MIT OR Apache-2.0"],
    "GPL-2.0": ["GPL-2.0"],
    "GPL-2.0-or-later": ["GPL-2.0-or-later"],
    "GPL-3.0": ["GPL-3.0"],
    "LGPL": ["LGPL-2.0", "LGPL-2.1", "LGPL-3.0"],
    "AGPL-3.0": ["AGPL-3.0"],
    "MPL-2.0": ["MPL-2.0"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause", "0BSD"],
    "ISC": ["ISC"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0-1.0"],
    "CC-BY-4.0": ["CC-BY-4.0"],
    "CC-BY-SA-4.0": ["CC-BY-SA-4.0"],
    "CC-BY-NC-4.0": ["CC-BY-NC-4.0"],
}

NOTICES = {name: [*_NOTICES.get(name, []), *(f"SPDX-License-Identifier: {tag}" for tag in _TAGS.get(name, []))]
           for name in _NOTICES | _TAGS}


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    return split_words(LOWER[data], offsets, _WORD)


class NoticeIndex:
    """The shingles of some notices and, for each length of window, their MinHash bands.

    ``short`` has the notices of fewer than five words: by their length, the licences of each one's only shingle.
    """

    def __init__(self, notices: Mapping[str, Sequence[str]]):
        self.names, self.shingles = [], []
        self.short: dict[int, dict[int, set[str]]] = {}
        for name, texts in notices.items():
            for text in texts:
                data = np.frombuffer(text.encode(), np.uint8)
                words = _words(data, np.array([0, len(data)]))
                size = len(words.ids)
                if not size:
                    raise ValueError(f"a notice needs a word: {text!r}")
                if size < SHINGLE:
                    self.short.setdefault(size, {}).setdefault(int(shingle_hashes(words, size)[0]), set()).add(name)
                    continue
                self.names.append(name)
                self.shingles.append(np.unique(shingle_hashes(words, SHINGLE)[:len(words.ids) - SHINGLE + 1]))
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.shingles]))
        self.by_size: dict[int, list[int]] = {}
        for k, one in enumerate(self.shingles):
            self.by_size.setdefault(len(one), []).append(k)
        self.bands = [band_keys(one, np.array([0]))[0] for one in self.shingles]


def band_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The band values of each run of ``shingles``: a row per run, a column per band."""
    keys = np.zeros((len(starts), BANDS), np.uint64)
    for k in range(BANDS * BAND_ROWS):
        least = np.minimum.reduceat(mixed(shingles + np.uint64(0x9E3779B97F4A7C15 * (k + 1) % (1 << 64))), starts)
        keys[:, k // BAND_ROWS] = mixed(keys[:, k // BAND_ROWS] + least)
    return keys


def find_notices(data: np.ndarray, offsets: np.ndarray, index: NoticeIndex) -> list[tuple[int, str, int, int, float]]:
    """Each notice found in a block of texts: text, licence, first and end byte, and the share of its shingles found."""
    words = _words(data, offsets)
    count = np.maximum(np.diff(words.first) - SHINGLE + 1, 0)  # shingles per text
    at = take_runs(np.arange(len(words.ids)), words.first[:-1], count)
    shingles, ends = shingle_hashes(words, SHINGLE)[at], np.cumsum(count)
    known = np.append(0, np.cumsum(np.isin(shingles, index.known)))
    found = []
    for size, short in index.short.items():
        each = shingle_hashes(words, size)
        places = np.flatnonzero(np.isin(each, np.array(list(short), np.uint64)))
        text = np.searchsorted(words.first, places, side="right") - 1
        for place, k in zip(places.tolist(), text.tolist(), strict=True):
            if place + size <= words.first[k + 1]:  # the last shingles of a text run into the next text
                found += [(k, name, int(words.starts[place] - offsets[k]), int(words.ends[place + size - 1] - offsets[k]), 1.0)
                          for name in short[int(each[place])]]
    for size, notices in index.by_size.items():
        # A stretch as long as the notice lies wholly in one of the windows.
        step = size // 4 + 1
        windows = -(-count // step)
        text = np.repeat(np.arange(len(count)), windows)
        first = (ends - count)[text] + step * take_runs(np.arange(windows.max(initial=0)), np.zeros_like(windows), windows)
        last = np.minimum(first + size + step - 1, ends[text])
        some = known[last] > known[first]  # other windows share nothing with any notice
        text, first, last = text[some], first[some], last[some]
        if not len(text):
            continue
        length = last - first
        inside = take_runs(shingles, first, length)
        keys = band_keys(inside, np.cumsum(length) - length)
        for k in notices:
            for w in np.flatnonzero((keys == index.bands[k]).any(axis=1)).tolist():
                hit = np.isin(shingles[first[w]:last[w]], index.shingles[k])
                share = len(np.unique(shingles[first[w]:last[w]][hit])) / size
                if share >= CONTAINED:
                    places = at[first[w] + np.flatnonzero(hit)]
                    begin = offsets[text[w]]
                    found.append((int(text[w]), index.names[k], int(words.starts[places[0]] - begin),
                                  int(words.ends[places[-1] + SHINGLE - 1] - begin), share))
    return merged(found)


def merged(found: list[tuple[int, str, int, int, float]]) -> list[tuple[int, str, int, int, float]]:
    """Finds of one licence that overlap in a text, as one."""
    out: list[tuple[int, str, int, int, float]] = []
    for text, name, first, last, share in sorted(found):
        if out and out[-1][:2] == (text, name) and first < out[-1][3]:
            out[-1] = (text, name, out[-1][2], max(last, out[-1][3]), max(share, out[-1][4]))
        else:
            out.append((text, name, first, last, share))
    return out


def scan_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] | None = None,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per notice found: ``key``, ``license``, ``start`` and ``end`` (bytes of the text) and ``contained``.

    Words are letters, digits and non-ASCII characters, A-Z lower-cased, so line breaks
    and punctuation don't matter. ``notices`` maps names to texts of at least one
    word. A null, empty or notice-free text gives no row; repeated rows give theirs
    each; other columns are ignored.
    """
    index = docs.sparkSession.sparkContext.broadcast(NoticeIndex(NOTICES if notices is None else notices))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            columns = list(zip(*find_notices(block.data, block.offsets, index.value), strict=True)) or [()] * 5
            keys = block.rows.column("key").take(pa.array(columns[0], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64()),
                 pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.float64())],
                ["key", "license", "start", "end", "contained"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(scanned, f"key {kind}, license string, start long, end long, contained double"
                           ).withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place."""
    return scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
