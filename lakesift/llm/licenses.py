"""Licence notices in texts, found by patience alignment with templates.

A template is aligned with a stretch of text as patience diff aligns files:
words that occur once in both are anchors, the longest increasing
subsequence of anchors is kept, and the gaps between kept anchors are
aligned in the same way. Words are compared without case, digits or marks,
so versions, years and line breaks do not matter. The share of template
words aligned is the coverage. Words between asterisks in a template name the
licence and must be among the aligned ones.

Stretches are tried only where enough template words stand close together;
a stretch with fewer could not reach the coverage asked for.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesift.llm.tables import read_table

MIN_COVERAGE = 0.8
#: Length of a stretch of text as a multiple of the template's, which leaves room for added words.
STRETCH = 1.5
#: Long templates are tried once in so many parts of their length; the room for added words makes up for it.
STEPS = 100
WORDS = re.compile(r"[^\W\d_]+")
NAMING = re.compile(r"\*([^*]+)\*")

#: Names as they stand before the word "License".
NAMES = {
    "agpl": "GNU Affero General Public",
    "apache": "Apache",
    "bsd": "BSD",
    "gpl": "GNU General Public",
    "isc": "ISC",
    "lgpl": "GNU Lesser General Public",
    "mit": "MIT",
    "mpl": "Mozilla Public",
}
#: Creative Commons licences: abbreviations and names.
COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
GNU_HEADER = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the *{}* License as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
)

#: Notices, headers, opening grants and whole texts of common licences.
TEMPLATES = {
    "apache-notice": "Licensed under the *Apache* License, Version 2.0.",
    "cc-by-nc-notice": "Licensed under *CC BY-NC* 4.0.",
    "gpl-notice": "This work is licensed under the *GNU General Public* License, version 3.",
    "mit-notice": "Released under the *MIT* License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files, to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "apache-header": "Licensed under the *Apache* License, Version 2.0 (the License); you may not use this file except in "
    "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mpl-header": "This Source Code Form is subject to the terms of the *Mozilla Public* License, v. 2.0. If a copy of the "
    "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "gpl-header": GNU_HEADER.format("program", NAMES["gpl"]),
    "agpl-header": GNU_HEADER.format("program", NAMES["agpl"]),
    "lgpl-header": GNU_HEADER.format("library", NAMES["lgpl"]),
    "lgpl-library-header": GNU_HEADER.format("library", "GNU Library General Public"),
    **{f"{key}-short": f"Licensed under the *{name}* License." for key, name in NAMES.items()},
    **{f"cc-{key.lower()}-notice": f"Licensed under *CC {key}* 4.0." for key in COMMONS},
    **{
        f"cc-{key.lower()}-header": f"This work is licensed under a *Creative Commons {name}* 4.0 International License."
        for key, name in COMMONS.items()
    },
    **{f"{path.stem.lower()}-text": path.read_text() for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))},
}


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def _rising(places: Sequence[int]) -> list[int]:
    """Indexes of a longest increasing subsequence."""
    ends: list[int] = []
    last: list[int] = []
    before = [-1] * len(places)
    for i, place in enumerate(places):
        at = bisect_left(ends, place)
        before[i] = last[at - 1] if at else -1
        ends[at : at + 1], last[at : at + 1] = [place], [i]
    out, i = [], last[-1] if last else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(template: Sequence, text: Sequence) -> list[tuple[int, int]]:
    """(template index, text index) of aligned words, both increasing.

    Gaps without common unique words align what they begin and end with in
    common.
    """
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(template), 0, len(text))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and template[a] == text[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and template[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        ours, theirs = Counter(template[a:b]), Counter(text[c:d])
        place = {w: i for i, w in enumerate(text[c:d], c) if theirs[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(template[a:b], a) if ours[w] == 1 and w in place]
        kept = [anchors[i] for i in _rising([p for _, p in anchors])]
        pairs += kept
        if kept:
            edges = [(a - 1, c - 1), *kept, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False) if i + 1 < k and j + 1 < m]
    return sorted(pairs)


class Scanner:
    def __init__(self, templates: dict[str, str]) -> None:
        self.templates = {name: words_of(text) for name, text in templates.items()}
        self.number = {w: i for i, w in enumerate(sorted({w for t in self.templates.values() for w in t}), 1)}
        self.numbered = {name: [self.number[w] for w in own] for name, own in self.templates.items()}
        self.used = {name: np.isin(np.arange(len(self.number) + 1), own) for name, own in self.numbered.items()}
        self.counts = np.array([np.bincount(own, minlength=len(self.number) + 1) for own in self.numbered.values()])
        self.naming = {name: {self.number[w] for w in words_of(" ".join(NAMING.findall(text)))} for name, text in templates.items()}

    def scan(self, text: str | None, least: float) -> Iterator[tuple[str, int, int, float]]:
        """(template, first word, end word, coverage) of every notice, in order.

        Of overlapping notices the one with the best coverage counts, then
        the one with the most aligned words, then the longest.
        """
        taken = np.zeros(0, bool)
        kept = []
        for hit in sorted(self._hits(text, least), key=lambda h: (-h[3], -h[4], h[1] - h[2], h)):
            if len(taken) < hit[2]:
                taken = np.concatenate([taken, np.zeros(hit[2], bool)])
            if not taken[hit[1] : hit[2]].any():
                taken[hit[1] : hit[2]] = True
                kept.append(hit[:4])
        return iter(sorted(kept, key=lambda h: h[1]))

    def _hits(self, text: str | None, least: float) -> Iterator[tuple[str, int, int, float, int]]:
        numbers = np.array([self.number.get(w, 0) for w in words_of(text)], np.int32)
        # No stretch can align more words than text and template have in common.
        common = np.minimum(self.counts, np.bincount(numbers, minlength=len(self.number) + 1)).sum(axis=1)
        for (name, template), most in zip(self.numbered.items(), common.tolist(), strict=True):
            length, needed = int(np.ceil(STRETCH * len(template))), least * len(template)
            if most < needed:
                continue
            hits = self.used[name][numbers]
            sums = np.concatenate([[0], np.cumsum(hits), np.full(length, hits.sum())])
            starts = np.flatnonzero(hits & (sums[length : length + len(hits)] - sums[: len(hits)] >= needed))
            free = 0
            for start in starts.tolist():
                if start < free:
                    continue
                pairs = align(template, numbers[start : start + length].tolist())
                if len(pairs) >= needed and self.naming[name] <= {template[i] for i, _ in pairs}:
                    first, free = start + pairs[0][1], start + pairs[-1][1] + 1
                    yield name, first, free, len(pairs) / len(template), len(pairs)
                else:
                    free = start + max(1, len(template) // STEPS)


def license_notices(
    docs: DataFrame, id_col: str, text_col: str, templates: dict[str, str] | None = None, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """(id_col, license, start_word, end_word, coverage): one row per notice found in a text.

    Texts that are null or hold no notice give no row; repeated rows give
    repeated results.
    """
    known = TEMPLATES if templates is None else templates
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(known)
        for batch in batches:
            found = [(i, *hit) for i, text in enumerate(batch.column(1)) for hit in scanner.scan(text.as_py(), min_coverage)]
            at, *others = zip(*found, strict=True) if found else [()] * 5
            types = (pa.string(), pa.int64(), pa.int64(), pa.float64())
            columns = [pa.array(c, t) for c, t in zip(others, types, strict=True)]
            yield pa.record_batch([batch.column(0).take(pa.array(at, pa.int64())), *columns], ["id", "license", "start_word", "end_word", "coverage"])

    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(run, f"id {kind}, license string, start_word bigint, end_word bigint, coverage double")
    return out.withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(read_table(spark, tables_dir, "documents"), "doc_id", "text")
