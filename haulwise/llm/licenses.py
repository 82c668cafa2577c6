"""Licence notices in texts, also where they are wrapped over several lines.

A passage is the fewest neighbouring lines, without a blank one between them, that
hold most words of a notice. Numbers do not count, so a notice stands for all versions
of its licence. A logistic regression on words and pairs of words judges every passage:
it names the family of licences, or none. It learns from the notices below, cut and
padded with words of the corpus, and from lines of the corpus as the unknown class.
Scores are calibrated on lines that the regression has not seen. A prediction counts if
a notice of the predicted family confirms it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.llm.linear import SparseRows, fit_logistic, sigmoid

#: Customary notices by licence family.
NOTICES = {
    "AGPL": [
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Affero General Public License, version 3",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Released under the BSD License",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC": [
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-SA 4.0",
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Released under the ISC License",
        "SPDX-License-Identifier: ISC",
    ],
    "LGPL": [
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Lesser General Public License, version 3",
        "SPDX-License-Identifier: LGPL-2.1",
    ],
    "MIT": [
        "MIT License",
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain",
        "SPDX-License-Identifier: Unlicense",
    ],
}
#: A passage with one of these denies its licence.
DENIALS = {f"not {word}" for word in ("available", "covered", "distributed", "governed", "licensed", "released", "subject", "under")}
#: Notices of up to so many words are headings, which have their line to themselves.
HEADING = 3

#: Documents whose lines stand for the unknown class, at most (in expectation), and lines of each.
TRAINING_ROWS, TRAINING_LINES = 2000, 5
EXAMPLES = 150
PROBABILITY, SIMILARITY = 0.5, 0.8
WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def grams(words: Sequence[str]) -> set[str]:
    """The distinct words and pairs of neighbouring words, numbers left out."""
    words = [w for w in words if not w.isdigit()]
    return {*words, *map(" ".join, zip(words, words[1:]))}


def find_passages(lines: Sequence[Sequence[str]], notices: Sequence[set[str]]) -> set[tuple[int, int]]:
    """(first, last) line of every passage that largely holds one of the ``notices``; ``lines`` are lists of words."""
    found, start = set(), 0
    while start < len(lines):
        stop, words = start, set()
        while stop < len(lines) and lines[stop]:
            words.update(lines[stop])
            stop += 1
        for notice in notices:
            # Each missing word is a missing gram, which rules out nearly all texts at once.
            single = {g for g in notice if " " not in g}
            if len(single - words) <= (1 - SIMILARITY) * len(notice):
                found.update(_passages_of(notice, single, lines, start, stop))
        start = stop + 1
    return found


def _passages_of(notice: set[str], single: set[str], lines: Sequence[Sequence[str]], start: int, stop: int) -> Iterator[tuple[int, int]]:
    """Passages with ``notice`` in a paragraph, the lines from ``start`` to before ``stop``; they do not overlap."""
    for last in range(start, stop):
        if single.isdisjoint(lines[last]):
            continue
        first, words = last, lines[last]
        # Lines between the first and the last one belong to the notice as a whole, so they are not longer.
        while (short := len(notice & grams(words)) < SIMILARITY * len(notice)) and first > start and \
                len(words) - len(lines[last]) <= len(notice):
            first -= 1
            words = [*lines[first], *words]
        if not short:
            if len(single) > HEADING or len(words) <= HEADING:
                yield first, last
            start = last + 1


class Family(NamedTuple):
    """A family's calibrated model and the words and pairs of its notices."""

    name: str
    weights: dict[str, float]
    intercept: float
    slope: float
    shift: float
    notices: list[set[str]]

    def probability(self, found: set[str]) -> float:
        score = self.intercept + sum(self.weights[g] for g in found & self.weights.keys())
        return float(sigmoid(np.array(self.slope * score + self.shift)))

    def similarity(self, found: set[str]) -> float:
        """The largest share of a notice's words and pairs that are in the passage."""
        return max(len(notice & found) / len(notice) for notice in self.notices)


def train_families(unknown: Sequence[Sequence[str]], notices: dict[str, list[str]] = NOTICES) -> list[Family]:
    """Models of all families against each other and the ``unknown`` lines (lists of words)."""
    random = np.random.default_rng(1)
    padding = [w for line in unknown for w in line] or ["the"]
    known = {name: [grams(words_of(notice)) for notice in texts] for name, texts in notices.items()}
    rows, names = [], []
    for name, texts in notices.items():
        for k in range(EXAMPLES):
            kept = [w for w in words_of(texts[k % len(texts)]) if random.random() > 0.05]
            before, after = ([padding[i] for i in random.integers(0, len(padding), random.integers(0, 20))] for _ in range(2))
            rows.append(grams([*before, *kept, *after]))
            names.append(name)
    rows += map(grams, unknown)
    names += [None] * len(unknown)
    order = random.permutation(len(rows))
    rows, names = [rows[i] for i in order], np.array(names, object)[order]
    columns = {g: i for i, g in enumerate(sorted(set().union(*(notice for texts in known.values() for notice in texts))))}
    matrix = [np.array([columns[g] for g in row & columns.keys()], np.int64) for row in rows]
    fitted = np.arange(len(rows)) % 4 > 0
    families = []
    for name in notices:
        labels = (names == name).astype(float)
        learned, held = ([m for m, f in zip(matrix, fitted) if f == side] for side in (True, False))
        weights, dense = fit_logistic(SparseRows(learned, len(columns)), labels[fitted], lasso=1e-4)
        scores = SparseRows(held, len(columns)).times(weights) + dense[-1]
        # Platt's targets keep the calibration finite where the classes are apart.
        positive, negative = labels[~fitted].sum(), (1 - labels[~fitted]).sum()
        targets = np.where(labels[~fitted] == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
        _, (slope, shift) = fit_logistic(SparseRows([np.zeros(0, np.int64)] * len(held), 1), targets, extra=scores[:, None], steps=1000)
        families.append(Family(name, {g: weights[i] for g, i in columns.items() if weights[i]}, float(dense[-1]),
                               float(slope), float(shift), known[name]))
    return families


def find_notices(text: str | None, families: Sequence[Family]) -> Iterator[tuple[int, str, float, float]]:
    """(line, family, probability, similarity) of each passage with a confirmed notice, by its first line."""
    lines = [words_of(line) for line in (text or "").split("\n")]
    reported = {}  # the last line of each family's latest notice
    for first, last in sorted(find_passages(lines, [notice for f in families for notice in f.notices])):
        found = grams([w for line in lines[first:last + 1] for w in line])
        probability, family = max(((f.probability(found), f) for f in families), key=lambda p: p[0])
        if probability < PROBABILITY or found & DENIALS or first <= reported.get(family.name, -1):
            continue
        if (similarity := family.similarity(found)) >= SIMILARITY:
            reported[family.name] = last
            yield first, family.name, probability, similarity


def unknown_lines(text: str | None, notices: Sequence[set[str]]) -> list[list[str]]:
    """The first lines of ``text``, as lists of words, without blank ones and those of notices."""
    lines = [words_of(line) for line in (text or "").split("\n")]
    taken = {k for first, last in find_passages(lines, notices) for k in range(first, last + 1)}
    return [words for k, words in enumerate(lines[:TRAINING_LINES]) if words and k not in taken]


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                  notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Licence notices in ``docs``: id, paragraph, family, probability, similarity.

    ``paragraph`` is the line, from 0, on which the notice begins. Texts without a
    notice, and null texts, give no row; a passage gives one, the likeliest family.
    Repeated rows of ``docs`` give repeated rows.
    """
    sample = docs.select(F.col(text).alias("text")).sample(min(1.0, TRAINING_ROWS / max(1, docs.count())), seed=1).toPandas()["text"]
    known = [grams(words_of(notice)) for texts in notices.values() for notice in texts]
    families = train_families([words for value in sample for words in unknown_lines(value, known)], notices)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, *notice) for key, value in zip(batch["id"], batch["text"]) for notice in find_notices(value, families)]
            yield pd.DataFrame(rows, columns=["id", "paragraph", "family", "probability", "similarity"])

    id_type = docs.schema[id_column].dataType.simpleString()
    found = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInPandas(
        scan, f"id {id_type}, paragraph long, family string, probability double, similarity double")
    return found.withColumnRenamed("id", id_column)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents: doc_id, paragraph, family, probability, similarity."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
