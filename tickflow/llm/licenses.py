"""Licence notices in texts, found by a trained paragraph classifier.

Overlapping windows of about a notice's length are cut from every line, so a notice is found
next to other text and other notices. Each is scored by a logistic regression over sparse word one-
and two-grams, for each licence family, for licences of no known family, and for other text. It is trained here:
on the families' notices below with words dropped, swapped and surrounded by other text,
on notices made of their mixed pieces, and on a bounded sample of the corpus itself. A
temperature fitted on examples kept apart calibrates the chances. A family is only
reported when the window also shares enough of that family's own notice, and an unknown licence
when it has wording in common with some notice. Of windows that overlap, the one closest to a
notice counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickflow.llm.words import NOT_ALPHANUMERIC, Words, grams, pieces, text_bytes, words_of

# Usual notices of each family.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "Use of this source code is governed by a BSD-style license."],
    "CC-BY": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.",
                 "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software under the terms of the GNU General Public License."],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
UNKNOWN = "unknown"
CLASSES = (*NOTICES, UNKNOWN, "none")
# Notices of no family above.
OTHER_NOTICES = ["Distributed under a proprietary license.", "See the license file for terms of use.",
                 "This work is licensed under the terms of its owner.", "All use is subject to a license agreement."]

LEAST_RUNS = 2  # two-word runs that a notice of no known family shares with any notice
# Part of a line, or a line longer than any notice, needs one of these words or so many runs of one
# notice: "released under the" alone is common.
LICENCE_WORDS = "license licence licensed licenced apache bsd cc commons gnu gpl mit mozilla mpl"
SURE_RUNS = 6

FEATURES = 1 << 14
SAMPLE_TEXTS = 400  # documents whose lines are examples of other text,
SAMPLE_LINES = 2000  # and how many of these lines
LEAST_CHANCE = 0.5
LEAST_SHARED = 0.5  # of the two-word runs of a family's notice
FIT_STEPS = 120
WINDOWS_AT_ONCE = 20_000


class _Lines:
    """Hashed one- and two-grams of every line that has words."""

    def __init__(self, column: pa.Array):
        offsets, data = text_bytes(column)
        self.words: Words = words_of(column, NOT_ALPHANUMERIC, lower=True)
        breaks = np.flatnonzero(data == 0x0A)
        bounds = np.unique(np.concatenate([offsets, breaks]))
        self.first = np.unique(np.searchsorted(self.words.starts, bounds))
        if not len(self.words.hashes):
            self.first = np.zeros(1, np.int64)
        self.row = np.searchsorted(self.words.first, self.first[:-1], "right") - 1
        self.single = self.words.hashes
        self.double = np.append(grams(self.single, 2), self.single[-1:])
        self.double[self.first[1:] - 1] = self.single[self.first[1:] - 1]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Mean weight of a line's features, for each class."""
        if len(self.first) < 2:
            return np.zeros((0, weights.shape[1]))
        shift = np.uint64(50)
        total = np.add.reduceat(weights[self.single >> shift] + weights[self.double >> shift], self.first[:-1], axis=0)
        return total / np.sqrt(np.diff(self.first))[:, None]


    def window_scores(self, weights: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The same for stretches of words within lines."""
        size = end - start
        first = np.cumsum(size) - size
        word = np.arange(size.sum()) - np.repeat(first - start, size)
        double = self.double[word]
        double[first + size - 1] = self.single[end - 1]
        shift = np.uint64(50)
        if not len(start):
            return np.zeros((0, weights.shape[1]))
        total = np.add.reduceat(weights[self.single[word] >> shift] + weights[double >> shift], first, axis=0)
        return total / np.sqrt(size)[:, None]


class LicenceModel:
    def __init__(self, weights: np.ndarray, temperature: float):
        self.weights, self.temperature = weights, temperature
        self.notices = {name: [np.unique(grams(words_of(pa.array([t]), NOT_ALPHANUMERIC, lower=True).hashes, 2))
                               for t in texts] for name, texts in (*NOTICES.items(), (UNKNOWN, OTHER_NOTICES))}
        self.runs = np.unique(np.concatenate([n for own in self.notices.values() for n in own]))
        self.marks = words_of(pa.array([LICENCE_WORDS])).hashes
        self.lengths = sorted({len(n) + 1 for own in self.notices.values() for n in own})

    def _windows(self, lines: _Lines) -> tuple[np.ndarray, np.ndarray]:
        """First and last words (exclusive) of all stretches that may be a notice.

        They begin with two words that some notice has in a row and are as long as one of the notices,
        or are a whole line. Those with fewer than ``LEAST_RUNS`` such pairs can't be reported and are left out.
        """
        known = np.isin(lines.double, self.runs)
        known[lines.first[1:] - 1] = False  # a line's last word begins no pair
        before = np.append(0, np.cumsum(known))
        at = np.flatnonzero(known)
        line_end = lines.first[np.searchsorted(lines.first, at, "right")]
        start = np.concatenate([lines.first[:-1], *[at] * len(self.lengths)])
        end = np.concatenate([lines.first[1:], *(np.minimum(at + n, line_end) for n in self.lengths)])
        start, end = np.unique(np.stack([start, end]), axis=1)
        kept = before[np.maximum(end - 1, start)] - before[start] >= LEAST_RUNS
        return start[kept], end[kept]

    def found(self, column: pa.Array) -> list[list[dict]]:
        """Licence notices of each text: family, chance, and place in words."""
        lines = _Lines(column)
        out: list[list[dict]] = [[] for _ in range(len(column))]
        start, end = self._windows(lines)
        notices = []
        for at in range(0, len(start), WINDOWS_AT_ONCE):
            some = slice(at, at + WINDOWS_AT_ONCE)
            chances = _softmax(lines.window_scores(self.weights, start[some], end[some]) / self.temperature)
            best = chances.argmax(axis=1)
            for i in np.flatnonzero((best < len(CLASSES) - 1) & (chances.max(axis=1) >= LEAST_CHANCE)):
                a, b = int(start[at + i]), int(end[at + i])
                name, own = CLASSES[best[i]], np.unique(lines.double[a:b - 1])
                shared = max(np.isin(n, own).mean() for n in self.notices[name])
                if name != UNKNOWN and shared < LEAST_SHARED:
                    name = UNKNOWN
                if name == UNKNOWN and np.isin(self.runs, own).sum() < LEAST_RUNS:
                    continue
                line = np.searchsorted(lines.first, a, "right")
                short_line = (lines.first[line - 1], lines.first[line]) == (a, b) and b - a <= self.lengths[-1]
                if not short_line and not np.isin(lines.single[a:b], self.marks).any() and max(
                        np.isin(n, own).sum() for known in self.notices.values() for n in known) < SURE_RUNS:
                    continue
                notices.append((name == UNKNOWN, -shared, b - a, -float(chances[i, best[i]]), a, b, name))
        taken = np.zeros(len(lines.single), bool)
        chosen = []
        for _, _, _, chance, a, b, name in sorted(notices):
            if not taken[a:b].any():
                taken[a:b] = True
                chosen.append((a, b, name, -chance))
        for a, b, name, chance in sorted(chosen):
            row = int(np.searchsorted(lines.words.first, a, "right")) - 1
            at = a - int(lines.words.first[row])
            out[row].append({"family": name, "chance": chance, "start": at, "end": at + b - a})
        return out


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    return scores / scores.sum(axis=1, keepdims=True)


def _examples(others: list[str], rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Changed notices of each class, and lines of other text."""
    texts, labels = [], []

    def changed(words: list[str]) -> str:
        keep = [w for w in words if rng.random() > 0.08]
        if rng.random() < 0.3 and len(keep) > 2:
            i = rng.integers(len(keep) - 1)
            keep[i], keep[i + 1] = keep[i + 1], keep[i]
        if others and rng.random() < 0.4:
            more = str(rng.choice(others)).split()[:rng.integers(1, 12)]
            keep = keep + more if rng.random() < 0.5 else more + keep
        return " ".join(keep).replace("\n", " ")

    sources = [*NOTICES.values(), OTHER_NOTICES]
    for label, notices in enumerate(sources):
        for _ in range(150):
            texts.append(changed(str(rng.choice(notices)).split()))
            labels.append(label)
    for text in others:
        texts.append(text.replace("\n", " "))
        labels.append(len(CLASSES) - 1)
    return texts, np.array(labels)


def fit_licences(docs: DataFrame) -> LicenceModel:
    """Train on the notices and on ``SAMPLE_LINES`` lines at most, of ``SAMPLE_TEXTS`` documents of ``docs``.

    The examples hold up to 60 words. Lines with the word "license", "licence" or "copyright" are left out of the other text.
    """
    rng = np.random.default_rng(0)
    # The hashes come first, so that each task sends only these and not the texts to the driver.
    docs = docs.where(F.length("text") > 0).select(F.xxhash64("text").alias("h"), "text")
    hashes = [r.h for r in docs.select("h").orderBy("h").limit(SAMPLE_TEXTS).collect()]
    sample = {r.h: r.text for r in docs.where(F.col("h").isin(hashes)).groupBy("h").agg(
        F.substring(F.any_value("text"), 1, 20_000).alias("text")).collect()}
    lines = [line for h in hashes for line in sample[h].split("\n")[:20] if line.strip()]
    lines = [x for x in lines if not any(w in x.lower() for w in ("license", "licence", "copyright"))]
    texts, labels = _examples([" ".join(x.split()[:60]) for x in lines[:SAMPLE_LINES]] or ["the"], rng)
    apart = rng.random(len(labels)) < 0.2
    train, test = (_Lines(pa.array([t for t, x in zip(texts, apart) if x == side] or ["the"])) for side in (False, True))
    truth = np.eye(len(CLASSES))[labels[~apart]][train.row]
    weights = np.zeros((FEATURES, len(CLASSES)))
    line = np.repeat(np.arange(len(train.row)), np.diff(train.first))
    size = np.sqrt(np.diff(train.first))[line, None]
    single, double = (h >> np.uint64(50) for h in (train.single, train.double))
    used, place = np.unique(np.concatenate([single, double]), return_inverse=True)
    for _ in range(FIT_STEPS):
        error = ((truth - _softmax(train.scores(weights)))[line]) / size
        slope = np.stack([np.bincount(place, np.tile(error[:, c], 2), len(used)) for c in range(len(CLASSES))], axis=1)
        weights[used] += 0.05 * slope - 1e-4 * weights[used]
    wanted = labels[apart]
    loss = lambda t: -np.log(_softmax(test.scores(weights) / t)[np.arange(len(test.row)), wanted[test.row]] + 1e-12).mean()
    return LicenceModel(weights, min(np.geomspace(0.2, 5, 25), key=loss) if len(wanted) else 1.0)


def licence_notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """``docs`` with ``licences``: family, chance and word positions of every licence notice.

    Null, empty and wordless texts have none. Repeated rows each get theirs. A column named
    ``licences`` is replaced.
    """
    docs = docs.drop("licences")
    new = StructType.fromDDL("licences array<struct<family:string,chance:double,start:long,end:long>>")
    schema = StructType([*(StructField(f.name, f.dataType) for f in docs.schema), *new])
    arrow = pa.list_(pa.struct([("family", pa.string()), ("chance", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(model.found(piece.column("text")), arrow)],
                                             [*piece.schema.names, "licences"])
    return docs.mapInArrow(find, schema)
