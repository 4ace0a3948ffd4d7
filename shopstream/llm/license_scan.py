"""Finding licence statements: names and standard phrases give the family, and a classifier tells statements from mentions.

Lines are joined up to the next blank one, so a name or phrase may be wrapped. The classifier is a logistic regression
on hashed word 1- and 2-grams of the words around it. It learns from usual wordings with words left out or added, and,
as examples of no statement, from mere mentions and a bounded sample of the corpus's own lines. How sure it has to
be is calibrated on held-out examples. A statement that names none of the families is reported as of an unknown one.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: License, licence, licensed, Lizenz, licencia, ...
_L = r"li[cz]en[csz]\w*"
_UNDER = rf"(?:{_L}|released|distributed|available|published|provided) under(?: the| an?)?(?: terms of(?: the)?)?"
_BY, _NC, _SA, _ND = r"(?:cc by|creative commons attribution)", " (?:nc|non ?commercial)", " (?:sa|share ?alike)", r" (?:nd|no ?deriv\w*)"
#: What names each family or begins its standard text, in lower-case words with single blanks; the first that fits counts.
NAMES = {
    "AGPL": rf"(?:gnu )?affero (?:general public {_L}|gpl\w*)|agpl\w*",
    "LGPL": rf"(?:gnu )?(?:lesser|library) (?:general public {_L}|gpl\w*)|lgpl\w*",
    "GPL": rf"gnu (?:general )?public {_L}|(?:gnu )?gpl(?:v?\d\w*)?",
    "MPL": rf"mozilla public {_L}|mpl(?:v?\d\w*| \d)",
    "Apache-2.0": rf"apache (?:software |public |2 0 )?{_L}|apache(?: version)? v?2(?: 0)?",
    "BSD": rf"bsd(?: style| \w+ clause)?(?: \w+)? {_L}|bsd \w+ clause|\w+ clause bsd|(?:{_UNDER}|{_L}|identifier) bsd"
    r"|redistributions? (?:and|or) use (?:in|of) source|redistributions (?:of source code|in binary form) must",
    "ISC": rf"isc {_L}|(?:{_UNDER}|{_L}|identifier) isc|permission to use copy modify and(?: or)? distribute this software",
    "MIT": rf"(?:mit|expat)(?: x11| expat| style)? {_L}|(?:{_UNDER}|{_L}|identifier(?: \w+){{0,8}}?) mit"
    r"|mit or apache|permission is hereby granted free of charge",
    "CC0": r"cc0|creative commons zero",
    "CC-BY-NC-SA": _BY + _NC + _SA,
    "CC-BY-NC-ND": _BY + _NC + _ND,
    "CC-BY-NC": _BY + _NC,
    "CC-BY-SA": _BY + _SA,
    "CC-BY-ND": _BY + _ND,
    "CC-BY": _BY,
}
#: Usual wordings around a licence's title, and texts that state a licence by themselves.
WORDINGS = [
    "{}",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is distributed under the terms of the {}. See the LICENSE file for details.",
    "This package is covered by the {}, see COPYING.",
    "This Source Code Form is subject to the terms of the {}. If a copy was not distributed with this file, get one at",
    "The source code is made available under {}, a copy of which comes with this file.",
    "You can redistribute it and/or modify it under the terms of the {} as published by its authors, version 2 or later.",
]
TITLES = [
    *("MIT License", "MIT", "Apache License, Version 2.0", "Apache-2.0", "BSD 3-Clause License", "BSD-2-Clause", "ISC License"),
    *("GNU General Public License", "GPL-3.0-or-later", "GNU Lesser General Public License", "GNU Affero General Public License"),
    *("Mozilla Public License, v. 2.0", "CC BY 4.0", "CC BY-NC-SA 4.0", "CC0 1.0", "Eclipse Public License", "Artistic License"),
    *("Creative Commons Attribution License", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
]
TEXTS = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice in the documentation",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is granted",
]
#: Sentences that speak of licences without stating one.
MENTIONS = [
    "The {} was written many years ago and is still discussed by lawyers today.",
    "Historians report that the {} came up in the eighties, when software was first sold.",
    "Critics of the {} say that it scares investors away.",
    "A hunting license under federal law costs forty dollars a year.",
    "Many companies prefer the {} to others because it is short, says a survey.",
    "What is the difference between the {} and a commercial contract?",
    "She lost her driving license under the new rules and had to renew it.",
    "The restaurant was licensed to sell beer under the terms of a city permit.",
    "The film was released under the title of the book and distributed under difficult conditions.",
]
UNKNOWN = "unknown"
BUCKETS = 4096
#: Corpus lines that serve as examples of no statement, at most.
SAMPLE = 3000
#: The classifier reads so many words on each side of a name.
AROUND = 12
FOUND = "doc_id long, families array<string>, paragraphs array<int>, scores array<double>"

#: The end of a sentence counts as a word, so no name reaches over it.
_WORD = re.compile(r"[^\W_]+|[.!?](?=\s|$)")
_NAMED = re.compile(r"\b(?:" + "|".join(f"({name})" for name in NAMES.values()) + r")\b")
_STATED = re.compile(rf"\b(?:{_L} under|under the terms of|{_L} identifier|public {_L})\b")
#: Every name and phrase above holds one of these, or the word "isc".
_HINTS = ("licen", "lizen", "gpl", "mpl", "apache", "bsd", "cc", "creative", "redistribution", "permission", "terms", "mit")
_ISC = re.compile(r"\bisc\b")


@dataclass(frozen=True)
class Model:
    weights: np.ndarray  # one for each bucket
    bias: float
    sure: float

    def score(self, words: list[str]) -> float:
        """How likely the words state a licence."""
        return float(_likely(_shares([words]) @ self.weights + self.bias)[0])


def _buckets(words: list[str]) -> list[int]:
    return [crc32(" ".join(gram).encode()) % BUCKETS for n in (1, 2) for gram in zip(*(words[k:] for k in range(n)))]


def _shares(passages: list[list[str]]) -> np.ndarray:
    rows = np.zeros((len(passages), BUCKETS), dtype=np.float32)
    for row, words in zip(rows, passages, strict=True):
        np.add.at(row, _buckets(words), 1)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1).astype(np.float32)


def _likely(sums: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-sums))


def train(documents: DataFrame, steps: int = 300) -> Model:
    """Fit the classifier; one line of each of at most SAMPLE documents serves as an example of no statement.

    Lines that may state a licence are left out, null texts have none, and repeated rows are drawn together. Without
    documents the classifier knows only the wordings above.
    """
    # The first words of a line are enough, and each document is drawn by itself, so no task sends more than its share.
    begin = F.array_join(F.slice(F.split(F.substring_index("text", "\n", 1), " ", 2 * AROUND + 1), 1, 2 * AROUND), " ")
    share = int(min(1, 0.9 * SAMPLE / max(documents.count(), 1)) * 1_000_000_007)
    drawn = documents.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_007)) < share))
    rows = drawn.select(F.substring(begin, 1, 20 * AROUND).alias("line"), F.xxhash64("doc_id").alias("draw")).collect()
    lines = [_WORD.findall(row["line"].lower()) for row in sorted(rows)[:SAMPLE]]
    plain = [x for x in lines if not _NAMED.search(" ".join(x)) and not _STATED.search(" ".join(x))]
    filler, rng = [word for words in plain for word in words] or ["text"], np.random.default_rng(5)
    examples = [(0, words[: 2 * AROUND]) for words in plain]
    stated = [x.format(title) for x in WORDINGS for title in TITLES] + TEXTS * 10
    mentioned = [x.format(title) for x in MENTIONS for title in TITLES]
    for label, text in [(1, x) for x in stated] + [(0, x) for x in mentioned]:
        for _ in range(4):  # words left out and added
            words = [w for w in _WORD.findall(text.lower()) if rng.random() > 0.1]
            before, after = ([filler[i] for i in rng.integers(0, len(filler), rng.integers(0, AROUND))] for _ in range(2))
            examples.append((label, before * (rng.random() < 0.5) + words + after * (rng.random() < 0.5)))
    held = np.arange(len(examples)) % 5 == 0
    labels = np.array([k for k, _ in examples], dtype=np.float32)
    shares = _shares([words for _, words in examples])
    weight = np.where(labels == 1, 1 / labels.sum(), 1 / (1 - labels).sum()).astype(np.float32)[~held]
    weights, bias, learned = np.zeros(BUCKETS, dtype=np.float32), 0.0, shares[~held]
    for _ in range(steps):
        slope = (_likely(learned @ weights + bias) - labels[~held]) * weight
        weights -= np.float32(10) * (learned.T @ slope + np.float32(1e-5) * weights)
        bias -= float(slope.sum())
    likely = _likely(shares[held] @ weights + bias)[labels[held] == 1]
    return Model(weights, bias, float(np.clip(np.quantile(likely, 0.02), 0.5, 0.9)))


def statements(text: str, model: Model) -> list[tuple[str, int, float]]:
    """Family, line (from 0) and score of each licence that a text states, each family once a paragraph."""
    text = text.lower()
    if not any(hint in text for hint in _HINTS) and not _ISC.search(text):
        return []
    found, words, lines = [], [], []
    for number, line in enumerate([*text.split("\n"), ""]):
        if more := _WORD.findall(line):
            words += more
            lines += [number] * len(more)
        elif words:
            joined = " ".join(words)
            starts = [0, *accumulate(len(word) + 1 for word in words)]
            named = [(list(NAMES)[x.lastindex - 1], x) for x in _NAMED.finditer(joined)]
            seen, of_lines = set(), {}
            for family, x in named or [(UNKNOWN, x) for x in _STATED.finditer(joined)]:
                if family in seen:
                    continue
                first, last = bisect_right(starts, x.start()) - 1, bisect_right(starts, x.end()) - 1
                own = lines[first], lines[last]
                if own not in of_lines:
                    # Other text may follow without a blank line, so the lines of the name are judged alone, too.
                    of_lines[own] = model.score(words[bisect_left(lines, own[0]) : bisect_right(lines, own[1])])
                score = max(model.score(words[max(0, first - AROUND) : last + 1 + AROUND]), of_lines[own])
                if score >= model.sure:
                    seen.add(family)
                    found.append((family, lines[first], score))
            words, lines = [], []
    return found


def scan(documents: DataFrame, model: Model) -> DataFrame:
    """FOUND for each document: the family of each licence it states, the line (from 0) that names it, and the score.

    Null and empty texts have none; rows with the same doc_id are judged one by one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [statements(text or "", shared.value) for text in batch["text"]]
            columns = {name: [[x[k] for x in row] for row in found] for k, name in enumerate(["families", "paragraphs", "scores"])}
            yield pd.DataFrame({"doc_id": batch["doc_id"], **{k: pd.Series(v, batch.index, object) for k, v in columns.items()}})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(read, FOUND)
