"""Removing passages that an earlier document, or an earlier part of the same one, already holds.

Comparing every 20-word window of a corpus would ship each word's place. Instead, shorter windows are hashed only
at positions that lie in a difference cover modulo PERIOD: for any two positions of a repeated passage
some common shift below PERIOD brings both onto the cover, so every long match shares an aligned
anchor. Matched anchors are then extended: the full windows around them are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.repeats import Search, buckets_for, find_repeats, with_places
from shopstream.llm.storage import settle
from shopstream.llm.words import owners, window_hashes, word_hashes

WINDOW = 20
PERIOD = 13
#: Every difference modulo 13 occurs between two of these.
COVER = (0, 1, 3, 9)
#: With this many words, an anchor shifted by up to PERIOD - 1 still lies inside the window.
ANCHOR = WINDOW - PERIOD + 1
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"

_ON_COVER = np.isin(np.arange(PERIOD), COVER)


def _anchors(data: np.ndarray, offsets: np.ndarray, _: list | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, firsts = word_hashes(data, offsets)
    owner = owners(firsts)
    place = np.arange(len(words)) - firsts[owner]
    sizes = np.diff(firsts)[owner]
    chosen = np.flatnonzero(_ON_COVER[place % PERIOD] & (place + ANCHOR <= sizes) & (sizes >= WINDOW))
    return window_hashes(words, ANCHOR)[chosen], owner[chosen], place[chosen]


def _windows(data: np.ndarray, offsets: np.ndarray, before: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All full windows that hold a matched anchor."""
    words, firsts = word_hashes(data, offsets)
    near = np.zeros(len(words) + 1, dtype=np.int32)
    for text, places in enumerate(before):
        if places:
            at = np.unique(np.array(places))
            begins = np.maximum(at + ANCHOR - WINDOW, 0) + firsts[text]
            np.add.at(near, begins, 1)
            np.add.at(near, at + 1 + firsts[text], -1)
    owner = owners(firsts)
    place = np.arange(len(words)) - firsts[owner]
    whole = place + WINDOW <= np.diff(firsts)[owner]
    chosen = np.flatnonzero((np.cumsum(near[:-1]) > 0) & whole)
    return window_hashes(words, WINDOW)[chosen], owner[chosen], place[chosen]


def _cut(text: bytes, words: list[bytes], removed: np.ndarray) -> bytes:
    """The text without the removed words; what stands between the other words stays."""
    out, at, begin = [], 0, 0
    for word, gone in zip(words, removed, strict=True):
        start = text.index(word, at)
        if gone:
            out.append(text[begin:start])
            begin = start + len(word)
        at = start + len(word)
    return b"".join([*out, text[begin:]])


def _finish(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            rows = batch.slice(first, 1000)
            out: list[tuple] = []
            for doc, text, places in zip(rows["doc_id"], rows["text"], rows["places"], strict=True):
                raw = (text.as_py() or "").encode()
                words = kept = raw.split()  # bytes split at exactly the six characters that end a word
                result = text.as_py()
                if places.is_valid:
                    starts = np.unique(places.values.to_numpy())
                    change = np.zeros(len(words) + 1, dtype=np.int32)
                    change[starts] += 1
                    np.subtract.at(change, starts + WINDOW, 1)
                    removed = np.cumsum(change[:-1]) > 0
                    kept = list(compress(words, ~removed))
                    result = _cut(raw, words, removed).decode() if with_text else None
                digest = hashlib.sha256(b" ".join(kept)).hexdigest()
                out.append((doc.as_py(), len(words), len(words) - len(kept), digest, result if with_text else None))
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            names = [field.split()[0] for field in RESULT.split(", ")]
            columns = [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names)


def remove_repeats(documents: DataFrame, with_text: bool = True) -> DataFrame:
    """RESULT for each document: words in all, words removed, and what is left.

    A word goes if it lies in a window of WINDOW words that also starts earlier: in a document of smaller doc_id
    or earlier in the same one. Windows are judged on the input. Null and empty texts have no words and stay as they
    are; rows that share a doc_id count as one document. `kept_text` is null unless `with_text`.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    buckets = buckets_for(texts)
    anchors = settle(find_repeats(texts, _anchors, Search(buckets, exact=False)))
    near = with_places(texts, anchors).where(F.col("places").isNotNull())
    windows = settle(find_repeats(near, _windows, Search(buckets, later=True)))
    return with_places(texts, windows).mapInArrow(lambda batches: _finish(batches, with_text), RESULT)


def cut_repeats(documents: DataFrame) -> DataFrame:
    """`documents` with repeated passages cut from `text`; a document that loses all its words goes.

    Null and empty texts stay. Rows that share a doc_id and text count as one document and stay as many as they were.
    """
    left = remove_repeats(documents).where("n_removed = 0 or n_removed < n_words")
    left = left.select(F.col("doc_id").alias("of"), "kept_text").dropDuplicates(["of"])
    joined = documents.join(left, documents["doc_id"] == left["of"])
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return joined.select(*[changed[c].alias(c) if c in changed else documents[c] for c in documents.columns])
