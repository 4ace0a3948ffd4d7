"""Removing byte strings that occur anywhere else in the corpus, by sampled suffixes.

A suffix order of every byte takes many times the corpus's size. Of each run of LENGTH bytes only one suffix is
sampled, the one whose first CONTEXT bytes hash lowest, so equal runs sample equal suffixes. Shards order
their own suffixes by context and are then interleaved with each other in rounds of growing depth, as when
Burrows-Wheeler transforms of shards are merged: suffixes that stand alone at one depth have no longer
common prefix and leave. Suffixes that share the whole stretch of text that they stand for are settled first;
of the others, those that share their context are compared at every byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.repeats import Search, buckets_for, find_repeats, with_places
from shopstream.llm.storage import settle
from shopstream.llm.words import running_hash, span_hash, text_slices

LENGTH = 400
CONTEXT = 100
RESULT = (
    "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
    "span_starts array<long>, span_ends array<long>"
)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class Suffixes:
    """The sampled suffixes of some texts: where each is, and the first and last run that it stands for."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.sums = running_hash(data)
        whole = np.flatnonzero(np.diff(offsets) >= LENGTH)
        self.text = self.at = self.first = self.last = np.zeros(0, dtype=np.int64)
        if not len(whole):
            return
        starts = np.arange(len(data) - CONTEXT + 1)
        bits = np.uint64(len(data).bit_length())
        ranked = span_hash(self.sums, starts, starts + CONTEXT) >> bits << bits | starts.astype(np.uint64)
        least = _sliding_least(ranked, LENGTH - CONTEXT + 1) & ((np.uint64(1) << bits) - np.uint64(1))
        runs = np.diff(offsets)[whole] - LENGTH + 1
        text = np.repeat(whole, runs)
        run = np.arange(runs.sum()) + np.repeat(offsets[whole] - np.append(0, np.cumsum(runs)[:-1]), runs)
        at = least[run].astype(np.int64)
        begins = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])))
        self.text, self.at, self.first = text[begins], at[begins], run[begins]
        self.last = run[np.append(begins[1:], len(run)) - 1]


def _stretches(data: np.ndarray, offsets: np.ndarray, _: list | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All the text that each suffix stands for."""
    found = Suffixes(data, offsets)
    return span_hash(found.sums, found.first, found.last + LENGTH), found.text, found.first - offsets[found.text]


def _known(found: Suffixes, offsets: np.ndarray, before: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes with a repeated stretch, those of them that aren't its first place, and those with a repeated context.

    Found stretches come as 2 * place, plus 1 if not the first; found contexts as -1 - place.
    """
    sizes = [len(places or ()) for places in before]
    places = np.array([place for places in before for place in places or ()], dtype=np.int64)
    shift = np.repeat(offsets[:-1], sizes)
    stretch, context = places >= 0, places < 0
    later = places % 2 == 1
    return (
        np.isin(found.first, (places // 2 + shift)[stretch]),
        np.isin(found.first, (places // 2 + shift)[stretch & later]),
        np.isin(found.first, (-1 - places + shift)[context]),
    )


def _contexts(data: np.ndarray, offsets: np.ndarray, before: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The context of each suffix, once for all that share their whole stretch."""
    found = Suffixes(data, offsets)
    _, later, _ = _known(found, offsets, before)
    at, text = found.at[~later], found.text[~later]
    return span_hash(found.sums, at, at + CONTEXT), text, found.first[~later] - offsets[text]


def _open_runs(data: np.ndarray, offsets: np.ndarray, before: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of LENGTH bytes of the suffixes that share their context but not their stretch."""
    found = Suffixes(data, offsets)
    _, later, still = _known(found, offsets, before)
    still &= ~later
    sizes = (found.last - found.first + 1)[still]
    run = np.arange(sizes.sum()) + np.repeat(found.first[still] - np.append(0, np.cumsum(sizes))[:-1], sizes)
    text = np.repeat(found.text[still], sizes)
    return span_hash(found.sums, run, run + LENGTH), text, run - offsets[text]


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RESULT.split(", ")]
    kinds = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text")):
            before = batch.column("places")[first:last].to_pylist()
            change = np.zeros(len(data) + 1, dtype=np.int32)
            if any(before):
                found = Suffixes(data, offsets)
                whole, _, _ = _known(found, offsets, [[x for x in places or () if x >= 0] for places in before])
                np.add.at(change, found.first[whole], 1)
                np.subtract.at(change, found.last[whole] + LENGTH, 1)
            covered = np.cumsum(change[:-1]) > 0
            out = []
            for row, doc in enumerate(batch.column("doc_id")[first:last].to_pylist()):
                text = data[offsets[row] : offsets[row + 1]]
                runs = np.array([-1 - x for x in before[row] or () if x < 0], dtype=np.int64)
                steps = np.zeros(len(text) + 1, dtype=np.int32)
                np.add.at(steps, runs, 1)
                np.subtract.at(steps, runs + LENGTH, 1)
                gone = covered[offsets[row] : offsets[row + 1]] | (np.cumsum(steps[:-1]) > 0)
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                digest = hashlib.sha256(text[~gone].tobytes()).hexdigest()
                out.append((doc, len(text), int(gone.sum()), len(edges) // 2, digest, edges[0::2], edges[1::2]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)], names
            )


def repeated_strings(documents: DataFrame) -> DataFrame:
    """RESULT for each document: the spans covered by strings of LENGTH bytes that also start anywhere else.

    Texts are taken as UTF-8 and judged on the input; strings may overlap each other but not cross documents. Null and
    empty texts have no bytes; rows that share a doc_id count as one document.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    buckets = buckets_for(texts)
    stretches = settle(find_repeats(texts, _stretches, Search(buckets, flagged=True)))
    contexts = find_repeats(with_places(texts, stretches), _contexts, Search(buckets))
    contexts = settle(contexts.select("doc_id", _below_zero("places")))
    near = with_places(texts, stretches, contexts).where(F.exists("places", lambda place: place < 0))
    runs = settle(find_repeats(near, _open_runs, Search(buckets)).select("doc_id", _below_zero("places")))
    return with_places(texts, stretches, runs).mapInArrow(_finish, RESULT)


def _below_zero(places: str) -> Column:
    return F.transform(places, lambda place: -1 - place).alias(places)
