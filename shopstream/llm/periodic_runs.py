"""Finding stretches of words that repeat themselves, such as looping output or pasted blocks.

A run of period q matches itself when it is laid over itself q words further on, that is, on the diagonal of
lag q. Runs of LEAST words and two periods overlap themselves in at least SEED words, so a text without
a repeated SEED-gram has none. For the others, lags are taken in doubling ranges. Within a range, k-grams of half the
guaranteed overlap are indexed; every overlap holds one whose place is a multiple of k, and its
occurrences at the range's lags are the seeds. Seeds that follow each other on a diagonal lie in one
overlap: each lag keeps how far it is covered, and only the ends of a covered stretch are extended.
So even a text of one repeated word takes time near to its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.words import owners, span_hash, running_hash, text_slices, window_hashes, word_spans

#: A run has at least so many words.
LEAST = 12
#: Words in which any run overlaps itself at least: LEAST - q for short periods q, q for longer ones.
SEED = LEAST // 2
RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
#: Two primes below 2**31: products fit 64 bits, and no text is built to deceive both.
_PRIMES = (2147483647, 2147483629)
_BASE = 1_000_003


class _Spans:
    """Fingerprints of stretches of words, equal for equal words wherever they stand."""

    def __init__(self, words: np.ndarray) -> None:
        self.count = len(words)
        self.parts = []
        for shift, prime in zip((0, 32), _PRIMES, strict=True):
            powers = np.ones(1, dtype=np.uint64)
            while len(powers) <= self.count:
                powers = np.concatenate([powers, powers * np.uint64(pow(_BASE, len(powers), prime)) % np.uint64(prime)])
            values = (words >> np.uint64(shift)) % np.uint64(prime) * powers[: self.count] % np.uint64(prime)
            self.parts.append((np.uint64(prime), powers, np.append(np.uint64(0), np.cumsum(values))))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        first, second = (
            (sums[starts + lengths] - sums[starts]) % prime * powers[self.count - starts] % prime
            for prime, powers, sums in self.parts
        )
        return (first << np.uint64(32)) | second

    def agreement(self, starts: np.ndarray, lag: np.ndarray, most: np.ndarray, left: bool) -> np.ndarray:
        """How many words, up to `most`, agree with those `lag` further on, from `starts` on or (`left`) before it."""
        agreed = np.zeros_like(starts)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step // 2:
            tried = np.minimum(agreed + step, most)
            begins = starts - tried if left else starts
            agreed = np.where(self.of(begins, tried) == self.of(begins + lag, tried), tried, agreed)
        return agreed


def _in_repeated_grams(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The words that lie in a SEED-gram which their text holds more than once."""
    grams = window_hashes(words, SEED)
    whole = np.flatnonzero(owner[: len(grams)] == owner[SEED - 1 : SEED - 1 + len(grams)])
    order = whole[np.argsort(grams[whole], kind="stable")]
    again = (grams[order[1:]] == grams[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    inside = np.zeros(len(words), dtype=bool)
    for begins in (order[1:][again], order[:-1][again]):
        for k in range(SEED):
            inside[begins + k] = True
    return np.flatnonzero(inside)


def _seeds(spans: _Spans, at: np.ndarray, place: np.ndarray, ends: np.ndarray, k: int, low: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags of equal k-grams, the first at a multiple of k, the lag from `low` to the range's end."""
    high = max(2 * low, LEAST)
    _, gram = np.unique(spans.of(at, k), return_inverse=True)
    size = spans.count + 1
    indexed = np.sort(gram * size + at)
    anchored = place[at] % k == 0
    first, gram = at[anchored], gram[anchored] * size
    begins = np.searchsorted(indexed, gram + np.minimum(first + low, ends[first]))
    counts = np.searchsorted(indexed, gram + np.minimum(first + high, ends[first])) - begins
    skipped = np.cumsum(counts) - counts
    found = indexed[np.repeat(begins - skipped, counts) + np.arange(counts.sum())] % size
    first = np.repeat(first, counts)
    return first, found - first


def find_runs(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start, then period.

    `words` are hashes of the words of some texts, whose borders `firsts` no run crosses.
    """
    owner, out = owners(firsts), [np.zeros((0, 3), dtype=np.int64)]
    at = _in_repeated_grams(words, owner)
    spans = _Spans(words) if len(at) else None
    ends, place = firsts[1:][owner], np.arange(len(words)) - firsts[:-1][owner]
    sizes = np.diff(firsts)[owner]
    low = 1
    while len(at := at[sizes[at] >= 2 * low]):
        k = max(low, SEED) // 2
        first, lag = _seeds(spans, at[at + k <= ends[at]], place, ends, k, low)
        order = np.lexsort((first, lag))
        first, lag = first[order], lag[order]
        joined = (lag[1:] == lag[:-1]) & (first[1:] - first[:-1] == k)
        begin, end = first[np.append(True, ~joined)[: len(first)]], first[np.append(~joined, True)[: len(first)]] + k
        lag = lag[np.append(True, ~joined)[: len(lag)]]
        begin = begin - spans.agreement(begin, lag, np.minimum(k, place[begin]), left=True)
        end = end + spans.agreement(end, lag, np.minimum(k, ends[begin] - lag - end), left=False)
        length = end + lag - begin
        enough = length >= np.maximum(LEAST, 2 * lag)
        found = np.column_stack([begin, length, lag])[enough]
        # What repeats with a multiple of its period is the same stretch again; the smallest period stays.
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        same = (found[1:, :2] == found[:-1, :2]).all(axis=1)
        out.append(found[np.append(True, ~same)[: len(found)]])
        low = max(2 * low, LEAST)
    runs = np.concatenate(out)
    _, smallest = np.unique(runs[:, :2], axis=0, return_index=True)
    runs = runs[np.sort(smallest)]
    return tuple(runs[np.lexsort((runs[:, 2], runs[:, 0]))].T)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One string per text: its words (`counts` of them) with one space between."""
    sizes = ends - starts + 1
    upto = np.append(0, np.cumsum(sizes))
    source = np.repeat(starts - upto[:-1], sizes) + np.arange(upto[-1])
    source[upto[1:] - 1] = 0
    text = data[source] if len(source) else np.zeros(0, dtype=np.uint8)
    text[upto[1:] - 1] = 0x20
    # The space after a text's last word is left out.
    filled = np.cumsum(counts)[counts > 0]
    keep = np.ones(len(text), dtype=bool)
    keep[upto[filled] - 1] = False
    offsets = np.append(0, upto[np.cumsum(counts)] - np.cumsum(counts > 0)).astype(np.int64)
    text = text[keep]
    return pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def runs(documents: DataFrame) -> DataFrame:
    """RUNS for each row of `documents`: its words, its runs by start, then period, and the text without repetitions.

    A run is a stretch of at least LEAST words and two periods that no neighbouring word continues; words are
    numbered from 0. `collapsed` keeps the first period of each run and drops its other words; the words left are
    joined by one space. Null and empty texts have no words and no runs, and an empty `collapsed`. Every row
    is judged for itself, so repeated rows give repeated results.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                starts, ends, firsts = word_spans(data, offsets)
                begin, length, period = find_runs(span_hash(running_hash(data), starts, ends), firsts)
                change = np.zeros(len(starts) + 1, dtype=np.int64)
                np.add.at(change, begin + period, 1)
                np.subtract.at(change, begin + length, 1)
                kept = np.cumsum(change[:-1]) == 0
                left = np.append(0, np.cumsum(kept))[firsts]
                of = np.searchsorted(firsts, begin, side="right") - 1
                lists = np.searchsorted(begin, firsts).astype(np.int32)
                found = [pa.array(x) for x in (begin - firsts[of], length, period)]
                found = pa.StructArray.from_arrays(found, fields=list(_RUN))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[first:last],
                        pa.array(np.diff(firsts)),
                        pa.ListArray.from_arrays(pa.array(lists), found),
                        _joined(data, starts[kept], ends[kept], np.diff(left)),
                    ],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, RUNS)
