"""Finding keys that occur more than once among billions of places, without gathering a key's places.

A task first settles repeats among the rows that it reads itself and sends on only the first place of each key.
However common a key is, the task that compares it with other parts of the input gets one row from each sender.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.words import mix, text_slices

#: A sender compares and ships so many places at a time.
HELD = 1_000_000
#: Input bytes for each group of keys that one task compares.
GROUP_BYTES = 16 << 20
SENT = "bucket int, keys binary, docs binary, places binary"
HOMED = "home int, docs binary, places binary"
FOUND = "doc_id long, places array<int>"

#: From the bytes and offsets of some texts (and, per text, places found before), the keys to compare,
#: the text of each, and its place there; ordered by text and place.
Keys = Callable[[np.ndarray, np.ndarray, list | None], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Search:
    """What to look for: `later` leaves out the first place of each key. `flagged` returns places as 2 * place, plus 1
    for those that aren't the first. `exact` compares whole keys; without it they are compared by their group and 32
    bits, which at any size takes about one unique key in a thousand for a repeat and suits a first look."""

    buckets: int
    later: bool = False
    flagged: bool = False
    exact: bool = True

    @property
    def kind(self) -> type:
        return np.uint64 if self.exact else np.uint32

    def marks(self, keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
        """The entries to return, what to return as their places, and the first entry of each key.

        Entries are ordered by place; entries of the same doc_id and place are one place.
        """
        if not len(keys):
            return np.zeros(0, dtype=np.int64), places, np.zeros(0, dtype=np.int64)
        order = np.argsort(keys)
        ordered = keys[order]
        begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        sizes = np.diff(np.append(begins, len(keys)))
        firsts = np.minimum.reduceat(order, begins)
        first = np.repeat(firsts, sizes)
        later = np.zeros(len(keys), dtype=bool)
        later[order] = again = (docs[order] != docs[first]) | (places[order] != places[first])
        found = later
        if not self.later:
            found = np.zeros(len(keys), dtype=bool)
            found[order] = np.repeat(np.logical_or.reduceat(again, begins), sizes)
        found = np.flatnonzero(found)
        return found, 2 * places[found] + later[found] if self.flagged else places[found], np.sort(firsts)


def _in_order(keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    falls = (docs[1:] < docs[:-1]) | ((docs[1:] == docs[:-1]) & (places[1:] < places[:-1]))
    if falls.any():
        order = np.lexsort((places, docs))
        keys, docs, places = keys[order], docs[order], places[order]
    return keys, docs, places


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, count: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, count * np.dtype(kind).itemsize, codec="zstd", asbytes=True), dtype=kind)


def _sent(buckets: list, keys: list, docs: list, places: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(buckets, pa.int32()), *(pa.array(x, pa.binary()) for x in (keys, docs, places))],
        ["bucket", "keys", "docs", "places"],
    )


def _ship(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, search: Search) -> Iterator[pa.RecordBatch]:
    """Rows for one lot of places: settled ones under bucket -1 and below, first places under their key's bucket."""
    buckets = search.buckets
    keys, docs, places = _in_order(keys, docs, places)
    found, told, firsts = search.marks(keys, docs, places)
    rows: list[tuple] = []
    for begin in range(0, len(found), 500_000):
        some = docs[found[begin : begin + 500_000]]
        told_of = told[begin : begin + 500_000].astype(np.int32)
        rows.append((-1 - int(some[0] % buckets), b"", some.tobytes(), told_of.tobytes()))
    bucket = ((keys[firsts] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        lot = firsts[order[cuts[b] : cuts[b + 1]]]
        steps = [_pack(np.diff(x[lot], prepend=x.dtype.type(0))) for x in (docs, places)]
        rows.append((int(b), keys[lot].astype(search.kind).tobytes(), *steps))
    for first in range(0, len(rows), 64):
        yield _sent(*zip(*rows[first : first + 64], strict=True))


def _by_home(docs: np.ndarray, places: np.ndarray, homes: int) -> pa.Table:
    """Gather what was found into few rows, each for a group of documents."""
    home = (mix(docs.astype(np.uint64)) % np.uint64(homes)).astype(np.int32)
    order = np.argsort(home, kind="stable")
    used, begins = np.unique(home[order], return_index=True)
    lots = np.split(order, begins[1:]) if len(used) else []
    columns = [pa.array([x[lot].tobytes() for lot in lots], pa.binary()) for x in (docs, places)]
    return pa.table([pa.array(used, pa.int32()), *columns], ["home", "docs", "places"])


def _by_document(group: pa.Table) -> pa.Table:
    docs = np.frombuffer(b"".join(group["docs"].to_pylist()), dtype=np.int64)
    places = np.frombuffer(b"".join(group["places"].to_pylist()), dtype=np.int32)
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    begins = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
    lists = pa.ListArray.from_arrays(pa.array(np.append(begins, len(docs)).astype(np.int32)), pa.array(places))
    return pa.table({"doc_id": pa.array(docs[begins], pa.int64()), "places": lists})


def buckets_for(documents: DataFrame) -> int:
    """How many groups of keys keep each group small, from the size of the texts."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return total // GROUP_BYTES + 1


def find_repeats(texts: DataFrame, keys: Keys, search: Search) -> DataFrame:
    """Places whose key also occurs at another place (an earlier one, with `search.later`), as rows of FOUND.

    `texts` has doc_id, text and perhaps `places`, which `keys` is then given.
    """
    kind, buckets = search.kind, search.buckets

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            known = batch.column("places") if "places" in batch.schema.names else None
            for first, last, data, offsets in text_slices(batch.column("text")):
                before = None if known is None else known[first:last].to_pylist()
                found, owner, places = keys(data, offsets, before)
                held.append((found, ids[first:last][owner].astype(np.int64), places.astype(np.int32)))
                if sum(len(x[0]) for x in held) >= HELD:
                    yield from _ship(*map(np.concatenate, zip(*held, strict=True)), search)
                    held = []
        if held:
            yield from _ship(*map(np.concatenate, zip(*held, strict=True)), search)

    def compare(group: pa.Table) -> pa.Table:
        if group["bucket"][0].as_py() < 0:
            docs = np.frombuffer(b"".join(group["docs"].to_pylist()), dtype=np.int64)
            return _by_home(docs, np.frombuffer(b"".join(group["places"].to_pylist()), dtype=np.int32), buckets)
        parts = []
        for row in group.to_pylist():
            sent = np.frombuffer(row["keys"], dtype=kind)
            docs = np.cumsum(_unpack(row["docs"], len(sent), np.int64))
            parts.append((sent, docs, np.cumsum(_unpack(row["places"], len(sent), np.int32), dtype=np.int32)))
        found, docs, places = _in_order(*map(np.concatenate, zip(*parts, strict=True)))
        repeated, told, _ = search.marks(found, docs, places)
        return _by_home(docs[repeated], told.astype(np.int32), buckets)

    compared = texts.mapInArrow(send, SENT).groupBy("bucket").applyInArrow(compare, HOMED)
    return compared.groupBy("home").applyInArrow(_by_document, FOUND)


def with_places(documents: DataFrame, *found: DataFrame) -> DataFrame:
    """doc_id, text and, in `places`, all places found in each document (null if none)."""
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    merged = rows.groupBy(F.col("doc_id").alias("of")).agg(F.flatten(F.collect_list("places")).alias("places"))
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.join(merged, texts["doc_id"] == merged["of"], "left").drop("of")
