"""Linking documents whose sets of word 5-grams are alike, by prefixes with token combinations.

Two sets with a Jaccard similarity of at least PERCENT have most of their tokens in common. So a document
most of whose tokens occur nowhere else has no partner; the exact search goes on among the others alone.
If the tokens of all sets are put in one order, linked sets also share a token among their first few, their prefix.
Tokens of common passages come last in that order, and where they still reach a prefix, they are indexed as
pairs: they fall into classes, the prefix is made longer by one token for each class, and then linked sets that
share no single rare token share two tokens of some class. What shares a key is verified on the whole sets.

In a large group of near copies everything shares keys with everything. There each document is first compared with
one leader, the member with the fewest tokens of its own. If two members differ from the leader in more tokens
than they could have in common among these, they can't be linked, and the pair isn't formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import smallest_reachable
from shopstream.llm.repeats import Search, buckets_for, find_repeats, with_places
from shopstream.llm.storage import settle
from shopstream.llm.words import mix, text_slices, window_hashes, word_hashes

SHINGLE = 5
PERCENT = 75
#: So many of the most common tokens are indexed in pairs; the number only decides how fast the search is.
COMMON_TOKENS = 100_000
COMMON_IN = 20
CLASSES = 8
#: Sets below this size may share fewer tokens than the classes need; they index common tokens singly, too.
SMALL = 48
#: Bits of the small map of a set that rules out most pairs before their whole sets are read.
MAP_BITS = 2048
SETS = "doc_id long, n_shingles long, print long, shared binary, map array<long>"


def _token_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct 5-gram hashes of each text; a text of fewer words is one gram."""
    words, firsts = word_hashes(data, offsets, lower=True)
    grams = window_hashes(words, SHINGLE)
    sets = []
    for begin, end in zip(firsts[:-1], firsts[1:], strict=True):
        if end - begin >= SHINGLE:
            sets.append(np.unique(grams[begin : end - SHINGLE + 1]))
        elif end > begin:
            sets.append(mix(window_hashes(words[begin:end], end - begin) + np.uint64(end - begin)))
        else:
            sets.append(words[:0])
    return sets


def _tokens(data: np.ndarray, offsets: np.ndarray, _: list | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sets = _token_sets(data, offsets)
    sizes = np.array([len(tokens) for tokens in sets])
    places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), places


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and hash of each set, and its shared tokens if enough are shared for a link."""
    names = [field.split()[0] for field in SETS.split(", ")]
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text")):
            rows = []
            places = batch.column("places")[first:last]
            for tokens, shared in zip(_token_sets(data, offsets), places, strict=True):
                found = np.unique(shared.values.to_numpy()) if shared.is_valid else np.zeros(0, dtype=np.int32)
                linked = 0 < 100 * len(found) >= PERCENT * len(tokens)
                mark = mix(np.array([mix(tokens).sum(dtype=np.uint64)]))[0]
                small = np.zeros(MAP_BITS, dtype=bool)
                small[tokens % np.uint64(MAP_BITS)] = True
                sent = (tokens[found].tobytes(), np.packbits(small).view(np.int64)) if linked else (None, None)
                rows.append((len(tokens), mark.astype(np.int64), *sent))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), KINDS, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:last], *columns], names)


KINDS = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))


def _common_tokens(sets: DataFrame) -> np.ndarray:
    """The tokens of the most sets, as far as single tasks see them often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = np.frombuffer(b"".join(batch.column("shared").to_pylist()), dtype=np.int64)
            tokens, counts = np.unique(shared, return_counts=True)
            often = counts > 2
            yield pa.RecordBatch.from_arrays([pa.array(tokens[often]), pa.array(counts[often])], ["token", "n"])

    found = sets.select("shared").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = found.where(F.col("n") >= COMMON_IN).orderBy(F.desc("n"), "token").limit(COMMON_TOKENS)
    return np.sort(np.array([row["token"] for row in top.select("token").collect()], dtype=np.int64).astype(np.uint64))


def prefix_keys(shared: np.ndarray, size: int, common: np.ndarray) -> np.ndarray:
    """Keys of which linked sets have one in common.

    `shared` are the sorted tokens that other sets have, `size` counts all. Tokens that no other set has
    come first in the order, then the rare ones, then the common.
    """
    often = np.isin(shared, common, assume_unique=True)
    prefix = size - -(-PERCENT * size // 100) + 1 - (size - len(shared))
    rare = shared[~often]
    singles = rare[: prefix + CLASSES]
    late = shared[often][: max(0, prefix + CLASSES - len(rare))]
    keys = [singles]
    if size < SMALL * 100 / PERCENT:
        keys.append(late)
    kind = late % np.uint64(CLASSES)
    for c in range(CLASSES if size >= SMALL else 0):
        members = late[kind == c]
        left, right = np.triu_indices(len(members), 1)
        keys.append(mix(members[left] * np.uint64(3) + mix(members[right])))
    return np.concatenate(keys)


def _index(sets: DataFrame, common: np.ndarray) -> DataFrame:
    """The keys of each set, with the share of its tokens that it has in common with any other."""
    shared_common = sets.sparkSession.sparkContext.broadcast(common)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = np.frombuffer(row["shared"], dtype=np.uint64)
                keys = prefix_keys(tokens, row["n_shingles"], shared_common.value)
                docs = np.full(len(keys), row["doc_id"], dtype=np.int64)
                typical = np.full(len(keys), len(tokens) / row["n_shingles"], dtype=np.float32)
                columns = [pa.array(keys.view(np.int64)), pa.array(docs), pa.array(typical)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "id", "typical"])

    return sets.select("doc_id", "n_shingles", "shared").mapInArrow(index, "key long, id long, typical float")


COMPARED = "a long, b long, linked boolean, n long, apart long, common long"


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Whether the whole sets of each pair (`a`, `b`) are alike enough.

    Also the size of a, in how many tokens it differs from b, and how many of these a third set can have or lack, too.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (batch.slice(k, 200) for batch in batches for k in range(0, batch.num_rows, 200)):
            out = []
            for row in rows.to_pylist():
                one, other = (np.frombuffer(row[name], dtype=np.uint64) for name in ("shared_a", "shared_b"))
                size_a, size_b = row["size_a"], row["size_b"]
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked = 100 * both >= PERCENT * (size_a + size_b - both)
                apart, common = size_a + size_b - 2 * both, size_b - both + len(one) - both
                out.append((row["a"], row["b"], linked, size_a, apart, common))
            names = [field.split()[0] for field in COMPARED.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], names)

    for side in ("a", "b"):
        named = {"doc_id": side, "n_shingles": f"size_{side}", "shared": f"shared_{side}"}
        pairs = pairs.join(sets.select(*named).withColumnsRenamed(named), side)
    return pairs.mapInArrow(compare, COMPARED)


def _may_be_alike() -> Column:
    """Whether the maps of a pair allow enough tokens in common.

    Each bit that only one of two maps has stands for at least one token that the other set lacks.
    """
    lacks_b, lacks_a = (
        F.aggregate(
            F.zip_with(one, other, lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y)))), F.lit(0), lambda n, k: n + k
        )
        for one, other in (("map_a", "map_b"), ("map_b", "map_a"))
    )
    both = F.least(F.col("size_a") - lacks_b, F.col("size_b") - lacks_a)
    return (100 + PERCENT) * both >= PERCENT * (F.col("size_a") + F.col("size_b"))


def _leaders(index: DataFrame) -> DataFrame:
    """For each document `a` the one most typical of its keys, `b`; not for leaders of all their keys."""
    order = F.struct("typical", -F.col("id"))
    heads = index.groupBy("key").agg(F.max_by("id", order).alias("b"), F.count("*").alias("n")).where("n > 1")
    met = index.join(heads, "key").where("id <> b").groupBy(F.col("id").alias("a"), "b").agg(F.count("*").alias("n"))
    return met.groupBy("a").agg(F.max_by("b", F.struct("n", -F.col("b"))).alias("b"))


def _pairs_across(index: DataFrame, groups: DataFrame, led: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs that share a key, are still in different groups, and may be alike by their maps and their leader."""
    leader = led.select(F.col("a").alias("id"), F.col("b").alias("leader"), "n", "apart", "common")
    placed = index.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("group"))
    open_keys = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    placed = placed.join(open_keys.where("low < high"), "key").join(leader, "id", "left").drop("low", "high")
    maps = sets.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "map")
    placed = settle(placed.join(maps, "id"))
    one, other = (placed.withColumnsRenamed({c: f"{c}_{side}" for c in placed.columns if c != "key"}) for side in "ab")
    # Sets x and y are linked if they differ in no more than this share of |x| + |y| tokens.
    slack = (100 - PERCENT) / (100 + PERCENT)
    apart = F.col("apart_a") + F.col("apart_b") - 2 * F.least("common_a", "common_b")
    too_far = (F.col("leader_a") == F.col("leader_b")) & (apart > slack * (F.col("n_a") + F.col("n_b")) + 1e-6)
    tried = F.coalesce(F.col("leader_a") == F.col("id_b"), F.lit(False)) | F.coalesce(
        F.col("leader_b") == F.col("id_a"), F.lit(False)
    )
    fits = (F.col("id_a") < F.col("id_b")) & (F.col("group_a") != F.col("group_b"))
    fits &= ~F.coalesce(too_far, F.lit(False)) & ~tried & _may_be_alike()
    pairs = one.join(other, (one["key"] == other["key"]) & fits)
    return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def similar_groups(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over links, for each document.

    Texts are compared by their sets of distinct 5-grams of words with A-Z in lower case; a text of fewer words is one
    gram. Null texts and texts without words are linked with nothing. Rows that share a doc_id should share a text.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    shared = settle(find_repeats(texts, _tokens, Search(buckets_for(texts), exact=False)))
    sets = settle(with_places(texts, shared).mapInArrow(_describe, SETS))
    # Equal sets are one class from here on; only its first document is compared with others.
    classes = sets.where("n_shingles > 0").groupBy("n_shingles", "print").agg(F.min("doc_id").alias("first"))
    heads = sets.where(F.col("shared").isNotNull()).join(classes.select(F.col("first").alias("doc_id")), "doc_id", "semi")
    heads = settle(heads)
    index = settle(_index(heads, _common_tokens(heads)))
    near = settle(_compared(_leaders(index), heads))
    # Leaders are more typical than those they lead, so their own leaders draw a group together under one.
    upper = near.select(F.col("a").alias("b"), F.col("b").alias("top"))
    far = settle(_compared(near.join(upper, "b").select("a", F.col("top").alias("b")), heads))
    led = near.join(far.select("a"), "a", "anti").unionByName(far)
    links = near.unionByName(far).where("linked").select("a", "b")
    rest = settle(_pairs_across(index, smallest_reachable(links), led, heads))
    rest = settle(_compared(rest, heads).where("linked"))
    groups = smallest_reachable(links.unionByName(rest.select("a", "b"))).withColumnRenamed("id", "first")
    member = sets.join(classes, ["n_shingles", "print"], "left").join(groups, "first", "left")
    return member.select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
