"""Approximate nearest neighbours by inner product, over graphs that NN-descent builds.

A neighbour of a neighbour is likely a neighbour. The nodes are dealt into parts of bounded size, and each part gets a
graph of its own: every vector starts with the best of some blocks of vectors that lie on the same side of random
planes, and then looks for better ones among the neighbours of its neighbours, until hardly any list changes. A search
walks each part's graph greedily, expanding the best nodes that it hasn't expanded yet until none is left among those it
keeps, and the best of all parts are the answer. So a graph never leaves its task while it grows, vectors are shuffled a
few times in all, and memory doesn't depend on the size of the table. Building takes time in proportion to the nodes,
searching to the queries times the parts. Equal vectors are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.storage import settle
from shopstream.llm.words import mix

#: Nodes in one part, and queries that one task asks of it.
PART = 1 << 14
LOT = 1 << 13
DEGREE = 32
#: Of so many links of a node, the best in either direction, searches go on.
LINKS = 48
#: Each node looks at so many neighbours of so many neighbours in a round.
INTRODUCED = 16
#: Rounds end when at most this share of all list entries is new.
SETTLED = 0.15
#: First neighbours come from so many orders of the vectors, each cut into blocks.
ORDERS = 4
BLOCK = 1024
PLANES = 10
#: A search starts from the best of so many nodes, keeps the best BEAM and expands up to EXPANDED at once.
ENTRIES = 256
BEAM = 96
EXPANDED = 8
#: Vector components that are gathered at a time.
HELD = 1 << 22
GRAPH = "part long, id long, vector binary, links binary"
FOUND = "id long, near long, score double"


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Packed vectors as rows, in double precision."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(len(column), -1)


def _packed(nodes: DataFrame, parts: int) -> DataFrame:
    """`part`, `id`, and `vector` as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch["vector"].flatten().to_numpy().astype(np.float64).reshape(batch.num_rows, -1)
                part = (mix(batch["id"].to_numpy().astype(np.uint64)) >> np.uint64(33)).astype(np.int64) % parts
                columns = [pa.array(part), batch["id"], pa.array([x.tobytes() for x in rows])]
                yield pa.RecordBatch.from_arrays(columns, ["part", "id", "vector"])

    return nodes.mapInArrow(pack, "part long, id long, vector binary")


def _take(order: np.ndarray, *tables: np.ndarray) -> list[np.ndarray]:
    return [np.take_along_axis(table, order, 1) for table in tables]


def _merged(
    near: np.ndarray, score: np.ndarray, more: np.ndarray, more_score: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """The `count` best different neighbours in each row of both tables, best first, and how many the second added."""
    known = near.shape[1]
    near, score = np.concatenate([near, more], axis=1), np.concatenate([score, more_score], axis=1)
    order = np.argsort(near, axis=1, kind="stable")
    near, score = _take(order, near, score)
    score[:, 1:][near[:, 1:] == near[:, :-1]] = -np.inf
    best = np.argpartition(-score, count - 1, axis=1)[:, :count]
    near, score, order = _take(best, near, score, order)
    added = np.count_nonzero((order >= known) & (score > -np.inf))
    return *_take(np.argsort(-score, axis=1), near, score), added


def _first_lists(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best neighbours of each vector in its blocks; places without one name the vector itself, with no score."""
    near = np.repeat(np.arange(len(vectors))[:, None], DEGREE, axis=1)
    score = np.full(near.shape, -np.inf)
    random = np.random.default_rng(1)
    for _ in range(ORDERS):
        sides = vectors @ random.normal(size=(vectors.shape[1], PLANES + 1))
        order = np.lexsort((sides[:, -1], (sides[:, :PLANES] > 0) @ (1 << np.arange(PLANES))))
        for first in range(0, len(order), BLOCK):
            rows = order[first : first + BLOCK]
            count = min(DEGREE, len(rows) - 1)
            if count:
                scores = vectors[rows] @ vectors[rows].T
                np.fill_diagonal(scores, -np.inf)
                best = np.argpartition(-scores, count - 1, axis=1)[:, :count]
                near[rows], score[rows], _ = _merged(near[rows], score[rows], rows[best], *_take(best, scores), DEGREE)
    return near, score


def _both_ways(near: np.ndarray, score: np.ndarray) -> np.ndarray:
    """The best links of each node, whichever end has the other in its list."""
    ends, starts = near.ravel(), np.repeat(np.arange(len(near)), near.shape[1])
    order = np.lexsort((-score.ravel(), ends))
    order = order[score.ravel()[order] > -np.inf]
    ends, starts, scores = ends[order], starts[order], score.ravel()[order]
    place = np.arange(len(ends)) - np.searchsorted(ends, ends)
    kept = place < LINKS
    back = np.repeat(np.arange(len(near))[:, None], LINKS, axis=1)
    back_score = np.full(back.shape, -np.inf)
    back[ends[kept], place[kept]], back_score[ends[kept], place[kept]] = starts[kept], scores[kept]
    return _merged(near, score, back, back_score, LINKS)[0]


def _links(vectors: np.ndarray) -> np.ndarray:
    """For each vector the places of about the nearest others, by NN-descent."""
    near, score = _first_lists(vectors)
    step = max(1, HELD // (INTRODUCED**2 * vectors.shape[1]))
    while True:
        links, added = _both_ways(near, score)[:, :INTRODUCED], 0
        for first in range(0, len(near), step):
            rows = np.arange(first, min(first + step, len(near)))
            met = links[links[rows]].reshape(len(rows), -1)
            scores = np.matmul(vectors[met], vectors[rows][:, :, None])[:, :, 0]
            scores[met == rows[:, None]] = -np.inf
            near[rows], score[rows], new = _merged(near[rows], score[rows], met, scores, DEGREE)
            added += new
        if added <= SETTLED * near.size:
            return _both_ways(near, score)


def _build_graphs(nodes: DataFrame) -> DataFrame:
    """GRAPH rows: each node with the places of its links among the nodes of its part, in the order of their ids."""

    def build(part: pa.Table) -> pa.Table:
        part = part.sort_by("id")
        links = _links(_matrix(part["vector"])).astype(np.int32)
        return part.append_column("links", pa.array([row.tobytes() for row in links]))

    return nodes.groupBy("part").applyInArrow(build, GRAPH)


def _single(vectors: np.ndarray) -> np.ndarray:
    """These vectors, scaled to fit, in single precision."""
    return (vectors / np.abs(vectors).max()).astype(np.float32)


def _walk(vectors: np.ndarray, links: np.ndarray, asked: np.ndarray, own: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the best nodes that a walk over the links finds for each asked vector.

    `own` is the place of the asked vector itself, or that of any node. Places without a node have no score. The way is
    found in single precision, scores are exact.
    """
    count, nodes = len(asked), len(vectors)
    exact, (vectors, asked) = (vectors, asked), (_single(vectors), _single(asked))
    entries = np.linspace(0, nodes - 1, min(ENTRIES, nodes)).astype(np.int64)
    row = np.repeat(np.arange(count), len(entries) + 1)
    place = np.concatenate([np.tile(entries, (count, 1)), own[:, None]], axis=1).ravel()
    seen = np.full(count * nodes, -1, dtype=np.int32)
    near, score = np.zeros((count, beam), dtype=np.int64), np.full((count, beam), -np.inf, dtype=np.float32)
    ahead = np.zeros(near.shape, dtype=bool)
    while len(row):
        key = row * nodes + place
        key = key[seen[key] < 0]
        # Of a place that comes twice, the last mark stays, and only its own row goes on.
        seen[key] = mark = np.arange(len(key), dtype=np.int32)
        key = key[seen[key] == mark]
        row, place = np.divmod(key, nodes)
        found = np.einsum("ij,ij->i", vectors[place], asked[row])
        better = found > score[row, -1]
        row, place, found = row[better], place[better], found[better]
        sizes = np.bincount(row, minlength=count)
        at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        more, more_score = (np.full((count, sizes.max()), x) for x in (0, np.float32(-np.inf)))
        more[row, at], more_score[row, at] = place, found
        near, score = np.concatenate([near, more], axis=1), np.concatenate([score, more_score], axis=1)
        ahead = np.concatenate([ahead, more_score > -np.inf], axis=1)
        near, score, ahead = _take(np.argsort(-score, axis=1)[:, :beam], near, score, ahead)
        now = ahead & (np.cumsum(ahead, axis=1) <= EXPANDED)
        ahead &= ~now
        row, at = np.nonzero(now)
        row, place = np.repeat(row, links.shape[1]), links[near[row, at]].ravel()
    row, at = np.nonzero(score > -np.inf)
    score = score.astype(np.float64)
    score[row, at] = np.einsum("ij,ij->i", exact[0][near[row, at]], exact[1][row])
    return tuple(_take(np.lexsort((near, -score), axis=1), near, score))


def _search(starts: DataFrame, nodes: DataFrame, parts: int, lots: int, count: int) -> DataFrame:
    """FOUND rows: the `count` best nodes, itself included, that walks over all graphs find for each node in `starts`."""

    def search(key: tuple, asked: pa.Table, graph: pa.Table) -> pa.Table:
        if not (asked.num_rows and graph.num_rows):
            return pa.table({"id": pa.array([], pa.int64()), "near": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        graph = graph.sort_by("id")
        ids, vectors = graph["id"].to_numpy(), _matrix(graph["vector"])
        links = np.frombuffer(b"".join(graph["links"].to_pylist()), dtype=np.int32).reshape(len(ids), -1)
        queries, asking = asked["id"].to_numpy(), _matrix(asked["vector"])
        own = np.minimum(np.searchsorted(ids, queries), len(ids) - 1)
        step = min(256, max(1, HELD // (EXPANDED * LINKS * vectors.shape[1])))
        found = []
        for first in range(0, len(queries), step):
            some = slice(first, first + step)
            near, score = _walk(vectors, links, asking[some], own[some], max(BEAM, 4 * count))
            near, score = near[:, :count], score[:, :count]
            row, at = np.nonzero(score > -np.inf)
            found.append((queries[some][row], ids[near[row, at]], score[row, at]))
        return pa.table(dict(zip(("id", "near", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    lot = F.pmod(F.xxhash64("id"), F.lit(lots))
    every_part, every_lot = (F.explode(F.sequence(*(F.lit(x).cast("long") for x in (0, n - 1)))) for n in (parts, lots))
    asked = nodes.join(starts, "id", "semi").select("id", "vector", lot.alias("lot"))
    asked = asked.select("*", every_part.alias("part")).groupBy("part", "lot")
    graphs = settle(_build_graphs(nodes)).select("*", every_lot.alias("lot")).groupBy("part", "lot")
    return _first(asked.cogroup(graphs).applyInArrow(search, FOUND), "id", count).drop("rank")


def _usable() -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))


def _first(rows: DataFrame, of: str, count: int) -> DataFrame:
    """The `count` highest scores for each value of `of`, ties to the smaller id."""
    rank = F.row_number().over(Window.partitionBy(of).orderBy(F.desc("score"), "near"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= count)


def nearest(embeddings: DataFrame, queried: Column, count: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the `count` nearest found for each row that `queried` selects.

    Nearness is the inner product, ties go to the smaller vec_id, and a row isn't its own neighbour. Null and zero vectors,
    and those with null or non-finite components, take no part; a repeated vec_id counts once.
    """
    vectors = embeddings.select("vec_id", F.col("embedding").alias("vector"), queried.alias("asks"))
    vectors = vectors.where(_usable()).dropDuplicates(["vec_id"])
    equal = settle(vectors.groupBy("vector").agg(F.min("vec_id").alias("id")))
    members = settle(vectors.join(equal, "vector").select("id", "vec_id", "asks"))
    size, asking = equal.count(), members.where("asks").select("id").distinct()
    parts, lots = size // PART + 1, asking.count() // LOT + 1
    nodes = settle(_packed(equal.select("id", "vector"), parts))
    # One more than asked for, as the query itself doesn't count.
    near = _search(asking, nodes, parts, lots, count + 1)
    # Of equal vectors, too, only the first can be among the nearest.
    place = F.row_number().over(Window.partitionBy("id").orderBy("vec_id"))
    first = members.withColumn("place", place).where(F.col("place") <= count + 1).select(F.col("id").alias("near"), "vec_id")
    asked = members.where("asks").select("id", F.col("vec_id").alias("query_id"))
    found = near.join(first, "near")
    found = _first(found.select("id", F.col("vec_id").alias("near"), "score"), "id", count + 1).drop("rank")
    found = asked.join(found, "id").where(F.col("near") != F.col("query_id"))
    return _first(found, "query_id", count).select("query_id", "rank", F.col("near").alias("vec_id"), "score")
