"""Packing documents into training sequences whose sources keep to target proportions.

Each source is a queue of documents. Deficit round-robin serves the queues window by window: in every round a
source earns its share of the window's tokens and sends as many whole portions of PORTION tokens as it can pay for;
what is left stays with it for the next round. So a small source saves up until a portion is worth sending, and
its documents are not scattered. A queue that runs dry leaves its place to the others. The deficits follow from the
round's number alone, since after r rounds a source has earned r times its share. So every document's place
in the stream of tokens follows from the number of tokens queued before it, and partitions pack their own
documents without waiting for each other. The stream is cut into sequences without gaps; only the last sequence
needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import settle
from shopstream.llm.subwords import text_encoder

SEQUENCE = 2048
#: Sequences in a window, within which the target proportions hold.
WINDOW_SEQUENCES = 64
#: A source sends so many tokens at a time, or none.
PORTION = SEQUENCE
END_OF_TEXT = 1
QUEUED = "part int, queue string, queued_before long, doc_id long, doc_tokens long, ids binary"
PIECE = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "source string, ids array<int>"
)


def _tokenize(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Each document's ids, and how many tokens of its queue the same partition holds before it."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(vocabulary), TaskContext.get().partitionId()
        ahead: dict[str | None, int] = {}
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                before, sizes, packed = [], [], []
                for text, queue in zip(rows["text"], rows["source"].to_pylist(), strict=True):
                    ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(END_OF_TEXT))
                    before.append(ahead.get(queue, 0))
                    ahead[queue] = before[-1] + len(ids)
                    sizes.append(len(ids))
                    # Ids below 65,536 take two bytes; the length tells which form it is.
                    packed.append((ids.astype(np.uint16) if ids.max() < 1 << 16 else ids).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(sizes), part, dtype=np.int32)),
                        rows["source"],
                        pa.array(before, pa.int64()),
                        rows["doc_id"],
                        pa.array(sizes, pa.int64()),
                        pa.array(packed, pa.binary()),
                    ],
                    ["part", "queue", "queued_before", "doc_id", "doc_tokens", "ids"],
                )

    chosen = documents.select(F.col("doc_id").cast("long"), "text", F.col("source").cast("string"))
    return chosen.mapInArrow(encode, QUEUED)


class Rounds:
    """Places in the packed stream under deficit round-robin, for queues of known sizes.

    Queues of weight 0 follow after all others, one by one.
    """

    def __init__(self, sizes: np.ndarray, weights: np.ndarray, window: int) -> None:
        self.sizes = sizes.astype(np.int64)
        # Portions that each queue earns in a round.
        self.earned = weights / max(weights.sum(), 1e-300) * window / PORTION
        last = np.where(weights > 0, 0, self.sizes)
        self.after = self.sizes[weights > 0].sum() + np.cumsum(last) - last

    def sent(self, rounds: np.ndarray, queue: int | None = None) -> np.ndarray:
        """Tokens that one queue, or each, has sent after so many whole rounds."""
        if queue is not None:
            return np.minimum(self.sizes[queue], np.floor(rounds * self.earned[queue]).astype(np.int64) * PORTION)
        return np.minimum(self.sizes, np.floor(rounds[:, None] * self.earned).astype(np.int64) * PORTION)

    def pieces(self, queue: int, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Cut tokens start..end of a queue where one round's portions end: the starts, and their places in the stream."""
        if not self.earned[queue]:
            return np.array([start]), np.array([self.after[queue] + start])
        portions = np.arange(start // PORTION, (end - 1) // PORTION + 1)
        # The round in which a portion is paid for; the division may be one off.
        rounds = np.ceil((portions + 1) / self.earned[queue]).astype(np.int64)
        rounds += np.floor(rounds * self.earned[queue]) < portions + 1
        rounds -= np.floor((rounds - 1) * self.earned[queue]) >= portions + 1
        rounds, firsts = np.unique(rounds - 1, return_index=True)
        starts = np.maximum(portions[firsts] * PORTION, start)
        now, later = self.sent(rounds), self.sent(rounds + 1)
        ahead = now.sum(axis=1) + (later - now)[:, :queue].sum(axis=1)
        return starts, ahead + starts - now[:, queue]


def pack(
    documents: DataFrame, vocabulary: str, targets: dict[str | None, float] | None = None, with_ids: bool = True
) -> DataFrame:
    """One PIECE per stretch of a document that lies whole in one sequence; each id is in exactly one piece.

    `targets` weighs the sources; a source without a weight, or every source if there are no targets, weighs as
    much as it has tokens, so that all queues end together. Sources of weight 0 are packed after all others. A null source is a queue of its own. A null or
    empty text is packed as its end mark alone. Every sequence holds SEQUENCE tokens but the last.
    `ids` is null unless `with_ids`. Other columns are ignored.
    """
    queued = settle(_tokenize(documents, vocabulary))
    held = queued.groupBy("part", "queue").agg(F.sum("doc_tokens").alias("tokens"))
    totals = {row["queue"]: row["tokens"] for row in held.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect()}
    names = sorted(totals, key=lambda name: (name is not None, name or ""))
    sizes = np.array([totals[name] for name in names], dtype=np.int64)
    weights = np.array([max(0, (targets or {}).get(name, totals[name])) for name in names], dtype=np.float64)
    earlier = F.sum("tokens").over(_earlier_parts())
    bases = held.select("part", F.col("queue").alias("of"), F.coalesce(earlier, F.lit(0)).alias("base"))
    placed = queued.join(bases, (queued["part"] == bases["part"]) & queued["queue"].eqNullSafe(bases["of"])).select(
        "queue", (F.col("base") + F.col("queued_before")).alias("begin"), "doc_id", "doc_tokens", "ids"
    )
    position = {name: k for k, name in enumerate(names)}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rounds = Rounds(sizes, weights, SEQUENCE * WINDOW_SEQUENCES)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                yield _cut_rows(batch.slice(first, 500), rounds, position, with_ids)

    return placed.mapInArrow(cut, PIECE)


def _earlier_parts():
    from pyspark.sql import Window

    return Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)


def _cut_rows(rows: pa.RecordBatch, rounds: Rounds, position: dict, with_ids: bool) -> pa.RecordBatch:
    out: list[list] = [[] for _ in range(9)]
    for row in rows.to_pylist():
        size = row["doc_tokens"]
        ids = np.frombuffer(row["ids"], dtype=np.uint16 if len(row["ids"]) == 2 * size else np.uint32)
        ids = ids.astype("<u4")
        starts, places = rounds.pieces(position[row["queue"]], row["begin"], row["begin"] + size)
        starts = starts - row["begin"]
        for start, end, place in zip(starts, np.append(starts[1:], size), places, strict=True):
            while start < end:
                length = min(end - start, SEQUENCE - place % SEQUENCE)
                piece = ids[start : start + length]
                values = (row["doc_id"], start, length, zlib.crc32(piece.tobytes()), size, place // SEQUENCE)
                values += (place % SEQUENCE, row["queue"], piece.astype(np.int32) if with_ids else None)
                for column, value in zip(out, values, strict=True):
                    column.append(value)
                start, place = start + length, place + length
    kinds = [pa.int64()] * 7 + [pa.string(), pa.list_(pa.int32())]
    names = [field.split()[0] for field in PIECE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(out, kinds, strict=True)], names)
