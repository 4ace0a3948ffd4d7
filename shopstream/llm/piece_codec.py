"""SentencePiece ids of whole texts, with giant texts cut into chunks that are encoded in parallel.

The ids are those that the vocabulary's own library gives for the whole text. Two neighbouring characters that stand next to
each other in no piece always belong to different pieces, whatever surrounds them. A giant text is cut at such
places only, so its chunks can be encoded each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts of more characters are cut into chunks of at least CHUNK.
GIANT = 65_536
CHUNK = 16_384
#: Makes a vocabulary file take text as it is (normalizer_spec without character map, added or removed blanks, escapes).
_AS_IS = b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00"
ENCODED = "doc_id long, ids array<int>"
CHUNKS = "doc_id long, chunk int, text string"
#: Characters or ids that a task turns into Python objects at a time.
HELD = 1 << 18


class Pieces:
    """A vocabulary file, and where its pieces allow a text to be cut."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self._model = file.read()

    def _load(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=model)

    # Each task loads only what its step needs.
    @cached_property
    def library(self):
        return self._load(self._model)

    @cached_property
    def normalized(self):
        """The library for text that is normalized already."""
        return self._load(self._model + _AS_IS)

    @cached_property
    def known(self) -> list[str]:
        return [self.library.id_to_piece(i) for i in range(self.library.vocab_size()) if not self._special(i)]

    @cached_property
    def single(self) -> set[str]:
        return {piece for piece in self.known if len(piece) == 1}

    @cached_property
    def inside(self) -> set[str]:
        """Pairs of characters that stand side by side in some piece."""
        return {piece[k : k + 2] for piece in self.known for k in range(len(piece) - 1)}

    def _special(self, i: int) -> bool:
        return self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)

    def cut(self, text: str, size: int = CHUNK) -> list[str]:
        """Chunks of normalized text, of at least `size` characters but for the last.

        Characters without a piece don't start a chunk, as the library may join a run of them. Without a place to
        cut, a chunk goes on.
        """
        chunks, start, at = [], 0, size
        while at < len(text):
            if text[at] in self.single and text[at - 1 : at + 1] not in self.inside:
                chunks.append(text[start:at])
                start, at = at, at + size
            else:
                at += 1
        return [*chunks, text[start:]]


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    """The pieces of a vocabulary file, read once per process."""
    return Pieces(path)


def _held(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows that together hold about HELD characters or ids."""
    upto, first = np.append(0, np.cumsum(sizes)), 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(upto, upto[first] + HELD, side="right")) - 1)
        yield first, last
        first = last


def _lists(ids: list[list[int]]) -> pa.Array:
    offsets = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.array(x, dtype=np.int32) for x in ids]))


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """ENCODED for each document; null and empty texts have no ids. A repeated doc_id must have one text."""

    def segment(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
        library = pieces(vocabulary).library if whole else pieces(vocabulary).normalized
        for batch in batches:
            for first, last in _held(batch["size"].to_numpy()):
                rows = batch.slice(first, last - first)
                ids = _lists(library.encode(rows["text"].to_pylist(), num_threads=1))
                names = [name for name in rows.schema.names if name not in ("text", "size")]
                yield pa.RecordBatch.from_arrays([*(rows[name] for name in names), ids], [*names, "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                chunks = pieces(vocabulary).cut(pieces(vocabulary).library.normalize(text.as_py()))
                columns = [pa.array([doc.as_py()] * len(chunks), pa.int64()), pa.array(range(len(chunks)), pa.int32()), chunks]
                yield pa.RecordBatch.from_arrays([*columns[:2], pa.array(columns[2], pa.string())], ["doc_id", "chunk", "text"])

    size = F.length("text").alias("size")
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    short = texts.where(F.length("text") <= GIANT).select("*", size).mapInArrow(lambda rows: segment(rows, True), ENCODED)
    giant = texts.where(F.length("text") > GIANT).mapInArrow(cut, CHUNKS)
    parts = giant.repartition("doc_id", "chunk").select("*", size).mapInArrow(
        lambda rows: segment(rows, False), "doc_id long, chunk int, ids array<int>"
    )
    ordered = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    joined = parts.groupBy("doc_id").agg(F.flatten(F.transform(ordered, lambda part: part["ids"])).alias("ids"))
    return short.unionByName(joined)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """`encoded` with the `text` that its ids stand for; null and empty ids give an empty text, each row for itself."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = pieces(vocabulary).library
        for batch in batches:
            for first, last in _held(batch["ids"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)):
                rows = batch.slice(first, last - first)
                texts = [library.decode(ids) if ids else "" for ids in rows["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(read, f"{ENCODED}, text string")
