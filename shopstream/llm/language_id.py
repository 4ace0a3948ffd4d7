"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit, linear in the shares of hashed
byte n-grams, predicts that bit for a text; decoding chooses the language whose codeword
loses least, each bit weighted by how often its classifier was right on texts it had not
learned from. A few wrong bits therefore don't change the language, and a text whose two best
codewords lie close together is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.words import text_slices

UNDETERMINED = "und"
BUCKETS = 1 << 13
#: Training reads about so many texts of each language, and of longer ones a piece of SAMPLE_CHARS from a random place.
SAMPLE_PER_LANGUAGE = 600
SAMPLE_CHARS = 20_000
#: A text is ambiguous if the best language is less likely than this.
SURE = 0.5
RESULT = "doc_id long, lang_pred string, score double, ambiguous boolean"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class Model:
    languages: list[str]
    codes: np.ndarray  # languages x bits, of -1 and 1
    weights: np.ndarray  # bits x buckets
    bias: np.ndarray
    trust: np.ndarray  # weight of each bit in decoding


def codewords(count: int) -> np.ndarray:
    """`count` codewords from a Hadamard matrix, without columns that tell no languages apart or repeat another."""
    matrix = np.ones((1, 1), dtype=np.int8)
    while len(matrix) < max(16, count + 1):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    matrix = matrix[1 : count + 1]
    matrix = matrix * matrix[:1]  # a column and its complement ask the same
    columns = np.unique(matrix, axis=1)
    return columns[:, np.abs(columns.sum(axis=0, dtype=int)) < count]


def _grams(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all `width`-byte grams of each text, and where each text's grams begin (one more than texts)."""
    count = max(0, len(data) - width + 1)
    key = np.full(count, width, dtype=np.uint32)
    low = _LOWER[data]
    for k in range(width):
        key = key * np.uint32(0x01000193) ^ low[k : k + count]
    key = key * np.uint32(0x9E3779B1) >> np.uint32(32 - 13)
    lengths = np.diff(offsets)
    kept = np.ones(count, dtype=bool)
    for k in range(1, width):  # grams that run into the next text
        ends = offsets[1:] - k
        kept[ends[(ends >= 0) & (ends < count) & (lengths >= k)]] = False
    return key[kept], np.concatenate([[0], np.cumsum(np.maximum(lengths - width + 1, 0))])


def train(documents: DataFrame) -> Model | None:
    """Fit the bit classifiers on a bounded sample of labelled texts; None if there are no labelled texts."""
    places = F.greatest(F.length("text") - SAMPLE_CHARS + 1, F.lit(1))
    start = (F.pmod(F.xxhash64("doc_id", F.lit("place")), places) + 1).cast("int")
    piece = F.col("text").substr(start, F.lit(SAMPLE_CHARS)).alias("text")
    labelled = documents.where(F.col("lang").isNotNull()).select("doc_id", "lang", piece).where(F.col("text").rlike(r"\p{L}"))
    sizes = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, SAMPLE_PER_LANGUAGE / n)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = labelled.where(draw < share[F.col("lang")]).toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["doc_id", "lang", "text"])
    languages = sorted(sample["lang"].unique())
    codes = codewords(len(languages))
    shares = np.zeros((len(sample), BUCKETS), dtype=np.float32)
    for row, text in enumerate(sample["text"]):
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        for width in (3, 4):
            grams, _ = _grams(data, np.array([0, len(data)]), width)
            shares[row] += np.bincount(grams, minlength=BUCKETS)
    shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1)
    targets = codes[np.searchsorted(languages, sample["lang"])].astype(np.float64)
    held = np.arange(len(sample)) % 5 == 0
    trust = np.ones(codes.shape[1])
    if (~held).any():
        weights, bias = _fit(shares[~held], targets[~held])
        right = (np.sign(shares[held] @ weights.T + bias) == targets[held]).mean(axis=0)
        trust = np.clip(2 * right - 1, 0.05, 1)
    weights, bias = _fit(shares, targets)
    return Model(list(languages), codes, weights.astype(np.float32), bias, trust)


def _fit(shares: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ridge regression of all bits at once, in the space of the sampled texts."""
    scale = 1 / np.sqrt(shares.mean(axis=0) + 1e-5)
    centre, middle = shares.mean(axis=0), targets.mean(axis=0)
    scaled = (shares - centre) * scale
    kernel = (scaled @ scaled.T).astype(np.float64)
    ridge = 0.1 * np.trace(kernel) / len(kernel) + 1e-9
    weights = scaled.T @ np.linalg.solve(kernel + ridge * np.eye(len(kernel)), targets - middle)
    weights = (weights * scale[:, None]).T
    return weights, middle - weights @ centre


def decode(model: Model, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and likelihood of the language whose codeword loses least on real-valued bits (texts x bits)."""
    loss = np.stack([np.logaddexp(0, -4 * bits * code) @ model.trust for code in model.codes], axis=1)
    likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
    likely /= likely.sum(axis=1, keepdims=True)
    best = likely.argmax(axis=1)
    return best, likely[np.arange(len(best)), best]


def _bits(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total, grams_of = np.zeros((len(offsets) - 1, len(model.bias))), np.zeros(len(offsets) - 1)
    for width in (3, 4):
        grams, firsts = _grams(data, offsets, width)
        filled = np.flatnonzero(np.diff(firsts))
        if len(filled):
            for bit, weights in enumerate(model.weights):
                total[filled, bit] += np.add.reduceat(weights[grams], firsts[filled], dtype=np.float64)
            grams_of += np.diff(firsts)
    return total / np.maximum(grams_of, 1)[:, None] + model.bias


def identify(documents: DataFrame, model: Model | None) -> DataFrame:
    """RESULT for each row of `documents`, from its whole text alone.

    `lang_pred` is UNDETERMINED, with score 0, if the text is null or has no letters, or if nothing was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            letters = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool)
            for first, last, data, offsets in text_slices(batch.column("text")):
                names = np.full(last - first, UNDETERMINED, dtype=object)
                scores = np.zeros(last - first)
                if model is not None:
                    best, likely = decode(model, _bits(model, data, offsets))
                    known = letters[first:last]
                    names[known] = np.array(model.languages, dtype=object)[best[known]]
                    scores[known] = likely[known]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last], pa.array(names, pa.string()), scores, pa.array(scores < SURE)],
                    ["doc_id", "lang_pred", "score", "ambiguous"],
                )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select(F.col("doc_id").cast("long"), "text", letters.alias("letters")).mapInArrow(score, RESULT)


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents whose language is clear, with all their columns.

    Null texts and texts without letters go; repeated rows share their fate. With no document that names a language,
    nothing can be learned, and all go.
    """
    clear = identify(documents, train(documents)).where(~F.col("ambiguous")).select("doc_id")
    return documents.join(clear, "doc_id", "left_semi").select(documents.columns)
