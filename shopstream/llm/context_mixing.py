"""Scoring texts by a language model that mixes the predictions of several contexts bit by bit.

A text is a sequence of words and an end. Frequent words are symbols of their own. One more symbol stands for any
other known word, which its count then singles out, and new words are spelt in bytes. In the texts learned from, words
that occur nowhere else are the new ones. Each symbol
is a path of bits down a code tree. For every bit, six contexts (the symbols before it, the spelt part of its
word, the word before) look up, in hashed tables, how often either value followed in the learned texts. A
logistic mixer adds up what they say by weights that its gate chooses, and a table of corrections refines the
sum. Weights and corrections are fitted on all learned texts, each told by tables that it isn't part of, and go on
learning within every stretch of a text.

The counts of words grow with the corpus and are never gathered in one place: documents are dealt into blocks, and
each block gets the counts of its own words.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import settle
from shopstream.llm.words import mix, owners, running_hash, span_hash, text_slices, word_spans

#: Slots of each context's table, whatever the size of the corpus.
SLOT_BITS = 19
CONTEXTS = 6
#: A word is a symbol of its own from this share of all tokens on, so there are at most so many.
FREQUENT_SHARE = 100_000
#: The tables of one block in so many teach the mixer on the other blocks, and theirs teach it on that one.
FOLDS = 8
#: Least number of steps in which a block's texts fit the mixer.
FIT_STEPS = 6
#: Bits after which a text's weights start again from the fitted ones.
STRETCH = 2048
#: Bits that are predicted before the weights follow.
TURN = 32
#: Bytes of text in a block, in a group of words and in one step of the mixer.
BLOCK_BYTES = 8 << 20
STEP_BYTES = 1 << 17
#: Bits whose slots are counted at once.
COUNTED = 1 << 20
#: Partial tables that one task adds up.
ADDED = 32

SCORE = (
    "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, "
    "n_bytes long, bits_per_byte double"
)
_ASKED = "bucket int, block int, words binary, counts binary, letters binary"
_TOLD = (
    "block int, bucket int, counts binary, tokens long, words long, seen long, "
    "frequent array<struct<word: long, n: long>>, letters array<long>"
)
_TABLE = "context int, part int, counts binary"
_END, _SEEN, _FREQUENT = 256, 257, 258
_END_WORD = np.uint64(0x5851F42D4C957F2D)
_RATE, _REFINE_RATE = 0.004, 0.02
_LEVELS = 24


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of all tokens, each text's words and then its end, and where each text's tokens begin."""
    starts, ends, firsts = word_spans(data, offsets)
    count = len(starts) + len(offsets) - 1
    closing = firsts[1:] + np.arange(len(offsets) - 1)
    word = np.ones(count, dtype=bool)
    word[closing] = False
    begin, end = np.repeat(len(data), count), np.repeat(len(data), count)
    begin[word], end[word] = starts, ends
    hashes = np.full(count, _END_WORD)
    hashes[word] = span_hash(running_hash(data), starts, ends)
    return hashes, begin, end, firsts + np.arange(len(firsts))


def _lowered(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def _code(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A code tree by Huffman's rule: where each symbol's path begins, and the nodes and bits on all paths."""
    heap = [(float(weight), k) for k, weight in enumerate(weights)]
    heapq.heapify(heap)
    parent, node = {}, len(weights)
    while len(heap) > 1:
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[left], parent[right] = (node, 0), (node, 1)
        heapq.heappush(heap, (a + b, node))
        node += 1
    begins, nodes, bits = [0], [], []
    for symbol in range(len(weights)):
        path = []
        while symbol in parent:
            path.append(parent[symbol])
            symbol = parent[symbol][0]
        nodes += [at for at, _ in reversed(path)]
        bits += [bit for _, bit in reversed(path)]
        begins.append(len(nodes))
    return np.array(begins), np.array(nodes, dtype=np.uint32), np.array(bits, dtype=np.uint8)


class Turns:
    """The order in which the mixer reads bits: turn by turn, in each the first bits of all stretches, then their next ones.

    Stretches of a text don't wait for each other. The longest come first, and in its last turn a stretch is filled up.
    """

    def __init__(self, borders: np.ndarray) -> None:
        sizes = np.diff(borders)
        pieces = -(-sizes // STRETCH)
        of = np.repeat(np.arange(len(sizes)), pieces)
        begins = borders[of] + STRETCH * (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        lengths = np.minimum(borders[of + 1] - begins, STRETCH)
        order = np.argsort(-lengths, kind="stable")
        self.texts, self.text, self.lengths = len(sizes), of[order], lengths[order]
        self.steps = np.arange(0, lengths.max(initial=0), TURN)
        self.counts = np.searchsorted(-self.lengths, -self.steps, side="left")
        #: Stretches that fill the whole turn.
        self.full = np.searchsorted(-self.lengths, -self.steps - TURN, side="right")
        begins, inside = begins[order], np.arange(TURN)
        places = [((begins[:count] + step)[:, None] + inside).ravel() for step, count in zip(self.steps, self.counts, strict=True)]
        #: Where each bit stands in the texts, and which of them only fill up.
        self.at = np.minimum(np.concatenate([np.zeros(0, dtype=np.int64), *places]), borders[-1] - 1)
        self.filling = np.concatenate([np.zeros(0, dtype=np.int64), *self._fillings()])

    def _fillings(self) -> Iterator[np.ndarray]:
        first = 0
        for step, count, full in zip(self.steps, self.counts, self.full, strict=True):
            yield first + TURN * full + np.flatnonzero(np.arange(step, step + TURN) >= self.lengths[full:count, None])
            first += TURN * count


@dataclass
class Model:
    """What scoring needs besides the counts of the words: at most a few megabytes at any size of the corpus."""

    frequent: np.ndarray
    begins: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray
    tables: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray
    tokens: int = 0
    words: int = 0
    seen: int = 1

    def spell(self, data: np.ndarray, tokens: tuple, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, Turns]:
        """Each bit of the texts: its slot in every context, its value, its gate; and the turns that give their order.

        `tokens` are those of `data`, and `seen` tells which of them are known words; unless they are frequent, others are spelt.
        """
        hashes, begin, end, firsts = tokens
        at = np.minimum(np.searchsorted(self.frequent, hashes), max(len(self.frequent) - 1, 0))
        known = self.frequent[at] == hashes if len(self.frequent) else np.zeros(len(hashes), dtype=bool)
        closing = hashes == _END_WORD
        whole = known | closing | seen
        sizes = np.where(whole, 1, end - begin + 1)
        upto = np.append(0, np.cumsum(sizes))
        token = np.repeat(np.arange(len(sizes)), sizes)
        inside = np.arange(upto[-1]) - upto[token]
        place = np.minimum(begin[token] + inside, len(data))
        symbols = np.append(data, 0)[place].astype(np.uint32)
        symbols[upto[1:] - 1] = 0x20
        chosen = np.select([closing, known], [_END, _FREQUENT + at], _SEEN)
        symbols[upto[:-1][whole]] = chosen[whole]
        # Symbols before a text's first one are zero.
        text = np.repeat(np.arange(len(firsts) - 1), np.diff(upto[firsts]))
        since = np.arange(len(symbols)) - upto[firsts][text]
        before = [np.where(since >= k, np.roll(symbols, k), 0).astype(np.uint32) for k in (1, 2, 3)]
        part = span_hash(running_hash(data), np.minimum(begin[token], place), place).astype(np.uint32)
        previous = np.append(np.uint64(0), hashes[:-1])
        previous[firsts[:-1]] = 0
        earlier = np.append(np.uint64(0), previous[:-1])
        earlier[firsts[:-1]] = 0
        opening = inside == 0
        marker = np.append(-1, np.maximum.accumulate(np.where(whole[token], np.arange(len(symbols)), -1))[:-1])
        marker = np.where(marker >= upto[firsts][text], symbols[marker], 0).astype(np.uint32)
        with np.errstate(over="ignore"):
            one, two, three = (b * np.uint32(m) for b, m in zip(before, (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D), strict=True))
            contexts = (
                marker * np.uint32(0x27D4EB2F) + np.where(opening, 0, one),
                one + opening,
                one + two * np.uint32(3),
                one + two * np.uint32(3) + three * np.uint32(5),
                part + np.where(opening, earlier[token].astype(np.uint32) * np.uint32(7) + previous[token].astype(np.uint32), 0),
                part * np.uint32(3) + previous[token].astype(np.uint32),
            )
        lengths = (self.begins[1:] - self.begins[:-1])[symbols]
        first = np.append(0, np.cumsum(lengths))
        turns = Turns(first[upto[firsts]])
        symbol = np.repeat(np.arange(len(symbols)), lengths).take(turns.at)
        path = turns.at + (self.begins[symbols] - first[:-1]).take(symbol)
        node = self.nodes.take(path) * np.uint32(0x2C1B3C6D)
        slots = np.empty((CONTEXTS, len(node)), dtype=np.int64)
        for k, context in enumerate(contexts):
            slot = mix(context.astype(np.uint64) + np.uint64(k << 40)).astype(np.uint32).take(symbol)
            slot ^= node
            slot *= np.uint32(0x9E3779B1)
            slot >>= np.uint32(32 - SLOT_BITS)
            slots[k] = slot
        return slots, self.bits.take(path), opening.take(symbol), turns

    def tell(self, slots: np.ndarray) -> np.ndarray:
        """What each context's table says of each bit, as log odds."""
        return np.stack([table.take(own, mode="clip") for table, own in zip(self.tables, slots, strict=True)])


def _mixed(
    said: np.ndarray, bits: np.ndarray, gates: np.ndarray, turns: Turns, model: Model, logs: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The weights and corrections learned, on average over all stretches; to `logs`, each text's log probability is added."""
    size = len(turns.lengths)
    if not size:
        return model.weights, model.corrections
    weights = np.repeat(model.weights[None].astype(np.float32), size, axis=0)
    corrections = np.tile(model.corrections.astype(np.float32), size)
    rows, total_logs, last = _LEVELS * np.arange(size)[:, None], np.zeros(size), 0
    for step, count, full in zip(turns.steps.tolist(), turns.counts.tolist(), turns.full.tolist(), strict=True):
        first, last = last, last + TURN * count
        x = said[:, first:last].reshape(CONTEXTS, count, TURN).transpose(1, 2, 0)
        bit, gate = bits[first:last].reshape(count, TURN), gates[first:last].reshape(count, TURN)
        both = x @ weights[:count]
        total = np.where(gate, both[..., 1], both[..., 0])
        level = np.clip(total + _LEVELS // 2, 0, _LEVELS - 1).astype(np.int64)
        level += rows[:count]
        total += corrections.take(level)
        chance = 1 / (1 + np.exp(-np.clip(total, -14, 14)))
        missed = bit - chance
        valid = np.arange(step, step + TURN) < turns.lengths[full:count, None]
        missed[full:] *= valid
        if logs is not None:
            log = np.log(np.where(bit, chance, 1 - chance))
            log[full:] *= valid
            total_logs[:count] += log.sum(axis=1, dtype=np.float64)
        both[..., 1] = missed * gate
        both[..., 0] = missed - both[..., 1]
        weights[:count] += _RATE * (x.transpose(0, 2, 1) @ both)
        np.add.at(corrections, level.ravel(), (_REFINE_RATE * missed).ravel())
    if logs is not None:
        logs += np.bincount(turns.text, weights=total_logs, minlength=turns.texts)
    return weights.mean(axis=0), corrections.reshape(-1, _LEVELS).mean(axis=0)


def _named(model: Model, hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Log probability of each token among those that share its symbol."""
    at = np.minimum(np.searchsorted(model.frequent, hashes), max(len(model.frequent) - 1, 0))
    alone = (n == 0) | (hashes == _END_WORD)
    if len(model.frequent):
        alone |= model.frequent[at] == hashes
    return np.where(alone, 0, np.log(np.maximum(n, 1) / model.seen))


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, and the place of each hash among them."""
    coded = pa.array(hashes).dictionary_encode()
    words = coded.dictionary.to_numpy()
    order = np.argsort(words)
    place = np.empty(len(words), dtype=np.int64)
    place[order] = np.arange(len(words))
    return words[order], place[coded.indices.to_numpy()]


def _ask(table: pa.Table, buckets: int) -> pa.Table:
    """The distinct tokens of a block of documents, with their counts in those to learn from, by group of tokens."""
    lots, letters = _lots(table), np.zeros(256, dtype=np.int64)
    for _, learned, data, offsets, _ in lots:
        letters += np.bincount(data[np.repeat(learned, np.diff(offsets))], minlength=256)
    words, at = _distinct(np.concatenate([tokens[0] for *_, tokens in lots]))
    uses = np.concatenate([learned[owners(tokens[3])] for _, learned, _, _, tokens in lots])
    counts = np.bincount(at[uses], minlength=len(words)).astype(np.uint32)
    bucket = ((words >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    used, begins = np.unique(bucket, return_index=True)
    lots = [pa.array([x.tobytes() for x in np.split(column, begins[1:])], pa.binary()) for column in (words, counts)]
    blocks = pa.array(np.full(len(used), table["block"][0].as_py(), dtype=np.int32))
    once = pa.array([letters.tobytes()] + [b""] * (len(used) - 1), pa.binary())
    return pa.table([pa.array(used), blocks, *lots, once], ["bucket", "block", "words", "counts", "letters"])


def _tell(table: pa.Table) -> pa.Table:
    """For each block its tokens' counts in the whole corpus; and, as block -1, sums over this group of tokens."""
    words = [np.frombuffer(x, dtype=np.uint64) for x in table["words"].to_pylist()]
    counts = [np.frombuffer(x, dtype=np.uint32) for x in table["counts"].to_pylist()]
    known, at = np.unique(np.concatenate(words), return_inverse=True)
    total = np.bincount(at, weights=np.concatenate(counts)).astype(np.int64)
    told = np.split(total[at], np.cumsum([len(x) for x in words])[:-1])
    often = np.flatnonzero((total > 1) & (total * FREQUENT_SHARE >= total.sum()))
    frequent = [{"word": w, "n": n} for w, n in zip(known[often].view(np.int64).tolist(), total[often].tolist(), strict=True)]
    letters = np.frombuffer(b"".join(table["letters"].to_pylist()), dtype=np.int64).reshape(-1, 256).sum(axis=0)
    rows = len(told)
    return pa.table(
        {
            "block": pa.array([*table["block"].to_pylist(), -1], pa.int32()),
            "bucket": pa.array([table["bucket"][0].as_py()] * (rows + 1), pa.int32()),
            "counts": pa.array([*(x.tobytes() for x in told), b""], pa.binary()),
            "tokens": pa.array([0] * rows + [int(total.sum())], pa.int64()),
            "words": pa.array([0] * rows + [int((total > 0).sum())], pa.int64()),
            "seen": pa.array([0] * rows + [int(total[total > 1].sum())], pa.int64()),
            "frequent": pa.array([[]] * rows + [frequent], pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))),
            "letters": pa.array([[]] * rows + [letters.tolist()], pa.list_(pa.int64())),
        }
    )


def _packed(counts: np.ndarray) -> bytes:
    return pa.compress(counts.astype(np.uint32).tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    size = 2 << SLOT_BITS
    return np.frombuffer(pa.decompress(data, 4 * size, codec="zstd", asbytes=True), dtype=np.uint32)


def _added(table: pa.Table) -> pa.Table:
    """One table of the sums of several; counts beyond 32 bits stay at the largest number."""
    total = np.zeros(2 << SLOT_BITS, dtype=np.uint64)
    for chunk in table["counts"]:
        total += _unpacked(chunk.as_py())
    counts = [_packed(np.minimum(total, 0xFFFFFFFF))]
    part = table["part"][0].as_py() // ADDED
    return pa.table(
        {"context": pa.array([table["context"][0].as_py()], pa.int32()), "part": pa.array([part], pa.int32()), "counts": counts}
    )


def _counts(texts: list[tuple], told: pa.Table) -> list[np.ndarray]:
    """The corpus's count of each token in each lot of a block's texts.

    Both sides list a block's words in the same order, so only their counts were sent.
    """
    order = np.argsort(told["bucket"].to_numpy())
    counts = told["counts"].to_pylist()
    corpus = np.concatenate([np.frombuffer(counts[k], dtype=np.int64) for k in order])
    words, at = _distinct(np.concatenate([tokens[0] for *_, tokens in texts]))
    return np.split(corpus[at], np.cumsum([len(tokens[0]) for *_, tokens in texts])[:-1])


def _lots(table: pa.Table) -> list[tuple]:
    """Ids, whether learned, lower-cased bytes, offsets and tokens of a block's texts, in lots of about STEP_BYTES."""
    lots = []
    for batch in table.to_batches():
        docs, learned = batch["doc_id"].to_numpy(), batch["learned"].to_numpy(zero_copy_only=False)
        for first, last, data, offsets in text_slices(batch["text"], STEP_BYTES):
            data = _lowered(data)
            lots.append((docs[first:last], learned[first:last], data, offsets, _tokens(data, offsets)))
    return lots


def _kept(tokens: tuple, seen: np.ndarray, learned: np.ndarray) -> tuple[tuple, np.ndarray]:
    """The tokens of the learned texts alone, and which of them are seen."""
    *columns, firsts = tokens
    kept = np.repeat(learned, np.diff(firsts))
    return (*(x[kept] for x in columns), np.append(0, np.cumsum(np.diff(firsts)[learned]))), seen[kept]


def _count(found: list[np.ndarray], total: np.ndarray) -> None:
    """Add to `total` how often each bit value was `found` in each slot, one context after the other, and empty the list."""
    for k in range(CONTEXTS if found else 0):
        total[k] += np.bincount(np.concatenate([x[k] for x in found]), minlength=2 << SLOT_BITS)[: 2 << SLOT_BITS].astype(np.uint32)
    found.clear()


def _learn(texts: DataFrame, told: DataFrame, model: Model, fit: bool, counted: bool = True) -> tuple[np.ndarray, list[np.ndarray]]:
    """How often each bit value was seen in each slot in the learned texts; and, to `fit` the mixer, what each block taught it.

    That is its weights and corrections after all the block's learned texts, and the number of their bits. Unless
    `counted`, the slots are left uncounted.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def count(texts: pa.Table, told: pa.Table) -> pa.Table:
        total = np.zeros((CONTEXTS, 2 << SLOT_BITS), dtype=np.uint32)
        lots, own, seen, found = _lots(texts), replace(shared.value), 0, []
        for (_, learned, data, _, tokens), n in zip(lots, _counts(lots, told), strict=True):
            if not learned.any():
                continue
            slots, bits, gates, turns = own.spell(data, *_kept(tokens, n > 1, learned))
            if fit:
                said = own.tell(slots)
                for _ in range(-(-FIT_STEPS // len(lots))):
                    own.weights, own.corrections = _mixed(said, bits, gates, turns, own)
                seen += len(bits) - len(turns.filling)
            if counted:
                slots <<= 1
                slots |= bits
                slots[:, turns.filling] = 2 << SLOT_BITS
                found.append(slots)
                if sum(x.shape[1] for x in found) > COUNTED:
                    _count(found, total)
        _count(found, total)
        rows = [(k, _packed(x)) for k, x in enumerate(total)] if counted else []
        if seen:
            rows.append((-1, np.concatenate([own.weights.ravel(), own.corrections, [seen]]).astype(np.float64).tobytes()))
        context, tables = [k for k, _ in rows], [x for _, x in rows]
        part = np.full(len(rows), told["block"][0].as_py(), dtype=np.int32)
        return pa.table([pa.array(context, pa.int32()), pa.array(part), pa.array(tables, pa.binary())], ["context", "part", "counts"])

    found = settle(texts.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(count, _TABLE))
    parts = found.where("context >= 0")
    while counted and (parts.agg(F.max("part")).first()[0] or 0) > 0:
        parts = settle(parts.groupBy("context", F.floor(F.col("part") / ADDED)).applyInArrow(_added, _TABLE))
    counts = np.zeros((CONTEXTS, 2 << SLOT_BITS), dtype=np.uint32)
    for row in parts.collect():
        counts[row["context"]] = _unpacked(row["counts"])
    return counts, [np.frombuffer(row["counts"]) for row in found.where("context < 0").collect()]


def _log_odds(counts: np.ndarray) -> np.ndarray:
    seen = counts.reshape(CONTEXTS, -1, 2) + 0.4
    return np.log(seen[..., 1] / seen[..., 0]).astype(np.float32)


def _teach(model: Model, texts: DataFrame, told: DataFrame) -> None:
    """Set the model's tables, weights and corrections from all learned texts.

    The mixer would trust tables too much that hold the very text that they tell, so two parts of the blocks take turns.
    """
    one, others = F.col("block") % FOLDS == 0, F.col("block") % FOLDS != 0
    first, _ = _learn(texts.where(one), told.where(one), model, fit=False)
    model.tables = _log_odds(first)
    rest, taught = _learn(texts.where(others), told.where(others), model, fit=True)
    _, more = _learn(texts.where(one), told.where(one), replace(model, tables=_log_odds(rest)), fit=True, counted=False)
    if taught + more:
        lessons = np.array(taught + more)
        mean = np.average(lessons[:, :-1], axis=0, weights=lessons[:, -1])
        model.weights, model.corrections = mean[: 2 * CONTEXTS].reshape(CONTEXTS, 2), mean[2 * CONTEXTS :]
    model.tables = _log_odds(np.minimum(first.astype(np.uint64) + rest, 0xFFFFFFFF))


def _first_model(sums: DataFrame) -> Model:
    """A model without tables, whose code tree follows the counts of words and letters."""
    tokens, words, seen = (x or 0 for x in sums.agg(F.sum("tokens"), F.sum("words"), F.sum("seen")).first())
    rows = sums.select(F.inline("frequent")).where(F.col("n") * FREQUENT_SHARE >= tokens).collect()
    counts = {row["word"] % (1 << 64): row["n"] for row in rows}
    weights = np.full(_FREQUENT, 0.01)
    weights[_END] += counts.pop(int(_END_WORD), 0)
    known = np.array(sorted(counts), dtype=np.uint64)
    often = np.array([counts[word] for word in sorted(counts)], dtype=np.float64)
    weights[_SEEN] += max(seen - often.sum(), 0)
    # A new word takes about eight letters and a space.
    letters = np.zeros(256)
    for row in sums.select(F.posexplode("letters").alias("letter", "n")).groupBy("letter").agg(F.sum("n").alias("n")).collect():
        letters[row["letter"]] = row["n"]
    spelling = letters / max(letters.sum(), 1) + 1e-5
    spelling[0x20] = 1 / 8
    weights[:256] += 8 * (tokens - seen) * spelling
    zeros = np.zeros((CONTEXTS, 1 << SLOT_BITS), dtype=np.float32)
    code = _code(np.append(weights, often))
    # Words seen once are new where they stand, but known to any other text.
    others = max(tokens - often.sum(), 1)
    return Model(known, *code, zeros, np.full((CONTEXTS, 2), 0.3), np.zeros(_LEVELS), tokens, words, others)


def _score(model: Model, texts: pa.Table, told: pa.Table) -> Iterator[tuple]:
    """doc_id and the figures of SCORE for each document of a block."""
    lots = _lots(texts)
    for (docs, _, data, _, tokens), n in zip(lots, _counts(lots, told), strict=True):
        hashes, begin, end, firsts = tokens
        slots, bits, gates, turns = model.spell(data, tokens, n > 0)
        logs = np.zeros(len(docs))
        _mixed(model.tell(slots), bits, gates, turns, model, logs)
        base = np.log10((n + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
        columns = ((n > 0).astype(np.int64), base, end - begin + 1, _named(model, hashes, n))
        known, base, size, named = (np.add.reduceat(x, firsts[:-1]) for x in columns)
        score = (logs + named) / np.log(10)
        yield (docs, np.diff(firsts), known, base, size, score)


def score(documents: DataFrame, learned: Column) -> DataFrame:
    """SCORE for each row of `documents`, by a model of those for which `learned` is true.

    Tokens are words, with A-Z in lower case, and an end for each text; null and empty texts have only that. `score` is
    the model's log10 probability of the text, `base_score` that of independent tokens with counts smoothed by 0.1, and
    `n_known` counts tokens seen in learned texts. `bits_per_byte` spreads the score over the words' bytes and one
    more for each token. Repeated rows are scored, and learned from, each for itself.
    """
    learned = F.coalesce(learned, F.lit(False))
    texts = documents.select(F.col("doc_id").cast("long"), "text", learned.alias("learned"), F.xxhash64("doc_id", "text").alias("h"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    blocks = (size or 0) // BLOCK_BYTES + 2
    texts = texts.select(F.pmod("h", F.lit(blocks)).cast("int").alias("block"), "doc_id", "text", "learned")
    asked = texts.groupBy("block").applyInArrow(lambda table: _ask(table, blocks), _ASKED)
    told = settle(asked.groupBy("bucket").applyInArrow(_tell, _TOLD))
    model = _first_model(told.where("block = -1"))
    counted = told.where("block >= 0").select("block", "bucket", "counts")
    _teach(model, texts, counted)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(texts: pa.Table, told: pa.Table) -> pa.Table:
        doc, n_tokens, known, base, size, total = map(np.concatenate, zip(*_score(shared.value, texts, told), strict=True))
        train = np.full(len(doc), shared.value.tokens)
        columns = (doc, n_tokens, known, train, base, total, size, -total * np.log2(10) / size)
        return pa.table({name.split()[0]: x for name, x in zip(SCORE.split(", "), columns, strict=True)})

    return texts.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(judge, SCORE)
