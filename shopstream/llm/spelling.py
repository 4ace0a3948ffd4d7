"""Grouping rare spellings with the frequent word that they differ from by one letter.

Read from its start, a word is a way down a trie of all words; read from its end, a way down the trie of the reversed
words. Cutting it in two gives a node of each. Such pairs of nodes are written down for every cut
between two letters and for every cut that skips one. Words that meet at a pair with skipped letters
differ in that letter; a word that meets another one's pair without a skip lacks the letter. So one equi-join finds all
words at distance one and no others. At most one word for each letter of the alphabet meets at a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.storage import settle
from shopstream.llm.words import owners, running_hash, span_hash, text_slices

#: Code points of a word, and times that it occurs, at least.
SHORTEST = 7
LEAST_SEEN = 2
#: A form is at least so many times as frequent as the word that it stands for.
MORE_FREQUENT = 10

#: What a pair stands for: the whole word, the word without a letter that follows its like, without another letter.
_WHOLE, _AGAIN, _SKIPPED = 0, 1, 2
#: Pair rows of so many bytes of words are built at a time.
_LOT = 1 << 18


def _letters(data: np.ndarray) -> np.ndarray:
    """Bytes of A-Z, a-z and U+00C0 to U+00FF; in UTF-8 the latter are 0xC3 and one more byte."""
    folded = data | 0x20
    letter = ((folded >= 97) & (folded <= 122)) | (data == 0xC3)
    letter[1:] |= data[:-1] == 0xC3
    return letter


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each lot of texts, with their counts."""
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column("text")):
            inside = np.zeros(len(data) + 2, dtype=bool)
            inside[1:-1] = _letters(data)
            # Texts follow each other without a gap, so a text's first byte may have to start a word, too.
            border = np.zeros(len(data) + 1, dtype=bool)
            border[offsets] = True
            starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
            ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
            letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            long = letters[ends] - letters[starts] >= SHORTEST
            starts, ends = starts[long], ends[long]
            _, first, counts = np.unique(span_hash(running_hash(data), starts, ends), return_index=True, return_counts=True)
            raw = data.tobytes()
            words = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts)], ["word", "n"])


def count_words(documents: DataFrame) -> DataFrame:
    """`word` and `n`, its count, for runs of at least SHORTEST letters that occur LEAST_SEEN times or more.

    Letters are A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. Null texts have no words.
    """
    tallied = documents.select("text").mapInArrow(_tally, "word string, n long")
    return tallied.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_SEEN)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word, its trie nodes on both sides of every cut and of every letter."""
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("word"), _LOT):
            sums = running_hash(data)
            letter = np.flatnonzero((data & 0xC0) != 0x80)
            after = np.append(letter[1:], len(data))
            begins = np.searchsorted(letter, offsets)
            word = owners(begins)
            begin, end = offsets[:-1][word], offsets[1:][word]
            same = np.zeros(len(letter), dtype=bool)
            same[1:] = (span_hash(sums, letter, after)[1:] == span_hash(sums, letter, after)[:-1]) & (word[1:] == word[:-1])
            everyone = np.arange(last - first)
            # Cuts lie before each letter and after a word's last.
            rows = [
                (word, begin, letter, letter, end, np.full(len(letter), _WHOLE)),
                (everyone, offsets[:-1], offsets[1:], offsets[1:], offsets[1:], np.full(last - first, _WHOLE)),
                (word, begin, letter, after, end, np.where(same, _AGAIN, _SKIPPED)),
            ]
            of, begin, cut, resumed, end, kind = map(np.concatenate, zip(*rows, strict=True))
            numbers, counts = (batch.column(name).to_numpy()[first:last][of] for name in ("number", "n"))
            nodes = (span_hash(sums, begin, cut).view(np.int64), span_hash(sums, resumed, end).view(np.int64))
            columns = [pa.array(x) for x in (*nodes, numbers, counts, kind.astype(np.int8))]
            yield pa.RecordBatch.from_arrays(columns, ["prefix", "suffix", "number", "n", "kind"])


def _near(words: DataFrame) -> DataFrame:
    """`number`, how many words are near it (`n_near`), and the most frequent of them (`best`: n, -number)."""
    pairs = words.select("word", "number", "n").mapInArrow(
        _pairs, "prefix long, suffix long, number long, n long, kind byte"
    )
    met = pairs.withColumn("met", F.count("*").over(Window.partitionBy("prefix", "suffix"))).where("met > 1")
    member = F.struct("n", "number", "kind")
    groups = met.groupBy("prefix", "suffix").agg(F.collect_list(member).alias("members"))
    # A letter taken out of a row of equal ones leaves the same word whichever it is; only the first counts.
    others = F.expr(f"""filter(members, x -> x.number <> m.number AND (
        (x.kind <> {_WHOLE} AND m.kind <> {_WHOLE}) OR (x.kind + m.kind = {_WHOLE + _SKIPPED} AND x.kind <> m.kind)))""")
    found = groups.select("members", F.explode("members").alias("m")).select("m.number", others.alias("others"))
    best = F.array_max(F.transform("others", lambda x: F.struct(x["n"].alias("n"), (-x["number"]).alias("number"))))
    sized = found.where(F.size("others") > 0).select("number", F.size("others").alias("n_near"), best.alias("best"))
    return sized.groupBy("number").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """`number` and `root`, the end of its chain of forms. Each round doubles the steps taken; counts rise tenfold a step."""
    ends = settle(forms.select("number", F.col("form_number").alias("root")))
    while True:
        beyond = ends.select(F.col("number").alias("root"), F.col("root").alias("beyond"))
        longer = ends.join(beyond, "root", "left")
        if longer.where("beyond IS NOT NULL").isEmpty():
            return ends
        ends = settle(longer.select("number", F.coalesce("beyond", "root").alias("root")))


def variants(counted: DataFrame) -> DataFrame:
    """For each row of `counted` (`word`, its count `n`): `form`, `root`, `n`, `n_near` and `form_n`.

    Two words are near if one inserted, deleted or replaced code point turns one into the other; `n_near`
    counts them. `form` is the most frequent near word (of several, the first in code-point order) if it is at
    least MORE_FREQUENT times as frequent as the word, else null, and `form_n` its count. `root` is where
    following forms ends: the word itself if it has none. Words must be unique and not null.
    """
    # Numbers follow the order of the words, so the smaller number wins a tie.
    words = settle(counted.select("word", "n").orderBy("word").withColumn("number", F.monotonically_increasing_id()))
    near = settle(_near(words))
    texts = words.select(F.col("number").alias("form_number"), F.col("word").alias("form"))
    best = near.select("number", "n_near", F.col("best.n").alias("form_n"), (-F.col("best.number")).alias("form_number"))
    frequent = F.col("form_n") >= MORE_FREQUENT * F.col("n")
    forms = settle(best.join(words, "number").where(frequent).select("number", "form_number", "form_n").join(texts, "form_number"))
    ends = texts.select(F.col("form_number").alias("root"), F.col("form").alias("root_word"))
    roots = _roots(forms).join(ends, "root").select("number", "root_word")
    named = forms.join(roots, "number").select("number", "form", "form_n", "root_word")
    return (
        words.join(near.select("number", "n_near"), "number", "left")
        .join(named, "number", "left")
        .select(
            "word",
            "form",
            F.coalesce("root_word", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            "form_n",
        )
    )
