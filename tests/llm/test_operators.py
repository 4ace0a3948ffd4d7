"""Each operator against a brute-force version, a round trip or held-out accuracy, on rows made up for the test."""

import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopstream.llm import (
    chat_format,
    context_mixing,
    language_id,
    license_scan,
    mixture_packing,
    neighbour_graph,
    ngram_join,
    passage_dedup,
    periodic_runs,
    piece_codec,
    quality_rules,
    spelling,
    string_dedup,
    words,
)

WORD = "[^\x20\x09-\x0d]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, places string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, near copies, shared passages, nulls, blanks, periodic and very long texts."""
    rng = random.Random(7)
    known = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(known, k=n))
    passage = prose(90)
    out = [prose(rng.randint(1, 200)) for _ in range(40)]
    out += [prose(20) + "\n" + passage + " " + prose(rng.randint(0, 60)) for _ in range(8)]
    for k in range(12):  # near copies of one text
        words = out[8].split() * 2
        for _ in range(k % 4):
            words[rng.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    out += [out[3], out[3], None, None, "", " \t\n", "one", "One", "a b c d", "a" * 3000, "xy z " * 700, prose(9000)]
    out += [passage, passage.upper(), "x" + " " + "y " * 30, "#*$ %&| <> " * 12]
    return dict(enumerate(out, 10))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, None if k % 9 == 0 else "en", None if k % 7 == 0 else "s", None, "w", "p") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures(documents, empty, texts):
    got = {row.doc_id: row for row in quality_rules.judge(documents).collect()}
    assert len(got) == len(texts)
    for doc, text in texts.items():
        words = re.findall(WORD, text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        covered = {k + j for k, window in enumerate(windows) if counts[window] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
        expected = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")))
        expected += (len(lines) - len(set(lines)), len(covered))
        row = got[doc]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert quality_rules.judge(empty).count() == 0


def test_small_sources_set_their_own_range(spark):
    """A small source of tables keeps its usual symbols; a few such texts among prose are unusual."""
    rng = random.Random(2)
    prose = lambda k: " ".join(f"{rng.choice('abcdef')}{k}x{j}" for j in range(40))
    table = lambda k: " | ".join(f"{k}c{j}" for j in range(40))
    rows = [(k, prose(k), "en", "web") for k in range(400)] + [(1000 + k, table(k), "en", "web") for k in range(5)]
    rows += [(2000 + k, table(k), "en", "tables") for k in range(12)] + [(3000 + k, prose(k), "en", "notes") for k in range(12)]
    rows += [(4000, table(7), "en", "notes")]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    lost = {row.doc_id for row in judged.where("NOT kept").collect()}
    assert lost == {*range(1000, 1005), 4000}


def test_languages(spark, empty):
    rng = random.Random(1)
    words = {"aa": ["the", "and", "thing"], "bb": ["der", "und", "schön"], "cc": ["que", "año", "para"]}
    rows = [(k, " ".join(rng.choices(words[x], k=30)), x) for k in range(150) for x in [rng.choice(list(words))]]
    frame = spark.createDataFrame([*rows, (-1, None, "aa"), (-2, "12 ...", "aa")], "doc_id long, text string, lang string")
    model = language_id.train(frame.where("doc_id % 5 <> 0"))
    got = {row.doc_id: row.lang_pred for row in language_id.identify(frame, model).collect()}
    assert all(got[k] == lang for k, _, lang in rows if k % 5 == 0)
    assert got[-1] == got[-2] == "und"
    assert language_id.identify(empty, language_id.train(empty)).count() == 0


def test_language_of_long_texts_only(spark):
    """A language is learned from long texts alone, and texts without letters don't thin out its examples."""
    words = {"aa": ["the", "and", "thing"], "bb": ["der", "und", "schön"]}
    rows = [(k, " ".join(random.Random(k).choices(words["aa"], k=30)), "aa") for k in range(60)]
    rows += [(100 + k, " ".join(random.Random(k).choices(words["bb"], k=6000)), "bb") for k in range(20)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    blank = spark.range(1000, 1_000_000).selectExpr("id AS doc_id", "'12' AS text", "'aa' AS lang")
    model = language_id.train(frame.unionByName(blank))
    got = {row.doc_id: row.lang_pred for row in language_id.identify(frame, model).collect()}
    assert got == {doc: lang for doc, _, lang in rows}


def test_repeated_strings(documents, empty, texts):
    raw = {doc: (text or "").encode() for doc, text in texts.items()}
    counts = Counter(t[k : k + 400] for t in raw.values() for k in range(len(t) - 399))
    got = {row.doc_id: row for row in string_dedup.repeated_strings(documents).collect()}
    for doc, text in raw.items():
        gone = np.zeros(len(text), dtype=bool)
        for k in range(len(text) - 399):
            if counts[text[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
        assert (got[doc].n_removed, got[doc].kept_sha256) == (gone.sum(), sha(kept))
    assert string_dedup.repeated_strings(empty).count() == 0


def test_repeated_passages(documents, empty, texts):
    got = {row.doc_id: row for row in passage_dedup.remove_repeats(documents).collect()}
    seen = set()
    for doc, text in sorted(texts.items()):
        words = re.findall(WORD, text or "")
        gone = np.zeros(len(words), dtype=bool)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = True
            seen.add(window)
        kept = [word for word, out in zip(words, gone) if not out]
        assert (got[doc].n_words, got[doc].n_removed, got[doc].kept_sha256) == (len(words), gone.sum(), sha(" ".join(kept)))
        assert re.findall(WORD, got[doc].kept_text or "") == kept
    assert passage_dedup.remove_repeats(empty).count() == 0


def test_similar_groups(documents, empty, texts):
    sets = {}
    for doc, text in texts.items():
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in ngram_join.similar_groups(documents).collect()}
    assert got == {doc: (len(sets[doc]), group[doc]) for doc in sets}
    assert ngram_join.similar_groups(empty).count() == 0


def test_token_search_needs_little_memory():
    """What a task holds while it cuts texts into tokens doesn't follow the size of the batch that it reads."""
    random_words = np.random.default_rng(0).integers(0, 99_999, (4000, 350))
    column = pa.array([" ".join(map(str, row)) for row in random_words])
    tracemalloc.start()
    for _, _, data, offsets in words.text_slices(column):
        ngram_join._tokens(data, offsets, None)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 64 << 20


def test_packing(documents, empty, texts):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in mixture_packing.pack(documents, path).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        rows = sorted(pieces[doc], key=lambda row: row.start)
        assert [x for row in rows for x in row.ids] == ids
        assert all(row.ids_crc32 == zlib.crc32(np.array(row.ids, dtype="<u4").tobytes()) for row in rows)
    for number, parts in sequences.items():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert ends[:-1] == [offset for offset, _ in sorted(parts)]
        assert ends[-1] == 2048 or number == max(sequences)
    assert mixture_packing.pack(empty, path).count() == 0


def test_nearest(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 16)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[100:140] = vectors[7]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    rows += [(1000, None, "x"), (1020, [0.0] * 16, "x"), (1040, [float("nan")] * 16, "x"), (1060, [None] * 16, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    got = defaultdict(dict)
    for row in neighbour_graph.nearest(frame, F.col("vec_id") % 20 == 0).collect():
        got[row.query_id][row["rank"]] = row.vec_id
    exact = vectors.astype(np.float64)
    hits = 0
    for query in range(0, 600, 20):
        scores = np.round(exact @ exact[query], 12)
        scores[query] = -9
        best = np.lexsort((np.arange(600), -scores))[:20]
        hits += len(set(best) & set(got[query].values()))
        assert sorted(got[query]) == list(range(1, 21))
    assert hits >= 0.9 * 20 * 30 and len(got) == 30


def test_nearest_over_many_parts(spark, monkeypatch):
    """Graphs of parts find the nearest of all, in a number of jobs that doesn't depend on how fast they settle."""
    monkeypatch.setattr(neighbour_graph, "PART", 500, raising=False)
    monkeypatch.setattr(neighbour_graph, "LOT", 40, raising=False)
    vectors = np.random.default_rng(5).normal(size=(3000, 24))
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    spark.sparkContext.setJobGroup("nearest", "nearest")
    rows = neighbour_graph.nearest(frame, F.col("vec_id") % 20 == 0).collect()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("nearest"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    got = defaultdict(set)
    for row in rows:
        got[row.query_id].add(row.vec_id)
        assert row.score == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12)
    hits = 0
    for query in range(0, 3000, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & got[query])
    assert hits >= 0.9 * 20 * 150 and len(rows) == 20 * 150
    assert jobs < 40


def test_chat_round_trip(spark):
    # Made-up turns, some of which hold control strings.
    turns = [(1, 0, "user", "<turn>hi</turn>\\"), (1, 1, "assistant", "\\<text> ok\n\n é😀 <|endoftext|>"), (1, 2, None, None)]
    turns += [(2, 5, "assistant", "b"), (2, None, "assistant", " a "), (3, 0, "assistant", None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(frame, vocabulary("byte_bpe_50k.json"))
    got = {row.conv_id: row for row in chat_format.read_back(formatted).collect()}
    assert got[1].turns_sha256 == sha("".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns[:3]))
    assert (got[1].loss_sha256, got[2].loss_sha256, got[3].loss_sha256) == (sha(turns[1][3]), sha(" a b"), sha(""))


def test_pieces_over_chunks():
    pieces = piece_codec.pieces(vocabulary("piece_bpe_32k.model"))
    text = "Internationalization of thingsandmorethings, 亜 unbreakablewordsfollowhere \n\n  𐎀𐎁𐎂 ▁x 1234" * 4
    chunks = pieces.cut(pieces.library.normalize(text), 5)
    assert len(chunks) > 20
    assert [x for ids in pieces.normalized.encode(chunks) for x in ids] == pieces.library.encode(text)


def test_piece_ids_are_the_vocabularys_own(spark, documents, texts):
    from sentencepiece import SentencePieceProcessor

    path = vocabulary("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    giant = {1: "  The thing,\tsaid é亜𐎀𐎁 12.\n" * 4000, 2: "a" * 70_000, 3: " " * 70_000, 4: "亜𐎀" * 40_000}
    added = spark.createDataFrame(list(giant.items()), "doc_id long, text string")
    encoded = piece_codec.encode(documents.select("doc_id", "text").unionByName(added), path)
    got = {row.doc_id: (row.ids, row.text) for row in piece_codec.decode(encoded, path).collect()}
    assert got == {doc: (library.encode(text or ""), text or "") for doc, text in (texts | giant).items()}


def test_licenses(documents, spark):
    model = license_scan.train(documents)
    rows = [(1, "abc\nReleased under the MIT License.\nx"), (2, None), (3, "Nothing to see here."), (4, "")]
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {row.doc_id: (row.families, row.paragraphs) for row in found} == {1: (["MIT"], [1]), 2: ([], []), 3: ([], []), 4: ([], [])}


def test_license_wordings(documents):
    """Wordings that the classifier has not learned, wrapped names, and mentions that state nothing."""
    model = license_scan.train(documents)
    wrapped = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General\n"
    wordings = {
        "MIT License\n\nCopyright 2020": ["MIT"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        wrapped + "# Public License as published by the Free Software Foundation, either\n# version 3": ["GPL"],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA"],
        "You may use this server software under the GNU Affero General Public\nLicense, version 3 only.": ["AGPL"],
        "The library may be linked freely under LGPLv2.1 terms": ["LGPL"],
        "Code in this folder uses the ISC license": ["ISC"],
        "Covered by the Mozilla Public\nLicense": ["MPL"],
        "This crate is dual-licensed under MIT or Apache-2.0 at your option.": ["MIT", "Apache-2.0"],
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": ["BSD"],
        "Licensed under the European Union Public Licence": ["unknown"],
        "He taught at MIT. Licensed doctors work in the hospital nearby.": [],
        "A fishing license costs ten dollars.": [],
    }
    assert {text: [x[0] for x in license_scan.statements(text, model)] for text in wordings} == wordings


def _runs_of(words):
    """Every run by comparing each word with each later one."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        begin = 0
        for k, equal in enumerate(same):
            if not equal:
                if k + period - begin >= max(12, 2 * period):
                    found.setdefault((begin, k + period - begin), period)
                begin = k + 1
    return sorted((begin, period, length) for (begin, length), period in found.items())


def test_periodic_runs(spark, texts, empty):
    """Against a brute-force version, also on one repeated word, Thue-Morse and Fibonacci words."""
    morse, fibonacci, before = "a", "ab", "a"
    while len(morse) < 500:
        morse, fibonacci, before = morse + morse.translate({97: 98, 98: 97}), fibonacci + before, fibonacci
    more = [" ".join(x[:700]) for x in (morse, fibonacci, "a" * 700, "abcabcab" * 9, "x" + "abcdefghijkl" * 3 + "aby")]
    more += [f"{text} {' '.join(text.split()[:150])}" for text in texts.values() if text and len(text) < 3000]
    rows = list(enumerate([*more, None, "", " ", "one"]))
    frame = spark.createDataFrame([(doc, text, "x") for doc, text in rows], "doc_id long, text string, runs string")
    got = {row.doc_id: row for row in periodic_runs.runs(frame).collect()}
    for doc, text in rows:
        words = re.findall(WORD, text or "")
        expected, gone = _runs_of(words), set()
        assert [(run.start, run.period, run.length) for run in got[doc].runs] == expected
        for begin, period, length in expected:
            gone.update(range(begin + period, begin + length))
        assert got[doc].collapsed == " ".join(word for k, word in enumerate(words) if k not in gone)
    assert periodic_runs.runs(empty).count() == 0


def _one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_spelling_variants(spark, empty):
    """Against comparing every word with every other."""
    rng = random.Random(5)
    words = {"".join(rng.choices("aabé", k=rng.choice([7, 7, 8, 8, 9]))) for _ in range(400)} | {"a" * 7, "a" * 8, "é" * 30_000}
    counts = {word: rng.choice([2, 3, 4, 40, 400, 4000]) for word in words}
    near = {word: [other for other in words if _one_apart(word, other)] for word in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best
    got = {row.word: row for row in spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert set(got) == words and len(form) > 50
    for word in words:
        root = word
        while root in form:
            root = form[root]
        row = got[word]
        expected = (form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word)))
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == expected
    assert spelling.variants(spelling.count_words(empty)).count() == 0


def test_counted_words(spark):
    """Borders of texts end words, and only A-Z are lower-cased."""
    texts = ["Abcdefg", "abcdefg", "xabcdefÀ1ABCDEFÉß", None, "", "abcdefÉß. short xabcdefÀ", "abcdefÉ", "onceonly"]
    frame = spark.createDataFrame([(text, "w") for text in texts], "text string, word string").coalesce(1)
    got = {row.word: row.n for row in spelling.count_words(frame).collect()}
    assert got == {"abcdefg": 2, "xabcdefÀ": 2, "abcdefÉß": 2}


def test_likelihoods(spark, empty):
    """Counts and base score against a direct computation; held-out texts in order are likelier than shuffled ones."""
    rng = random.Random(4)
    follows = {word: rng.sample(range(60), 2) for word in range(60)}

    def chain(size):
        word, out = rng.randrange(60), []
        for _ in range(size):
            word = rng.choice(follows[word])
            out.append(f"Word{word}")
        return out

    texts = {doc: chain(rng.randint(1, 120)) for doc in range(600)}
    texts |= {1000 + doc: chain(80) for doc in range(20)}
    texts |= {2000 + doc: rng.sample(texts[1000 + doc], 80) for doc in range(20)}
    texts |= {3000: ["new", "x" * 9000], 3001: []}
    rows = [(doc, " ".join(words), doc < 1000) for doc, words in texts.items()] + [(3002, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, use boolean")
    got = {row.doc_id: row for row in context_mixing.score(frame, F.col("use")).collect()}
    tokens = {doc: [*(word.lower() for word in words), None] for doc, words in (texts | {3002: []}).items()}
    counts = Counter(token for doc in range(600) for token in tokens[doc])
    total = sum(counts.values())
    for doc, own in tokens.items():
        base = sum(np.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))) for token in own)
        assert (got[doc].n_tokens, got[doc].n_known) == (len(own), sum(counts[token] > 0 for token in own))
        assert got[doc].train_tokens == total and got[doc].base_score == pytest.approx(base)
        assert got[doc].score < 0
    assert all(got[1000 + k].score > got[2000 + k].score + 20 and got[1000 + k].score > got[1000 + k].base_score for k in range(20))
    assert context_mixing.score(empty, F.lit(True)).count() == 0
    assert context_mixing.score(frame, F.lit(False)).where("score <= 0").count() == len(rows)


def test_every_learned_text_counts(spark):
    """Made-up texts of the same common words: a copy of any learned one is likelier than its words in another order."""
    rng = random.Random(5)
    learned = [[f"w{rng.randrange(300)}" for _ in range(60)] for _ in range(300)]
    rows = [(k, " ".join(words), True) for k, words in enumerate(learned)]
    rows += [(1000 + k, " ".join(words), False) for k, words in enumerate(learned)]
    rows += [(2000 + k, " ".join(rng.sample(words, 60)), False) for k, words in enumerate(learned)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, learned boolean")
    got = {row.doc_id: row.score for row in context_mixing.score(frame, F.col("learned")).collect()}
    assert all(got[1000 + k] > got[2000 + k] + 20 for k in range(300))


def test_turns_of_the_mixer():
    """Every bit has one place in the turns, and a text's chance is that of reading its stretches one by one."""
    rng = np.random.default_rng(6)
    sizes = np.array([1, 31, 0, 32, 2048, 5000, 33])
    borders = np.append(0, np.cumsum(sizes))
    turns = context_mixing.Turns(borders)
    real = np.ones(len(turns.at), dtype=bool)
    real[turns.filling] = False
    assert sorted(turns.at[real]) == list(range(borders[-1]))
    said = rng.normal(size=(context_mixing.CONTEXTS, borders[-1])).astype(np.float32)
    bits, gates = rng.integers(0, 2, borders[-1], dtype=np.uint8), rng.random(borders[-1]) < 0.5
    start = np.full((context_mixing.CONTEXTS, 2), 0.3)
    model = context_mixing.Model(*[None] * 5, weights=start, corrections=np.zeros(24))
    logs = np.zeros(len(sizes))
    context_mixing._mixed(said[:, turns.at], bits[turns.at], gates[turns.at], turns, model, logs)
    for text, (begin, end) in enumerate(zip(borders, borders[1:])):
        expected = 0
        for stretch in range(begin, end, context_mixing.STRETCH):
            weights, corrections = start.copy(), np.zeros(24)
            last = min(stretch + context_mixing.STRETCH, end)
            for turn in range(stretch, last, context_mixing.TURN):
                at = np.arange(turn, min(turn + context_mixing.TURN, last))
                total = (said[:, at] * weights[:, gates[at].astype(int)]).sum(axis=0)
                level = np.clip(total + 12, 0, 23).astype(int)
                chance = 1 / (1 + np.exp(-np.clip(total + corrections[level], -14, 14)))
                expected += np.log(np.where(bits[at] == 1, chance, 1 - chance)).sum()
                for gate in (0, 1):
                    weights[:, gate] += 0.004 * (said[:, at] * (bits[at] - chance) * (gates[at] == gate)).sum(axis=1)
                np.add.at(corrections, level, 0.02 * (bits[at] - chance))
        assert logs[text] == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize("weights", [[1, 1, 1], [5, 0, 1e-6], [0, 0, 0], [1e-9, 3, 2]])
def test_portions_of_a_mixture(weights):
    """Every token has a place of its own, small sources keep their documents nearly whole, and shares hold."""
    sizes = np.array([300_000, 40_000, 5_000])
    rounds = mixture_packing.Rounds(sizes, np.array(weights, dtype=np.float64), 1 << 17)
    taken = np.full(sizes.sum(), -1)
    for queue, size in enumerate(sizes):
        for start in range(0, size, 1000):
            end = min(start + 1000, size)
            starts, places = rounds.pieces(queue, start, end)
            assert len(starts) <= 2
            for begin, stop, place in zip(starts, [*starts[1:], end], places, strict=True):
                assert (taken[place : place + stop - begin] == -1).all()
                taken[place : place + stop - begin] = queue
    assert (np.bincount(taken, minlength=3) == sizes).all()
    if weights == [1, 1, 1]:
        assert abs(np.mean(taken[:100_000] == 1) - 0.333) < 0.1


def test_a_source_of_one_token_in_a_million():
    sizes = np.array([10**12, 10**6])
    rounds = mixture_packing.Rounds(sizes, sizes.astype(np.float64), 1 << 17)
    assert sum(len(rounds.pieces(1, start, start + 1000)[0]) for start in range(0, 10**6, 1000)) < 1500


def test_licenses_in_a_very_long_line(documents, empty):
    """One line of a megabyte that keeps mentioning a licence takes seconds, and a short name needs no other hint."""
    model = license_scan.train(documents)
    line = "Historians report that the MIT License came up in the eighties and was sold. " * 14_000
    begin = time.monotonic()
    license_scan.statements(line, model)
    assert time.monotonic() - begin < 30
    assert [x[0] for x in license_scan.statements("Released under ISC.", model)] == ["ISC"]
    assert license_scan.scan(empty, license_scan.train(empty)).count() == 0
