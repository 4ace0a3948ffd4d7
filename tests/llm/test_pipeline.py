"""Each stage of the corpus pipeline on made-up documents: nulls, repeated rows, extra columns and an empty table."""

import os
import random

import pytest

import corpus_pipeline

# Extra columns bear names that the stages use for their own.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, words string, of string"
WORDS = {"aa": ["the", "and", "thing", "with", "house"], "bb": ["der", "und", "schön", "haus", "wenn"]}


def prose(rng, lang, size):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice("abcdefgh") + rng.choice("stuvwxyz") for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    made = [(k, prose(rng, lang, 120), lang) for k in range(160) for lang in [rng.choice(["aa", "bb"])]]
    passage = prose(rng, "aa", 60)
    made += [(200 + k, f"{prose(rng, 'aa', 100)} {passage} {prose(rng, 'aa', 100)}", "aa") for k in range(3)]
    made += [(300, made[0][1], made[0][2]), (301, made[1][1] + " more", made[1][2])]  # an exact and a near copy
    made += [(400, None, None), (401, "", "aa"), (402, "12 34 ...", None), (403, "short text", "aa")]
    made += [made[5], made[201 - 41], made[201 - 41]]  # repeated rows
    return [(doc, text, lang, None if doc % 7 == 0 else "web", len(text or ""), False, "w", "o") for doc, text, lang in made]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def texts(frame):
    assert frame.schema.simpleString() == "struct<" + ",".join(f"{c} {t}".replace(" ", ":").replace("long", "bigint")
                                                             for c, t in (x.split() for x in SCHEMA.split(", "))) + ">"
    return sorted((row.doc_id, row.text) for row in frame.collect())


def test_language_stage(spark, documents, rows):
    left = texts(corpus_pipeline.identify_language(spark, documents, ""))
    assert left == sorted((row[0], row[1]) for row in rows if row[0] not in (400, 401, 402))


def test_quality_stage(spark, documents, rows):
    left = texts(corpus_pipeline.filter_quality(spark, documents, ""))
    assert left == sorted((row[0], row[1]) for row in rows if row[0] < 400)


def test_copies_stage(spark, documents, rows):
    left = texts(corpus_pipeline.drop_copies(spark, documents.where("doc_id <> 400"), ""))
    assert left == sorted((row[0], row[1]) for row in rows if row[0] not in (300, 301, 400))


def test_passages_stage(spark, documents, rows):
    left = corpus_pipeline.cut_passages(spark, documents, "").collect()
    before = {row[0]: row[1] for row in rows}
    # The exact copy loses all its words; everything else keeps its rows, repeated ones included.
    assert sorted(row.doc_id for row in left) == sorted(row[0] for row in rows if row[0] != 300)
    for row in left:
        if row.doc_id in (201, 202):
            assert len(row.text.split()) == 200 and row.n_chars == len(row.text)
        elif row.doc_id == 301:
            assert row.text.split() == ["more"]
        else:
            assert row.text == before[row.doc_id]


def test_packing_stage(spark, documents, rows):
    packed = corpus_pipeline.pack_sequences(spark, documents, "").collect()
    assert {row.doc_id for row in packed} == {row[0] for row in rows}


def test_empty_table_and_whole_run(spark, documents, tmp_path):
    empty = documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0
    folder = os.fspath(tmp_path)
    documents.write.parquet(f"{folder}/documents.parquet")
    kept = {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()}
    assert kept == set(range(160)) | {200, 201, 202}
