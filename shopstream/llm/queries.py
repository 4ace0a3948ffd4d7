"""Jobs over the corpus tables; each takes (spark, folder of the tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import (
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
    string_dedup,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word measures of every document, and whether base rules and adaptive cutoffs keep it."""
    return quality_rules.judge(read(spark, folder, "documents"))


def _held_out() -> Column:
    """A fifth of the documents, never learned from, on which accuracy is measured."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, predicted by a model of four fifths of them."""
    documents = read(spark, folder, "documents")
    found = language_id.identify(documents, language_id.train(documents.where(~_held_out())))
    return found.withColumn("held_out", _held_out())


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    return passage_dedup.remove_repeats(read(spark, folder, "documents"), with_text=False).drop("kept_text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences."""
    packed = mixture_packing.pack(read(spark, folder, "documents"), vocabulary(), with_ids=False)
    return packed.drop("ids")


def strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur anywhere else."""
    return string_dedup.repeated_strings(read(spark, folder, "documents")).drop("span_starts", "span_ends")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document under links between texts that share most word 5-grams."""
    return ngram_join.similar_groups(read(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbour_graph.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document and the text that they decode to."""
    path = vocabulary("piece_bpe_32k.model")
    return piece_codec.decode(piece_codec.encode(read(spark, folder, "documents"), path), path)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence statements in every document."""
    documents = read(spark, folder, "documents")
    return license_scan.scan(documents, license_scan.train(documents))


def repetition_digests(documents: DataFrame) -> DataFrame:
    """How many runs of repeated words every document has, the longest one, and digests of all runs and of what is left."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"])))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = periodic_runs.runs(documents).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.col3")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's text is, by a model of nine tenths of them."""
    documents = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = context_mixing.score(documents, ~held_out)
    return scored.withColumn("held_out", held_out)
