"""From raw documents to packed training sequences: language, quality, duplicates, passages, packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.llm import language_id, mixture_packing, ngram_join, passage_dedup, quality_rules
from shopstream.llm.queries import read, vocabulary
from shopstream.llm.storage import settle


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language_id.keep_identified(docs)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return quality_rules.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id."""
    heads = ngram_join.similar_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(heads, "doc_id", "left_semi").select(docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus."""
    return passage_dedup.cut_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences that keep the corpus's mixture of sources."""
    return mixture_packing.pack(docs, vocabulary())


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("near copies", drop_copies),
    ("passages", cut_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to all that its predecessor kept."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
