"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage reads the previous stage's output and is materialized as Parquet. All but the last
preserve their input columns. The first stage drops null and empty texts, and the second removes
duplicate rows; other nulls pass through. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from latewing.llm.exact_repeats import find_repeated_spans
from latewing.llm.mixing import compute_document_sizes
from latewing.llm.near_duplicates import drop_near_duplicates
from latewing.llm.quality_rules import drop_low_quality
from latewing.llm.sentence_pieces import encode_documents
from latewing.llm.settings import PIECE_MODEL, production_mix
from latewing.llm.spans import remove_spans
from latewing.llm.tasks import store
from latewing.sources.datasets import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, or outliers in their language and source."""
    return drop_low_quality(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated spans of 200+ bytes, update ``n_chars``, and drop emptied documents."""
    deduplicated = remove_spans(docs, find_repeated_spans(docs))
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size, including each document at most twice."""
    return production_mix(compute_document_sizes(docs)).apply(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and flag whether the ids round-trip to its text."""
    return encode_documents(docs, PIECE_MODEL)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", keep_one_per_class),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the tokenized training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
