"""Named queries that run each corpus operator on a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    crc32,
    lit,
    octet_length,
    sha2,
    sort_array,
)

from latewing.llm import mixing
from latewing.llm.exact_repeats import find_repeated_spans
from latewing.llm.near_duplicates import find_duplicate_clusters
from latewing.llm.near_repeats import PassageSearch
from latewing.llm.neighbours import NeighbourIndex
from latewing.llm.quality_classifier import QualityModel, extract_features
from latewing.llm.quality_rules import evaluate_document_quality
from latewing.llm.sentence_pieces import encode_documents
from latewing.llm.settings import (
    END_OF_DOCUMENT,
    PIECE_MODEL,
    TOKENIZER,
    production_mix,
)
from latewing.llm.spans import cut_spans
from latewing.llm.token_store import TokenStore
from latewing.llm.toxicity import ToxicityModel
from latewing.session import new_scratch_dir
from latewing.sources.datasets import read_table

_REMOVAL_COLUMNS = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word count in the training mix alongside its source's target."""
    sizes = mixing.compute_document_sizes(read_table(spark, sf_dir, "documents"))
    return production_mix(sizes).report(sizes)


def token_planes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the tokenized corpus, read it back and report each document's offset and checksum."""
    docs = read_table(spark, sf_dir, "documents")
    stored = TokenStore.write(
        docs, new_scratch_dir(spark), TOKENIZER, END_OF_DOCUMENT
    ).read()
    n_tokens = (octet_length("ids") / 4).cast("bigint").alias("n_tokens")
    return stored.select("doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32"))


def quality_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the base rules and outlier check."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_document_quality(read_table(spark, sf_dir, "documents"))
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, training on the positive labels from four of five folds."""
    held_out = _in_fold(5, 0)
    features_df = extract_features(read_table(spark, sf_dir, "documents"))
    trusted_df = read_table(spark, sf_dir, "labels").filter(
        ~held_out & (col("quality") == 1)
    )
    return _verdicts(
        QualityModel.fit(features_df, trusted_df).score(features_df), held_out, 0.3
    )


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_documents(read_table(spark, sf_dir, "documents"), PIECE_MODEL)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on two thirds of the labels."""
    held_out = _in_fold(3, 1)
    docs = read_table(spark, sf_dir, "documents")
    model = ToxicityModel.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return _verdicts(model.score(docs), held_out, 0.7)


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbours by cosine similarity for each vector id divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return NeighbourIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def near_repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier passages; report statistics and source ids per document."""
    docs = read_table(spark, sf_dir, "documents")
    spans = PassageSearch().spans(docs)
    sources = spans.groupBy("key").agg(
        sort_array(collect_set("source_id")).alias("ids")
    )
    source_ids = coalesce("ids", array()).alias("source_ids")
    return (
        _with_digests(cut_spans(docs, spans))
        .join(sources, "key", "left")
        .select(*_REMOVAL_COLUMNS, source_ids)
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its minimum document id."""
    return find_duplicate_clusters(read_table(spark, sf_dir, "documents"))


def exact_repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings and report per-document statistics."""
    docs = read_table(spark, sf_dir, "documents")
    return _with_digests(cut_spans(docs, find_repeated_spans(docs))).select(
        *_REMOVAL_COLUMNS
    )


def _with_digests(cleaned_docs: DataFrame) -> DataFrame:
    digest = sha2(coalesce("kept", lit(b"")), 256)
    return cleaned_docs.withColumns(
        {"doc_id": col("key.doc_id"), "kept_sha256": digest}
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def _verdicts(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
