"""Document quality classifier trained with positive-unlabelled learning on trusted documents.

A score depends only on the full text; null text is scored as an empty string. Every row is scored
regardless of its id, and rows with a null id are never treated as trusted. With fewer than two
trusted documents, training is skipped and every score is 0.5.
"""

from __future__ import annotations

import logging
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, struct

from latewing.llm import arrays
from latewing.llm.positive_unlabelled import (
    Network,
    estimate_prior,
    non_negative_risk,
    separation_risk,
)
from latewing.llm.tasks import (
    Columns,
    bounded_sample,
    doc_id,
    map_texts,
    store,
    text_bytes,
)
from latewing.llm.text_statistics import byte_counts, count_characters, text_statistics

log = logging.getLogger(__name__)

# Maximum training sample size, applied separately to trusted and unlabelled documents.
MAX_EXAMPLES = 50_000

_SCORE_BINS = 1000
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    " ",
    "\n",
    *string.punctuation,
)


def extract_features(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id`` and ``features`` for training and scoring."""
    texts = docs.select(doc_id(), text_bytes())
    return store(
        map_texts(texts, _extract_batch_features, "doc_id bigint, features binary")
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted network and its class prior, the estimated fraction of high-quality documents."""

    network: Network | None
    prior: float

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        trusted_df: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        seed: int = 42,
    ) -> QualityModel:
        """Fit on corpus features, using the ``doc_id`` values in ``trusted_df`` as positives.

        A preliminary ranking network is fitted on half the positives. The class prior is estimated
        from its scores on the held-out half and on the full corpus.
        """
        positive_df = features_df.join(
            trusted_df.select(doc_id()), "doc_id", "left_semi"
        )
        positives = _sample_features(positive_df, max_examples, seed)
        if len(positives) < 2:
            return cls(None, 0.5)
        unlabelled = _sample_features(features_df, max_examples, seed + 1)
        ranker = cls(
            Network.fit(positives[::2], unlabelled, separation_risk, seed), 0.5
        )
        held_out_bins = (ranker.network.scores(positives[1::2]) * _SCORE_BINS).astype(
            int
        )
        corpus_histogram = (
            ranker.score(features_df).groupBy(floor(col("score") * _SCORE_BINS)).count()
        )
        bins, counts = np.array(corpus_histogram.collect()).T
        prior = estimate_prior(
            np.bincount(held_out_bins, minlength=_SCORE_BINS + 1),
            np.bincount(bins, counts, _SCORE_BINS + 1),
        )
        log.info(
            "an estimated %.1f%% of the corpus is like the trusted documents",
            100 * prior,
        )
        return cls(
            Network.fit(positives, unlabelled, non_negative_risk(prior), seed), prior
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the document is high quality."""
        return map_texts(
            features_df,
            partial(_score, self),
            "doc_id bigint, score double",
            "features",
        )


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute inverse word count, word length, repetition and character-class features per text."""
    counts = byte_counts(texts)
    stats = text_statistics(texts, counts)
    n_words = np.maximum(stats["n_words"], 1)
    n_bytes = np.maximum(counts.sum(axis=1), 1)
    ratios = [
        1 / n_words,
        stats["n_repeat_words"] / n_words,
        stats["n_dup_lines"] / np.maximum(stats["n_lines"], 1),
        stats["n_symbols"] / n_bytes,
        counts[:, 0x80:].sum(axis=1) / n_bytes,
        *(
            count_characters(characters, counts) / n_bytes
            for characters in _CHARACTER_CLASSES
        ),
    ]
    base_features = [
        np.log1p(stats["word_chars"] / n_words),
        stats["n_repeat_words"] / n_words,
    ]
    return np.column_stack([*base_features, *np.sqrt(ratios)]).astype(np.float32)


def _extract_batch_features(batch: pa.RecordBatch) -> Columns:
    features = text_features(batch["text"])
    offsets = np.arange(len(batch) + 1) * features.shape[1]
    return batch["doc_id"], arrays.pack(features.ravel(), offsets)


def _to_matrix(features: pa.Array) -> np.ndarray:
    values = arrays.unpack(features)[0].view(np.float32).astype(np.float64)
    return values.reshape(len(features), len(values) // max(len(features), 1))


def _sample_features(features_df: DataFrame, max_rows: int, seed: int) -> np.ndarray:
    sample_df = bounded_sample(
        features_df, max_rows, struct("doc_id", "features"), seed
    )
    return _to_matrix(sample_df.toArrow()["features"].combine_chunks())


def _score(model: QualityModel, batch: pa.RecordBatch) -> Columns:
    if model.network is None:
        return batch["doc_id"], np.full(len(batch), model.prior)
    # Round to remove floating-point noise that depends on how rows are batched.
    return batch["doc_id"], model.network.scores(_to_matrix(batch["features"])).round(9)
