"""Toxicity scoring with a recurrent network over sliding windows of each text.

A score depends only on the full text; null text is treated as empty. Every row is scored regardless
of its id. Training ignores null and unmatched labels, and treats an id with conflicting labels as
toxic. Unless both classes are present, every score is the smoothed toxic base rate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    octet_length,
    xxhash64,
    zeroifnull,
)

from latewing.llm.learning import sigmoid
from latewing.llm.tasks import (
    Columns,
    bounded_sample,
    doc_id,
    map_texts,
    store,
    text_bytes,
    slice_by_length,
)
from latewing.llm.toxicity_network import ToxicityNetwork

# The network trains on untruncated texts, so cap both examples per label and total bytes.
MAX_EXAMPLES_PER_LABEL = 2500
MAX_EXAMPLE_BYTES = 24 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A network and the logit ``shift`` that corrects for the training sample's class balance."""

    network: ToxicityNetwork | None
    shift: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples_per_label: int = MAX_EXAMPLES_PER_LABEL,
        max_example_bytes: int = MAX_EXAMPLE_BYTES,
        seed: int = 42,
    ) -> ToxicityModel:
        """Train on the documents listed in ``labels`` (``doc_id``, and ``toxic`` as 0 or 1)."""
        targets = labels.select(doc_id(), col("toxic").cast("int")).filter(
            "toxic IN (0, 1)"
        )
        targets = store(
            targets.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        prior_logit = _log_odds(
            *targets.agg(count_if(col("toxic") == 1), count("*")).first()
        )
        examples = _sample_examples(
            docs, targets, max_examples_per_label, max_example_bytes, seed
        )
        n_toxic = int(examples["toxic"].to_numpy().sum())
        if n_toxic in (0, len(examples)):
            return cls(None, prior_logit)
        chunks = slice_by_length(iter(examples.combine_chunks().to_batches()))
        network = ToxicityNetwork.fit(
            [(c["text"], c["toxic"].to_numpy()) for c in chunks], seed
        )
        return cls(network, prior_logit - _log_odds(n_toxic, len(examples)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the document is toxic."""
        texts = docs.select(doc_id(), text_bytes())
        return map_texts(texts, partial(_score, self), "doc_id bigint, score double")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_label: int, max_bytes: int, seed: int
) -> pa.Table:
    samples = (
        bounded_sample(
            labels.filter(col("toxic") == label), max_per_label, col("doc_id"), seed
        )
        for label in (0, 1)
    )
    sampled_labels = broadcast(reduce(DataFrame.union, samples))
    hash_window = Window.orderBy(xxhash64("doc_id", "text")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        docs.select(doc_id(), text_bytes())
        .join(sampled_labels, "doc_id")
        .withColumn(
            "bytes_so_far", F.sum(zeroifnull(octet_length("text"))).over(hash_window)
        )
        .filter(col("bytes_so_far") <= max_bytes)
        .toArrow()
    )


def _log_odds(n_toxic: int, n_total: int) -> float:
    return math.log((n_toxic + 1) / (n_total - n_toxic + 1))


def _score(model: ToxicityModel, batch: pa.RecordBatch) -> Columns:
    logits = (
        model.network.logits(batch["text"]) if model.network else np.zeros(len(batch))
    )
    return batch["doc_id"], sigmoid(logits.astype(np.float64) + model.shift)
