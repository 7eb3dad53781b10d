"""Toxicity model: finite-difference gradient checks for the RNN, and held-out accuracy."""

import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from latewing.llm import queries, recurrent
from latewing.llm.toxicity import ToxicityModel
from latewing.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows


def with_toxic_word(text, position, suffix=""):
    """Return the text with a synthetic toxic word inserted at the given word position."""
    words = text.split(" ")
    return " ".join([*words[:position], f"grxzzqk{suffix}", *words[position:]])


def make_labels_df(spark, pairs):
    rows = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs]
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = recurrent.initialize_weights(3, 4, rng)
    weights = {
        name: rng.normal(0, 0.5, value.shape) for name, value in initial_weights.items()
    }
    embeddings = rng.normal(size=(6, 3))
    windows = rng.integers(0, 6, (5, 2))
    logit_grads = np.array([1.0, -0.5])

    def forward():
        return recurrent.ForwardPass(
            weights, recurrent.project_inputs(weights, embeddings), windows, train=True
        )

    weight_grads, embedding_grads = forward().gradients(embeddings, logit_grads)
    for param, grad in [
        (embeddings, embedding_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        step = rng.normal(0, 1e-7, param.shape)
        baseline = forward().logits @ logit_grads
        param += step
        assert forward().logits @ logit_grads - baseline == pytest.approx(
            (grad * step).sum(), rel=1e-3
        )


def test_detects_toxic_word_at_any_position_and_in_unseen_variants(spark):
    examples = [
        (
            generate_text(n, 80)
            if n % 3
            else with_toxic_word(generate_text(n, 80), n % 60, n % 7)
        )
        for n in range(300)
    ]
    labels = [
        *((n, int(n % 3 == 0)) for n in range(300)),
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    model = ToxicityModel.fit(
        documents(spark, [*examples, None]), make_labels_df(spark, [*labels, (300, 0)])
    )
    long_text = generate_text(1000, 20_000)
    toxic_texts = [
        with_toxic_word(long_text, position, "ish!!").upper()
        for position in (0, 9001, 20_000)
    ] + ["grxzzqk"]
    rows = [
        *enumerate([*toxic_texts, long_text, *EDGE_CASE_TEXTS]),
        (None, "grxzzqk"),
        (None, "grxzzqk"),
    ]
    scores = model.score(documents(spark, rows)).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert Counter(row.doc_id for row in scores if row.score >= 0.7) == Counter(
        [0, 1, 2, 3, None, None]
    )


@pytest.mark.parametrize("texts", [[], ["calm", None]])
def test_falls_back_to_smoothed_prior_without_both_classes(spark, texts):
    docs_df = documents(spark, texts)
    model = ToxicityModel.fit(
        docs_df, make_labels_df(spark, [(n, 0) for n in range(len(texts))])
    )
    assert [row.score for row in model.score(docs_df).collect()] == pytest.approx(
        [0.25] * len(texts)
    )


def test_training_on_empty_texts_gives_neutral_scores(spark):
    docs_df = documents(spark, [None, ""])
    scores = (
        ToxicityModel.fit(docs_df, make_labels_df(spark, [(0, 0), (1, 1)]))
        .score(docs_df)
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx([0.5, 0.5], abs=0.05)


def test_query_is_accurate_despite_flipped_held_out_labels(spark, large_data, tmp_path):
    def is_held_out(row):
        return zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1

    labels = read_table_rows(large_data, "labels")
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row)} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{large_data}/documents.parquet", tmp_path)
    scored = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, str(tmp_path)).collect()
    }
    assert all(row.held_out == is_held_out(row) for row in scored.values())
    confusion_matrix = Counter(
        (row["toxic"], scored[row["doc_id"]].predicted)
        for row in filter(is_held_out, labels)
    )
    assert confusion_matrix[1, 1] > 4 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )
