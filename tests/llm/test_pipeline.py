"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import corpus_pipeline
from latewing.llm.sentence_pieces import decode_documents
from latewing.llm.settings import PIECE_MODEL
from latewing.llm.tasks import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    replace_words,
)
from tests.test_executor_loss import simulate_executor_loss


def test_all_stages_produce_expected_output_despite_executor_loss(spark):
    passage = generate_text(99, 60)
    clean = [
        (n, generate_text(n, 200 + n), "en", ("a", "b", None)[n % 3]) for n in range(30)
    ]
    duplicates = [
        clean[0],
        (40, clean[1][1], None, "a"),
        (41, replace_words(clean[2][1], [7]), "en", "b"),
    ]
    overlapping = [
        (doc_id, f"{generate_text(str(doc_id), 150)} {passage}", "en", "a")
        for doc_id in (50, None)
    ]
    docs = documents(
        spark, [*clean, *duplicates, *overlapping, *enumerate(EDGE_CASE_TEXTS, 100)]
    )

    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, outputs[-1], "")
        simulate_executor_loss(spark)
        outputs.append(store(result))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    filtered, deduped, trimmed, mixed = (
        to_multiset(output, "doc_id", "text") for output in outputs[1:-1]
    )
    assert filtered == Counter(row[:2] for row in [*clean, *duplicates, *overlapping])
    assert deduped == Counter(row[:2] for row in [*clean, *overlapping])
    assert len(trimmed) == len(deduped) and deduped - trimmed == Counter(
        row[:2] for row in overlapping
    )
    assert not any(passage[:50] in text for _, text in trimmed)
    assert outputs[3].filter("NOT n_chars <=> length(text)").isEmpty()
    assert set(mixed) <= set(trimmed) and set(mixed.values()) == {1, 2}
    assert to_multiset(decode_documents(outputs[-1], PIECE_MODEL)) == mixed


def test_no_documents(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
