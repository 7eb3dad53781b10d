"""Full-table tests of the two exact deduplication queries against brute-force SQL in DuckDB."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from latewing.llm import queries, sql
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, replace_words
from tests.support import assert_same_rows, run_sql

pytestmark = pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.near_duplicate_classes, sql.NEAR_DUPLICATE_CLASSES, id="classes"
        ),
        pytest.param(
            queries.exact_repeat_removal, sql.EXACT_REPEAT_REMOVAL, id="repeats"
        ),
    ],
)


def test_matches_sql_on_sample_documents(spark, small_data, query, statement):
    assert_same_rows(query(spark, small_data), run_sql(small_data, statement))


def test_matches_sql_on_edge_case_documents(spark, tmp_path, query, statement):
    text = generate_text(1, 300)
    passage = "".join(f"{n:03d}-" for n in range(100))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text),
        (20, replace_words(text, [100])),
        (20, generate_text(2, 100)),
        *[(21, generate_text(3, 100))] * 2,
        (22, f"<{passage[:200]}>{passage[200:399]}!"),
        (23, f"[{passage[:200]}]{passage[200:399]}?"),
    ]
    table = pa.table(list(zip(*rows)), names=["doc_id", "text"])
    pq.write_table(table, tmp_path / "documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)), run_sql(tmp_path, statement))
