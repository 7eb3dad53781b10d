"""Cost of creating a holdout split."""

from latewing.training.contest import Holdout
from tests.support import count_shuffled_rows


def test_holdout_is_written_to_multiple_files_without_shuffle(spark):
    df = spark.range(0, 250_000, 1, 1).selectExpr(
        "id AS record_id", "id % 2 AS is_delayed"
    )
    holdouts = []
    assert count_shuffled_rows(spark, lambda: holdouts.append(Holdout.of(df))) < 50_000
    assert (
        len(holdouts[0].rows.inputFiles()) == 3 and holdouts[0].test.count() == 50_000
    )
