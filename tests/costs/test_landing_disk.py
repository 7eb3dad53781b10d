"""Executor disk usage after landing releases."""

from latewing.sources.datasets import land_releases, table_path
from tests.support import measure_leftover_shuffle_bytes


def test_landing_leaves_no_copy_of_lines_in_shuffle_files(spark, tmp_path):
    columns = ("1L AS file_id", "id AS line_no", "md5(string(id)) AS line_text")
    spark.range(20_000).selectExpr(*columns).write.parquet(
        table_path(tmp_path, "landing_lines")
    )
    assert (
        measure_leftover_shuffle_bytes(spark, land_releases, spark, tmp_path) < 50_000
    )
