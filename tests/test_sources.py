"""Tests for table write atomicity and idempotency, and for CSV ingestion from the landing zone."""

import gzip
import itertools
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    raise_error,
    spark_partition_id,
    when,
    xxhash64,
)

from latewing.layers.bronze import bronze_table, incomplete_files_table, ingest_bronze
from latewing.session import create_local_df, get_shared_dir
from latewing.sources import files
from latewing.sources.batches import COMPACTION_INTERVAL
from latewing.sources.landing import LandedFiles
from latewing.sources.line_archive import LineArchive
from latewing.sources.tables import BucketSpec
from latewing.sources.warehouse import Warehouse, row_counts
from tests.support import (
    SimulatedCrash,
    session_settings,
    collect_stage_metrics,
    stop_at_call,
    values,
)


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after the others have written their files."""
    failing_col = when(col("id") == 99, raise_error("made-up failure")).otherwise(
        col("id")
    )
    return spark.range(0, 100, numPartitions=4).select(failing_col.alias("id"))


def crash_after_each_statement(write, check):
    """Retry ``write`` until it succeeds, injecting a crash one SQL statement later each time."""
    for call_number in itertools.count(1):
        try:
            with stop_at_call(SparkSession, "sql", call_number, after=True):
                return write()
        except SimulatedCrash:
            check()


class TestTable:
    @pytest.mark.parametrize("buckets", [None, BucketSpec("id", 2)])
    def test_replace_is_atomic_at_every_crash_point(self, spark, warehouse, buckets):
        table = warehouse.gold.table("numbers")
        snapshots = set()
        table.replace(spark.range(1))
        crash_after_each_statement(
            lambda: table.replace(
                spark.range(1).withColumn("new", lit(5)), buckets=buckets
            ),
            lambda: snapshots.add(tuple(values(spark.table(str(table))))),
        )
        assert snapshots == {((0,),), ((0, 5),)}

    def test_replace_updates_rows_and_schema_in_catalog(self, spark, warehouse):
        table = warehouse.gold.table("numbers")
        assert not table.exists() and not spark.catalog.databaseExists(
            warehouse.gold.name
        )
        old_df = table.replace(spark.range(3))
        table.replace(old_df.filter("id > 0").select((col("id") * 10).alias("tens")))
        assert (
            values(table.read(), "tens")
            == values(spark.table(str(table)))
            == [(10,), (20,)]
        )
        assert old_df.count() == 3

    def test_failed_write_preserves_existing_rows(self, spark, warehouse):
        table = warehouse.gold.table("numbers")
        table.replace(spark.range(2))
        with pytest.raises(Exception, match="made-up failure"):
            table.replace(make_failing_df(spark))
        assert values(table.read()) == values(spark.table(str(table))) == [(0,), (1,)]
        assert table.replace(spark.range(5)).count() == 5

    @pytest.mark.parametrize("count", [0, 4])
    def test_partitioned_write_preserves_column_order(self, spark, warehouse, count):
        table = warehouse.gold.table("numbers")
        df = spark.range(count).select((col("id") % 2).alias("part"), "id")
        assert table.replace(df, ["part"]).dtypes == df.dtypes
        assert values(spark.table(str(table)), "part", "id") == values(df)

    def test_replace_refuses_to_overwrite_managed_table(self, spark, warehouse):
        warehouse.gold.table("other").replace(spark.range(1))
        spark.range(7).write.saveAsTable(f"{warehouse.gold.name}.numbers")
        with pytest.raises(ValueError, match="managed table"):
            warehouse.gold.table("numbers").replace(spark.range(1))
        assert spark.table(f"{warehouse.gold.name}.numbers").count() == 7

    def test_database_names_and_file_format_are_configurable(self, spark, tmp_path):
        warehouse = Warehouse(
            spark, tmp_path / "a b", names={"gold": "shiny"}, file_format="orc"
        )
        stored_df = warehouse.gold.table("numbers").replace(spark.range(3))
        assert all(path.endswith(".orc") for path in stored_df.inputFiles())
        assert values(row_counts({"all": spark.table("shiny.numbers")})) == [("all", 3)]
        with pytest.raises(ValueError, match="platinum"):
            Warehouse(spark, tmp_path, names={"platinum": "shinier"})


class TestBatchTables:
    def test_append_is_idempotent_and_atomic(self, spark, warehouse):
        table = warehouse.silver.batch_table("numbers", "id bigint")
        assert table.read().dtypes == [("id", "bigint")]
        assert table.append(spark.range(2), 9)
        assert not table.append(spark.range(50), 9)
        with pytest.raises(Exception, match="made-up failure"):
            table.append(make_failing_df(spark), 10)
        with stop_at_call(files, "move"), pytest.raises(SimulatedCrash):
            table.append(spark.range(70), 10)
        assert table.read().count() == spark.table(str(table)).count() == 2
        with stop_at_call(files, "move", after=True), pytest.raises(SimulatedCrash):
            table.append(spark.range(3), 10)
        assert not table.append(spark.range(3), 10)
        assert table.read().count() == spark.table(str(table)).count() == 5
        assert table.read([10]).count() == 3

    def test_batches_auto_compact_and_read_skips_file_listing(self, spark, warehouse):
        table = warehouse.silver.batch_table("numbers", "id bigint")
        for batch_id in range(COMPACTION_INTERVAL - 4, COMPACTION_INTERVAL + 1):
            table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        with stop_at_call(files, "find"):
            df = table.read()
        assert (df.count(), len(df.inputFiles())) == (5, 2)

    def test_compaction_skips_large_files_and_compacted_partitions(
        self, spark, warehouse
    ):
        table = warehouse.silver.batch_table("numbers", "id bigint, part int", "part")

        def make_hashed_df(num_rows, num_tasks, part):
            df = spark.range(num_rows, numPartitions=num_tasks)
            return df.select(xxhash64("id").alias("id"), lit(part).alias("part"))

        table.append(
            make_hashed_df(20_000, 1, 1).union(make_hashed_df(5, 1, None)), "large"
        )
        untouched_files = set(table.read().inputFiles())
        table.append(
            make_hashed_df(9, 9, 1).union(make_hashed_df(30_000, 20, 2)), "small"
        )
        old_df = table.read()
        expected = values(table.read())
        with stop_at_call(files, "move"), pytest.raises(SimulatedCrash):
            table.compact(20_000, 80_000)
        assert sorted(table.read().inputFiles()) == sorted(old_df.inputFiles())

        assert table.compact(20_000, 80_000) == ["1", "2"]
        assert table.compact(20_000, 80_000) == []
        assert untouched_files < set(table.read().inputFiles())
        for sizes_by_dir in table.file_sizes().values():
            sizes = sum(sizes_by_dir.values(), [])
            assert len(sizes) == 1 or sum(sizes) >= 20_000 * len(sizes)
        assert not table.append(make_hashed_df(1, 1, 1), "small")
        assert values(old_df) == values(spark.table(str(table))) == expected

    def test_partitioned_writes_and_compaction_use_no_sort_memory(
        self, spark, warehouse
    ):
        df = spark.range(60_000, numPartitions=4).selectExpr(
            "id", "int(id % 6) AS part"
        )
        table = warehouse.silver.batch_table("numbers", "id bigint, part int", "part")

        def load_and_compact():
            table.append(warehouse.bronze.table("numbers").replace(df, ["part"]), "all")
            assert len(table.compact()) == 6

        stages = collect_stage_metrics(spark, load_and_compact)
        assert max(stage.peakExecutionMemory() for stage in stages) == 0
        task_ids = {
            path.rpartition("/part-")[2][:5] for path in table.read().inputFiles()
        }
        assert len(task_ids) == 6 and values(table.read()) == values(df)

    def test_rejects_path_traversal_in_batch_name(self, spark, warehouse):
        with pytest.raises(ValueError, match="cannot name a batch"):
            warehouse.silver.batch_table("numbers", "id bigint").append(
                spark.range(1), "../up"
            )

    def test_upserts_are_idempotent_across_compaction(self, spark, warehouse):
        schema = "key int, value int"
        table = warehouse.gold.upsert_table("pairs", schema, ["key"])
        table.publish()
        expected = {}
        for batch_id, keys in enumerate(
            [[1, 2, 9], [2], [], [3], [1], [4]], start=COMPACTION_INTERVAL - 4
        ):
            updates_df = create_local_df(
                spark, [{"key": key, "value": batch_id} for key in keys], schema
            )
            table.upsert(updates_df, batch_id)
            table.upsert(updates_df, batch_id)
            expected |= dict.fromkeys(keys, batch_id)
            assert values(table.read()) == sorted(expected.items())
            assert values(spark.table(str(table))) == sorted(expected.items())
        assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2


class TestLandedFiles:
    @pytest.fixture
    def landing(self, tmp_path):
        # Synthetic releases with deliberately inconsistent headers and a truncated record.
        landing_dir = tmp_path / "landing zone"
        (landing_dir / "file_id=7").mkdir(parents=True)
        (landing_dir / "file_id=7" / "june.csv").write_bytes(
            "﻿FL Date,Airline,Month,Distance,Cancelled,Note\r\n"
            '2024-06-01,007,6,1.5,false,"a, ""b"""\r\n'
            "\r\n"
            '2024-06-02,"\r\n'.encode()
        )
        july_csv = (
            b"\n  \nMONTH,distance,airline,month,record_id\n7,2,42,99,x,surplus\n"
        )
        (landing_dir / "july 100%.csv.gz").write_bytes(gzip.compress(july_csv))
        (landing_dir / "empty.csv").write_text("")
        return str(landing_dir)

    def test_open_tolerates_non_modifiable_session_configs(
        self, spark, landing, tmp_path
    ):
        session = spark.newSession()
        # Mimic how SparkSession.builder applies options to an existing session.
        sql_conf = session._jsparkSession.sessionState().conf()
        sql_conf.setConfString("spark.checkpoint.dir", str(tmp_path / "shared"))
        expected = LandedFiles.open(spark, landing).lines.count()
        assert LandedFiles.open(session, landing).lines.count() == expected

    def test_uses_per_file_headers_and_infers_types(self, landing, warehouse):
        report = ingest_bronze(landing, warehouse)
        bronze_df = bronze_table(warehouse).read()
        columns = ("month", "fl_date", "airline", "distance", "cancelled", "note")
        assert values(bronze_df, *columns, "source_record_id") == [
            (None, date(2024, 6, 2), None, None, None, None, None),
            (6, date(2024, 6, 1), "007", 1.5, False, 'a, "b"', None),
            (7, None, "42", 2.0, None, None, "x"),
        ]
        assert (report.rows, len(report.preview)) == (3, 3)
        assert "month:bigint" in report.schema and "distance:double" in report.schema
        assert bronze_df.filter("file_id = 7").count() == 2
        assert bronze_df.select("record_id").distinct().count() == 3

    def test_explicit_schema_overrides_inference_and_replaces_table(
        self, landing, warehouse
    ):
        ingest_bronze(landing, warehouse)
        report = ingest_bronze(landing, warehouse, schema="month double, note int")
        types = dict(bronze_table(warehouse).read().dtypes)
        assert (types["month"], types["note"], types["distance"]) == (
            "double",
            "int",
            "string",
        )
        assert report.rows == 3

    def test_reports_files_missing_required_columns(self, landing, warehouse, caplog):
        ingest_bronze(landing, warehouse)
        june = incomplete_files_table(warehouse).read().filter("file_id = 7").first()
        assert (
            "diverted" in june.missing_required
            and "cancelled" not in june.missing_required
        )
        assert "file 7 lacks day_of_week, crs_dep_time" in caplog.text
        assert "2 of 2 incomplete releases named; all are in latewing_" in caplog.text

    def test_preserves_edge_case_lines_and_special_characters(
        self, spark, warehouse, tmp_path
    ):
        # Synthetic lines covering extreme edge cases.
        lines = [
            "Origin,Airline,Month,Distance",
            "a\uffffb,ZZ,6,1",
            f"\0,ZZ,7.{'0' * 400},{'9' * 400}",
            "wide,ZZ,8,1" + "," * 25_000,
            '"wide, quoted",ZZ,9,1' + ",x" * 25_000,
            "\t",
        ]
        (tmp_path / "odd.csv").write_text(
            " \n" * 3000 + "\n".join(lines), encoding="utf-8"
        )
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2500"}):
            report = ingest_bronze(str(tmp_path), warehouse)
        assert "month:double" in report.schema and "distance:string" in report.schema
        bronze_df = bronze_table(warehouse).read().orderBy("record_id")
        assert [
            tuple(row)
            for row in bronze_df.select("origin", "airline", "month").collect()
        ] == [
            ("a\uffffb", "ZZ", 6),
            ("\0", "ZZ", 7),
            ("wide", "ZZ", 8),
            ("wide, quoted", "ZZ", 9),
            ("\t", None, None),
        ]

    def test_record_ids_are_independent_of_splits_and_other_files(
        self, spark, tmp_path
    ):
        def read_records(split_bytes):
            with session_settings(
                spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
            ):
                return set(
                    values(LandedFiles.open(spark, str(tmp_path)).read({"n": "number"}))
                )

        (tmp_path / "m.csv").write_text(
            "\n".join(["Number", *map(str, range(900)), "7", "7"])
        )
        baseline = read_records("1m")
        assert (
            len({record_id for record_id, *_ in baseline}) == 902
            and read_records("300") == baseline
        )
        (tmp_path / "a.csv").write_text("Number\n1")
        assert baseline < read_records("700")

    def test_opened_files_keep_splits_after_config_change(self, spark, tmp_path):
        (tmp_path / "m.csv").write_text("\n".join(["Number", *map(str, range(900))]))
        numbers_df = LandedFiles.open(spark, str(tmp_path)).read({"n": "number"})
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
            assert len(numbers_df.collect()) == 900
            replanned_df = create_local_df(spark, [], numbers_df.schema.toDDL()).union(
                numbers_df
            )
            assert values(replanned_df) == values(numbers_df)

    def test_multi_split_read_drops_only_the_header(self, spark, tmp_path):
        lines = ["Number", *map(str, range(3000)), "Number"]
        (tmp_path / "long.csv").write_text("\n".join(lines))
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            numbers_df = LandedFiles.open(spark, str(tmp_path)).read({"n": "number"})
            assert len(set(values(numbers_df, spark_partition_id()))) > 10
            assert values(numbers_df, "n") == sorted((line,) for line in lines[1:])

    def test_large_release_round_trips_through_part_files(self, spark, tmp_path):
        lines_df = spark.range(101).select(
            lit(5).cast("bigint").alias("file_id"),
            col("id").alias("line_no"),
            expr("if(id = 0, 'Number', string(id))").alias("line_text"),
        )
        LineArchive.open(lines_df).land(str(tmp_path / "landing"), lines_per_part=25)
        landed_files = LandedFiles.open(spark, str(tmp_path / "landing"))
        assert landed_files.headers.table.count() == 4
        rows = values(landed_files.read({"n": "number"}), "file_id", "n")
        assert rows == sorted((5, str(n)) for n in range(1, 101))


def test_fingerprint_changes_when_file_is_added(spark, tmp_path):
    (tmp_path / "a.csv").write_text("month\n1\n")
    baseline = files.fingerprint(spark, str(tmp_path))
    assert files.fingerprint(spark, str(tmp_path)) == baseline
    (tmp_path / "b.csv").write_text("month\n2\n")
    assert files.fingerprint(spark, str(tmp_path)) != baseline


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
