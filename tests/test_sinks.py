from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_rows_equal, make_df, list_parquet_files, to_tuples
from voltmart.operators.reshape import deduplicate_keep_last
from voltmart.parallel import parallel_map
from voltmart.scratch import ScratchDir
from voltmart.sinks import compaction
from voltmart.sinks.audit import (
    append_audit,
    build_audit_records,
    count_load_rows,
    get_latest_audit_records,
)
from voltmart.sinks.catalog import TableConflictError, Target, scratch_target
from voltmart.sinks.ledger import Ledger
from voltmart.sinks.mirrors import publish, reconcile
from voltmart.sinks.tables import write_table
from voltmart.sinks.versioned import LayeredTable, VersionedTable

SCHEMA = "value string, vintage string, year bigint"
PARTITION_COLUMNS = ["vintage", "year"]
OLD_ROWS = [
    ("old", "2022", 2030),
    ("old", "2023", 2030),
    ("old", "2023", 2031),
    ("old", "2023", None),
]
NEW_ROWS = [("new", "2023", 2030), ("new", "2023", None), ("new", "2024", 2030)]


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("append", OLD_ROWS + NEW_ROWS),
        ("overwrite", NEW_ROWS),
        ("overwrite_partitions", [OLD_ROWS[0], OLD_ROWS[2], *NEW_ROWS]),
    ],
)
def test_write_modes_ignore_session_partition_overwrite_mode(
    spark, configure, new_target, session_mode, mode, expected
):
    configure({"spark.sql.sources.partitionOverwriteMode": session_mode})
    target = new_target("fact")
    write_table(
        make_df(spark, SCHEMA, OLD_ROWS), target, "overwrite", PARTITION_COLUMNS
    )
    untouched_files = list_parquet_files(f"{target.path}/vintage=2022")
    write_table(make_df(spark, SCHEMA, NEW_ROWS), target, mode, PARTITION_COLUMNS)

    assert_rows_equal(target.read(spark), expected)
    assert spark.sql(f"show partitions {target.name}").count() == len(
        {row[1:] for row in expected}
    )
    assert list_parquet_files(f"{target.path}/vintage=2022") == (
        set() if mode == "overwrite" else untouched_files
    )


def test_partition_overwrite_replaces_unpartitioned_table_with_gzip_files(
    spark, new_target
):
    target = new_target("dimension")
    for rows in (OLD_ROWS, NEW_ROWS):
        write_table(make_df(spark, SCHEMA, rows), target, "overwrite_partitions")
    assert_rows_equal(target.read(spark), NEW_ROWS)
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_parquet_files(target.path)
    }
    assert codecs == {"GZIP"}


@pytest.mark.parametrize("mode", ["overwrite", "overwrite_partitions"])
@pytest.mark.parametrize("partition_by", [[], PARTITION_COLUMNS])
def test_failed_overwrite_preserves_existing_files(
    spark, new_target, mode, partition_by
):
    target = new_target("fact")
    write_table(make_df(spark, SCHEMA, OLD_ROWS), target, mode, partition_by)
    original_files = list_parquet_files(target.path)
    with pytest.raises(Exception, match="unreadable"):
        failing_df = make_df(spark, SCHEMA, NEW_ROWS).filter(
            "year > 0 or raise_error('unreadable')"
        )
        write_table(failing_df, target, mode, partition_by)
    assert list_parquet_files(str(Path(target.path).parent)) == original_files
    assert_rows_equal(target.read(spark), OLD_ROWS)


def test_unknown_mode_raises_without_writing(spark, new_target):
    target = new_target("fact")
    with pytest.raises(ValueError, match="upsert"):
        write_table(make_df(spark, SCHEMA, OLD_ROWS), target, "upsert")
    assert not Path(target.path).exists() and not spark.catalog.tableExists(target.name)


@pytest.mark.parametrize("known_to_catalog", [True, False])
@pytest.mark.parametrize("partition_by", [[], ["vintage"]])
def test_schema_evolution_allows_new_columns_and_rejects_type_changes(
    spark, new_target, known_to_catalog, partition_by
):
    target = new_target("plants")
    write_table(
        make_df(spark, "id int, name string, vintage string", [(1, "a", "2022")]),
        target,
        "append",
        partition_by,
    )
    original_files = list_parquet_files(target.path)
    if not known_to_catalog:
        spark.sql(f"drop table {target.name}")

    with pytest.raises(TableConflictError, match="'ID'"):
        write_table(
            make_df(spark, "ID string, vintage string", [("x", "2023")]),
            target,
            "append",
            partition_by,
        )
    assert list_parquet_files(target.path) == original_files

    evolved_df = make_df(
        spark, "mw double, vintage string, id int", [(1.5, "2023", 2)]
    ).toDF("1.2 MW, net", "vintage", "id")
    write_table(evolved_df, target, "append", partition_by)
    assert original_files < list_parquet_files(target.path)
    stored_df = target.read(spark).select("id", "name", "vintage", "`1.2 MW, net`")
    assert_rows_equal(stored_df, [(1, "a", "2022", None), (2, None, "2023", 1.5)])


def test_append_rejects_different_partition_columns(spark, new_target):
    target = new_target("fact")
    write_table(make_df(spark, SCHEMA, OLD_ROWS), target, "append", PARTITION_COLUMNS)
    with pytest.raises(TableConflictError, match="partitioned by"):
        write_table(make_df(spark, SCHEMA, NEW_ROWS), target, "append", ["year"])


def test_column_names_are_sanitized_when_enabled(spark, new_target):
    target = new_target("fact")
    df = make_df(spark, SCHEMA, OLD_ROWS).toDF("11.1 Región", "yearParticion", "year")
    write_table(df, target, "overwrite", ["yearParticion"], sanitize_names=True)
    assert target.read(spark).columns == ["11_1_region", "year", "yearparticion"]


def test_only_scratch_table_names_can_be_reassigned(spark, database, new_target):
    df = make_df(spark, SCHEMA, OLD_ROWS)
    permanent_target = new_target("fact")
    write_table(
        df.limit(1), scratch_target(ScratchDir(spark, "trial"), database, "fact")
    )
    write_table(df, permanent_target)
    with pytest.raises(TableConflictError, match="exists"):
        write_table(
            df.limit(1), scratch_target(ScratchDir(spark, "trial"), database, "fact")
        )
    assert_rows_equal(permanent_target.read(spark), OLD_ROWS)


def test_audit_preserves_history_and_flags_empty_load(spark, new_target):
    audit_target = new_target("load_audit")
    target = Target("somewhere", "dw_dev_fuel", "dim")

    def audit_load(row_count, run_id=None):
        return append_audit(
            build_audit_records(count_load_rows(spark.range(row_count), target)),
            audit_target,
            run_id,
        )

    assert_rows_equal(
        audit_load(2), [("dw_dev_fuel", True, None, 2, "somewhere", "dim", "dev")]
    )
    for _ in range(2):
        assert_rows_equal(
            audit_load(0, "replayed"),
            [
                (
                    "dw_dev_fuel",
                    False,
                    "Failed: bucket empty",
                    0,
                    "somewhere",
                    "dim",
                    "dev",
                )
            ],
        )
    assert_rows_equal(audit_target.read(spark).select("row_count"), [(2,), (0,)])
    assert_rows_equal(
        get_latest_audit_records(spark, audit_target).select("row_count"), [(0,)]
    )


def test_resumed_publish_copies_primary_even_if_source_changed(
    spark, new_target, tmp_path
):
    primary = new_target("primary")
    staging = new_target("staging")
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    publish(make_df(spark, SCHEMA, OLD_ROWS), [primary], ledger)
    publish(make_df(spark, SCHEMA, NEW_ROWS), [primary, staging], ledger)
    assert_rows_equal(primary.read(spark), OLD_ROWS)
    assert_rows_equal(staging.read(spark), OLD_ROWS)


def test_reconcile_reports_differences_before_repair(spark, new_target):
    primary, staging, report = map(new_target, ("primary", "staging", "report"))
    write_table(make_df(spark, "id int", [(1,), (1,), (None,)]), primary)
    write_table(make_df(spark, "id int", [(1,), (2,), (None,)]), staging)
    assert_rows_equal(
        reconcile(spark, primary, staging, report), [(1, 2, 1), (2, 0, 1)]
    )
    assert_rows_equal(staging.read(spark), [(1,), (1,), (None,)])
    assert reconcile(spark, primary, staging, report).isEmpty()


class TestCompaction:
    @pytest.fixture
    def target(self, spark, tmp_path, database):
        target = Target(str(tmp_path / "with space"), database, "fact")
        for rows in (OLD_ROWS, OLD_ROWS, NEW_ROWS):
            write_table(
                make_df(spark, SCHEMA, rows), target, "append", PARTITION_COLUMNS
            )
        return target

    def assert_compacted(self, spark, target):
        assert_rows_equal(target.read(spark), OLD_ROWS + OLD_ROWS + NEW_ROWS)
        partition_files = {
            file.name for file in Path(target.path).glob("vintage=*/year=*/*.parquet")
        }
        assert len(partition_files) == 5
        assert {
            Path(file).name for file in target.read(spark).inputFiles()
        } == partition_files

    def test_leaves_one_file_per_partition_and_skips_compact_partitions(
        self, spark, target
    ):
        untouched_files = list_parquet_files(f"{target.path}/vintage=2024")
        assert sorted(
            row.files for row in compaction.compact(spark, target).collect()
        ) == [1, 2, 2, 3, 3]
        self.assert_compacted(spark, target)
        assert (
            untouched_files < list_parquet_files(target.path)
            and len(list_parquet_files(target.path)) == 5
        )

    def test_each_partition_is_written_once(self, spark, target, monkeypatch):
        written_files = set()
        write_dataset = compaction.write_dataset

        def write_and_record_files(df, path, mode):
            write_dataset(df, path, mode)
            written_files.update(file.name for file in list_parquet_files(path))

        untouched_files = {
            file.name for file in list_parquet_files(f"{target.path}/vintage=2024")
        }
        monkeypatch.setattr(compaction, "write_dataset", write_and_record_files)
        compaction.compact(spark, target)
        assert (
            written_files
            == {file.name for file in list_parquet_files(target.path)} - untouched_files
        )

    @pytest.fixture
    def stopped(self, spark, target, monkeypatch):
        def interrupt_before_move(spark, source, destination):
            assert not list_parquet_files(destination)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(compaction, "move_contents", interrupt_before_move)
            compaction.compact(spark, target)
        return target

    def test_interrupted_partition_replacement_loses_no_data(self, spark, stopped):
        assert_rows_equal(stopped.read(spark), OLD_ROWS + OLD_ROWS + NEW_ROWS)
        with pytest.raises(TableConflictError, match="compaction"):
            write_table(
                make_df(spark, SCHEMA, NEW_ROWS), stopped, "append", PARTITION_COLUMNS
            )
        compaction.compact(spark, stopped)
        self.assert_compacted(spark, stopped)

    def test_interrupted_compaction_resumes_without_catalog_entry(self, spark, stopped):
        spark.sql(f"drop table {stopped.name}")
        compaction.resume_interrupted_compaction(spark, stopped)
        write_table(
            make_df(spark, SCHEMA, NEW_ROWS), stopped, "append", PARTITION_COLUMNS
        )
        assert_rows_equal(
            stopped.read(spark), OLD_ROWS + OLD_ROWS + NEW_ROWS + NEW_ROWS
        )

    def test_large_partition_compacts_to_multiple_files_after_partial_move(
        self, spark, new_target, monkeypatch
    ):
        def interrupt_after_first_file(spark, source, destination):
            file = min(list_parquet_files(source))
            file.rename(Path(destination) / file.name)
            raise InterruptedError

        target = new_target("large")
        df = spark.range(40_000, numPartitions=16).selectExpr(
            "xxhash64(id) as x", "1 as part"
        )
        write_table(df, target, "append", ["part"])
        original_rows = to_tuples(target.read(spark))
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(compaction, "move_contents", interrupt_after_first_file)
            compaction.compact(spark, target, file_bytes=100_000)
        compaction.compact(spark, target, file_bytes=100_000)
        assert len(list_parquet_files(target.path)) == 4
        assert_rows_equal(target.read(spark), original_rows)


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(spark, str(tmp_path), bucket_by=col("key"), buckets=4)

    @staticmethod
    def merge(
        table,
        rows,
        combine=lambda df: deduplicate_keep_last(df, ["key"], ["n"]),
        batch_id=None,
    ):
        table.merge(make_df(table.spark, "key int, n bigint", rows), combine, batch_id)

    def test_only_affected_buckets_are_rewritten(self, table):
        self.merge(table, [(1, 1), (5, 1), (2, 1), (None, 1)])
        original_files = set(table.read().inputFiles())
        self.merge(table, [(1, 2), (-3, 2)])
        assert_rows_equal(table.read(), [(1, 2), (5, 1), (-3, 2), (2, 1), (None, 1)])
        (replaced_file,) = original_files - set(table.read().inputFiles())
        (superseded_dir,) = table.superseded_folders()
        assert superseded_dir in replaced_file

    def test_failed_merge_leaves_table_unchanged(self, table):
        self.merge(table, [(1, 1), (2, 1)])
        with pytest.raises(Exception, match="lost"):
            self.merge(
                table,
                [(1, 2), (2, 2)],
                lambda df: df.filter("key = 1 or raise_error('lost') is null"),
            )
        assert_rows_equal(table.read(), [(1, 1), (2, 1)])

    def test_batch_replay_is_idempotent(self, table):
        for batch_id in (0, 1, 1):
            self.merge(
                table,
                [(1, 10)],
                lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
                batch_id,
            )
        assert_rows_equal(table.read(), [(1, 20)])

    def test_empty_batch_creates_empty_table(self, table):
        with pytest.raises(FileNotFoundError):
            table.read()
        self.merge(table, [])
        assert (
            table.read().dtypes == [("key", "int"), ("n", "bigint")]
            and table.read().isEmpty()
        )


def test_layered_table_compacts_only_small_layers_and_skips_replayed_batch(
    spark, tmp_path
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = LayeredTable(spark, str(tmp_path), sum_by_key, max_layers=3)
    table.merge(spark.range(20_000).selectExpr("id as key", "1L as n"), 0)
    large_layer_files = set(table.read().inputFiles())
    for batch_id in (1, 2, 2, 3):
        table.merge(make_df(spark, "key bigint, n bigint", [(7, 10)]), batch_id)
    assert len(table.superseded_folders()) == 3 and large_layer_files < set(
        table.read().inputFiles()
    )
    assert_rows_equal(
        table.read(make_df(spark, "key bigint", [(7,), (8,)])), [(7, 31), (8, 1)]
    )


def test_concurrent_writes_skip_sort_in_all_modes(
    spark, new_target, tmp_path, write_sorts
):
    expected = {
        "append": OLD_ROWS + NEW_ROWS,
        "overwrite": NEW_ROWS,
        "overwrite_partitions": [OLD_ROWS[0], OLD_ROWS[2], *NEW_ROWS],
    }

    def write_and_verify(mode):
        write_table(
            make_df(spark, SCHEMA, OLD_ROWS),
            new_target(mode),
            "overwrite",
            PARTITION_COLUMNS,
        )
        write_table(
            make_df(spark, SCHEMA, NEW_ROWS), new_target(mode), mode, PARTITION_COLUMNS
        )
        assert_rows_equal(new_target(mode).read(spark), expected[mode])

    parallel_map(spark, write_and_verify, expected)
    assert len(write_sorts) >= 6 and not any(write_sorts)
    spark.range(1).write.parquet(str(tmp_path / "unrelated"))
    assert write_sorts[-1]
