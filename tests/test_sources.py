from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, make_extract_df
from voltmart.parallel import parallel_map
from voltmart.scratch import ScratchDir, get_checkpoint_root
from voltmart.sources.parameters import (
    REQUIRED_KEYS,
    InvalidJobConfigError,
    get_job_config,
    create_config_record,
    validate_config_records,
)
from voltmart.sources.parquet import read_dataset, read_vintages, with_file_row_order
from voltmart.storage import resolve_under_root, exists, read_marker, write_marker

DEMAND_PARAMS = dict.fromkeys(REQUIRED_KEYS["demanda"], "x") | {"write_mode": "append"}
FUEL_PARAMS = dict.fromkeys(REQUIRED_KEYS["combustible"], "x")


def write_parquet_file(path: Path, **columns) -> None:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_read_vintages_merges_schemas_by_column_name(spark, tmp_path):
    write_parquet_file(tmp_path / "year=2022" / "a.parquet", bus=["x"], mw=[1.0])
    write_parquet_file(
        tmp_path / "year=2023" / "b.parquet", mw=[2.0], note=["n"], bus=["y"]
    )
    df = read_vintages(spark, str(tmp_path)).select("vintage", "bus", "mw", "note")
    assert_rows_equal(df, [(2022, "x", 1.0, None), (2023, "y", 2.0, "n")])


def test_file_row_order_follows_file_name_then_row_index(spark, tmp_path):
    write_parquet_file(tmp_path / "2.parquet", value=["a"])
    write_parquet_file(tmp_path / "1.parquet", value=["z", "m"])
    ordered_df = with_file_row_order(
        read_dataset(spark, str(tmp_path)), "position"
    ).orderBy("position")
    assert [row.value for row in ordered_df.collect()] == ["z", "m", "a"]


@pytest.mark.parametrize(
    ("key", "params", "database", "expected"),
    [
        ("demanda_dev", DEMAND_PARAMS | {"extra": 3}, None, (0, "ok")),
        ("demanda", DEMAND_PARAMS, None, (0, "ok")),
        ("Demanda_dev", DEMAND_PARAMS, None, (None, "unknown_job")),
        ("demanda_dev", ["not an object"], None, (None, "bad_json")),
        (
            "demanda_dev",
            DEMAND_PARAMS | {"table": None, "Table": "x"},
            None,
            (1, "missing_key"),
        ),
        (
            "demanda_dev",
            DEMAND_PARAMS | {"write_mode": "append "},
            None,
            (0, "bad_write_mode"),
        ),
        (
            "combustible_dev",
            FUEL_PARAMS | {"write_mode": "ignored"},
            "dw_dev",
            (0, "ok"),
        ),
        ("combustible_dev", FUEL_PARAMS, "laboratory", (0, "bad_database")),
    ],
)
def test_config_validation_results(spark, key, params, database, expected):
    config_df = create_config_record(spark, key, params, database, "staging")
    assert_rows_equal(
        validate_config_records(config_df).select("missing_keys", "verdict"), [expected]
    )


def test_job_config_requires_exactly_one_valid_record(spark):
    valid_df = create_config_record(
        spark, "demanda_dev", DEMAND_PARAMS | {"sanitize_columns": True}
    )
    config = get_job_config(valid_df, "demanda_dev", "hdfs://lake/base/")
    assert config.path("ruta_destino") == "hdfs://lake/base/x"
    assert config.flag("sanitize_columns") and not config.flag("fail_on_empty")

    incomplete_df = make_extract_df(
        spark, "job_params", [{"config_key": "demanda_dev", "params": "{}"}]
    )
    error_cases = {
        "no record": valid_df.limit(0),
        "several": valid_df.union(valid_df),
        "ruta_destino": incomplete_df,
    }
    for expected_error, config_df in error_cases.items():
        with pytest.raises(InvalidJobConfigError, match=expected_error):
            get_job_config(config_df, "demanda_dev")


@pytest.mark.parametrize(
    "path", ["", ".", "/etc", "../beside", "a/../..", "a/..", "s3a://bucket/key"]
)
def test_rejects_paths_outside_or_equal_to_root(path):
    with pytest.raises(ValueError):
        resolve_under_root("/base", path)


def test_marker_cannot_be_overwritten(spark, tmp_path):
    marker_path = str(tmp_path / "steps" / "one")
    write_marker(spark, marker_path, "año")
    with pytest.raises(FileExistsError):
        write_marker(spark, marker_path, "again")
    assert read_marker(spark, marker_path) == "año"


def test_scratch_dir_uses_checkpoint_root_and_deletes_only_its_own_files(spark):
    retained_df = ScratchDir(spark, "kept").store(spark.range(3))
    with ScratchDir(spark, "passing") as scratch:
        scratch.store(spark.range(1))
        assert scratch.path().startswith(get_checkpoint_root(spark)) and exists(
            spark, scratch.path()
        )
    assert not exists(spark, scratch.path()) and retained_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs://lake/checkpoints"
    assert get_checkpoint_root(cluster_session) == "hdfs://lake/checkpoints"


def test_parallel_map_preserves_order_and_propagates_errors(spark):
    assert parallel_map(
        spark, lambda row_count: spark.range(row_count).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda x: 1 / x, [1, 0, 2])


def test_file_row_order_is_single_integer_regardless_of_path_length(spark, tmp_path):
    spark.range(100, numPartitions=12).write.parquet(path := str(tmp_path / "a folder"))
    assert_rows_equal(
        with_file_row_order(read_dataset(spark, path), "position"),
        [(i, i) for i in range(100)],
    )
    filtered_df = with_file_row_order(
        read_dataset(spark, path).filter("id % 3 = 0"), "position"
    ).orderBy("position")
    assert [row.id for row in filtered_df.collect()] == list(range(0, 100, 3))
