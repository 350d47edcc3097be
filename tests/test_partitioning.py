"""Tests that partitioned loads write rows without sorting them first."""

from datetime import date

import pytest

from tests.support import assert_rows_equal, make_extract_df
from voltmart.partitioning import MAX_OPEN_FILES, MAX_OPEN_FILES_CONF, unsorted_writes
from voltmart.plans.demand.forecasts import SCENARIO_SOURCES
from voltmart.plans.demand.queries import demand_fact_load
from voltmart.sinks.tables import write_dataset


def test_demand_load_writes_sources_and_fact_without_sorting(
    spark, tmp_path, write_sorts
):
    rows = [
        {"vintage": 2022 + i % 2, "ano": year}
        for i, year in enumerate([1, 2, 1, None, 1, 2])
    ]
    for table in SCENARIO_SOURCES.values():
        make_extract_df(spark, table, rows).coalesce(1).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    write_sorts.clear()
    fact = demand_fact_load(spark, str(tmp_path), date(2024, 1, 1))
    assert_rows_equal(
        fact.select("yearParticion", "year"),
        [("2023", 2), ("2023", None), ("2023", 2)] * 2,
    )
    assert write_sorts == [False] * 3


def test_write_preserves_all_rows_when_partitions_exceed_max_open_files(
    spark, tmp_path
):
    num_partitions = MAX_OPEN_FILES + 3
    path = str(tmp_path / "table")
    df = spark.range(3 * num_partitions, numPartitions=1).selectExpr(
        "id", f"id % {num_partitions} as part"
    )
    write_dataset(df, path, "append", ["part"])
    assert_rows_equal(
        spark.read.parquet(path),
        [(i, i % num_partitions) for i in range(3 * num_partitions)],
    )


def test_unsorted_writes_preserves_session_config(spark):
    with pytest.raises(OSError), unsorted_writes(spark):
        raise OSError
    assert spark.conf.get(MAX_OPEN_FILES_CONF, None) is None
    configured_session = spark.newSession()
    configured_session.conf.set(MAX_OPEN_FILES_CONF, 0)
    with unsorted_writes(configured_session):
        assert configured_session.conf.get(MAX_OPEN_FILES_CONF) == "0"
    assert configured_session.conf.get(MAX_OPEN_FILES_CONF, None) == "0"
