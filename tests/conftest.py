from __future__ import annotations

import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.deliveries import write_dirty_delivery
from tests.support import data_dir
from voltmart.session import build_session
from voltmart.sinks.catalog import Target


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to check that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("voltmart-tests", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path of a delivery with far more nulls, duplicates and key skew than a real one."""
    return write_dirty_delivery(data_dir("sf0.001"), tmp_path_factory.mktemp("rough"))


@pytest.fixture
def database() -> str:
    return f"dw_test_{uuid.uuid4().hex[:8]}"


@pytest.fixture
def new_target(tmp_path, database: str) -> Callable[[str], Target]:
    return lambda table: Target(str(tmp_path / "tables" / table), database, table)


@pytest.fixture
def configure(spark: SparkSession):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def write_sorts(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[bool]:
    """Record, at each subsequent Parquet write, whether Spark would plan a sort for a partitioned write."""
    probe_table = f"probe_{uuid.uuid4().hex}"
    sort_flags = []
    original_parquet = DataFrameWriter.parquet
    spark.sql(
        f"create table {probe_table} (id bigint, part bigint) using parquet partitioned by (part)"
    )

    def parquet_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        plan = spark.sql(
            f"explain insert into {probe_table} select id, id % 2 from range(4)"
        ).first()[0]
        assert "WriteFiles" in plan
        sort_flags.append("Sort [" in plan)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return sort_flags
