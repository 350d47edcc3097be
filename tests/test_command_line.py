import json
import shutil
from pathlib import Path

import pytest

from tests.deliveries import create_warehouse_for_job
from tests.support import assert_rows_equal, data_dir, list_parquet_files, to_tuples
from voltmart import cli
from voltmart.plans.demand.fact import get_fact_target
from voltmart.plans.demand.forecasts import union_scenarios
from voltmart.plans.fuel.dimensions import COMPANIES, FACILITIES
from voltmart.plans.fuel.job import FuelTargets
from voltmart.plans.stocks.fact import build_stock_fact
from voltmart.scratch import ScratchDir
from voltmart.sinks.tables import write_table
from voltmart.sources.extracts import SCHEMAS, Extracts
from voltmart.sources.parameters import get_job_config


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def extracts(spark):
    return Extracts(spark, data_dir("sf0.001"))


def prepare_job(spark, extracts, job):
    """Create a warehouse for the job and return its config and the CLI arguments that select it."""
    root = create_warehouse_for_job(spark, extracts, job)
    config_key = f"{job}_qa"
    job_args = [config_key, "--params", extracts.path("job_params"), "--root", root]
    return get_job_config(extracts["job_params"], config_key, root), job_args


def reset_catalog(spark, *targets):
    """Drop the targets from the catalog to simulate a new session without a metastore."""
    for target in targets:
        spark.sql(f"drop table {target.name}")


def test_run_exits_with_an_error_if_a_job_fails(spark, extracts, capsys):
    config, job_args = prepare_job(spark, extracts, "demanda")
    assert cli.main(["run", *job_args, "--as-of", "2023-02-01"]) == 0
    expected_reply = {
        "table": "fact_demanda_proyectada",
        "type_charge": "full",
        "path": get_fact_target(config).path,
    }
    assert json.loads(capsys.readouterr().out)["reply"] == expected_reply
    assert cli.main(["run", *job_args, "--as-of", "1999-02-01"]) == 1
    assert json.loads(capsys.readouterr().out)["succeeded"] is False


def test_backfilled_fact_table_can_be_compacted_in_new_session(
    spark, extracts, tmp_path
):
    config, job_args = prepare_job(spark, extracts, "demanda")
    target = get_fact_target(config)
    assert cli.main(["backfill", *job_args, "--ledger", str(tmp_path)]) == 0
    fact_df = target.read(spark)
    rows = to_tuples(fact_df)
    dtypes = fact_df.dtypes
    file_count = len(fact_df.inputFiles())
    assert len(rows) == union_scenarios(extracts).count()

    reset_catalog(spark, target)
    assert cli.main(["compact", *job_args]) == 0
    assert_rows_equal(target.read(spark), rows)
    assert (
        target.read(spark).dtypes == dtypes
        and len(target.read(spark).inputFiles()) < file_count
    )


def test_reconcile_repairs_a_stale_staging_table(spark, extracts, tmp_path, capsys):
    config, job_args = prepare_job(spark, extracts, "combustible")
    tables = FuelTargets.from_record(config).tables
    primary, staging = tables[FACILITIES]
    assert cli.main(["run", *job_args, "--ledger", str(tmp_path)]) == 0
    original_company_files = tables[COMPANIES].staging.read(spark).inputFiles()
    assert cli.main(["run", *job_args, "--ledger", str(tmp_path)]) == 0

    write_table(primary.read(spark).limit(1), staging)
    reset_catalog(spark, primary, staging)
    assert cli.main(["reconcile", *job_args]) == 0
    assert_rows_equal(staging.read(spark), to_tuples(primary.read(spark)))
    assert f" {primary.read(spark).count() - 1}|" in capsys.readouterr().out
    assert tables[COMPANIES].staging.read(spark).inputFiles() == original_company_files


def test_maintenance_command_rejects_config_for_another_job(extracts):
    with pytest.raises(ValueError, match="'demanda'"):
        cli.main(["compact", "centrales_qa", "--params", extracts.path("job_params")])


@pytest.mark.parametrize("name", cli.MERGES)
def test_merge_is_idempotent(spark, rough_dir, tmp_path, name):
    single_merge_rows = to_tuples(
        cli.MERGES[name](spark, rough_dir, str(tmp_path / "once"))
    )
    assert (
        cli.main(
            ["merge", name, "--data", rough_dir, "--table", str(tmp_path / "twice")]
        )
        == 0
    )
    assert single_merge_rows
    assert_rows_equal(
        cli.MERGES[name](spark, rough_dir, str(tmp_path / "twice")), single_merge_rows
    )


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    for table in SCHEMAS:
        (landing_dir / f"{table}.parquet").mkdir()
        shutil.copyfile(
            Path(data_dir("sf0.001")) / f"{table}.parquet",
            landing_dir / f"{table}.parquet" / "first.parquet",
        )
    return str(landing_dir)


@pytest.mark.parametrize("name", cli.STREAMS)
def test_follow_stops_when_caught_up_and_rerun_writes_no_new_files(
    spark, landing, name
):
    output_dir = ScratchDir(spark, "test-stream").path()
    args = ["follow", name, "--data", landing, "--output", output_dir, "--stage", "qa"]
    assert cli.main(args) == 0
    first_run_files = list_parquet_files(output_dir)
    assert cli.main(args) == 0
    assert first_run_files and list_parquet_files(output_dir) == first_run_files


def test_query_writes_result_to_output_path(spark, tmp_path):
    output_dir = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "query",
                "job_params_validation",
                "--data",
                data_dir("sf0.001"),
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 22


def test_publishing_query_result_is_idempotent(spark, extracts, new_target):
    target = new_target("fact")
    output_args = ["--output", target.path, "--table", target.database, target.table]
    for _ in range(2):
        assert (
            cli.main(
                [
                    "query",
                    "stock_fact_load",
                    "--data",
                    data_dir("sf0.001"),
                    *output_args,
                ]
            )
            == 0
        )
    assert_rows_equal(target.read(spark), to_tuples(build_stock_fact(extracts)))


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.QUERIES
    )
