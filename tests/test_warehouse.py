from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import regexp_replace

from tests.deliveries import create_warehouse_for_job
from tests.support import assert_rows_equal, data_dir, list_parquet_files, to_tuples
from voltmart.plans.demand.queries import demand_fact_load
from voltmart.plans.fuel.job import RejectedLoadError
from voltmart.plans.warehouse import jobs, merges, preflight, queries
from voltmart.scratch import ScratchDir
from voltmart.sources.extracts import Extracts, MissingColumnError
from voltmart.storage import join_path, list_visible_names


@pytest.fixture
def extracts(spark):
    return Extracts(spark, data_dir("sf0.001"))


def test_failed_job_is_reported_without_stopping_other_jobs(spark, extracts):
    root = create_warehouse_for_job(spark, extracts, "demanda")
    failures = []
    config_keys = ["centrales_qa", "combustible_old", "demanda_absent", "demanda_qa"]
    outcomes = jobs.run_jobs(
        extracts["job_params"],
        config_keys,
        root=root,
        as_of=date(2024, 6, 1),
        notify=failures.append,
    )

    assert [outcome.error is None for outcome in outcomes] == [
        False,
        False,
        False,
        True,
    ]
    assert sorted(str(failure).split(":")[0] for failure in failures) == [
        "job centrales failed in environment qa",
        "job combustible failed in environment old",
        "job demanda failed in environment absent",
    ]
    assert list_visible_names(spark, root) == ["qa", "raw"]
    assert list_visible_names(spark, join_path(root, "qa")) == [
        "fact_demanda_proyectada"
    ]
    inventory = [
        row[:2] for row in to_tuples(jobs.build_table_inventory(spark, outcomes))
    ]
    assert inventory == [("dw_qa_demand", "fact_demanda_proyectada")]
    assert jobs.build_table_inventory(spark, failures).isEmpty()


@pytest.mark.parametrize(
    ("job", "source"),
    [("demanda", "demanda_alto/year=2023"), ("centrales", "ft_aplicada_datos")],
)
def test_corrupt_source_fails_job_and_leaves_published_table_unchanged(
    spark, extracts, job, source
):
    root = create_warehouse_for_job(spark, extracts, job)
    overwrite_params = regexp_replace(
        "params", r'("write_mode": *)"\w+"', '$1"overwrite"'
    )

    def run_job():
        params_df = extracts["job_params"].withColumn("params", overwrite_params)
        return jobs.run_jobs(
            params_df, [f"{job}_qa"], root=root, as_of=date(2024, 6, 1)
        )[0]

    (target,) = run_job().tables
    published_rows = to_tuples(target.read(spark))
    # Add a copy of one file with corrupt data pages but a readable footer.
    file = min(list_parquet_files(join_path(root, "raw", source)))
    content = file.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    file.with_name("damaged.parquet").write_bytes(
        content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
    )

    assert "FAILED_READ_FILE" in str(run_job().error) and published_rows
    assert_rows_equal(target.read(spark), published_rows)


def test_missing_column_fails_before_any_write(spark, tmp_path):
    registry = pq.read_table(f"{data_dir('sf0.001')}/fuel_registry.parquet")
    pq.write_table(
        registry.drop_columns("register_status"), tmp_path / "fuel_registry.parquet"
    )
    with pytest.raises(MissingColumnError, match="register_status"):
        merges.current_companies(spark, str(tmp_path), str(tmp_path / "table"))
    assert not (tmp_path / "table").exists()


def test_extra_demand_column_propagates_to_fact_table(spark, tmp_path):
    for name in ("demanda_medio.parquet", "demanda_alto.parquet"):
        forecasts = pq.read_table(f"{data_dir('sf0.001')}/{name}")
        pq.write_table(
            forecasts.append_column("lote", [["L1"] * len(forecasts)]), tmp_path / name
        )
    assert_rows_equal(
        demand_fact_load(spark, str(tmp_path)).select("lote").distinct(), [("L1",)]
    )


def test_job_config_can_enable_strict_keys(spark, rough_dir):
    extracts = Extracts(spark, rough_dir)
    strict_params_df = extracts["job_params"].withColumn(
        "params", regexp_replace("params", r"^\{", '{"strict_keys": true,')
    )
    (outcome,) = jobs.run_jobs(
        strict_params_df,
        ["combustible_qa"],
        root=create_warehouse_for_job(spark, extracts, "combustible"),
    )
    assert isinstance(
        outcome.error, RejectedLoadError
    ) and "dim_scvic_centrales" in str(outcome)


def test_source_audit_preserves_earlier_records(spark):
    audit_dir = ScratchDir(spark, "test-audit").path()
    for _ in range(2):
        assert (
            queries.source_load_audit(spark, data_dir("sf0.001"), audit_dir).count()
            == 25
        )
    assert spark.read.parquet(audit_dir).count() == 50


def test_heavy_hitter_estimates_are_within_tolerance_of_exact_counts(spark):
    source_dir = data_dir("sf0.1")
    heavy_hitters = {
        (column, key): rest
        for column, key, *rest in to_tuples(
            queries.source_heavy_keys_approx(spark, source_dir)
        )
    }
    for table, columns in preflight.MONITORED_KEYS.items():
        for column in columns:
            exact_counts = Counter(
                key
                for (key,) in to_tuples(
                    Extracts(spark, source_dir)[table].select(column)
                )
            )
            row_count = exact_counts.total()
            for key, count in exact_counts.items():
                if stats := heavy_hitters.pop((f"{table}.{column}", key), None):
                    estimate, total = stats
                    assert (
                        total == row_count
                        and count >= 0.005 * total
                        and abs(estimate - count) <= 0.005 * total
                    )
                else:
                    assert count <= 0.01 * row_count
    assert not heavy_hitters
