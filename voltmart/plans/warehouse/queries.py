"""Warehouse-wide jobs and checks that run on the source extracts in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from voltmart.plans.warehouse import jobs, preflight
from voltmart.scratch import ScratchDir
from voltmart.sinks.audit import AUDIT_TABLE, append_audit
from voltmart.sinks.catalog import Target
from voltmart.sources.extracts import DELIVERY_DATE, Extracts
from voltmart.sources.parameters import SOURCE_KEYS, validate_config_records

RAW_DATABASE = "dw_dev_raw"


def warehouse_refresh(
    spark: SparkSession, data_dir: str, stage: str = "prod", as_of: date = DELIVERY_DATE
) -> DataFrame:
    """Run all three jobs into an empty warehouse using the delivery's job configs, and return a table inventory."""
    sources = Extracts(spark, data_dir)
    results = jobs.run_jobs(
        sources["job_params"],
        [f"{job}_{stage}" for job in SOURCE_KEYS],
        root=ScratchDir(spark, "warehouse").path(),
        as_of=as_of,
        prepare=lambda config: sources.unpack(config.paths(SOURCE_KEYS[config.job])),
    )
    return jobs.build_table_inventory(spark, results)


def job_params_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each job config and report any errors that would prevent the job from starting."""
    return validate_config_records(Extracts(spark, data_dir)["job_params"])


def source_load_audit(
    spark: SparkSession, data_dir: str, audit_folder: str | None = None
) -> DataFrame:
    """Count the rows in each source, append the audit records to the table in ``audit_folder``, and return them."""
    audit_target = Target(
        audit_folder or ScratchDir(spark, "warehouse").path(AUDIT_TABLE),
        RAW_DATABASE,
        AUDIT_TABLE,
    )
    audit_df = append_audit(
        preflight.audit_sources(Extracts(spark, data_dir), RAW_DATABASE), audit_target
    )
    return audit_df.select(
        "table_name", "database", "status", "error", "row_count", "stage"
    )


def source_heavy_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skewed join keys in the source extracts, estimated from sketches."""
    return preflight.find_skewed_keys(Extracts(spark, data_dir))
