"""Fuel dimension loads and checks, run on the source extracts in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltmart.plans.fuel import dimensions, job, quality
from voltmart.scratch import ScratchDir
from voltmart.sinks.audit import RECORD_COLUMNS
from voltmart.sources.extracts import Extracts, Sources
from voltmart.sources.parameters import (
    FUEL_SOURCE_KEYS,
    FUEL_TARGET_KEYS,
    UNUSED_FUEL_SOURCE_KEYS,
    get_job_config,
    create_config_record,
    build_raw_source_paths,
)
from voltmart.sources.parquet import read_datasets

DATABASE = "dw_dev_fuel"
STAGING_DATABASE = "stg_dev_fuel"


def _create_scratch_targets(spark: SparkSession) -> job.FuelTargets:
    return job.FuelTargets.under(
        ScratchDir(spark, "fuel").path(), DATABASE, STAGING_DATABASE
    )


def _load_dimension(spark: SparkSession, sources: Sources, table: str) -> DataFrame:
    targets = _create_scratch_targets(spark)
    job.publish_dimensions(spark, {table: dimensions.BUILDERS[table](sources)}, targets)
    return targets.tables[table].primary.read(spark)


def fuel_dimensions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full fuel job from its ten source folders, and return the audit records it wrote."""
    params = build_raw_source_paths(FUEL_SOURCE_KEYS | UNUSED_FUEL_SOURCE_KEYS)
    for table, (primary_path_key, staging_path_key) in FUEL_TARGET_KEYS.items():
        params |= {
            primary_path_key: f"dev/{table}",
            staging_path_key: f"dev_staging/{table}",
        }
    config_records = create_config_record(
        spark, "combustible_dev", params, DATABASE, STAGING_DATABASE
    )
    config = get_job_config(
        config_records, "combustible_dev", ScratchDir(spark, "fuel").path()
    )
    Extracts(spark, data_dir).unpack(config.paths(FUEL_SOURCE_KEYS))
    return job.run_fuel_job(spark, config).audit.read(spark).select(*RECORD_COLUMNS)


def dim_companies_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dimension of active companies, and read its primary table back."""
    return _load_dimension(spark, Extracts(spark, data_dir), dimensions.COMPANIES)


def dim_facilities_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the facility dimension from its three source folders, and read its primary table back."""
    scratch = ScratchDir(spark, "fuel")
    source_paths = {
        name: scratch.path("raw", name) for name in dimensions.FACILITY_SOURCES
    }
    Extracts(spark, data_dir).unpack(source_paths)
    return _load_dimension(
        spark, read_datasets(spark, source_paths), dimensions.FACILITIES
    )


def dim_fuel_types_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fuel type dimension, and read its primary table back."""
    return _load_dimension(spark, Extracts(spark, data_dir), dimensions.FUEL_TYPES)


def dim_stock_types_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stock types with their groups and report titles, and read the primary table back."""
    return _load_dimension(spark, Extracts(spark, data_dir), dimensions.STOCK_TYPES)


def dim_generating_units_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the generating units with their configurations, and read the primary table back."""
    return _load_dimension(
        spark, Extracts(spark, data_dir), dimensions.GENERATING_UNITS
    )


def fuel_key_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimensions in strict mode, rejecting any dimension with an invalid id, and report which passed."""
    return job.publish_dimensions_strict(
        spark,
        dimensions.build_all(Extracts(spark, data_dir)),
        _create_scratch_targets(spark),
    )


def facility_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that are ambiguous in the facility dimension."""
    return quality.find_ambiguous_facility_ids(Extracts(spark, data_dir))
