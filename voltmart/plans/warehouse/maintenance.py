"""Maintenance tasks for merged tables and for the load jobs' tables, which reuse the load job configs."""

from __future__ import annotations

from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField

from voltmart.functions.names import sanitize
from voltmart.operators.reshape import union_with_source_tag
from voltmart.parallel import parallel_map
from voltmart.plans.demand import fact
from voltmart.plans.demand.current import CurrentForecast
from voltmart.plans.demand.forecasts import union_scenarios
from voltmart.plans.fuel.companies import CompanyHistory, CurrentCompanies
from voltmart.plans.fuel.job import FuelTargets
from voltmart.plans.plants.attributes import get_attribute_table
from voltmart.plans.stocks.balances import CorrectedStocks
from voltmart.sinks.catalog import Target
from voltmart.sinks.compaction import resume_interrupted_compaction
from voltmart.sinks.ledger import Ledger
from voltmart.sinks.mirrors import reconcile
from voltmart.sinks.tables import register_existing_table, write_table
from voltmart.sinks.versioned import LayeredTable
from voltmart.sources.parameters import DEMAND_SOURCE_KEYS, JobRecord
from voltmart.sources.parquet import read_vintages
from voltmart.storage import join_path, list_visible_names, get_parent_path
from voltmart.streaming import sheets, stocks

# Factories for the tables that each merge or streaming job stores in its output directory.
MERGED_TABLES = {
    "current_forecast": lambda spark, folder: [CurrentForecast(spark, folder).table],
    "current_companies": lambda spark, folder: [CurrentCompanies(spark, folder).table],
    "company_history": lambda spark, folder: attrgetter("saves", "periods")(
        CompanyHistory(spark, folder)
    ),
    "corrected_stocks": lambda spark, folder: [CorrectedStocks(spark, folder).table],
    "current_attributes": lambda spark, folder: [get_attribute_table(spark, folder)],
    "plant_attributes": lambda spark, folder: [
        sheets.get_summary_table(spark, join_path(folder, "attributes"))
    ],
    "edit_sessions": lambda spark, folder: [
        sheets.get_session_table(spark, join_path(folder, "sessions"))
    ],
    "stock_totals": lambda spark, folder: [
        stocks.get_totals_table(spark, join_path(folder, "totals"))
    ],
}


def backfill_demand(
    spark: SparkSession, config: JobRecord, ledger: Ledger
) -> DataFrame:
    """Backfill the demand fact table with every source vintage and return per-partition control totals."""
    config.require("demanda")
    sources = {
        name: read_vintages(spark, root)
        for name, root in config.paths(DEMAND_SOURCE_KEYS).items()
    }
    target = fact.get_fact_target(config)
    writer = partial(write_table, sanitize_names=config.flag("sanitize_columns"))
    fact.backfill(union_scenarios(sources), target, ledger, writer)
    return fact.compute_control_totals(target.read(spark))


def compact_demand(spark: SparkSession, config: JobRecord) -> DataFrame:
    """Compact small files in the demand fact table and return a per-partition report."""
    config.require("demanda")
    target = fact.get_fact_target(config)
    vintage_col, year_col = (
        map(sanitize, fact.PARTITION_BY)
        if config.flag("sanitize_columns")
        else fact.PARTITION_BY
    )
    resume_interrupted_compaction(spark, target)
    register_existing_table(
        spark,
        target,
        [StructField(vintage_col, StringType()), StructField(year_col, LongType())],
    )
    return fact.compact_fact(spark, target)


def reconcile_fuel(spark: SparkSession, config: JobRecord) -> DataFrame:
    """Repair each staging dimension that differs from its primary and return the mismatched row counts.

    The mismatched rows are written next to the audit table as ``<dimension>_differences``.
    """
    config.require("combustible")
    targets = FuelTargets.from_record(config)

    def reconcile_table(table: str) -> DataFrame:
        primary, staging = targets.tables[table]
        register_existing_table(spark, primary)
        if list_visible_names(spark, staging.path):
            register_existing_table(spark, staging)
        else:
            write_table(primary.read(spark).limit(0), staging)
        report_name = f"{table}_differences"
        report_target = Target(
            join_path(get_parent_path(targets.audit.path), report_name),
            primary.database,
            report_name,
        )
        return reconcile(spark, primary, staging, report_target).selectExpr(
            "count(*) as differing_rows"
        )

    return union_with_source_tag(
        dict(zip(targets.tables, parallel_map(spark, reconcile_table, targets.tables))),
        "table_name",
    )


def compact_merged_table(spark: SparkSession, name: str, folder: str) -> list[str]:
    """Compact a merged table's layers into one and return the superseded directories.

    Deletion is left to the storage retention policy, since a running query may still be reading them.
    """
    tables = MERGED_TABLES[name](spark, folder)
    for table in tables:
        if isinstance(table, LayeredTable):
            table.fold()
    return [path for table in tables for path in table.superseded_folders()]
