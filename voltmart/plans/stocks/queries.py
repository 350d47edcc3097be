"""Stock jobs and reports that run on the source extracts in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltmart.plans.fuel.queries import DATABASE
from voltmart.plans.stocks import balances, compliance, fact
from voltmart.sinks.tables import publish_scratch_table
from voltmart.sources.extracts import Extracts


def stock_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the declarations as a fact table with names from all five dimensions, and read it back."""
    return publish_scratch_table(
        fact.build_stock_fact(Extracts(spark, data_dir)),
        DATABASE,
        "fact_declaraciones_stock",
    )


def stock_company_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each declaration with the company name and status as of its ``declared_at`` time."""
    sources = Extracts(spark, data_dir)
    declarations = sources["declarations_stocks"].select(
        "id", "coordinated_id", "declared_at"
    )
    return fact.with_company_as_of(declarations, sources["coordinated"])


def stock_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily stock per fuel and stock type, forward-filling missing days."""
    return balances.compute_daily_balance(
        Extracts(spark, data_dir)["declarations_stocks"]
    )


def stock_monthly_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's monthly fuel withdrawals, refills and days of cover for its closing stock."""
    return balances.compute_monthly_movements(
        Extracts(spark, data_dir)["declarations_stocks"]
    )


def stock_reporting_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days reported and resent, corrected and late declarations per company and month."""
    return compliance.compute_reporting_compliance(
        Extracts(spark, data_dir)["declarations_stocks"]
    )


def dimension_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unused dimension members and orphaned foreign keys in the declarations."""
    return fact.find_unmatched_dimension_keys(Extracts(spark, data_dir))
