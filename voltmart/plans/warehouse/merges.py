"""Merge an incremental delivery into the table stored in ``folder`` and return the updated table.

Merges are idempotent, and deliveries may arrive out of order.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from voltmart.plans.demand.current import CurrentForecast
from voltmart.plans.demand.forecasts import union_scenarios
from voltmart.plans.fuel.companies import CompanyHistory, CurrentCompanies
from voltmart.plans.plants.attributes import CurrentAttributes
from voltmart.plans.stocks.balances import CorrectedStocks
from voltmart.sources.extracts import Extracts
from voltmart.storage import qualify_path


def current_forecast(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Merge new forecasts and return the hourly rows of the latest forecast for each bus and year."""
    forecast = CurrentForecast(spark, folder)
    forecast.merge(union_scenarios(Extracts(spark, data_dir)))
    return forecast.table.read()


def current_companies(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Merge company changes and return the companies whose latest record is active."""
    companies = CurrentCompanies(spark, folder)
    companies.merge(Extracts(spark, data_dir)["coordinated"])
    return companies.read()


def company_history(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Merge company changes and return each company's name and status history with validity periods."""
    history = CompanyHistory(spark, folder)
    history.merge(Extracts(spark, data_dir)["coordinated"])
    return history.read()


def corrected_stocks(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Merge stock declarations and return the stock figures with corrections applied."""
    stocks = CorrectedStocks(spark, folder)
    batch_id = hashlib.sha1(qualify_path(spark, data_dir).encode()).hexdigest()
    stocks.merge(Extracts(spark, data_dir)["declarations_stocks"], batch=batch_id)
    return stocks.table.read()


def current_attributes(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Merge new sheet entries and return the latest value of each plant attribute.

    Sheet entries may be incremental, but the sheets, installations and catalog must be full snapshots.
    """
    sources = Extracts(spark, data_dir)
    attributes = CurrentAttributes(spark, sources, folder)
    attributes.merge(sources["ft_aplicada_datos"])
    return attributes.read()
