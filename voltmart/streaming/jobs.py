"""Start streaming jobs on an incremental delivery, where each ``<table>.parquet`` is a landing directory."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from voltmart.plans.demand.forecasts import SCENARIO_SOURCES
from voltmart.plans.fuel.job import FuelTargets
from voltmart.sources.extracts import Extracts
from voltmart.sources.parameters import get_job_config
from voltmart.storage import join_path
from voltmart.streaming import demand, facilities, sheets, stocks
from voltmart.streaming.runs import StreamConfig


class Setup:
    """A streaming job's sources and the ``output`` directory that holds its tables and checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str,
        stage: str,
        interval: str | None = None,
    ):
        self.spark = spark
        self.extracts = Extracts(spark, data_dir)
        self.output = output
        self.stage = stage
        self.run = StreamConfig(self.folder("checkpoint"), interval)

    def folder(self, name: str) -> str:
        return join_path(self.output, name)

    def forecast_landings(self) -> dict[str, str]:
        return {table: self.extracts.path(table) for table in SCENARIO_SOURCES.values()}


def start_demand_fact_job(ctx: Setup) -> StreamingQuery:
    """Append each forecast row to the partitioned demand ``fact`` table exactly once."""
    return demand.ingest_fact(
        ctx.spark, ctx.forecast_landings(), ctx.folder("fact"), ctx.run
    )


def start_demand_inversions_job(ctx: Setup) -> StreamingQuery:
    """Write ``alerts`` for the hours where the high scenario is below the medium scenario."""
    state_path = ctx.folder("state")
    alerts_path = ctx.folder("alerts")
    return demand.alert_on_inversions(
        ctx.spark, ctx.forecast_landings(), state_path, alerts_path, ctx.run
    )


def plant_attributes(ctx: Setup) -> StreamingQuery:
    """Track the first and latest values of each plant's profile ``attributes``."""
    landing_path = ctx.extracts.path("ft_aplicada_datos")
    return sheets.track_attributes(
        ctx.spark, landing_path, ctx.extracts, ctx.folder("attributes"), ctx.run
    )


def edit_sessions(ctx: Setup) -> StreamingQuery:
    """Group the entries on each technical sheet into editing ``sessions``."""
    landing_path = ctx.extracts.path("ft_aplicada_datos")
    return sheets.track_edit_sessions(
        ctx.spark, landing_path, ctx.folder("sessions"), ctx.run
    )


def start_new_facilities_job(ctx: Setup) -> StreamingQuery:
    """Append new facilities to the primary and staging tables in the stage's fuel config, under the output directory."""
    config = get_job_config(
        ctx.extracts["job_params"], f"combustible_{ctx.stage}", ctx.output
    )
    landing_path = ctx.extracts.path("fuel_registry")
    return facilities.ingest_facilities(
        ctx.spark, landing_path, FuelTargets.from_record(config), ctx.run
    )


def stock_totals(ctx: Setup) -> StreamingQuery:
    """Maintain daily ``totals`` of stock declarations per fuel, and write ``late`` declarations separately."""
    landing_path = ctx.extracts.path("declarations_stocks")
    return stocks.track_daily_totals(
        ctx.spark, landing_path, ctx.folder("totals"), ctx.folder("late"), ctx.run
    )
