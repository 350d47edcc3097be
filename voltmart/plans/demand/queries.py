"""Entry points that run the demand jobs and reports on the source extracts in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from voltmart.operators.columns import select_columns
from voltmart.plans.demand import buses, fact, models, quality, reports
from voltmart.plans.demand.forecasts import union_scenarios
from voltmart.scratch import ScratchDir
from voltmart.sinks.catalog import scratch_target
from voltmart.sinks.tables import publish_scratch_table
from voltmart.sources.extracts import DELIVERY_DATE, Extracts
from voltmart.sources.parameters import (
    DEMAND_SOURCE_KEYS,
    get_job_config,
    create_config_record,
    build_raw_source_paths,
)

DATABASE = "dw_dev_demand"


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_scenarios(Extracts(spark, data_dir))


def demand_fact_load(
    spark: SparkSession, data_dir: str, as_of: date = DELIVERY_DATE
) -> DataFrame:
    """Load last year's forecasts into the partitioned demand fact table and read it back."""
    params = {
        **build_raw_source_paths(DEMAND_SOURCE_KEYS),
        "ruta_destino": f"dev/{fact.FACT_TABLE}",
        "table": fact.FACT_TABLE,
        "write_mode": "overwrite_partitions",
        "database_analytics": DATABASE,
    }
    config = get_job_config(
        create_config_record(spark, "demanda_dev", params),
        "demanda_dev",
        ScratchDir(spark, "demand").path(),
    )
    Extracts(spark, data_dir).unpack(config.paths(DEMAND_SOURCE_KEYS))
    fact_rows = fact.run_demand_job(spark, config, as_of).target.read(spark)
    return select_columns(
        fact_rows, list(dict.fromkeys([*fact.FACT_COLUMNS, *fact_rows.columns]))
    )


def dim_buses_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bus dimension (projection bus and region, versioned by vintage) and read it back."""
    return publish_scratch_table(
        buses.build_bus_dimension(_read_forecasts(spark, data_dir)),
        DATABASE,
        "dim_barras",
    )


def demand_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw rows into clean and quarantine tables, and count the rows per verdict."""
    scratch = ScratchDir(spark, "demand")
    clean, quarantine = (
        scratch_target(scratch, DATABASE, table)
        for table in ("demanda_limpia", "demanda_cuarentena")
    )
    quality.quarantine_rows(_read_forecasts(spark, data_dir), clean, quarantine)
    return quality.count_verdicts(spark, clean, quarantine)


def demand_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing hours for each bus and forecast year."""
    return quality.find_hour_gaps(_read_forecasts(spark, data_dir))


def demand_hours_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the load for each missing hour of a typical day."""
    return quality.interpolate_missing_hours(_read_forecasts(spark, data_dir))


def demand_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the forecast outliers and count them per bus and hour."""
    outliers = publish_scratch_table(
        quality.find_outliers(_read_forecasts(spark, data_dir)),
        DATABASE,
        "demanda_atipica",
    )
    return quality.summarize_outliers(outliers)


def demand_regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up demand totals by bus, projection bus, region and system."""
    return reports.regional_rollup(_read_forecasts(spark, data_dir))


def demand_scenario_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread between the two scenarios, with counts of unmatched and inverted hours."""
    return reports.scenario_gap(_read_forecasts(spark, data_dir))


def demand_vintage_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vintage with the previous forecast for the same bus and year."""
    return reports.compare_vintages(_read_forecasts(spark, data_dir))


def demand_coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each projection bus's coincident peak with the sum of its buses' individual peaks."""
    return reports.coincident_peak(_read_forecasts(spark, data_dir))


def demand_monthly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a planning table with one mean-load column per month."""
    return reports.pivot_monthly_loads(_read_forecasts(spark, data_dir))


def demand_annual_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bus's forecast annual energy in GWh, peak load and load factor."""
    return reports.compute_annual_energy(_read_forecasts(spark, data_dir))


def demand_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact points on each projection bus's load duration curve."""
    return reports.compute_duration_curve(_read_forecasts(spark, data_dir))


def demand_hourly_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each bus's steepest hourly ramp-up and ramp-down."""
    return reports.hourly_ramps(_read_forecasts(spark, data_dir))


def demand_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each region's hourly demand."""
    return reports.estimate_regional_quantiles(_read_forecasts(spark, data_dir))


def demand_trend_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each bus's forecast five years along its linear trend."""
    return models.extrapolate_trend(_read_forecasts(spark, data_dir))


def bus_load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buses into customer classes by their daily load shape in the medium scenario."""
    shapes = models.compute_load_shapes(Extracts(spark, data_dir)["demanda_medio"])
    return models.cluster_shapes(
        shapes, ScratchDir(spark, "demand").path("load_shape_centres")
    )
