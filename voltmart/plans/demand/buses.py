"""Bus dimension for the demand fact, derived from the forecasts because no register lists the buses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, expr, lag, lead, struct

from voltmart.operators.reshape import deduplicate_keep_first
from voltmart.plans.demand.forecasts import REGION_NUMERALS

_LOCATION_COLUMNS = ["barra_proyeccion", "reg_num"]


def build_bus_dimension(forecasts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension of each bus's projection bus and region, with a new version on each change.

    Each vintage uses its most frequent location (the smallest on a tie), so a mistyped row doesn't relocate a bus.
    Hourly rows are partially aggregated before the first shuffle, and the window runs on one row per bus and vintage.
    """
    valid_rows = forecasts.dropna(subset=["nombre_barra", *_LOCATION_COLUMNS]).filter(
        col("reg_num").between(1, len(REGION_NUMERALS))
    )
    location_counts = valid_rows.groupBy(
        "nombre_barra", "vintage", *_LOCATION_COLUMNS
    ).agg((-count("*")).alias("most_rows_first"))
    locations = deduplicate_keep_first(
        location_counts,
        ["nombre_barra", "vintage"],
        ["most_rows_first", *_LOCATION_COLUMNS],
    )

    location = struct(*_LOCATION_COLUMNS)
    bus_window = Window.partitionBy("nombre_barra").orderBy("vintage")
    versions = (
        locations.withColumn(
            "moved", ~lag(location).over(bus_window).eqNullSafe(location)
        )
        .withColumn("is_last", lead("vintage").over(bus_window).isNull())
        .withColumn("version", count_if("moved").over(bus_window).cast("int"))
    )
    return versions.groupBy("nombre_barra", "version", *_LOCATION_COLUMNS).agg(
        expr("min(vintage) as first_vintage"),
        expr("max(vintage) as last_vintage"),
        expr("bool_or(is_last) as is_current"),
    )
