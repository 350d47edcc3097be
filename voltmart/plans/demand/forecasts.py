"""Helpers for the raw forecasts, which have one load per scenario, vintage, bus, year, month and typical-day hour."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from voltmart.functions.dates import month_number
from voltmart.functions.numbers import is_finite
from voltmart.operators.reshape import union_with_source_tag
from voltmart.sources.extracts import Sources

MEDIUM, HIGH = "escenario_medio", "escenario_alto"
SCENARIO_SOURCES = {MEDIUM: "demanda_medio", HIGH: "demanda_alto"}
MEASURE_COLUMN = "medidahoraria2"
HOURS = range(1, 25)
SERIES_KEY = ("escenario", "vintage", "nombre_barra", "ano")
# Roman numerals for regions 1 to 12.
REGION_NUMERALS = (
    "I",
    "II",
    "III",
    "IV",
    "V",
    "VI",
    "VII",
    "VIII",
    "IX",
    "X",
    "XI",
    "XII",
)


def union_scenarios(sources: Sources) -> DataFrame:
    """Union both scenarios, tagging each row with its scenario name in ``escenario``."""
    return union_with_source_tag(
        {scenario: sources[name] for scenario, name in SCENARIO_SOURCES.items()},
        "escenario",
    )


def list_vintages(forecasts: DataFrame) -> list[int]:
    """Collect the distinct vintages, oldest first. There is at most one per year."""
    return sorted(
        row.vintage for row in forecasts.select("vintage").distinct().collect()
    )


def filter_valid_measures(forecasts: DataFrame, *required_columns: str) -> DataFrame:
    """Keep rows with a finite measure and no nulls in ``required_columns``."""
    return forecasts.filter(is_finite(MEASURE_COLUMN)).dropna(
        subset=[MEASURE_COLUMN, *required_columns]
    )


def filter_valid_hours(forecasts: DataFrame, *required_columns: str) -> DataFrame:
    """Keep rows that pass :func:`filter_valid_measures` and have an hour from 1 to 24."""
    return filter_valid_measures(forecasts, *required_columns).filter(
        col("hora").between(HOURS[0], HOURS[-1])
    )


def build_typical_days(
    forecasts: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    array_filters: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate to one row per non-null key and ``month``, with the 24 hourly values in a ``loads`` array.

    Duplicate hours take the maximum measure, and missing hours are null. A day's rows are co-located, so partial
    aggregation reduces the data about 24-fold before the first shuffle. To build several array columns, pass
    ``array_filters``, a mapping from each column name to the SQL condition that selects its rows.
    """

    def build_load_array(name: str, condition: str) -> Column:
        hourly_loads_sql = ", ".join(
            f"max(if(hora = {hour} and {condition}, {MEASURE_COLUMN}, null))"
            for hour in HOURS
        )
        return expr(f"array({hourly_loads_sql}) as {name}")

    valid_rows = (
        filter_valid_hours(forecasts, *keys)
        .withColumn("month", month_number("tag_mes"))
        .filter("month > 0")
    )
    return valid_rows.groupBy(*keys, "month").agg(
        *starmap(build_load_array, (array_filters or {"loads": "true"}).items())
    )
