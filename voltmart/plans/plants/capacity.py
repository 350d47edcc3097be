"""Typed attributes parsed from manually entered sheets, and reports on generating capacity by location and owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, trim, upper, year

from voltmart.functions.numbers import ratio_if_positive
from voltmart.functions.text import (
    null_if_empty,
    parse_date,
    parse_number,
    normalise_text,
)
from voltmart.operators.proximity import find_neighbours_within_radius
from voltmart.plans.demand.forecasts import MEASURE_COLUMN, filter_valid_measures
from voltmart.plans.plants import concepts
from voltmart.plans.plants.sheets import (
    pivot_plant_attributes,
    get_plants_with_attributes,
)
from voltmart.scratch import materialize
from voltmart.sources.extracts import Sources

_MM_PER_M = 1000
_POWER_CONCEPTS = {
    "gross_mw": concepts.GROSS_MW,
    "own_use_pct": concepts.OWN_USE_PCT,
    "net_mw": concepts.NET_MW,
    "minimum_mw": concepts.MINIMUM_MW,
}


def typed_attributes(sources: Sources) -> DataFrame:
    """Parse each plant's status, power ratings and start date, and count the values that failed to parse."""
    plants = get_plants_with_attributes(
        sources,
        status=concepts.STATUS,
        **_POWER_CONCEPTS,
        start_date=concepts.START_DATE,
    )
    parsed_columns = {name: parse_number(name) for name in _POWER_CONCEPTS} | {
        "start_date": parse_date("start_date")
    }
    non_null_count = expr(
        " + ".join(f"int({name} is not null)" for name in parsed_columns)
    )
    parsed_plants = plants.withColumn("texts", non_null_count).withColumns(
        parsed_columns
    )
    status = null_if_empty(normalise_text("status")).alias("status")
    return parsed_plants.select(
        "id_central",
        status,
        *parsed_columns,
        (col("texts") - non_null_count).alias("unparsed"),
    )


def capacity_by_region_and_type(sources: Sources) -> DataFrame:
    """Aggregate plant counts and net capacity by region and type (level 0), region (1), type (2) and overall (3)."""
    plants = get_plants_with_attributes(
        sources, region=concepts.REGION, mw=concepts.NET_MW
    )
    plants = plants.withColumns(
        {"region": null_if_empty(normalise_text("region")), "mw": parse_number("mw")}
    )
    totals = plants.cube("region", "id_centraltipo").agg(
        expr("int(grouping_id()) as level"),
        expr("count(*) as plants"),
        expr("count(mw) as rated_plants"),
        expr("sum(mw) as net_mw"),
    )
    return totals.select(
        "level", "region", "id_centraltipo", "plants", "rated_plants", "net_mw"
    )


def top_owners_by_capacity(sources: Sources, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` owners by net capacity within each plant type, with their share of the type's total.

    Spark keeps only each task's ``top_n`` owners per type before it shuffles for the ranking. A windowed
    total would prevent that optimisation, so the totals are aggregated separately.
    """
    plants = (
        get_plants_with_attributes(sources, mw=concepts.NET_MW)
        .withColumn("mw", parse_number("mw"))
        .dropna()
        .filter("mw > 0")
    )
    owners = plants.groupBy("id_centraltipo", "id_propietario")
    owners = materialize(
        owners.agg(expr("count(*) as plants"), expr("sum(mw) as net_mw")), "owners"
    )
    totals = owners.groupBy("id_centraltipo").agg(expr("sum(net_mw) as type_mw"))
    rank_window = Window.partitionBy("id_centraltipo").orderBy(
        desc("net_mw"), "id_propietario"
    )
    top_owners = owners.withColumn("owner_rank", row_number().over(rank_window)).filter(
        col("owner_rank") <= top_n
    )
    market_share_sql = "double(net_mw) / double(type_mw) as market_share"
    return top_owners.join(totals, "id_centraltipo").selectExpr(
        "id_centraltipo",
        "owner_rank",
        "id_propietario",
        "plants",
        "net_mw",
        market_share_sql,
    )


def capacity_by_year(sources: Sources) -> DataFrame:
    """Compute added and cumulative net capacity per plant type and start year."""
    plants = get_plants_with_attributes(
        sources, start=concepts.START_DATE, mw=concepts.NET_MW
    )
    plants = plants.withColumns(
        {"start_year": year(parse_date("start")), "mw": parse_number("mw")}
    )
    yearly_totals = plants.dropna(subset=["start_year", "mw"]).groupBy(
        "id_centraltipo", "start_year"
    )
    yearly_totals = yearly_totals.agg(
        expr("count(*) as plants"), expr("sum(mw) as added_mw")
    )
    cumulative_window = Window.partitionBy("id_centraltipo").orderBy("start_year")
    return yearly_totals.withColumn(
        "installed_mw", F.sum("added_mw").over(cumulative_window).cast("decimal(22,3)")
    )


def compute_supply_margin(
    sources: Sources, forecasts: DataFrame, vintage: int
) -> DataFrame:
    """Compare each bus's peak demand in a forecast vintage with the net capacity connected to it.

    The capacity of a plant with several connection buses is split equally among them.
    """
    plants = pivot_plant_attributes(
        sources, buses=concepts.CONNECTION_BUSES, mw=concepts.NET_MW
    )
    buses = expr(
        "array_except(transform(split(buses, ';'), bus -> trim(bus)), array(''))"
    )
    plants = plants.withColumns({"buses": buses, "mw": parse_number("mw")}).filter(
        "mw is not null"
    )
    shares = plants.selectExpr("buses", "try_divide(double(mw), size(buses)) as share")
    supply = shares.selectExpr("explode(buses) as nombre_barra", "share").groupBy(
        "nombre_barra"
    )
    supply = supply.agg(expr("count(*) as plants"), expr("sum(share) as capacity_mw"))

    demand = filter_valid_measures(
        forecasts.filter(col("vintage") == vintage), "nombre_barra", "ano"
    )
    peaks = demand.groupBy("escenario", "nombre_barra", "ano").agg(
        F.max(MEASURE_COLUMN).alias("peak_mw")
    )
    margins = peaks.join(supply, "nombre_barra", "left").fillna(
        0, ["plants", "capacity_mw"]
    )
    coverage_ratio = ratio_if_positive("capacity_mw", "peak_mw").alias("cover")
    return margins.select(*peaks.columns, "plants", "capacity_mw", coverage_ratio)


def find_nearby_plants(sources: Sources, radius_m: int = 2000) -> DataFrame:
    """For each plant with valid coordinates, count its same-zone neighbours within ``radius_m`` and find the nearest."""
    plants = get_plants_with_attributes(
        sources, east=concepts.EAST, north=concepts.NORTH, zone=concepts.MAP_ZONE
    )
    points = plants.select(
        col("id_central").alias("id"),
        upper(trim("zone")).alias("plane"),
        (parse_number("east") * _MM_PER_M).cast("bigint").alias("x"),
        (parse_number("north") * _MM_PER_M).cast("bigint").alias("y"),
    )
    valid_points = points.filter("x > 0 and y > 0").filter(
        col("plane").rlike(r"\A[0-9]{2}[A-Z]\z")
    )
    return find_neighbours_within_radius(valid_points, radius_m * _MM_PER_M).selectExpr(
        "id as id_central",
        "plane as zone",
        "neighbours",
        "nearest_id",
        f"sqrt(squared_distance) / {_MM_PER_M} as distance_m",
    )
