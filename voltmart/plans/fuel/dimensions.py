"""Build the five fuel dimensions. Names are not normalised, so an id with two names has two rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from voltmart.functions.numbers import id_problem, strict_int32
from voltmart.operators.columns import cast_columns
from voltmart.operators.joins import with_child_count, lookup_join
from voltmart.operators.reshape import union_by_name, union_with_source_tag
from voltmart.sources.extracts import Sources

COMPANIES = "dim_scvic_empresas"
FACILITIES = "dim_scvic_centrales"
FUEL_TYPES = "dim_scvic_combustibles"
STOCK_TYPES = "dim_scvic_tipos_stock"
GENERATING_UNITS = "dim_scvic_unidad_generadora"

FACILITY_SOURCES = ("power_stations", "gas_pipelines", "gnl_terminals")
IS_ACTIVE = "register_status = 'A'"


@dataclass(frozen=True)
class Dimension:
    """The ``rows`` to publish, plus validation results if their ids were narrowed to 32 bits.

    ``rejected`` holds the source rows with an invalid id. ``candidates`` holds the row counts (``copies``) that
    the dimension would have had without narrowing, by rejection ``reason``.
    """

    rows: DataFrame
    rejected: DataFrame | None = None
    candidates: DataFrame | None = None


def companies(sources: Sources) -> Dimension:
    """Build the company dimension from every distinct id and name ever recorded as active."""
    return _build_id_name_dimension(
        sources["coordinated"].filter(IS_ACTIVE), "id_empresa", "nombre_empresa"
    )


def get_facility_records(sources: Sources) -> DataFrame:
    """Union the ids and names of power stations, gas pipelines and LNG terminals, tagged by source ``dataset``."""
    return union_with_source_tag(
        {name: sources[name].select("id", "name") for name in FACILITY_SOURCES},
        "dataset",
    )


def facilities(sources: Sources) -> Dimension:
    """Build one dimension for all three facility types. It has no type column, so ids can collide."""
    return build_facility_dimension(get_facility_records(sources))


def build_facility_dimension(records: DataFrame) -> Dimension:
    return _build_id_name_dimension(records, "id_central", "nombre_central")


def fuel_types(sources: Sources) -> Dimension:
    return _build_id_name_dimension(
        sources["fuels_types"], "id_tipo_combustible", "nombre_tipo_combustible"
    )


def stock_types(sources: Sources) -> Dimension:
    """Join stock types to their groups and report titles. The joins are null-safe, and duplicate keys fan out."""
    types = sources["declarations_stocks_types"].select(
        "id", "declarations_groups_type_id", "titles_stocks_report_id"
    )
    types = types.toDF(
        "id_declarations_stocks_types", "group_id", "id_titles_stocks_report"
    )
    for source, join_key, name_column in (
        ("declarations_groups", "group_id", "nombre_grupo"),
        ("titles_stocks_reports", "id_titles_stocks_report", "nombre_titulo_grupo"),
    ):
        types = lookup_join(
            types,
            sources[source].select("id", "name").toDF(join_key, name_column),
            join_key,
            "inner",
            nulls_match=True,
        )
    columns = (
        "id_declarations_stocks_types",
        "nombre_grupo",
        "id_titles_stocks_report",
        "nombre_titulo_grupo",
    )
    return Dimension(
        cast_columns(types, {"id_titles_stocks_report": "string"}).select(*columns)
    )


def generating_units(sources: Sources) -> Dimension:
    """Join each configuration record to every recorded version of its generating unit.

    Invalid ids are filtered out, and candidates counted, before the join: otherwise null ids would match each
    other and produce rows that are only rejected later.
    """
    configurations = sources["configurations"].select("id", "name", "power_plant_id")
    configurations = configurations.withColumn(
        "reason", id_problem("id", "power_plant_id")
    )
    units = sources["power_plant"].select(
        "id", "name", id_problem("id").alias("reason")
    )
    unit_names = units.selectExpr(
        "id as power_plant_id", "name as nombre_unidad_generadora"
    )

    rows = lookup_join(
        configurations.filter("reason is null"), unit_names, "power_plant_id", "inner"
    ).select(
        strict_int32("id").alias("id_configuracion_unidad"),
        strict_int32("power_plant_id").alias("id_unidad_generadora"),
        "nombre_unidad_generadora",
        col("name").alias("nombre_configuracion_unidad"),
    )
    source_rows = union_with_source_tag(
        {"configurations": configurations, "power_plant": units}, "dataset"
    )
    candidates = with_child_count(
        configurations, unit_names, "power_plant_id", "copies", nulls_match=True
    )
    return Dimension(
        rows,
        source_rows.filter("reason is not null"),
        candidates.select("reason", "copies"),
    )


def _build_id_name_dimension(
    records: DataFrame, id_column: str, name_column: str
) -> Dimension:
    members = (
        records.select("id", "name").distinct().withColumn("reason", id_problem("id"))
    )
    rows = (
        members.filter("reason is null")
        .select(strict_int32("id"), "name")
        .toDF(id_column, name_column)
    )
    return Dimension(
        rows,
        members.filter("reason is not null"),
        members.selectExpr("reason", "1L as copies"),
    )


# Dimension builders, in publication order.
BUILDERS: dict[str, Callable[[Sources], Dimension]] = {
    COMPANIES: companies,
    FACILITIES: facilities,
    FUEL_TYPES: fuel_types,
    STOCK_TYPES: stock_types,
    GENERATING_UNITS: generating_units,
}


def build_all(sources: Sources) -> dict[str, Dimension]:
    return {table: build(sources) for table, build in BUILDERS.items()}


def build_key_report(dimensions: dict[str, Dimension]) -> DataFrame:
    """Count candidate rows, and those with a null or overflowing id, for each dimension with narrowed ids."""
    counts = (
        dimension.candidates.selectExpr(
            f"'{table}' as table_name",
            "zeroifnull(sum(copies)) as candidate_rows",
            "zeroifnull(sum(copies) filter (where reason = 'null_id')) as null_id_rows",
            "zeroifnull(sum(copies) filter (where reason = 'overflow')) as overflow_rows",
        )
        for table, dimension in dimensions.items()
        if dimension.candidates is not None
    )
    return union_by_name(counts)
