"""Join stock declarations to the fuel reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from voltmart.operators.columns import rename
from voltmart.operators.joins import broadcast_if_small, lookup_join
from voltmart.operators.reshape import union_by_name
from voltmart.operators.timeline import as_of_join
from voltmart.parallel import parallel_map
from voltmart.plans.fuel.companies import get_company_changes, timed_saves
from voltmart.plans.fuel.dimensions import (
    FACILITY_SOURCES,
    IS_ACTIVE,
    get_facility_records,
)
from voltmart.sources.extracts import Sources

# Maps each dimension to its foreign key in the declarations and the reference tables that define its ids.
DIMENSION_KEYS = {
    "company": ("coordinated_id", ("coordinated",)),
    "facility": ("facility_id", FACILITY_SOURCES),
    "configuration": ("configuration_id", ("configurations",)),
    "fuel_type": ("fuels_type_id", ("fuels_types",)),
    "stock_type": ("stocks_type_id", ("declarations_stocks_types",)),
}
FACT_COLUMNS = (
    "id",
    "stock_date",
    "quantity",
    "nombre_empresa",
    "nombre_central",
    "nombre_tipo_combustible",
    "nombre_grupo",
    "nombre_titulo_grupo",
    "nombre_unidad_generadora",
)


def build_stock_fact(sources: Sources) -> DataFrame:
    """Enrich each distinct declaration with names from the five dimensions.

    The reference tables contain duplicate keys, so each is first deduplicated to the minimum name per key. The
    lookup joins then preserve the row count.
    """
    # Join the growing tables first, so that the catalog's name columns are not included in their shuffles.
    dimensions = [
        _resolve_parent_names(
            sources["configurations"],
            "configuration_id",
            _min_name_per_key(
                sources["power_plant"], "power_plant_id", "nombre_unidad_generadora"
            ),
        ),
        _min_name_per_key(
            sources["coordinated"].filter(IS_ACTIVE), "coordinated_id", "nombre_empresa"
        ),
        _min_name_per_key(
            get_facility_records(sources), "facility_id", "nombre_central"
        ),
        _min_name_per_key(
            sources["fuels_types"], "fuels_type_id", "nombre_tipo_combustible"
        ),
        _resolve_parent_names(
            sources["declarations_stocks_types"],
            "stocks_type_id",
            _min_name_per_key(
                sources["declarations_groups"],
                "declarations_groups_type_id",
                "nombre_grupo",
            ),
            _min_name_per_key(
                sources["titles_stocks_reports"],
                "titles_stocks_report_id",
                "nombre_titulo_grupo",
            ),
        ),
    ]
    fact = sources["declarations_stocks"].distinct()
    for dimension in parallel_map(fact.sparkSession, broadcast_if_small, dimensions):
        fact = lookup_join(fact, dimension, dimension.columns[0])
    return fact.select(*FACT_COLUMNS)


def _min_name_per_key(df: DataFrame, key_alias: str, name_alias: str) -> DataFrame:
    return df.groupBy(col("id").alias(key_alias)).agg(F.min("name").alias(name_alias))


def _resolve_parent_names(
    df: DataFrame, key_alias: str, *parents: DataFrame
) -> DataFrame:
    """Inner join to all ``parents`` and return the minimum name from each parent per record id."""
    for parent in parents:
        df = lookup_join(df, parent, parent.columns[0], "inner")
    name_columns = (parent.columns[1] for parent in parents)
    return df.groupBy(col("id").alias(key_alias)).agg(
        *(F.min(column).alias(column) for column in name_columns)
    )


def with_company_as_of(declarations: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the company name and status as of each declaration's ``declared_at`` time."""
    versions = timed_saves(get_company_changes(companies)).drop("row_pos")
    versions = rename(
        versions, {"id_empresa": "coordinated_id", "updated_at": "valid_from"}
    )
    joined = as_of_join(
        declarations, versions, "coordinated_id", at="declared_at", since="valid_from"
    )
    return joined.withColumn("was_active", expr(f"({IS_ACTIVE}) is true"))


def find_unmatched_dimension_keys(sources: Sources) -> DataFrame:
    """Return ids found only in the reference tables (``unused``) or declarations (``unknown``), with row counts."""
    stack_args = ", ".join(
        f"'{dimension}', {column}" for dimension, (column, _) in DIMENSION_KEYS.items()
    )
    fact_keys = sources["declarations_stocks"].selectExpr(
        f"stack({len(DIMENSION_KEYS)}, {stack_args}) as (dimension, id)",
        "true as declared",
    )
    dimension_key_dfs = (
        sources[table].selectExpr(
            f"'{dimension}' as dimension", "id", "false as declared"
        )
        for dimension, (_, tables) in DIMENSION_KEYS.items()
        for table in tables
    )
    key_usage = (
        union_by_name([fact_keys, *dimension_key_dfs])
        .filter("id is not null")
        .groupBy("dimension", "id")
    )
    key_usage = key_usage.agg(
        expr("count(*) as row_count"), expr("count_if(declared) as declared")
    )
    return key_usage.filter("declared in (0, row_count)").selectExpr(
        "dimension",
        "id",
        "if(declared = 0, 'unused', 'unknown') as finding",
        "row_count",
    )
