"""Join technical sheet entries to their plants and concepts.

The join paths are entry -> sheet -> installation -> plant, and entry -> standard field -> technical datum ->
concept, which has a label. No join key is assumed to be unique.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from voltmart.operators.joins import broadcast_if_small, lookup_join
from voltmart.operators.pivot import get_first_values, pivot_attributes
from voltmart.plans.plants.concepts import PLANT_INSTALLATION, UNIT_INSTALLATION
from voltmart.sources.extracts import Sources
from voltmart.sources.parquet import with_file_row_order

VALUE_COLUMN = "fta_datovalortexto"
_FILE_POSITION_COLUMN = "_stored_at"


def in_stored_order(sources: Sources) -> Sources:
    """Add a position column so that plants, installations and sheets rank by file name and row position, not id."""
    parent_tables = ("centrales", "instalaciones", "ft_aplicadas")
    return ChainMap(
        {
            name: with_file_row_order(sources[name], _FILE_POSITION_COLUMN)
            for name in parent_tables
        },
        sources,
    )


def select_hierarchy_level(df: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Select one hierarchy level's child and parent keys, plus the file position if :func:`in_stored_order` added it."""
    return df.select(
        child_key, parent_key, *{_FILE_POSITION_COLUMN}.intersection(df.columns)
    )


def distinct_plants(sources: Sources) -> DataFrame:
    """Deduplicate plants by id, taking the minimum type id and owner id."""
    plants = sources["centrales"].filter("id_central is not null").groupBy("id_central")
    return plants.agg(
        F.min("id_centraltipo").alias("id_centraltipo"),
        F.min("id_propietario").alias("id_propietario"),
    )


def get_installations(sources: Sources, installation_type: int) -> DataFrame:
    return (
        sources["instalaciones"]
        .filter(col("id_instalaciontipo") == installation_type)
        .select("id_instalacion", "id_central")
    )


def distinct_units(sources: Sources) -> DataFrame:
    return get_installations(sources, UNIT_INSTALLATION).dropna().distinct()


def get_plant_sheets(sources: Sources) -> DataFrame:
    """Return one row per plant and plant-level sheet, with the lowest installation id that links them."""
    sheets = (
        sources["ft_aplicadas"]
        .select("id_ftaplicada", "id_instalacion")
        .dropna()
        .distinct()
    )
    plant_sheets = lookup_join(
        sheets,
        get_installations(sources, PLANT_INSTALLATION).dropna().distinct(),
        "id_instalacion",
        "inner",
    )
    return plant_sheets.groupBy("id_ftaplicada", "id_central").agg(
        F.min("id_instalacion").alias("id_instalacion")
    )


def build_field_map(
    sources: Sources,
    *columns: str,
    concepts: Collection[int] | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Map each standard field to its distinct values of ``columns`` (``id_concepto``, ``conceptonombre`` or both).

    The catalog tables are pre-joined so that the entries need only one join against a small lookup table.
    """
    technical_data = (
        sources["datos_tecnicos"]
        .select("id_datotecnico", "id_concepto")
        .filter("id_concepto is not null")
    )
    if concepts is not None:
        technical_data = technical_data.filter(
            f"id_concepto in ({', '.join(str(int(concept)) for concept in concepts) or 'null'})"
        )
    if "conceptonombre" in columns:
        technical_data = lookup_join(
            technical_data,
            sources["conceptos"].select("id_concepto", "conceptonombre"),
            "id_concepto",
            "inner",
        )
    fields = sources["ft_estandar_datos"].select("id_fte_dato", "id_datotecnico")
    fields = lookup_join(
        fields, technical_data, "id_datotecnico", "inner", nulls_match=nulls_match
    )
    return broadcast_if_small(fields.select("id_fte_dato", *columns).distinct())


def get_installation_values(
    sources: Sources,
    fields: DataFrame,
    *parent_levels: DataFrame,
    nulls_match: bool = False,
) -> DataFrame:
    """Return each installation's first value per attribute, ordered by sheet and file position.

    ``fields`` must be a :func:`build_field_map` result with a single attribute column.
    """
    entries = with_file_row_order(sources["ft_aplicada_datos"], "row_pos")
    entries = lookup_join(
        entries, fields, "id_fte_dato", "inner", nulls_match=nulls_match
    )
    levels = [
        select_hierarchy_level(
            sources["ft_aplicadas"], "id_ftaplicada", "id_instalacion"
        ),
        *parent_levels,
    ]
    return get_first_values(
        entries, fields.columns[-1], VALUE_COLUMN, "row_pos", levels, nulls_match
    )


def get_plant_values(
    sources: Sources,
    fields: DataFrame,
    *parent_levels: DataFrame,
    nulls_match: bool = False,
) -> DataFrame:
    """Return each plant's first value per attribute from plant-level sheets, by installation, sheet and file order."""
    plant_installations = sources["instalaciones"].filter(
        col("id_instalaciontipo") == PLANT_INSTALLATION
    )
    plant_installations = select_hierarchy_level(
        plant_installations, "id_instalacion", "id_central"
    )
    return get_installation_values(
        sources, fields, plant_installations, *parent_levels, nulls_match=nulls_match
    )


def pivot_plant_attributes(sources: Sources, **concepts: int) -> DataFrame:
    """Pivot :func:`get_plant_values` into one column per named concept."""
    values = get_plant_values(
        sources, build_field_map(sources, "id_concepto", concepts=concepts.values())
    )
    return pivot_attributes(values, "id_central", "id_concepto", VALUE_COLUMN, concepts)


def get_plants_with_attributes(sources: Sources, **concepts: int) -> DataFrame:
    """Return :func:`distinct_plants` with the text value of each named concept, or null if it is missing."""
    return distinct_plants(sources).join(
        pivot_plant_attributes(sources, **concepts), "id_central", "left"
    )
