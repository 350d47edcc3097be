"""Build the plant profile: a wide row per plant with its names, unit count and technical sheet attributes."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, count_distinct, expr, lit

from voltmart.operators.columns import select_columns
from voltmart.operators.joins import with_child_count, lookup_join
from voltmart.operators.pivot import pivot_attributes
from voltmart.operators.reshape import union_by_name
from voltmart.plans.plants.concepts import (
    MASTER_COLUMNS,
    PROFILE_CONCEPTS,
    PROFILE_LABELS,
    UNIT_INSTALLATION,
)
from voltmart.plans.plants.sheets import (
    VALUE_COLUMN,
    distinct_plants,
    distinct_units,
    build_field_map,
    in_stored_order,
    get_installations,
    select_hierarchy_level,
    get_plant_values,
    get_plants_with_attributes,
)
from voltmart.sinks.catalog import Target, find_catalog_entry
from voltmart.sinks.tables import write_table
from voltmart.sources.extracts import Sources
from voltmart.sources.parameters import PLANT_SOURCE_KEYS, JobRecord
from voltmart.sources.parquet import read_datasets

UNIT_COUNT = "cantidad_unidades"
CORRECTED_RULES = {
    "pool_by": "id_central",
    "true_unit_counts": True,
    "nulls_match": False,
}


class NameLookup(NamedTuple):
    """A lookup that resolves one of the plant's foreign keys to a name column in the profile."""

    output: str
    plant_key: str
    source: str
    key: str
    name: str

    def table(self, sources: Sources) -> DataFrame:
        return (
            sources[self.source]
            .select(self.key, self.name)
            .toDF(self.plant_key, self.output)
        )


NAME_LOOKUPS = (
    NameLookup(
        "empresanombre", "id_centrocontrol", "empresas", "id_empresa", "empresanombre"
    ),
    NameLookup(
        "propietario", "id_propietario", "empresas", "id_empresa", "empresanombre"
    ),
    NameLookup("gruponombre", "id_coordinado", "grupos", "id_grupo", "gruponombre"),
    NameLookup("comunanombre", "id_comuna", "comunas", "id_comuna", "comunanombre"),
    NameLookup(
        "centraltiponombre",
        "id_centraltipo",
        "centrales_tipos",
        "id_centraltipo",
        "centraltiponombre",
    ),
)


def plant_profile(
    sources: Sources,
    *,
    concepts: Collection[int] = PROFILE_CONCEPTS,
    labels: Sequence[str] = PROFILE_LABELS,
    stored_order: bool = False,
    pool_by: str = "centralnombre",
    true_unit_counts: bool = False,
    nulls_match: bool = True,
) -> DataFrame:
    """Build the published profile: the master columns, the first label, the unit count and the remaining labels.

    The defaults preserve the legacy rules that downstream reports depend on. The last three arguments disable them:

    - Units and attributes are aggregated across plants with the same name.
    - Duplicate unit rows are counted, and a plant with no units counts as one unit.
    - Joins are null-safe, so null ids match each other.

    Duplicate lookup rows produce duplicate plant rows. A plant is dropped if its ``pool_by`` key is null or has no
    entry for any of the ``concepts``. A label that never occurs produces a null column.

    If an attribute has several values, the first is kept, ordered by plant id, installation id, sheet id and entry
    position. With ``stored_order``, plants, installations and sheets are ordered by Parquet file position instead of id.
    """
    if stored_order:
        sources = in_stored_order(sources)
    plants = sources["centrales"].filter(col(pool_by).isNotNull())
    fields = build_field_map(
        sources, "conceptonombre", concepts=concepts, nulls_match=nulls_match
    )
    grouping_levels = (
        []
        if pool_by == "id_central"
        else [select_hierarchy_level(plants, "id_central", pool_by)]
    )
    values = get_plant_values(
        sources,
        _encode_labels(fields, labels),
        *grouping_levels,
        nulls_match=nulls_match,
    )
    attributes = pivot_attributes(
        values, pool_by, "label", VALUE_COLUMN, _index_by_name(labels)
    )
    if true_unit_counts:
        group_attributes = attributes.join(
            distinct_unit_counts(sources, pool_by), pool_by
        )
    else:
        group_attributes = attributes.join(
            pooled_unit_counts(sources, pool_by, nulls_match), pool_by
        )

    for lookup in NAME_LOOKUPS:
        plants = lookup_join(
            plants, lookup.table(sources), lookup.plant_key, nulls_match=nulls_match
        )
    return select_columns(
        lookup_join(plants, group_attributes, pool_by, "inner"),
        [*MASTER_COLUMNS, *labels[:1], UNIT_COUNT, *labels[1:]],
    )


def _encode_labels(fields: DataFrame, labels: Iterable[str]) -> DataFrame:
    """Encode each field's label as its 1-based index in ``labels`` (0 if absent) to reduce shuffle size."""
    position = array_position(
        lit(list(labels)).cast("array<string>"), col("conceptonombre")
    )
    return fields.select("id_fte_dato", position.alias("label"))


def _index_by_name(names: Iterable[str]) -> dict[str, int]:
    return {name: position for position, name in enumerate(names, 1)}


def pooled_unit_counts(
    sources: Sources, pool_by: str = "centralnombre", nulls_match: bool = True
) -> DataFrame:
    """Count unit rows per ``pool_by`` key, including duplicates. A plant row with no units counts as one."""
    plants = sources["centrales"].filter(col(pool_by).isNotNull())
    plants = with_child_count(
        plants,
        get_installations(sources, UNIT_INSTALLATION),
        "id_central",
        "units",
        nulls_match,
    )
    return plants.groupBy(pool_by).agg(
        expr("sum(greatest(units, 1))").alias(UNIT_COUNT)
    )


def distinct_unit_counts(sources: Sources, pool_by: str) -> DataFrame:
    """Count distinct units per ``pool_by`` key, returning 0 for keys with no units."""
    plants = (
        sources["centrales"]
        .filter(col(pool_by).isNotNull())
        .select(*{"id_central", pool_by})
        .distinct()
    )
    units = lookup_join(distinct_units(sources), plants, "id_central", "inner")
    return (
        union_by_name([plants, units])
        .groupBy(pool_by)
        .agg(count_distinct("id_instalacion").alias(UNIT_COUNT))
    )


def run_plant_job(spark: SparkSession, config: JobRecord) -> Target:
    """Build the profile from the eleven configured sources and write it to the configured target.

    The optional ``corrected_rules`` flag computes attributes and distinct unit counts per plant id, and disables
    null-safe joins. Set ``stored_order`` for extracts that aren't sorted by id.
    """
    rules = CORRECTED_RULES if config.flag("corrected_rules") else {}
    sources = read_datasets(spark, config.paths(PLANT_SOURCE_KEYS))
    profile = plant_profile(sources, stored_order=config.flag("stored_order"), **rules)
    target = Target(
        config.path("ruta_destino"), config.params["database"], config.params["table"]
    )
    write_table(
        profile,
        target,
        config.params["write_mode"],
        sanitize_names=config.flag("sanitize_columns"),
    )
    return target


def build_master_dimension(sources: Sources) -> DataFrame:
    """Return exactly one row per plant id, taking the minimum value where plant or lookup rows conflict."""
    plants = sources["centrales"].filter("id_central is not null")
    for lookup in NAME_LOOKUPS:
        names = (
            lookup.table(sources)
            .groupBy(lookup.plant_key)
            .agg(F.min(lookup.output).alias(lookup.output))
        )
        plants = lookup_join(plants, names, lookup.plant_key)
    text_columns = [
        "centralnombre",
        "centralnemotecnico",
        *(lookup.output for lookup in NAME_LOOKUPS),
    ]
    return plants.groupBy("id_central").agg(
        *(expr(f"min({column}) as {column}") for column in text_columns)
    )


def with_unit_count(
    plants: DataFrame, sources: Sources, output_column: str
) -> DataFrame:
    """Add each plant's distinct unit count as ``output_column``."""
    return with_child_count(
        plants, distinct_units(sources), "id_central", output_column
    )


def build_profile_by_id(sources: Sources) -> DataFrame:
    """Return every plant id with its distinct unit count and its value for each profile concept N in column ``cN``."""
    concepts = {f"c{concept}": concept for concept in PROFILE_CONCEPTS}
    unit_counts = (
        distinct_units(sources).groupBy("id_central").agg(count("*").alias(UNIT_COUNT))
    )
    plants = (
        get_plants_with_attributes(sources, **concepts)
        .join(unit_counts, "id_central", "left")
        .fillna({UNIT_COUNT: 0})
    )
    return select_columns(plants, ["id_central", UNIT_COUNT, *concepts])


def publish_all_labels(sources: Sources, target: Target) -> None:
    """Publish every plant id with a column for each label used by any entry.

    Schema evolution is additive for backward compatibility: new labels are appended after the existing columns,
    and a label that no longer occurs is retained as a null column.
    """
    catalog_entry = find_catalog_entry(sources["centrales"].sparkSession, target)
    existing_columns = catalog_entry.schema.names if catalog_entry else ["id_central"]
    fields = build_field_map(sources, "conceptonombre")
    labels_by_column = _map_labels_to_columns(
        _collect_used_labels(sources, fields), existing_columns
    )

    values = get_plant_values(
        sources, _encode_labels(fields, labels_by_column.values())
    )
    attributes = pivot_attributes(
        values, "id_central", "label", VALUE_COLUMN, _index_by_name(labels_by_column)
    )
    plants = (
        distinct_plants(sources)
        .select("id_central")
        .join(attributes, "id_central", "left")
    )
    plants = plants.withColumns(
        {
            name: lit(None).cast("string")
            for name in existing_columns
            if name not in plants.columns
        }
    )
    write_table(
        select_columns(
            plants,
            [
                *existing_columns,
                *(name for name in labels_by_column if name not in existing_columns),
            ],
        ),
        target,
    )


def _collect_used_labels(sources: Sources, fields: DataFrame) -> list[str]:
    """Collect the labels in use to the driver. There is one per output column, bounded by the label catalog's size."""
    used_fields = lookup_join(
        sources["ft_aplicada_datos"].select("id_fte_dato"),
        fields,
        "id_fte_dato",
        "inner",
    )
    return sorted(
        row.conceptonombre
        for row in used_fields.select("conceptonombre").dropna().distinct().collect()
    )


def _map_labels_to_columns(
    labels: Sequence[str], existing_columns: Sequence[str]
) -> dict[str, str]:
    """Return the labels keyed by column name, adding a hash suffix where a label can't be used as is.

    A suffix is needed if the name collides (Spark ignores case) or would trigger Spark's variable substitution.
    """
    used_names = {"", *(name.lower() for name in existing_columns)}
    labels_by_column = {}
    for label in labels:
        name = label.replace("${", "$ {")
        if name != label or (
            label.lower() in used_names and label not in existing_columns[1:]
        ):
            name += f" [{hashlib.sha1(label.encode()).hexdigest()[:8]}]"
        used_names.add(name.lower())
        labels_by_column[name] = label
    return labels_by_column
