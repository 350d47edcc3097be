"""Data quality checks for the plant sources and for issues masked by the profile's rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    when,
)

from voltmart.functions.names import quote
from voltmart.functions.text import parse_number
from voltmart.operators.joins import lookup_join
from voltmart.operators.profiling import profile_join_integrity
from voltmart.operators.reshape import union_by_name
from voltmart.plans.plants.concepts import (
    GROSS_MW,
    PLANT_INSTALLATION,
    PROFILE_CONCEPTS,
    PROFILE_LABELS,
    UNIT_INSTALLATION,
)
from voltmart.plans.plants.profile import (
    NAME_LOOKUPS,
    UNIT_COUNT,
    pooled_unit_counts,
    with_unit_count,
)
from voltmart.plans.plants.sheets import (
    VALUE_COLUMN,
    distinct_plants,
    build_field_map,
    get_installation_values,
    get_installations,
    get_plant_values,
)
from voltmart.scratch import materialize
from voltmart.sources.extracts import Sources

CAPACITY_TOLERANCE_PCT = 5

# The plant job's joins, as (child table, child key, parent table, parent key).
FOREIGN_KEYS = (
    *(
        ("centrales", lookup.plant_key, lookup.source, lookup.key)
        for lookup in NAME_LOOKUPS
    ),
    ("instalaciones", "id_central", "centrales", "id_central"),
    ("ft_aplicadas", "id_instalacion", "instalaciones", "id_instalacion"),
    ("ft_aplicada_datos", "id_ftaplicada", "ft_aplicadas", "id_ftaplicada"),
    ("ft_aplicada_datos", "id_fte_dato", "ft_estandar_datos", "id_fte_dato"),
    ("ft_estandar_datos", "id_datotecnico", "datos_tecnicos", "id_datotecnico"),
    ("datos_tecnicos", "id_concepto", "conceptos", "id_concepto"),
)

# Reasons a plant has no attributes, indexed by how many joins from plant to concept found a match.
_DROP_REASONS = ["no_installation", "no_sheet", "no_values", "no_listed_concept"]


def check_join_integrity(sources: Sources) -> DataFrame:
    """Report null-key, orphaned and fanned-out child rows, and the join size, for each of the ``FOREIGN_KEYS``."""
    fk_names = [f"{child}.{child_key}" for child, child_key, _, _ in FOREIGN_KEYS]
    # A placeholder row keeps each foreign key in the result even if both of its tables are empty.
    key_dfs = [
        sources["centrales"]
        .sparkSession.range(1, numPartitions=1)
        .select(explode(lit(fk_names)).alias("link"))
    ]
    for fk_name, (child, child_key, parent, parent_key) in zip(fk_names, FOREIGN_KEYS):
        key_dfs.append(
            sources[child].selectExpr(
                f"'{fk_name}' as link", f"{child_key} as key", "true as is_child"
            )
        )
        key_dfs.append(
            sources[parent].selectExpr(
                f"'{fk_name}' as link", f"{parent_key} as key", "false as is_child"
            )
        )
    return profile_join_integrity(union_by_name(key_dfs))


def find_dropped_plants(sources: Sources) -> DataFrame:
    """Return the (id, name) pairs missing from the profile, with the reason each was dropped."""

    def with_join_depth(
        parents: DataFrame, children: DataFrame, join_key: str, default_depth: int
    ) -> DataFrame:
        max_depths = children.groupBy(join_key).agg(F.max("steps").alias("steps"))
        return lookup_join(parents, max_depths, join_key, nulls_match=True).fillna(
            {"steps": default_depth}
        )

    full_depth = len(_DROP_REASONS)
    fields = build_field_map(
        sources, "conceptonombre", concepts=PROFILE_CONCEPTS, nulls_match=True
    )
    entries = with_join_depth(
        sources["ft_aplicada_datos"],
        fields.withColumn("steps", lit(full_depth)),
        "id_fte_dato",
        3,
    )
    sheets = with_join_depth(sources["ft_aplicadas"], entries, "id_ftaplicada", 2)
    plant_installations = with_join_depth(
        get_installations(sources, PLANT_INSTALLATION), sheets, "id_instalacion", 1
    )
    plants = with_join_depth(
        sources["centrales"].select("id_central", "centralnombre").distinct(),
        plant_installations,
        "id_central",
        0,
    )

    plants = materialize(plants, "plant-steps")
    matched_names = (
        plants.filter(col("steps") == full_depth).select("centralnombre").distinct()
    )
    reason = when(col("centralnombre").isNull(), "null_name").otherwise(
        get(lit(_DROP_REASONS), "steps")
    )
    dropped_plants = lookup_join(plants, matched_names, "centralnombre", "anti")
    return dropped_plants.select("id_central", "centralnombre", reason.alias("reason"))


def find_unit_count_mismatches(sources: Sources) -> DataFrame:
    """Return plants whose distinct unit count differs from the profile's count for their name."""
    plants = (
        sources["centrales"].select("id_central", "centralnombre").dropna().distinct()
    )
    counts_by_name = plants.groupBy("centralnombre").agg(
        expr("count(*) - 1 as namesakes")
    )
    counts_by_name = (
        pooled_unit_counts(sources)
        .withColumnRenamed(UNIT_COUNT, "profile_units")
        .join(counts_by_name, "centralnombre")
    )
    comparison = lookup_join(
        with_unit_count(plants, sources, "true_units"),
        counts_by_name,
        "centralnombre",
        "inner",
    )
    return comparison.filter("true_units != profile_units")


def compute_attribute_coverage(sources: Sources) -> DataFrame:
    """Count plants with an entry, and with a non-blank first value, per plant type and profile concept."""
    plants = distinct_plants(sources).select("id_central", "id_centraltipo")
    values = get_plant_values(
        sources, build_field_map(sources, "id_concepto", concepts=PROFILE_CONCEPTS)
    )
    actual_counts = (
        values.join(plants, "id_central")
        .groupBy("id_centraltipo", "id_concepto")
        .agg(
            expr("count(*) as entered"),
            expr(f"count_if(trim({VALUE_COLUMN}) != '') as filled"),
        )
    )
    concepts = explode(lit(list(PROFILE_CONCEPTS)).cast("array<bigint>")).alias(
        "id_concepto"
    )
    counts_by_type = plants.groupBy("id_centraltipo").agg(expr("count(*) as plants"))
    expected_counts = counts_by_type.select("id_centraltipo", concepts, "plants")
    coverage = lookup_join(
        expected_counts,
        actual_counts,
        ["id_centraltipo", "id_concepto"],
        nulls_match=True,
    )
    return coverage.fillna(0, ["entered", "filled"]).withColumn(
        "filled_share", expr("filled / plants")
    )


def check_unit_capacity(sources: Sources) -> DataFrame:
    """Reconcile each plant's gross capacity with the sum from its units' sheets, in one pass over the entries."""
    is_unit = f"id_instalaciontipo = {UNIT_INSTALLATION}"
    is_plant = f"id_instalaciontipo = {PLANT_INSTALLATION}"
    installations = sources["instalaciones"].filter(f"{is_unit} or {is_plant}")
    installations = (
        installations.select("id_central", "id_instalacion", "id_instalaciontipo")
        .dropna()
        .distinct()
    )
    capacity_values = get_installation_values(
        sources, build_field_map(sources, "id_concepto", concepts=[GROSS_MW])
    )
    capacities = lookup_join(
        installations,
        capacity_values.withColumn("mw", parse_number(VALUE_COLUMN)),
        "id_instalacion",
    )
    plants = capacities.groupBy("id_central").agg(
        expr(f"count_if({is_unit}) as units"),
        expr(f"count(mw) filter (where {is_unit}) as rated_units"),
        expr(f"sum(mw) filter (where {is_unit}) as units_mw"),
        expr(
            f"min_by(mw, id_instalacion) filter (where {is_plant} and id_concepto is not null) as plant_mw"
        ),
    )
    verdict_sql = f"""case
        when plant_mw is null or rated_units < units then 'incomplete'
        when abs(units_mw - plant_mw) * 100 <= plant_mw * {CAPACITY_TOLERANCE_PCT} then 'match'
        else 'mismatch' end"""
    return plants.filter("units > 0").withColumn("verdict", expr(verdict_sql))


def find_rule_violations(plants: DataFrame, as_of: date) -> DataFrame:
    """Return one row per plant and ``rule`` that its typed attributes violate on ``as_of``. Nulls are not violations."""
    expected_net_x100 = "gross_mw * (100 - own_use_pct)"
    rules = {
        "net_above_gross": "net_mw > gross_mw",
        "minimum_above_gross": "minimum_mw > gross_mw",
        "own_use_takes_all": "own_use_pct >= 100",
        "net_not_gross_less_own_use": f"abs(net_mw * 100 - {expected_net_x100}) > gross_mw * {CAPACITY_TOLERANCE_PCT}",
        "operating_before_start": f"status = 'operativa' and start_date > date'{as_of}'",
        "unbuilt_after_start": f"status = 'en construcción' and start_date <= date'{as_of}'",
    }
    violations = array_compact(
        array(*(when(expr(condition), rule) for rule, condition in rules.items()))
    )
    context_columns = [
        "status",
        "gross_mw",
        "own_use_pct",
        "net_mw",
        "minimum_mw",
        "start_date",
    ]
    return plants.select(
        "id_central", explode(violations).alias("rule"), *context_columns
    )


def diff_profiles(
    left: DataFrame, right: DataFrame, left_alias: str, right_alias: str
) -> DataFrame:
    """Return the plant name, label and both values wherever two published profiles of the same plants differ."""

    def select_value_array(profile: DataFrame, alias: str) -> DataFrame:
        return profile.select(
            "centralnombre", array(*map(quote, PROFILE_LABELS)).alias(alias)
        ).distinct()

    joined = select_value_array(left, left_alias).join(
        select_value_array(right, right_alias), "centralnombre"
    )
    labelled = joined.withColumn("conceptonombre", lit(list(PROFILE_LABELS)))
    unpivoted = labelled.select(
        "centralnombre", inline(arrays_zip("conceptonombre", left_alias, right_alias))
    )
    return unpivoted.filter(~col(left_alias).eqNullSafe(col(right_alias)))
