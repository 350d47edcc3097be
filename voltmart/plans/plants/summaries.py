"""Partial aggregates of the entries for each plant attribute, which can be merged in any order."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from voltmart.operators.joins import lookup_join
from voltmart.operators.pivot import MAX_PARENTS, max_parents_per_level
from voltmart.parallel import run_concurrently
from voltmart.plans.plants.sheets import VALUE_COLUMN, build_field_map, get_plant_sheets
from voltmart.scratch import materialize
from voltmart.sources.extracts import Sources

ATTRIBUTE_KEY = ["id_central", "id_concepto"]


class SheetEntryMapper:
    """Maps sheet entries to their plants and ``concepts``. The lookups are built once and reused across batches."""

    def __init__(self, sources: Sources, concepts: Collection[int] | None = None):
        sheets = get_plant_sheets(sources)
        self._fields, self._sheets = run_concurrently(
            sheets.sparkSession,
            lambda: build_field_map(sources, "id_concepto", concepts=concepts),
            lambda: materialize(sheets, "plant-sheets"),
        )
        (self._most_plants_per_sheet,) = max_parents_per_level([self._sheets])

    def summarize(self, entries: DataFrame, *by: str) -> DataFrame:
        """Return the ``entries`` count and the ``first`` and ``latest`` entry per plant, concept and ``by`` columns.

        ``first`` is ordered by installation, sheet and file position; ``latest`` by entry time (nulls are oldest) and
        file position. If any sheet has over ``MAX_PARENTS`` plants, entries are pre-aggregated to limit join fan-out.
        """
        group_keys = ["id_ftaplicada", "id_concepto", *by]
        concept_entries = lookup_join(entries, self._fields, "id_fte_dato", "inner")
        concept_entries = concept_entries.selectExpr(
            *group_keys,
            "row_pos",
            "fecha_registro",
            f"{VALUE_COLUMN} as value",
            "1L as entries",
        )
        if self._most_plants_per_sheet > MAX_PARENTS:
            concept_entries = _keep_first_and_latest(concept_entries, group_keys)
        plant_entries = lookup_join(
            concept_entries, self._sheets, "id_ftaplicada", "inner"
        ).selectExpr(
            "*",
            "struct(id_instalacion, id_ftaplicada, row_pos, value) as first",
            "struct(fecha_registro, row_pos, value) as latest",
        )
        return combine_summaries(plant_entries, *by)


def combine_summaries(summaries: DataFrame, *by: str) -> DataFrame:
    """Merge summaries of disjoint sets of entries. The merge is commutative and associative."""
    return summaries.groupBy(*ATTRIBUTE_KEY, *by).agg(
        expr("sum(entries) as entries"),
        expr("min(first) as first"),
        expr("max(latest) as latest"),
    )


def _keep_first_and_latest(entries: DataFrame, group_keys: list[str]) -> DataFrame:
    """Reduce each group to its first and latest rows. The first row carries the group's total entry count."""
    aggregated = entries.groupBy(*group_keys).agg(
        expr("count(*) as total"),
        expr("min(struct(row_pos, fecha_registro, value)) as first"),
        expr("max(struct(fecha_registro, row_pos, value)) as latest"),
    )
    stack_sql = """stack(2,
        first.row_pos, first.fecha_registro, first.value, total,
        latest.row_pos, latest.fecha_registro, latest.value, 0L)"""
    return aggregated.selectExpr(
        *group_keys, f"{stack_sql} as (row_pos, fecha_registro, value, entries)"
    )
