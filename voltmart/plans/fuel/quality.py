"""Data quality checks for the fuel registers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from voltmart.plans.fuel.dimensions import FACILITY_SOURCES, get_facility_records
from voltmart.sources.extracts import Sources


def find_ambiguous_facility_ids(sources: Sources) -> DataFrame:
    """Find facility ids that appear in multiple registers or have multiple names. Null counts as a distinct name."""
    registers_sql = ", ".join(
        f"if(bool_or(dataset = '{name}'), '{name}', null)"
        for name in sorted(FACILITY_SOURCES)
    )
    id_stats = (
        get_facility_records(sources)
        .filter("id is not null")
        .groupBy("id")
        .agg(
            expr(f"array_compact(array({registers_sql})) as registers"),
            expr("count(distinct name) + int(bool_or(name is null)) as name_count"),
        )
    )
    return id_stats.filter("size(registers) > 1 or name_count > 1").selectExpr(
        "id",
        "array_join(registers, ',') as datasets",
        "name_count",
        "case when size(registers) = 1 then 'renamed' when name_count = 1 then 'shared' else 'collision' end as kind",
    )
