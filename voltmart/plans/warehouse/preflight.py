"""Preflight checks on source extracts, run before any job reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from voltmart.operators.columns import with_constant_columns
from voltmart.operators.profiling import find_heavy_hitters
from voltmart.operators.reshape import union_by_name
from voltmart.sinks.audit import build_audit_records
from voltmart.sources.extracts import DATASETS, SCHEMAS, Extracts, Sources

HEAVY_KEY_THRESHOLD = 0.01
# The join keys most sensitive to skew from a faulty upstream feed.
MONITORED_KEYS = {
    "ft_aplicada_datos": ("id_ftaplicada", "id_fte_dato"),
    "instalaciones": ("id_central",),
    "centrales": ("id_propietario",),
    "declarations_stocks": ("facility_id",),
}


def audit_sources(sources: Extracts, database: str) -> DataFrame:
    """Build an audit record for every expected source, including empty ones. Each file is scanned once."""

    def count_rows(table: str) -> DataFrame:
        datasets = [
            name
            for name, (source_table, _) in DATASETS.items()
            if source_table == table
        ]
        count_exprs = [
            f"'{name}', count_if(dataset = '{name}')" for name in datasets
        ] or [f"'{table}', count(*)"]
        counts_df = sources[table].selectExpr(
            f"map({', '.join(count_exprs)}) as tallies"
        )
        return with_constant_columns(
            counts_df.selectExpr("explode(tallies) as (table_name, row_count)"),
            path=sources.path(table),
        )

    return build_audit_records(
        with_constant_columns(
            union_by_name(
                count_rows(table) for table in SCHEMAS if table != "job_params"
            ),
            database=database,
        )
    )


def find_skewed_keys(
    sources: Sources, threshold: float = HEAVY_KEY_THRESHOLD
) -> DataFrame:
    """Return the ``MONITORED_KEYS`` values whose estimated fraction of their table's rows exceeds ``threshold``."""
    return union_by_name(
        find_heavy_hitters(sources[table], keys, threshold).withColumn(
            "key_column", concat(lit(f"{table}."), "key_column")
        )
        for table, keys in MONITORED_KEYS.items()
    )
