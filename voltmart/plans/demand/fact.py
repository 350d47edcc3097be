"""Projected-demand fact table: the union of both scenarios for each forecast vintage, with values unchanged."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from voltmart.functions.numbers import is_finite
from voltmart.operators.columns import rename, with_constant_columns
from voltmart.operators.joins import lookup_join
from voltmart.plans.demand.forecasts import HIGH, MEDIUM, union_scenarios, list_vintages
from voltmart.sinks.catalog import Target
from voltmart.sinks.compaction import compact, get_partition_file_stats
from voltmart.sinks.ledger import Ledger
from voltmart.sinks.tables import TableWriter, write_table
from voltmart.sources.parameters import DEMAND_SOURCE_KEYS, JobRecord
from voltmart.sources.parquet import read_datasets, get_vintage_path

FACT_TABLE = "fact_demanda_proyectada"
PARTITION_BY = ("yearParticion", "year")
FACT_COLUMNS = (
    "nombre_barra_proyeccion",
    "nombre_barra",
    "year",
    "nombre_mes",
    "hora",
    "medida_horaria",
    "registro_romano",
    "registro_numerico",
    "escenario",
    "nota",
    "anio",
    "yearParticion",
    "fecha_carga",
)

# Source-to-fact column mapping. The measure column has two spellings in the extracts.
FACT_COLUMN_RENAMES = {
    "barra_proyeccion": "nombre_barra_proyeccion",
    "ano": "year",
    "tag_mes": "nombre_mes",
    "MedidaHoraria2": "medida_horaria",
    "medidahoraria2": "medida_horaria",
    "reg_rom_": "registro_romano",
    "reg_num": "registro_numerico",
}


@dataclass(frozen=True)
class DemandLoadResult:
    target: Target

    @property
    def reply(self) -> dict[str, str]:
        """Response payload that reports the load to the scheduler."""
        return {
            "table": self.target.table,
            "type_charge": "full",
            "path": self.target.path,
        }


def build_demand_fact(forecasts: DataFrame) -> DataFrame:
    """Transform batch or streaming forecasts of any vintages into fact rows, without a shuffle.

    ``yearParticion`` is the vintage cast to a string, and ``fecha_carga`` is the following year, when the vintage
    is due for loading. Columns outside the fact schema pass through.
    """
    derived_columns = {
        "anio": col("year").cast("string"),
        "yearParticion": col("vintage").cast("string"),
        "fecha_carga": col("vintage").cast("bigint") + 1,
    }
    return (
        rename(forecasts, FACT_COLUMN_RENAMES)
        .withColumns(derived_columns)
        .drop("vintage")
    )


def get_fact_target(config: JobRecord) -> Target:
    return Target(
        config.path("ruta_destino"),
        config.params["database_analytics"],
        config.params["table"],
    )


def run_demand_job(
    spark: SparkSession, config: JobRecord, as_of: date | None = None
) -> DemandLoadResult:
    """Load the vintage of the year before ``as_of`` (default: today), using the job config."""
    vintage = (as_of or date.today()).year - 1
    source_paths = {
        name: get_vintage_path(root, vintage)
        for name, root in config.paths(DEMAND_SOURCE_KEYS).items()
    }
    forecasts = with_constant_columns(
        union_scenarios(read_datasets(spark, source_paths)), vintage=vintage
    )
    target = get_fact_target(config)
    mode = config.params["write_mode"]
    write_table(
        build_demand_fact(forecasts),
        target,
        mode,
        PARTITION_BY,
        sanitize_names=config.flag("sanitize_columns"),
    )
    return DemandLoadResult(target)


def backfill(
    forecasts: DataFrame,
    target: Target,
    ledger: Ledger,
    writer: TableWriter = write_table,
) -> list[int]:
    """Load every vintage not marked complete in the ledger, oldest first, and return the loaded vintages.

    Each vintage overwrites its own partitions, so a partial write from an interrupted run is safe to retry.
    """
    pending_vintages = [
        vintage
        for vintage in list_vintages(forecasts)
        if f"vintage-{vintage}" not in ledger
    ]
    for vintage in pending_vintages:
        fact_rows = build_demand_fact(forecasts.filter(col("vintage") == vintage))
        writer(fact_rows, target, "overwrite_partitions", PARTITION_BY)
        ledger.add(f"vintage-{vintage}")
    if not pending_vintages:
        # An empty append registers the table, which may not be in this session's catalog yet.
        writer(build_demand_fact(forecasts.limit(0)), target, "append", PARTITION_BY)
    return pending_vintages


def compute_control_totals(fact: DataFrame, *group_by: str) -> DataFrame:
    """Count rows, overall and by scenario, and sum the finite measures for each partition and ``group_by`` key."""
    return fact.groupBy(*PARTITION_BY, *group_by).agg(
        count("*").alias("row_count"),
        count_if(col("escenario") == MEDIUM).alias("medio_rows"),
        count_if(col("escenario") == HIGH).alias("alto_rows"),
        F.sum(when(is_finite("medida_horaria"), col("medida_horaria"))).alias("total"),
    )


def compact_fact(spark: SparkSession, target: Target) -> DataFrame:
    """Compact the fact table and return each partition's control totals and before/after file counts."""
    stats_before = compact(spark, target)
    fact = target.read(spark)
    report = compute_control_totals(fact).drop("medio_rows", "alto_rows")
    for name, file_stats in (
        ("files_before", stats_before),
        ("files_after", get_partition_file_stats(spark, target, PARTITION_BY)),
    ):
        report = lookup_join(
            report,
            file_stats.select(*PARTITION_BY, col("files").alias(name)),
            PARTITION_BY,
            nulls_match=True,
        )
    return report
